"""Readers for segmentation documents with coordinates normalized by image width and height."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    get_json_object,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tilewright.functions.boxes import Box
from tilewright.functions.finite import is_finite
from tilewright.functions.text import format_tsv_record
from tilewright.storage import literal
from tilewright.workspace import prepare_lookup

DOCUMENT_SCHEMA = (
    "object_id string, "
    "provenance struct<analysis_execution_id string, image struct<case_id string>>, "
    "geometry struct<coordinates array<array<string>>>"
)
IMAGE_SCHEMA = "image_id bigint, case_id string, width double, height double"
# Commas and whitespace. Listing individual characters keeps Java's regex engine on its fast path.
_SEPARATORS = r", \t\n\x0B\f\r"


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines documents. The ID falls back to ``_id``, a string or ``{"$oid": ...}``."""
    documents = spark.read.schema(f"_id string, {DOCUMENT_SCHEMA}").json(literal(path))
    object_id = coalesce("object_id", get_json_object("_id", "$['$oid']"), "_id")
    return documents.withColumn("object_id", object_id).drop("_id")


def read_json_images(spark: SparkSession, path: str) -> DataFrame:
    """Read image metadata from JSON Lines, generating any missing ``image_id`` in file order."""
    images = spark.read.schema(IMAGE_SCHEMA).json(literal(path))
    return images.withColumn(
        "image_id", coalesce("image_id", monotonically_increasing_id())
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Extract ``object_id``, ``execution_id``, ``case_id`` and the ``ring`` coordinate string."""
    return documents.select(
        "object_id",
        col("provenance.analysis_execution_id").alias("execution_id"),
        col("provenance.image.case_id").alias("case_id"),
        get(get("geometry.coordinates", 0), 0).alias("ring"),
    )


def _rejection_reason(coords: Column, width: Column, height: Column) -> Column:
    has_valid_size = is_finite(width) & is_finite(height) & (least(width, height) > 0)
    # A cast alone would also accept literals such as NaN, 0x1p3 or 1d.
    is_decimal = col("ring").rlike(rf"\A[-+.0123456789eE{_SEPARATORS}]*+\z")
    all_parsed = forall(coords, isnotnull)
    all_finite = is_finite(array_min(coords)) & is_finite(array_max(coords))
    has_valid_coords = is_decimal & all_parsed & all_finite & (size(coords) % 2 == 0)
    return (
        when(col("execution_id").isNull() | col("case_id").isNull(), "no_provenance")
        .when(~has_valid_size.eqNullSafe(True), "no_image")
        .when(~has_valid_coords.eqNullSafe(True), "bad_coordinates")
    )


def to_pixels(documents: DataFrame, images: DataFrame) -> DataFrame:
    """Scale flattened documents to pixels using the image with the lowest ID in each case.

    Adds ``vertices``, the bounding box and ``wkt``, which are meaningful only if ``reason`` is
    null. Rings are not closed or checked for geometric validity here; that is left to the loader.
    """
    first_image = min_by(struct("width", "height"), "image_id").alias("image")
    coords = col("numbers")
    width = col("image.width")
    height = col("image.height")

    def scale_axis(axis: int, factor: Column) -> Column:
        return transform(
            F.filter(coords, lambda _, i: i % 2 == axis), lambda v: v * factor
        )

    tokens = array_remove(split("ring", f"[{_SEPARATORS}]+"), "")
    points = zip_with("xs", "ys", lambda x, y: concat_ws(" ", x, y))
    box = Box(array_min("xs"), array_min("ys"), array_max("xs"), array_max("ys"))
    return (
        documents.join(
            prepare_lookup(images.groupBy("case_id").agg(first_image)),
            "case_id",
            "left",
        )
        .withColumn("numbers", tokens.try_cast("array<double>"))
        .withColumns({"xs": scale_axis(0, width), "ys": scale_axis(1, height)})
        .select(
            *documents.columns,
            _rejection_reason(coords, width, height).alias("reason"),
            size("xs").alias("vertices"),
            *box.named(),
            concat(lit("POLYGON (("), array_join(points, ","), lit("))")).alias("wkt"),
        )
    )


def format_polygon_line() -> Column:
    """Format ``object_id`` and ``wkt`` as a TSV record.

    Tabs and line breaks in the ID are replaced with spaces so they cannot split the record.
    """
    return format_tsv_record(translate("object_id", "\t\r\n", "   "), "wkt")
