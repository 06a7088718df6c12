"""Ingestion jobs that parse raw input once and persist it for downstream jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tilewright.frames import create_string_df
from tilewright.functions.batch import fields
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.geometry import SHAPE_COLUMNS, st_as_text
from tilewright.functions.overlay import st_enclosed_parts, st_union
from tilewright.functions.text import format_tsv_record
from tilewright.jobs.inputs import ObjectStore
from tilewright.operators.pairwise import DATASET_KEYS
from tilewright.sinks.partitioned import (
    store_and_read,
    store_table,
    write_partitioned_lines,
)
from tilewright.sources.annotations import parse_annotations
from tilewright.sources.documents import (
    flatten_documents,
    format_polygon_line,
    to_pixels,
)
from tilewright.sources.files import (
    list_datasets,
    read_datasets,
    read_partitioned_lines,
)
from tilewright.sources.lines import (
    ID_TAB_POLYGON,
    LineFormat,
    filter_accepted,
    load_objects,
    parse_lines,
    rejected,
)
from tilewright.workspace import materialize, materialize_parsed


def quarantine_lines(parsed: DataFrame, path: str) -> DataFrame:
    """Write rejected lines and their rejection reasons to ``path`` and return the stored table."""
    return store_and_read(
        rejected(parsed).select("line_id", *DATASET_KEYS, "reason", "line"), path
    )


def prepare_datasets(
    spark: SparkSession,
    base: str,
    target: str,
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Load all files under ``base`` into ``target/objects`` and ``target/rejected``.

    Returns the objects, stored as an ``ObjectStore``. Each output file is sorted by dataset and x,
    so filters on either can skip most of its data.
    """
    parsed = parse_lines(
        read_partitioned_lines(spark, base, line_format=line_format), line_format
    )
    rejected_line = when(col("reason").isNotNull(), col("line"))
    parsed = materialize_parsed(parsed.withColumn("line", rejected_line))
    quarantine_lines(parsed, f"{target}/rejected")
    return ObjectStore.write(filter_accepted(parsed).drop("line"), f"{target}/objects")


def convert_datasets(
    spark: SparkSession,
    base: str,
    target: str,
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Convert the files under ``base`` to an ``ObjectStore`` partitioned by dataset."""
    objects = load_objects(
        read_partitioned_lines(spark, base, line_format=line_format), line_format
    )
    return ObjectStore.write(objects.drop("line"), target, DATASET_KEYS)


def audit_lines(
    spark: SparkSession,
    base: str,
    quarantine_path: str,
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Return each line's ``status`` and parsed fields, to check a format against unfamiliar files.

    The status is ``object`` or the rejection reason. Rejected lines go to ``quarantine_path``.
    """
    lines = read_partitioned_lines(spark, base, line_format=line_format)
    parsed = materialize_parsed(parse_lines(lines, line_format).drop("wkb"))
    quarantine_lines(parsed, quarantine_path)
    columns = {"object_id": col("object_id"), "last_field": line_format.last_field}
    is_valid, columns = col("reason").isNull(), columns | Box.of().by_name()
    status = coalesce("reason", lit("object")).alias("status")
    return parsed.select(
        *DATASET_KEYS,
        status,
        *(when(is_valid, columns[name]).alias(name) for name in columns),
    )


def repair_datasets(
    lines: DataFrame, base: str, line_format: LineFormat = ID_TAB_POLYGON
) -> DataFrame:
    """Write valid and repaired polygons to new files under ``base`` and return each line's status.

    An invalid polygon is ``repaired`` to the area enclosed by its rings, if any. All other lines
    that are not ``valid`` are marked ``dropped`` and quarantined in ``base/_unusable/lines``.
    """
    parsed = materialize_parsed(parse_lines(lines, line_format))
    key_columns = ["line_id", *DATASET_KEYS]
    repaired_shape = fields(st_union(st_enclosed_parts(line_format.shape_text)))
    repair_attempts = (
        parsed.filter("reason = 'invalid'")
        .drop(*SHAPE_COLUMNS)
        .select("*", repaired_shape)
    )
    repair_attempts = materialize(repair_attempts.withColumn("wkt", st_as_text("wkb")))
    original_wkt = when(col("reason").isNull(), line_format.shape_text)
    unchanged = parsed.filter("NOT reason <=> 'invalid'").withColumn(
        "wkt", original_wkt
    )
    results = unchanged.drop("kind").unionByName(repair_attempts)
    has_shape = col("wkt").isNotNull()

    write_partitioned_lines(
        results.filter(has_shape).withColumn(
            "line", format_tsv_record("object_id", "wkt")
        ),
        base,
    )
    quarantine_lines(results.filter(~has_shape), f"{base}/_unusable/lines")
    status = when(col("reason").isNull(), "valid").when(has_shape, "repaired")
    measures = (
        when(has_shape, col(name)).alias(name) for name in ("area", *BBOX_COLUMNS)
    )
    return results.select(
        *key_columns, status.otherwise("dropped").alias("status"), *measures, "wkt"
    )


def dataset_aggregates() -> list[Column]:
    """Return aggregates of parsed lines: ``objects``, ``rejected`` and the objects' extent."""
    is_valid = col("reason").isNull()
    bbox = Box(*(when(is_valid, bound) for bound in Box.of())).extent()
    return [
        count_if(is_valid).alias("objects"),
        count("reason").alias("rejected"),
        *bbox.named(),
    ]


def describe_datasets(
    spark: SparkSession, base: str, line_format: LineFormat = ID_TAB_POLYGON
) -> DataFrame:
    """Return the line count, object count, bounding box and spans of each dataset under ``base``.

    Empty datasets have a null bounding box.
    """
    datasets = list_datasets(spark, base)
    parsed = parse_lines(read_datasets(spark, base, datasets, line_format), line_format)
    datasets_df = create_string_df(
        spark, DATASET_KEYS, [(dataset.algo, dataset.case_id) for dataset in datasets]
    )
    totals = datasets_df.join(
        parsed.groupBy(*DATASET_KEYS).agg(*dataset_aggregates()), DATASET_KEYS, "left"
    )
    return totals.fillna(0, ["objects", "rejected"]).select(
        *DATASET_KEYS,
        (col("objects") + col("rejected")).alias("line_count"),
        "objects",
        *BBOX_COLUMNS,
        Box.of().width.alias("span_x"),
        Box.of().height.alias("span_y"),
    )


def prepare_annotations(layers: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Load manual annotation layers into ``target/annotations`` and ``target/rejected``."""
    parsed = materialize_parsed(parse_annotations(layers))
    store_table(
        parsed.filter("NOT usable").drop("usable", *SHAPE_COLUMNS), f"{target}/rejected"
    )
    return store_and_read(
        parsed.filter("usable").drop("usable", "wkt"), f"{target}/annotations"
    )


def export_polygon_files(
    documents: DataFrame,
    images: DataFrame,
    base: str,
    execution_id: str | None = None,
    case_id: str | None = None,
) -> DataFrame:
    """Export documents as pixel-coordinate polygons under ``base`` and return the exported rows.

    Output is deduplicated and partitioned by execution and case. Invalid documents are written to
    ``base/_unusable/documents``.
    """
    selected = flatten_documents(documents)
    if execution_id is not None:
        selected = selected.filter(col("execution_id") == execution_id)
    if case_id is not None:
        selected = selected.filter(col("case_id") == case_id)
    scaled = materialize_parsed(to_pixels(selected.distinct(), images))
    valid_df = scaled.filter("reason IS NULL").drop("ring", "reason")
    write_partitioned_lines(
        valid_df.withColumns(
            {"algo": col("execution_id"), "line": format_polygon_line()}
        ),
        base,
    )
    rejected_df = scaled.filter("reason IS NOT NULL").select(
        *selected.columns, "reason"
    )
    store_table(rejected_df, f"{base}/_unusable/documents")
    return valid_df
