"""Parsing and validation of manual slide annotations: regions, traced lines and point marks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tilewright.frames import union_all
from tilewright.functions.batch import fields
from tilewright.functions.geometry import LINE_TYPES, POLYGON_TYPES, st_from_text

# Allowed geometry types per layer. A layer's ID column is its name plus "_id".
LAYER_KINDS = {"region": POLYGON_TYPES, "trace": LINE_TYPES, "mark": ("POINT",)}


def _parse_shapes(df: DataFrame) -> DataFrame:
    is_allowed_type = lit(False)
    for layer, geometry_types in LAYER_KINDS.items():
        is_allowed_type |= (col("layer") == layer) & col("kind").isin(*geometry_types)
    is_usable = coalesce(
        col("case_id").isNotNull() & col("valid") & is_allowed_type, lit(False)
    )
    return (
        df.select("*", fields(st_from_text("wkt")))
        .withColumn("usable", is_usable)
        .drop("valid")
    )


def load_layer(df: DataFrame, layer: str) -> DataFrame:
    """Return a shape table of rows with a ``case_id`` and valid ``wkt`` of an allowed type."""
    parsed_df = _parse_shapes(df.withColumn("layer", lit(layer)))
    return parsed_df.filter("usable").drop("layer", "wkt", "usable")


def parse_annotations(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union and parse all layers.

    Returns ``layer``, ``shape_id``, ``case_id``, ``wkt``, the shape columns and ``usable``.
    """
    annotations = union_all(
        df.selectExpr(
            f"'{layer}' AS layer", f"{layer}_id AS shape_id", "case_id", "wkt"
        )
        for layer, df in layers.items()
    )
    return _parse_shapes(annotations)
