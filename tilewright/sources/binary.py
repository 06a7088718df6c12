"""Parsing of polygons encoded as well-known binary (WKB)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tilewright.functions.batch import fields
from tilewright.functions.geometry import POLYGON_TYPES, SHAPE_COLUMNS, st_from_binary


def parse_binary(records: DataFrame) -> DataFrame:
    """Replace ``wkb`` with a ``usable`` flag and the shape columns, which are null if unusable.

    A value is usable if it is exactly one complete, valid polygon or multipolygon.
    """
    passthrough_cols = [name for name in records.columns if name not in SHAPE_COLUMNS]
    is_usable = coalesce(col("valid") & col("kind").isin(*POLYGON_TYPES), lit(False))
    shape_cols = (when(is_usable, col(name)).alias(name) for name in SHAPE_COLUMNS)
    parsed_df = records.select(*passthrough_cols, fields(st_from_binary("wkb")))
    return parsed_df.select(*passthrough_cols, is_usable.alias("usable"), *shape_cols)


def load_binary_objects(records: DataFrame) -> DataFrame:
    """Parse WKB records and return the usable ones as a shape table."""
    return parse_binary(records).filter("usable").drop("usable")
