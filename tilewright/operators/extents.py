"""Per-group shape counts and bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tilewright.functions.boxes import Box
from tilewright.workspace import prepare_lookup


def compute_extents(
    shapes: DataFrame, keys: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Return each group's ``objects`` count and its bounding box columns, named with ``suffix``."""
    bbox_aggs = Box.of().extent().named(suffix)
    return shapes.groupBy(*keys).agg(count("*").alias("objects"), *bbox_aggs)


def with_extent(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's ``objects`` count and bounding box (suffixed ``_all``) to each row."""
    return shapes.join(
        prepare_lookup(compute_extents(shapes, keys, "_all")), list(keys)
    )
