"""Skew-aware join of rows to their per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tilewright.workspace import fits_broadcast, prepare_lookup, materialize_with_stats

# Groups above this row count are treated as hot keys and not shuffled to a single task.
HOT_GROUP_ROWS = 500_000


def with_group_values(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], size_column: str
) -> DataFrame:
    """Left-join ``df`` to ``aggregates``, which has one row per group and its size in ``size_column``.

    Adaptive query execution (AQE) does not split skewed keys in a join with an aggregate, so the
    few hot groups are joined through a separate lookup and only the remaining rows are shuffled.
    """
    keys = list(keys)
    is_hot = col(size_column) > HOT_GROUP_ROWS
    aggregates, stats = materialize_with_stats(aggregates, hot=count_if(is_hot))
    if fits_broadcast(aggregates.bytes) or not stats["hot"]:
        return df.join(aggregates.for_join, keys, "left")
    hot_groups = prepare_lookup(aggregates.frame.filter(is_hot))
    non_skewed = df.join(hot_groups, keys, "left_anti").join(
        aggregates.for_join, keys, "left"
    )
    return non_skewed.unionByName(df.join(hot_groups, keys))
