"""Exact row ranking within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tilewright.workspace import prepare_lookup, materialize


def with_group_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    A window function would sort each group in a single task. Range partitioning spreads large
    groups across tasks, and numbering the rows needs only one count per group and partition.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Both IDs depend on the physical partitioning, so materialize them before use.
    id_columns = {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
    indexed = materialize(sorted_df.withColumns(id_columns))

    partition_stats = indexed.groupBy(*keys, "_part").agg(
        count("*").alias("n"), F.max("_row").alias("last")
    )
    group_window = Window.partitionBy(*keys)
    last_position = F.sum("n").over(group_window.orderBy("_part")) - 1
    offsets = partition_stats.select(
        *keys,
        "_part",
        (last_position - col("last")).alias("_offset"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    position = (col("_row") + col("_offset")).alias("position")
    return indexed.join(prepare_lookup(offsets), [*keys, "_part"]).select(
        *df.columns, position, "group_size"
    )
