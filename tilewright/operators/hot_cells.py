"""Shuffle join on grid cells, with salting to spread hot (skewed) cells across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from tilewright.workspace import SizedDataFrame, sized

# Target rows per side: each task handles about HOT_CELL_ROWS ** 2 pairs from a hot cell.
HOT_CELL_ROWS = 1024
# Expected number of rows sampled per HOT_CELL_ROWS input rows when detecting hot cells.
_SAMPLED_ROWS = 16
_MAX_SALT_BUCKETS = 4096


def could_fill_hot_cell(num_rows: float) -> bool:
    """Return whether a cell with ``num_rows`` rows on each side would be hot."""
    return num_rows > HOT_CELL_ROWS


def _sample_fraction() -> float:
    return min(_SAMPLED_ROWS / HOT_CELL_ROWS, 1.0)


def sample_for_hot_cells(df: DataFrame) -> DataFrame:
    """Sample rows for hot cell detection. The sample affects only partitioning, not results."""
    return df.sample(_sample_fraction(), seed=0)


def find_hot_cells(
    sample_a: DataFrame, sample_b: DataFrame, cell_keys: Sequence[str]
) -> SizedDataFrame:
    """Return the cells with too many pairs and the number of salt buckets for each side."""
    sides = sample_a.select(*cell_keys, lit("a").alias("_side")), sample_b.select(
        *cell_keys, lit("b")
    )
    # Count at least 1 per side: one missing from the sample may still have about 1 / fraction rows.
    count_a, count_b = (
        greatest(count_if(col("_side") == side), lit(1)) for side in "ab"
    )
    num_tasks = count_a * count_b / (HOT_CELL_ROWS * _sample_fraction()) ** 2
    buckets_a = ceil(
        least(
            count_a / (HOT_CELL_ROWS * _sample_fraction()),
            num_tasks,
            lit(_MAX_SALT_BUCKETS),
        )
    )
    buckets_b = ceil(least(num_tasks / buckets_a, lit(_MAX_SALT_BUCKETS)))
    cells = sides[0].union(sides[1]).groupBy(*cell_keys)
    cells = cells.agg(buckets_a.alias("_parts_a"), buckets_b.alias("_parts_b"))
    return sized(cells.filter("_parts_a > 1 OR _parts_b > 1"))


def _add_salt(
    df: DataFrame,
    hot_cells: SizedDataFrame,
    cell_keys: list[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Hash rows into this side's salt buckets and replicate them for each of the other side's."""
    hash_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, StringType))
    ]
    num_buckets = greatest(f"_parts_{side}", lit(1))
    num_other_buckets = greatest(f"_parts_{other_side}", lit(1))
    return df.join(hot_cells.for_join, cell_keys, "left").select(
        *df.columns,
        pmod(xxhash64(*hash_columns), num_buckets).alias(f"_salt_{side}"),
        explode(sequence(lit(0), num_other_buckets - 1)).alias(f"_salt_{other_side}"),
    )


def shuffle_join(
    left: DataFrame,
    right: DataFrame,
    cell_keys: Sequence[str],
    hot_cells: SizedDataFrame,
) -> DataFrame:
    """Join on ``cell_keys``, salting hot cells so each pair of buckets is joined in one task."""
    join_keys = list(cell_keys)
    if hot_cells.rows:
        left, right = _add_salt(left, hot_cells, join_keys, "a", "b"), _add_salt(
            right, hot_cells, join_keys, "b", "a"
        )
        join_keys += ["_salt_a", "_salt_b"]
    # Spark sorts fastest on the first key, so lead with a hash of the join keys.
    key_hash = xxhash64(
        *(k for k in join_keys if left.schema[k].dataType == right.schema[k].dataType)
    )
    left, right = left.withColumn("_hash", key_hash), right.withColumn(
        "_hash", key_hash
    )
    if hot_cells.rows:
        # Repartition explicitly: AQE coalesces by byte size and would recombine small salt buckets.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            side.repartition(num_partitions, "_hash", *join_keys)
            for side in (left, right)
        )
    return left.join(right.hint("merge"), ["_hash", *join_keys])
