"""General-purpose, non-spatial DataFrame helpers."""

import functools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, split, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return functools.reduce(DataFrame.unionByName, dfs)


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append a suffix to every column name not listed in ``exclude``."""
    return df.toDF(*(name if name in exclude else name + suffix for name in df.columns))


def explode_pair_sides(*column_names: str) -> Column:
    """Explode each pair into two rows of ``own`` and ``other`` structs, one per direction."""
    side_a = struct(*(col(f"{name}_a").alias(name) for name in column_names))
    side_b = struct(*(col(f"{name}_b").alias(name) for name in column_names))
    a_to_b = struct(side_a.alias("own"), side_b.alias("other"))
    b_to_a = struct(side_b.alias("own"), side_a.alias("other"))
    return inline(array(a_to_b, b_to_a))


def once_per_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID in a batch or streaming DataFrame.

    In streaming, Spark shuffles all duplicates to one task, so deduplicate each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    pre_shuffle_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_shuffle_df.dropDuplicates([id_column])


def create_string_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame of string columns from local rows, such as job arguments or file paths."""
    arrays = [
        pa.array([row[i] for row in rows], pa.string()) for i in range(len(columns))
    ]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a large array literal, avoiding the per-element JVM calls that ``F.lit`` makes."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
