"""Parquet and text writers with Hive-style partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, format_string, split, transform, when

from tilewright.session import limit_listing_parallelism
from tilewright.storage import HIVE_DEFAULT_PARTITION, literal

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def as_in_folder_name(key: str) -> Column:
    """Escape a string column the way Spark escapes partition values in directory names."""

    def escape_char(char: Column) -> Column:
        escaped_char = format_string("%%%02X", F.ascii(char))
        return when(char.rlike(_ESCAPED_CHARS_PATTERN), escaped_char).otherwise(char)

    escaped_value = array_join(transform(split(key, ""), escape_char), "")
    return when(col(key) != "", escaped_value).otherwise(HIVE_DEFAULT_PARTITION)


def restore_empty_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restore empty partition values that Spark reads back as null. Keys must be non-nullable."""
    return df.fillna("", list(keys))


def store_table(
    df: DataFrame, path: str, folders: Sequence[str] = (), order: Sequence[str] = ()
) -> None:
    """Write a new Parquet table partitioned by ``folders``, with files sorted by ``order``.

    Partition columns must be non-null. Rebalancing produces one file for a small partition and
    splits a large one across multiple tasks.
    """
    output_df = df.hint("rebalance", *folders) if folders else df
    output_df = output_df.sortWithinPartitions(*folders, *order) if order else output_df
    output_df.write.partitionBy(*folders).parquet(path)


def store_and_read(
    df: DataFrame, path: str, folders: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Write a table with ``store_table`` and read it back."""
    store_table(df, path, folders, order)
    with limit_listing_parallelism(df.sparkSession):
        stored_df = (
            df.sparkSession.read.schema(df.schema)
            .parquet(literal(path))
            .select(*df.columns)
        )
    return restore_empty_keys(stored_df, folders) if folders else stored_df


def write_partitioned_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text to a new path, partitioned by ``algo`` and ``case_id``."""
    output_df = lines.select("algo", "case_id", "line").hint(
        "rebalance", "algo", "case_id"
    )
    output_df.write.partitionBy("algo", "case_id").text(path, lineSep="\n")
