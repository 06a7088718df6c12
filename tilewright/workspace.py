"""Helpers that materialize intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tilewright.storage import estimate_input_bytes, literal

# Maximum measured size of a table that may be given a broadcast hint.
BROADCAST_BYTES = 64 << 20
# Input of at least this size is materialized as Parquet after parsing, instead of checkpointed.
COLUMNAR_INPUT_BYTES = 1 << 30


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tilewright-"))
    return checkpoint_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage and avoid recomputation on reuse."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet.

    Slower to write than ``materialize``, but supports column pruning and provides size statistics.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize geometries parsed directly from files, using Parquet for large inputs.

    Most downstream passes read only bounding boxes, and Parquet lets them prune the geometry
    column. For large inputs, that outweighs the slower write.
    """
    return (
        materialize(df)
        if estimate_input_bytes(df) < COLUMNAR_INPUT_BYTES
        else materialize_as_table(df)
    )


def materialize_and_observe(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *metric_columns)), observation.get


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        quoted_name = f"`{field.name.replace('`', '``')}`"
        if isinstance(field.dataType, (BinaryType, StringType)):
            size_exprs.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"2 * coalesce(octet_length(CAST({quoted_name} AS STRING)), 0)"
            )
    return expr(" + ".join(size_exprs))


def fits_broadcast(size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES


class SizedDataFrame(NamedTuple):
    """A materialized DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if small enough, otherwise a sort-merge hint.

        Spark can split skewed partitions in a sort-merge join.
        """
        return self.frame.hint("broadcast" if fits_broadcast(self.bytes) else "merge")


def materialize_with_stats(
    df: DataFrame, **aggregates: Column
) -> tuple[SizedDataFrame, dict]:
    """Materialize a DataFrame and compute its row count, size and extra aggregates in one pass."""
    frame, metrics = materialize_and_observe(
        df, rows=count("*"), bytes=F.sum(estimate_row_bytes(df)), **aggregates
    )
    return (
        SizedDataFrame(frame, metrics.pop("rows"), metrics.pop("bytes") or 0),
        metrics,
    )


def sized(df: DataFrame) -> SizedDataFrame:
    """Materialize a DataFrame and return it with its row count and estimated size."""
    return materialize_with_stats(df)[0]


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and apply a join hint based on its size.

    Intended for the side of a join that is usually small, such as one row per case.
    """
    return sized(df).for_join
