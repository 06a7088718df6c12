"""Applies vectorized functions to a DataFrame in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilewright.functions.ragged import offsets

# Target bytes of text per batch. Derived arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20
# Spark defaults to 64 MB per batch, and the JVM and the Python worker each hold several copies.
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray]


def _slice_ends(
    row_sizes: np.ndarray, buffered_bytes: int, target_bytes: int
) -> np.ndarray:
    """Return the exclusive end indices where the running size hits a multiple of ``target_bytes``.

    The running size starts at ``buffered_bytes``.
    """
    full_slices = (
        buffered_bytes + np.cumsum(row_sizes, dtype=np.int64)
    ) // target_bytes
    return np.flatnonzero(np.diff(full_slices, prepend=0)) + 1


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int | None = None
) -> Batches:
    """Rebatch rows to about ``target_bytes`` of ``text`` per batch, without splitting any text."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        start = 0
        for stop in _slice_ends(row_sizes, buffered_bytes, target_bytes or SLICE_BYTES):
            yield pa.concat_batches([*buffered, batch[start:stop]])
            buffered, buffered_bytes, start = [], 0, stop
        if start < len(batch):
            buffered.append(batch[start:])
            buffered_bytes += row_sizes[start:].sum()
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the integer key."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        buffered = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from buffered


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields plain arrays in schema order.

    Sets a small Arrow batch byte limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, 4 * SLICE_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        # Use the system allocator: Arrow's own pool would retain memory on top of what NumPy freed.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    target_bytes: int | None = None,
) -> DataFrame:
    """Rebatch a DataFrame by the size of its ``text`` column and apply ``func`` to each batch."""
    return map_batches(
        df,
        lambda batches: map(func, rebatch_by_text_size(batches, target_bytes)),
        schema,
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Add columns computed from ``text`` and any extra ``inputs``, without a shuffle.

    Existing columns with the same names are replaced; all others pass through.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_names = docs.drop(*added_schema.names).columns
    passthrough = {
        f"carried_{i}": col(quote_identifier(name))
        for i, name in enumerate(passthrough_names)
    }
    projection = {"text": col("text").cast("string"), **inputs, **passthrough}
    input_df = docs.select(*(column.alias(name) for name, column in projection.items()))
    aliases = [*passthrough]
    output_schema = StructType(
        [*(input_df.schema[name] for name in aliases), *added_schema]
    )
    output_df = map_texts(
        input_df, lambda batch: [*batch.select(aliases), *func(batch)], output_schema
    )
    return output_df.toDF(*passthrough_names, *added_schema.names)


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark so that it can contain dots or backticks."""
    return f"`{name.replace('`', '``')}`"


def pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, protecting them from name collisions."""
    return docs.select("text", struct("*").alias("row"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_list_array(
    row_idx: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(row_idx, minlength=num_rows)), values
    )


class _PickleByValue:
    """Wrapper that serializes a value, code included, and unpickles as the value itself."""

    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def shared(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
