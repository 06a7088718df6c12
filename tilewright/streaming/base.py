"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tilewright.session import core_count, unless_configured
from tilewright.sinks.versioned import VersionedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in one directory.

    When restarted on the same directory, it replays at most the interrupted batch, whose output
    is committed exactly once. No watermark is set, so late rows are never dropped. State therefore
    grows with the number of IDs seen and is kept in RocksDB rather than on the executor heap.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the persisted result for all data processed so far."""

    def table(self, name: str) -> VersionedTable:
        """Return one of the job's tables, versioned by batch ID."""
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, using the ``availableNow`` trigger by default."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with unless_configured(
            self.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the available rows and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


def repartition_to_cores(batch_df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a batch if it has too few partitions to use all cores for parsing."""
    num_cores = core_count(batch_df.sparkSession)
    return (
        batch_df
        if batch_df.rdd.getNumPartitions() >= num_cores
        else batch_df.repartition(num_cores, id_column)
    )
