"""Streaming job that runs viewer requests as range queries against stored objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tilewright.operators.copies import collapse_duplicates
from tilewright.operators.pairwise import DATASET_KEYS
from tilewright.operators.range_query import window_join
from tilewright.sinks.zoned import ZonedTable
from tilewright.sources.windows import clean_window_requests
from tilewright.streaming.base import StreamJob
from tilewright.workspace import materialize


class RangeQueryStream(StreamJob):
    """Computes the count and total area of the objects in each query window, once per request.

    Objects are stored by zone when the job is first created, so each micro-batch reads only the
    zones that its query windows overlap.
    """

    def __init__(self, spark: SparkSession, folder: str, objects: DataFrame):
        super().__init__(spark, folder)
        self.objects = ZonedTable(spark, f"{folder}/objects")
        self.objects.commit(
            collapse_duplicates(objects, DATASET_KEYS, "line_id"), batch=0
        )
        self.answers = self.table("answers")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return clean_window_requests(stream).writeStream.foreachBatch(self.store_batch)

    def store_batch(self, requests: DataFrame, batch_id: int) -> None:
        """Commit query results for the requests first seen in this micro-batch."""
        windows = materialize(requests)
        candidates = materialize(self.objects.near(windows, batches=1))
        totals = (
            window_join(candidates, windows, DATASET_KEYS)
            .groupBy(col("window_id_b").alias("window_id"))
            .agg(
                F.sum("copies_a").alias("objects"),
                F.sum(col("copies_a") * col("area_a")).alias("total_area"),
            )
        )
        results = windows.select("window_id", "requested_at").join(
            totals, "window_id", "left"
        )
        self.answers.commit(results.fillna(0, ["objects", "total_area"]), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read().drop("version")
