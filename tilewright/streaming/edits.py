"""Streaming upserts of polygon edits, handling duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tilewright.frames import once_per_id
from tilewright.jobs.edits import filter_valid_edits, get_latest_edits
from tilewright.sinks.versioned import IncrementalTable
from tilewright.sources.lines import parse_lines
from tilewright.streaming.base import StreamJob
from tilewright.workspace import materialize

_STATE_COLUMNS = ("edits", "edit_id", "algo", "case_id", "deleted", "area")


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_state = max_by(struct(*_STATE_COLUMNS), "version").alias("state")
    return states.groupBy("line_id").agg(latest_state).select("line_id", "state.*")


class EditStream(StreamJob):
    """Maintains the latest state of every edited line.

    The state store holds each line's latest edit, including deletes, so an older edit that arrives
    late only increments the edit count. Each batch upserts the affected lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = IncrementalTable(self.table("states"), _get_latest_states)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_edits = get_latest_edits(
            once_per_id(filter_valid_edits(stream), "edit_id")
        )
        return latest_edits.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )

    def store_batch(self, latest_edits: DataFrame, batch_id: int) -> None:
        """Upsert the new state of the lines edited in this batch."""
        is_deleted = col("op") == "delete"
        area = when(~is_deleted & col("reason").isNull(), col("area"))
        # Materialize the batch even if already committed; otherwise the state store won't advance.
        states = parse_lines(materialize(latest_edits)).withColumns(
            {"deleted": is_deleted, "area": area}
        )
        self.states.update(states.select("line_id", *_STATE_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.states.current()
