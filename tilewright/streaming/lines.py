"""Streaming jobs that process polygon input lines produced by algorithms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tilewright.analysis.maps import TILE_KEYS, agreement_tiles, pooled_agreement
from tilewright.functions.boxes import Box
from tilewright.jobs.prepare import dataset_aggregates
from tilewright.operators.copies import collapse_duplicates, pair_weight
from tilewright.operators.pairwise import DATASET_KEYS, filter_by_algo
from tilewright.operators.spatial_join import spatial_join
from tilewright.sinks.versioned import IncrementalTable
from tilewright.sinks.zoned import ZonedTable
from tilewright.sources.lines import (
    filter_accepted,
    load_objects,
    parse_lines,
    materialize_objects,
    rejected,
)
from tilewright.streaming.base import StreamJob, repartition_to_cores
from tilewright.workspace import materialize

_MICROS_PER_HOUR = 3_600_000_000


def _load_batch_objects(lines: DataFrame, *extra_columns: Column) -> DataFrame:
    return materialize_objects(
        load_objects(repartition_to_cores(lines, "line_id")), *extra_columns
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DATASET_KEYS).agg(
        F.sum("objects").alias("objects"),
        F.sum("rejected").alias("rejected"),
        *Box.of().extent().named(),
        F.max("last_written_at").alias("last_written_at"),
    )


class LoadStream(StreamJob):
    """Appends valid objects, quarantines rejected lines and updates per-dataset totals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.objects = self.table("objects")
        self.quarantine = self.table("rejected")
        self.totals = IncrementalTable(self.table("totals"), _merge_totals)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.store_batch)

    def store_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch once and commit its objects, rejected lines and totals."""
        parsed = materialize(parse_lines(repartition_to_cores(lines, "line_id")))
        self.objects.commit(filter_accepted(parsed).drop("line"), batch_id)
        self.quarantine.commit(rejected(parsed), batch_id)
        last_written_at = F.max("written_at").alias("last_written_at")
        self.totals.update(
            parsed.groupBy(*DATASET_KEYS).agg(*dataset_aggregates(), last_written_at),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.current()


def _pooled_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.groupBy("case_id", *TILE_KEYS).agg(*pooled_agreement())


class HeatmapStream(StreamJob):
    """Incrementally updates an agreement heatmap for two algorithms as their objects arrive.

    Each pair is counted in the micro-batch in which its later object arrives. Earlier objects are
    stored in a table rather than in executor state, because a match may arrive arbitrarily late.
    Each micro-batch reads only the zones of that table that it overlaps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, algos: tuple[str, str], tile_side: float
    ):
        super().__init__(spark, folder)
        self.algos = algos
        self.tile_side = tile_side
        self.objects = ZonedTable(spark, f"{folder}/objects")
        self.tiles = IncrementalTable(self.table("tiles"), _pooled_tiles)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = stream.filter(col("algo").isin(*self.algos))
        return lines.writeStream.foreachBatch(self.store_batch)

    def store_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's objects, then update the heatmap with the new pairs."""
        new_objects = collapse_duplicates(
            _load_batch_objects(lines), DATASET_KEYS, "line_id"
        )
        self.objects.commit(new_objects, batch_id)
        candidates = new_objects.withColumn("is_new", lit(True))
        if batch_id:
            existing_objects = materialize(self.objects.near(new_objects, batch_id))
            candidates = candidates.unionByName(
                existing_objects.withColumn("is_new", lit(False))
            )
        join_sides = (filter_by_algo(candidates, algo) for algo in self.algos)
        pairs = spatial_join(
            *join_sides, on=["case_id"], where=expr("is_new_a OR is_new_b")
        )
        tile_deltas = agreement_tiles(
            pairs.withColumn("weight", pair_weight()), self.tile_side
        )
        self.tiles.update(tile_deltas, batch_id)

    def result(self) -> DataFrame:
        return self.tiles.current()


def _merge_region_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("region_id", "algo", "hour_start").agg(
        F.sum("objects").alias("objects"), F.sum("total_area").alias("total_area")
    )


def _utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour. Unlike ``date_trunc``, ignores the session time zone."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


class RegionCountStream(StreamJob):
    """Counts incoming objects per hand-drawn region, algorithm and UTC hour of ``written_at``."""

    def __init__(self, spark: SparkSession, folder: str, regions: DataFrame):
        super().__init__(spark, folder)
        self.regions = regions
        self.counts = IncrementalTable(self.table("counts"), _merge_region_counts)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.filter("written_at IS NOT NULL").writeStream.foreachBatch(
            self.store_batch
        )

    def store_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's region counts into the running totals."""
        objects = _load_batch_objects(
            lines, _utc_hour("written_at").alias("hour_start")
        )
        deduplicated = collapse_duplicates(
            objects, [*DATASET_KEYS, "hour_start"], "line_id"
        )
        matches = spatial_join(
            deduplicated, self.regions, on=["case_id"], statistics=False
        ).selectExpr(
            "region_id_b AS region_id",
            "algo_a AS algo",
            "hour_start_a AS hour_start",
            "copies_a AS objects",
            "copies_a * area_a AS total_area",
        )
        self.counts.update(_merge_region_counts(matches), batch_id)

    def result(self) -> DataFrame:
        return self.counts.current()
