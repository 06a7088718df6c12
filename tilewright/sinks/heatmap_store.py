"""Output directory layout of a heatmap job, in write order::

    _tiles/run=RUN/                   heatmaps as Parquet, with all columns
    _manifest/                        each heatmap's status and the run that produced it
    case_id=CASE/map=ALGO~ALGO~RUN/   one heatmap as TSV, sorted by statistic descending
    _current/version=N/               TSV index: path, case and algorithms of each current heatmap

A run writes to the case partitions only after committing to the manifest, so an interrupted job
leaves no orphaned heatmaps there. Nothing is ever deleted: a replaced or retracted heatmap keeps
its directory but is dropped from the index. The latest complete version of ``_current`` lists
exactly one directory for each pair that has a heatmap.
"""

import uuid
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    desc,
    format_string,
    lit,
    max_by,
    struct,
    url_encode,
)

from tilewright.functions.boxes import BBOX_COLUMNS
from tilewright.functions.text import format_tsv_record
from tilewright.operators.pairwise import DATASET_PAIR_KEYS
from tilewright.session import run_concurrently, core_count, limit_listing_parallelism
from tilewright.sinks.partitioned import (
    as_in_folder_name,
    restore_empty_keys,
    store_and_read,
)
from tilewright.sinks.versioned import VersionedTable
from tilewright.storage import literal
from tilewright.workspace import sized

# TSV schema, in field order.
LINE_FIELDS = {
    "statistic": "double",
    "tile_id": "bigint",
    **dict.fromkeys(BBOX_COLUMNS, "double"),
}
_PARTITION_COLUMNS = ["case_id", "map"]


def _map_name(run_id: str) -> Column:
    """Build the ``map`` partition value, URL-encoding algorithm names to escape the separator."""
    return concat_ws("~", url_encode("algo_a"), url_encode("algo_b"), lit(run_id))


class HeatmapStore:
    """Stores heatmaps so that each is published atomically and can be replaced independently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._manifest = VersionedTable(spark, f"{folder}/_manifest")
        self._index = VersionedTable(spark, f"{folder}/_current", "text")

    def _tiles_folder(self, run_id: str) -> str:
        return f"{self.folder}/_tiles/run={run_id}"

    def _complete_runs(self) -> list[str]:
        return list(self._manifest.attempts().values())

    def put(self, tiles: DataFrame, statuses: DataFrame) -> None:
        """Write heatmaps. ``statuses`` has one row per added, replaced or retracted heatmap."""
        self.finish()
        self._put(tiles, statuses)

    def _put(self, tiles: DataFrame, statuses: DataFrame) -> None:
        run_id = str(uuid.uuid4())
        steps = partial(store_and_read, tiles, self._tiles_folder(run_id)), partial(
            sized, statuses
        )
        stored_tiles, (statuses, _, _) = run_concurrently(self.spark, call, steps)
        entries = statuses.withColumns({"run": lit(run_id), "map": _map_name(run_id)})
        version = self._manifest.commit(entries, attempt=run_id)
        # Each heatmap is a single sorted file, so all its rows must be in one partition.
        lines = (
            stored_tiles.repartition(core_count(self.spark), *DATASET_PAIR_KEYS)
            .withColumn("map", _map_name(run_id))
            .sortWithinPartitions(*_PARTITION_COLUMNS, desc("statistic"), "tile_id")
            .select(*_PARTITION_COLUMNS, format_tsv_record(*LINE_FIELDS).alias("line"))
        )
        lines.write.mode("append").partitionBy(*_PARTITION_COLUMNS).text(self.folder)
        self._write_index(version)

    def _write_index(self, version: int) -> None:
        partition_path = format_string(
            "case_id=%s/map=%s", *map(as_in_folder_name, _PARTITION_COLUMNS)
        )
        line = format_tsv_record(
            partition_path, *map(as_in_folder_name, DATASET_PAIR_KEYS)
        )
        self._index.commit(
            self.manifest().filter("status = 'done'").select(line), version
        )

    def finish(self) -> None:
        """Recover a ``put`` that was interrupted after its manifest commit.

        Heatmaps with missing or truncated TSV output are rewritten from their Parquet tiles.
        """
        last_version = self._manifest.last_version()
        if last_version < 0 or self._index.attempts([last_version]):
            return
        tiles = self.tiles()
        text_tiles = self.text_tiles()
        incomplete_pairs = sized(
            tiles.select(text_tiles.columns)
            .subtract(text_tiles)
            .select(*DATASET_PAIR_KEYS)
            .distinct()
        )
        if incomplete_pairs.rows:
            tables = tiles, self.manifest().drop("run", "map")
            self._put(
                *(
                    df.join(incomplete_pairs.for_join, DATASET_PAIR_KEYS, "left_semi")
                    for df in tables
                )
            )
        else:
            self._write_index(last_version)

    def exists(self) -> bool:
        """Return whether any run has been committed to the manifest."""
        return bool(self._complete_runs())

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for each heatmap, with its ``map`` partition value."""
        entries = self._manifest.read()
        if len(self._complete_runs()) == 1:
            return entries.drop("version")
        entry_struct = struct(*entries.drop(*DATASET_PAIR_KEYS, "version").columns)
        latest = entries.groupBy(*DATASET_PAIR_KEYS).agg(
            max_by(entry_struct, "version").alias("outcome")
        )
        return latest.select(*DATASET_PAIR_KEYS, "outcome.*")

    def tiles(self) -> DataFrame:
        """Read the current heatmaps from Parquet, with all columns."""
        run_paths = [
            literal(self._tiles_folder(run_id)) for run_id in self._complete_runs()
        ]
        if not run_paths:
            raise FileNotFoundError(f"no maps have been stored in {self.folder}")
        tiles = self.spark.read.option("basePath", f"{self.folder}/_tiles").parquet(
            *run_paths
        )
        if len(run_paths) > 1:
            tiles = tiles.join(
                self.manifest(), [*DATASET_PAIR_KEYS, "run"], "left_semi"
            )
        return tiles.drop("run")

    def text_tiles(self) -> DataFrame:
        """Read the current heatmaps from their TSV files."""
        column_types = LINE_FIELDS | dict.fromkeys(_PARTITION_COLUMNS, "string")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        with limit_listing_parallelism(self.spark):
            lines = self.spark.read.csv(literal(self.folder), schema, sep="\t")
        current_tiles = restore_empty_keys(lines, ["case_id"]).join(
            self.manifest(), _PARTITION_COLUMNS
        )
        return current_tiles.select(*DATASET_PAIR_KEYS, *LINE_FIELDS)
