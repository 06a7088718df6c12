"""Spatially indexed storage for batches of shapes, with data skipping for bounding box queries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators.box_join import box_join
from tilewright.operators.cells import point_to_cell
from tilewright.operators.extents import compute_extents
from tilewright.sinks.versioned import VersionedTable
from tilewright.workspace import materialize, sized

# Side length, in pixels, of the grid cells used to cluster shapes.
ZONE_SIDE = 1024.0
# Tiered compaction factor: this many versions of one tier are merged into one of the next.
MERGED_EVERY = 8
# Maximum rows per Parquet page, the unit of data skipping.
PAGE_ROWS = 1000
# Maximum number of zone ranges in a scan predicate.
_MAX_RANGES = 128


def _zone_id() -> Column:
    """Build a case and grid cell sort key. Large shapes get separate zones to keep bounds tight."""
    box = Box.of()
    x, y = (pmod(axis, lit(1 << 12)) for axis in point_to_cell(*box.centre, ZONE_SIDE))
    group_hash = xxhash64("case_id", greatest(box.width, box.height) > ZONE_SIDE)
    return (shiftleft(group_hash, 24) + shiftleft(x, 12) + y).alias("zone")


def _batch_count(version: int) -> int:
    """Count the batches in a version: its own plus any earlier ones compacted into it."""
    count = 1
    while (version + 1) % (count * MERGED_EVERY) == 0:
        count *= MERGED_EVERY
    return count


def _versions_for_batches(batches: range) -> list[int]:
    versions, version = [], batches.stop - 1
    while version >= batches.start:
        versions.append(version)
        version -= _batch_count(version)
    return versions


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a balanced OR tree of range predicates that Spark pushes down to the Parquet reader."""
    if len(ranges) < 2:
        return "zone >= {}L AND zone <= {}L".format(*ranges[0]) if ranges else "false"
    mid = len(ranges) // 2
    return f"({_build_range_predicate(ranges[:mid])}) OR ({_build_range_predicate(ranges[mid:])})"


def _covering_ranges(zones: DataFrame) -> list[tuple[int, int]]:
    """Return zone ranges per grid column, coarsening to cases, then groups of cases if too many."""
    for shift_bits in 12, 24, 64 - _MAX_RANGES.bit_length() + 1:
        ranges_df = zones.groupBy(shiftright("zone", shift_bits)).agg(
            F.min("zone"), F.max("zone")
        )
        if len(rows := ranges_df.take(_MAX_RANGES + 1)) <= _MAX_RANGES:
            break
    return sorted((low, high) for _, low, high in rows)


@dataclass(frozen=True)
class ZonedTable:
    """Data files sorted by zone, plus a much smaller index of each zone's bounding box.

    Older batches are compacted, so the number of files to open grows logarithmically with the
    number of batches. As with ``VersionedTable``, commits are idempotent.
    """

    spark: SparkSession
    path: str

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}")

    def commit(self, shapes: DataFrame, batch: int) -> None:
        """Write a batch of shapes and its zone index. Batch IDs start at 0."""
        zoned_df = shapes.select("*", _zone_id())
        shapes_table = self._table("shapes")
        if versions_to_compact := _versions_for_batches(
            range(batch + 1 - _batch_count(batch), batch)
        ):
            zoned_df = zoned_df.unionByName(
                shapes_table.read(versions_to_compact).drop("version")
            )
        sorted_df = zoned_df.repartitionByRange("zone", "minx").sortWithinPartitions(
            "zone"
        )
        shapes_table.commit(
            sorted_df, batch, **{"parquet.page.row.count.limit": PAGE_ROWS}
        )
        self._table("zones").commit(
            compute_extents(shapes_table.read([batch]), ["case_id", "zone"]), batch
        )

    def near(self, boxes: DataFrame, batches: int) -> DataFrame:
        """Read all shapes in zones that intersect ``boxes``, from the first ``batches`` batches."""
        versions = _versions_for_batches(range(batches))
        zones = materialize(self._table("zones").read(versions))
        joined_df = box_join(boxes.select("case_id", *BBOX_COLUMNS), zones, ["case_id"])
        matched_zones = sized(joined_df.select(col("zone_b").alias("zone")).distinct())
        candidates = (
            self._table("shapes")
            .read(versions)
            .filter(_build_range_predicate(_covering_ranges(matched_zones.frame)))
        )
        return candidates.join(matched_zones.for_join, "zone", "left_semi").drop(
            "zone", "version"
        )
