"""Multi-resolution grid of shape counts, used to prune nearest-neighbour searches."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    call_function,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)

from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.scores import DISTANCE_TOLERANCE
from tilewright.operators.cells import CELL_COLUMNS, point_to_cell
from tilewright.workspace import (
    SizedDataFrame,
    materialize_and_observe,
    estimate_row_bytes,
)

# A parent cell is 2**_LEVEL_BITS times as wide as its children.
_LEVEL_BITS = 2
# Maximum number of times the targets' extent is halved when choosing the finest cell size.
_MAX_SUBDIVISIONS = 30
# Finer levels are added while any cell holds more targets than this.
FULLEST_CELL = 256
_PARENT_COLUMNS = ("parent_x", "parent_y")


class Spread(NamedTuple):
    """Shape table statistics: row count, overall span, and typical and minimum shape size."""

    rows: int
    span: float
    usual_size: float
    least_size: float

    @classmethod
    def of(cls, shapes: DataFrame) -> "Spread":
        """Compute the statistics for a table. ``usual_size`` is 0 for point data."""
        extent = Box.of().extent()
        size = greatest(Box.of().width, Box.of().height)
        span = least(greatest(extent.width, extent.height), lit(2.0**1000))
        stats = shapes.agg(count("*"), span, exp(avg(log(size))), F.min(size))
        row_count, span, typical_size, min_size = stats.first()
        return cls(row_count, span, min(typical_size or 0.0, span), min_size or 0.0)

    def exponent_for(self, size: float) -> int:
        """Return the base-2 exponent of the smallest useful cell size for shapes of ``size``."""
        return math.frexp(max(size, self.span / 2**_MAX_SUBDIVISIONS))[1]

    @property
    def exponents(self) -> range:
        """Base-2 exponents of the cell sizes from the typical shape size to the overall span."""
        return range(
            self.exponent_for(self.usual_size), self.exponent_for(self.span) + 1
        )


def _find_level_by_occupancy(
    targets: DataFrame, spread: Spread, min_occupancy: float, on: Sequence[str]
) -> int:
    """Return the finest level whose non-empty cells average at least ``min_occupancy`` targets."""
    cell_key = xxhash64(*on, *point_to_cell(*Box.of().centre, F.pow(lit(2.0), "level")))
    # Cells a few times the typical shape size are usually sufficient, so try those first.
    for levels in filter(None, (spread.exponents[:4], spread.exponents[4:])):
        exploded = targets.withColumn("level", explode(lit(list(levels))))
        cell_counts = (
            exploded.groupBy("level")
            .agg(approx_count_distinct(cell_key, rsd=0.15))
            .collect()
        )
        if eligible_levels := [
            level
            for level, num_cells in cell_counts
            if spread.rows >= num_cells * min_occupancy
        ]:
            return min(eligible_levels)
    return spread.exponents[-1]


def _ancestor_cell(
    bits: Column | int, output_columns: Sequence[str]
) -> dict[str, Column]:
    """Return the coordinates of the ancestor that is ``2**bits`` times as wide as a row's cell."""
    return {
        name: call_function("shiftright", col(axis), lit(bits))
        for name, axis in zip(output_columns, CELL_COLUMNS)
    }


class Pyramid:
    """Multi-level grid index storing the count and bounding box of the targets in each cell.

    ``targets`` must have the ``on`` columns, an ``id`` and a bounding box. Each target is assigned
    to the cell that contains its centre.
    """

    def __init__(self, targets: DataFrame, spread: Spread, k: int, on: Sequence[str]):
        self._targets = targets
        self._k = k
        self._on = list(on)
        self._filled = finest_level = _find_level_by_occupancy(
            targets, spread, 1 + k / 2, on
        )
        stop_level = max(spread.exponents[-1], finest_level + 1)
        while True:
            self._levels = range(finest_level, stop_level, _LEVEL_BITS)
            self._cells, max_occupancy = self._count()
            if max_occupancy <= FULLEST_CELL or finest_level <= spread.exponent_for(
                spread.least_size
            ):
                break
            finest_level -= _LEVEL_BITS * math.ceil(
                math.log(max_occupancy / FULLEST_CELL, 4**_LEVEL_BITS)
            )

    def _leaves(self) -> DataFrame:
        cell = point_to_cell(*Box.of().centre, 2.0 ** self._levels[0])
        return self._targets.select(
            *self._on, "id", *BBOX_COLUMNS, *cell, lit(1).alias("targets")
        )

    def _count(self) -> tuple[dict[int, SizedDataFrame], int]:
        """Return the cells by level and the maximum target count per cell at the finest level."""
        aggregates = [F.sum("targets").alias("targets"), *Box.of().extent().named()]
        level = col("level")
        cells = (
            self._leaves()
            .groupBy(*CELL_COLUMNS, *self._on)
            .agg(*aggregates)
            .withColumn("level", explode(lit(list(self._levels))))
            .withColumns(_ancestor_cell(level - self._levels[0], CELL_COLUMNS))
            .groupBy("level", *CELL_COLUMNS, *self._on)
            .agg(*aggregates)
        )
        cells, stats = materialize_and_observe(
            cells,
            widest=F.max(estimate_row_bytes(cells)),
            fullest=F.max(when(level == self._levels[0], col("targets"))),
            **{f"level {n}": count_if(level == n) for n in self._levels},
        )
        cells_by_level = {}
        for n in self._levels:
            row_count = stats[f"level {n}"]
            cells_by_level[n] = SizedDataFrame(
                cells.filter(level == n), row_count, row_count * stats["widest"]
            )
        return cells_by_level, stats["fullest"]

    def with_likely_radius(self, probes: DataFrame) -> DataFrame:
        """Add a search ``radius`` estimated from local density to cover slightly over k targets."""
        join_keys = [*CELL_COLUMNS, *self._on]
        probe_columns = probes.columns
        desired_count = self._k + 2
        radius_factor = math.sqrt(desired_count / math.pi)
        probes = probes.withColumn("radius", lit(2.0**self._filled * radius_factor))
        # Finer levels exist only if some cells held too many targets to estimate local density.
        for level in range(self._filled, self._levels[0] - 1, -_LEVEL_BITS):
            counts = self._cells[level].for_join.select(*join_keys, "targets")
            if level < self._filled:
                counts = counts.filter(col("targets") > desired_count)
            radius = least("radius", 2.0**level * radius_factor / sqrt("targets"))
            keyed = probes.select("*", *point_to_cell(*Box.of().centre, 2.0**level))
            probes = keyed.join(counts, join_keys, "left").select(
                *probe_columns, radius.alias("radius")
            )
        return probes

    def _tiers(self) -> list[DataFrame]:
        """Return each level's cells, coarsest first, then the targets, all with parent keys."""
        coarsest, *finer = (
            self._cells[level].for_join for level in reversed(self._levels)
        )
        return [
            coarsest.withColumns(dict.fromkeys(_PARENT_COLUMNS, lit(0))),
            *(
                cells.withColumns(_ancestor_cell(_LEVEL_BITS, _PARENT_COLUMNS))
                for cells in finer
            ),
            self._leaves().withColumnsRenamed(dict(zip(CELL_COLUMNS, _PARENT_COLUMNS))),
        ]

    def candidates(self, probes: DataFrame, max_distance: float) -> DataFrame:
        """Pair each probe with its k-nearest-neighbour candidates (``_b``) and add ``box_gap``.

        ``probes`` must have the ``on`` columns, plus a unique id and a bounding box suffixed
        ``_a``. Cells that cannot contain a candidate are pruned at each level, so a probe visits
        only a few cells per level regardless of the distance to its neighbours.
        """
        probe_columns = [*self._on, "id_a", *Box.of("_a")]
        distance_bounds = {
            "least": Box.of("_a").least_distance(Box.of()),
            "most": Box.of("_a").greatest_distance(Box.of()),
        }
        in_range = col("least") <= col("reach") * (1 + 1e-12) + DISTANCE_TOLERANCE
        # The maximum distance at which the running target count reaches k is an upper bound on
        # the distance to the k-th nearest neighbour.
        distance_window = Window.partitionBy("id_a").orderBy("most")
        running_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kth_distance_bound = when(
            F.sum("targets").over(running_window) >= self._k, col("most")
        )
        tightened_radius = least("reach", F.min("enough").over(full_window))
        parent_keys = [
            col(axis).alias(name) for axis, name in zip(CELL_COLUMNS, _PARENT_COLUMNS)
        ]

        frontier = probes.withColumns(
            {"reach": lit(max_distance), **dict.fromkeys(CELL_COLUMNS, lit(0))}
        )
        for tier in self._tiers():
            frontier = (
                frontier.select(*probe_columns, "reach", *parent_keys)
                .join(tier, [*_PARENT_COLUMNS, *self._on])
                .withColumns(distance_bounds)
                .filter(in_range)
                .withColumn("enough", kth_distance_bound)
                .withColumn("reach", tightened_radius)
                .filter(in_range)
            )
        target_columns = col("id").alias("id_b"), *Box.of().named("_b")
        return frontier.select(
            *probe_columns, *target_columns, col("least").alias("box_gap")
        )
