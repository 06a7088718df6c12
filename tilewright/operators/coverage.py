"""Compute the area covered by polygon layers, separately and combined, without double counting.

Area is additive over disjoint cells, so each grid cell is overlaid independently and Spark sums the
results. To keep the number of polygons per cell small, dense cells are subdivided. Where that
cannot help because the polygons overlap, each layer is dissolved first.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tilewright.frames import union_all
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.overlay import overlay_input, st_vote_areas
from tilewright.operators.cells import (
    CELL_COLUMNS,
    CELL_EXPONENT_OFFSET,
    cell_box,
    explode_to_cells,
    median_extent,
    compute_size_classes,
)
from tilewright.operators.dissolve import union_by
from tilewright.workspace import materialize, sized

# A cell is dense if any layer has more than this many polygons in it.
CROWDED_LAYER = 96


def _split_into_cells(shapes: DataFrame, cell_size: float) -> DataFrame:
    clipped_box = Box.of().common(cell_box(cell_size))
    return explode_to_cells(shapes, Box.of(), cell_size).withColumns(
        clipped_box.by_name()
    )


def _split_within_focus(shapes: DataFrame, cell_size: float, focus: Box) -> DataFrame:
    """Split only at cell boundaries well inside ``focus``; the outermost cells are unbounded."""
    for axis, (start, stop) in ("x", focus.x_range), ("y", focus.y_range):
        low, high, index = col(f"min{axis}"), col(f"max{axis}"), col(f"cell_{axis}")
        first = floor(start / cell_size + 0.5)
        last = greatest(floor(stop / cell_size - 0.5), first)
        cell_range = (
            least(greatest(floor(bound / cell_size), first), last)
            for bound in (low, high)
        )
        clipped_bounds = {
            f"min{axis}": greatest(low, when(index > first, index * cell_size)),
            f"max{axis}": least(
                high, when(index < last, index * cell_size + cell_size)
            ),
        }
        shapes = shapes.withColumn(f"cell_{axis}", explode(sequence(*cell_range)))
        shapes = shapes.withColumns(clipped_bounds)
    return shapes


class _CellPartitioner(NamedTuple):
    """Partitions each group's shapes into cells that can be overlaid independently."""

    keys: Sequence[str]
    focus: Box | None

    @property
    def cell(self) -> list[str]:
        """The cell's key columns, led by a hash that is faster to count and sort by."""
        return ["cell_hash", *self.keys, "exponent", *CELL_COLUMNS]

    def _fitting_exponent(self, shapes: DataFrame, exponent_offset: int) -> int:
        """Return the median extent exponent plus an offset, raised if the largest shape needs it."""
        box = Box.of() if self.focus is None else self.focus.nearest_part(Box.of())
        (classes,) = compute_size_classes((shapes.drop("wkb"), box))
        return max(
            [median_extent(classes) + exponent_offset, *(c.finest for c in classes)]
        )

    def _cut(self, shapes: DataFrame, exponent: int) -> DataFrame:
        """Return one row per shape and cell, with the bounding box clipped to the cell."""
        if self.focus is None:
            fragments = _split_into_cells(shapes, 2.0**exponent)
        else:
            fragments = _split_within_focus(shapes, 2.0**exponent, self.focus)
        cell_columns = {
            "exponent": lit(exponent),
            "cell_hash": xxhash64(*self.keys, *CELL_COLUMNS),
        }
        return fragments.withColumns(cell_columns).filter("minx < maxx AND miny < maxy")

    def uncut(self, shapes: DataFrame) -> DataFrame:
        """Assign each group to a single cell."""
        cell_columns = dict.fromkeys(["exponent", *CELL_COLUMNS], lit(0))
        return shapes.withColumns(cell_columns | {"cell_hash": xxhash64(*self.keys)})

    def _merge_layers(self, fragments: DataFrame) -> DataFrame:
        layer_keys = [*self.cell, "layer", "votes"]
        extents = fragments.groupBy(*layer_keys).agg(*Box.of().extent().named())
        return (
            union_by(fragments, layer_keys)
            .select(*layer_keys, "wkb")
            .join(extents, layer_keys)
        )

    def uncrowded_pieces(self, shapes: DataFrame) -> Iterator[DataFrame]:
        """Subdivide dense cells and yield the shape fragments for each cell size used."""
        exponent = self._fitting_exponent(shapes, CELL_EXPONENT_OFFSET)
        while True:
            fragments = self._cut(shapes, exponent)
            layer_counts = fragments.groupBy("cell_hash", "layer").count()
            dense_cells = sized(
                layer_counts.filter(col("count") > CROWDED_LAYER).select("cell_hash")
            )
            if not dense_cells.rows:
                yield fragments
                return
            yield fragments.join(dense_cells.for_join, "cell_hash", "left_anti")
            shapes = materialize(
                fragments.join(
                    dense_cells.for_join, "cell_hash", "left_semi"
                ).distinct()
            )
            previous_exponent = exponent
            exponent = self._fitting_exponent(shapes, 0)
            if exponent >= previous_exponent:
                yield self._merge_layers(shapes)
                return


def compute_vote_areas(
    shapes: DataFrame,
    keys: Sequence[str],
    layer: Column,
    votes: Column,
    *,
    focus: Box | None = None,
    scan_step: float | None = None,
    group_size: Column | None = None,
) -> DataFrame:
    """Return partial ``area`` values by total ``votes``, to be summed per group of non-null keys.

    Each layer that covers a point contributes its votes once. If all boxes in a group were
    clipped to one window, only the area inside it counts. For ``scan_step`` see
    ``st_vote_areas``.

    ``focus`` is one box per group that intersects all its shapes. It does not affect the result,
    but avoids fully splitting a huge shape for each of the many groups it may belong to. If
    ``group_size`` is given, small groups are overlaid without splitting, and size statistics are
    collected only for the rest.
    """
    columns = [*keys, layer.alias("layer"), votes.alias("votes"), "wkb", *BBOX_COLUMNS]
    if focus is not None:
        columns += focus.named("_focus")
    partitioner = _CellPartitioner(keys, None if focus is None else Box.of("_focus"))
    fragment_dfs = []
    if group_size is not None:
        is_small = group_size <= CROWDED_LAYER // 2
        fragment_dfs.append(partitioner.uncut(shapes.filter(is_small).select(*columns)))
        shapes = shapes.filter(~is_small)
    fragment_dfs += partitioner.uncrowded_pieces(shapes.select(*columns))
    fragment_columns = *partitioner.cell, "layer", "votes", "wkb", *BBOX_COLUMNS
    fragments = union_all(df.select(*fragment_columns) for df in fragment_dfs)
    overlay_inputs = collect_list(overlay_input(col("wkb"), col("layer"), col("votes")))
    # Partial aggregation does not shrink collected lists, so shuffle the raw rows instead.
    return (
        fragments.repartition("cell_hash")
        .groupBy(*partitioner.cell)
        .agg(overlay_inputs.alias("ballots"), *Box.of().extent().named())
        .select(
            *keys, inline(st_vote_areas("ballots", *BBOX_COLUMNS, scan_step=scan_step))
        )
    )


def covered_area(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the area of the union of each group's polygons as ``covered_area``."""
    partial_areas = compute_vote_areas(shapes, keys, lit(0), lit(1))
    return partial_areas.groupBy(*keys).agg(F.sum("area").alias("covered_area"))


def side_area_aggregates(bit_a: Column | int, bit_b: Column | int) -> list[Column]:
    """Build aggregates over ``compute_vote_areas`` output whose ``votes`` is a bitmask of layers.

    ``area_a`` and ``area_b`` are the areas covered by two layers; ``shared_area`` is their overlap.
    """
    in_a = col("votes").bitwiseAND(bit_a) != 0
    in_b = col("votes").bitwiseAND(bit_b) != 0
    return [
        F.sum(when(is_covered, col("area")).otherwise(0.0)).alias(name)
        for name, is_covered in (
            ("area_a", in_a),
            ("area_b", in_b),
            ("shared_area", in_a & in_b),
        )
    ]


def compare_coverage(
    shapes: DataFrame, keys: Sequence[str], is_a: Column, **options
) -> DataFrame:
    """Compute ``side_area_aggregates`` per group, passing ``options`` to ``compute_vote_areas``."""
    layer_bit = when(is_a, 1).otherwise(2)
    return (
        compute_vote_areas(shapes, keys, layer_bit, layer_bit, **options)
        .groupBy(*keys)
        .agg(*side_area_aggregates(1, 2))
    )
