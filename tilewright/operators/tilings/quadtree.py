"""Count-based quadtree tiling: recursively split overfull cells into quadrants.

A cell is identified by its ``depth`` and its column ``i`` and row ``j`` at that depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    concat_ws,
    count_if,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from tilewright.frames import union_all
from tilewright.functions.boxes import Box
from tilewright.functions.hilbert import grid_cell
from tilewright.operators.extents import compute_extents
from tilewright.operators.grids import explode_tile_sizes
from tilewright.workspace import sized, materialize_with_stats

# Cells at this depth are never split, regardless of how many centres they contain.
MAX_DEPTH = 20
_DEPTHS_PER_PASS = 10


def _ancestor_cell(levels_up: Column | int) -> list[Column]:
    """Return the column and row of the ancestor ``levels_up`` levels above a cell."""
    return [
        call_function("shiftright", col(axis), lit(levels_up)) for axis in ("i", "j")
    ]


def _count_quadrants(
    centres: DataFrame, keys: Sequence[str], start_depth: int, end_depth: int
) -> DataFrame:
    """Count centres per quadrant for non-empty cells at depths ``[start_depth, end_depth)``."""
    i, j = _ancestor_cell(MAX_DEPTH - end_depth)
    finest_counts = centres.groupBy(*keys, i.alias("i"), j.alias("j")).count()
    exploded = finest_counts.withColumn(
        "depth", explode(sequence(lit(start_depth), lit(end_depth - 1)))
    )

    i, j = _ancestor_cell(end_depth - col("depth"))
    child_i, child_j = _ancestor_cell(end_depth - col("depth") - 1)
    quadrant = child_i.bitwiseAND(1) + 2 * child_j.bitwiseAND(1)
    counts = (
        F.sum(when(quadrant == digit, col("count")).otherwise(0)) for digit in range(4)
    )
    return exploded.groupBy(*keys, "depth", i.alias("i"), j.alias("j")).agg(
        F.sum("count").alias("total"), array(*counts).alias("quarters")
    )


def _find_overfull_cells(
    centres: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Return all cells that exceed ``capacity`` and must be split.

    Each pass counts several depths, and later passes only process areas that are still overfull.
    """
    pass_results = []
    for start_depth in range(0, MAX_DEPTH, _DEPTHS_PER_PASS):
        end_depth = min(start_depth + _DEPTHS_PER_PASS, MAX_DEPTH)
        needs_next_pass = (col("depth") == end_depth - 1) & (
            array_max("quarters") > capacity
        )
        cells = _count_quadrants(centres, keys, start_depth, end_depth).filter(
            col("total") > capacity
        )
        overfull, stats = materialize_with_stats(
            cells, unfinished=count_if(needs_next_pass)
        )
        pass_results.append(overfull.frame)
        if not stats["unfinished"]:
            break
        parents = overfull.for_join.filter(needs_next_pass).withColumn(
            "parent", array("i", "j")
        )
        centres = centres.withColumn(
            "parent", array(*_ancestor_cell(MAX_DEPTH - end_depth + 1))
        )
        centres = centres.join(parents, [*keys, "parent"], "left_semi")
    return union_all(pass_results)


def _path() -> Column:
    def get_quadrant_digit(bit: Column) -> Column:
        return (getbit("i", bit) + 2 * getbit("j", bit)).cast("string")

    digits = transform(sequence(col("depth") - 1, lit(0)), get_quadrant_digit)
    return concat_ws("", lit("r"), when(col("depth") > 0, digits)).alias("tile_path")


def _bounds(extent: Box) -> Box:
    def get_edge(index: Column, low: Column, high: Column) -> Column:
        fraction = index / F.pow(lit(2.0), "depth")
        return when(fraction == 1, high).otherwise(low + (high - low) * fraction)

    i, j = col("i"), col("j")
    xs, ys = extent.x_range, extent.y_range
    return Box(
        get_edge(i, *xs), get_edge(j, *ys), get_edge(i + 1, *xs), get_edge(j + 1, *ys)
    )


def quadtree_tiles(
    shapes: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int]
) -> DataFrame:
    """Return the leaf cells, including empty ones, which together cover each group's extent.

    ``tile_path`` is 'r' followed by one digit per split: 1 for the upper half in x plus 2 for the
    upper half in y. A centre on a split line belongs to the upper half.
    """
    tiling_keys = [*keys, "tile_size"]
    extents = sized(compute_extents(shapes, keys, "_all"))
    roots = explode_tile_sizes(extents.frame, tile_sizes)
    roots = roots.selectExpr(
        *tiling_keys, "0 AS depth", "0L AS i", "0L AS j", "objects"
    )

    i, j = grid_cell(Box.of().centre, Box.of("_all"), MAX_DEPTH)
    centres = shapes.join(extents.for_join, list(keys)).select(
        *keys, i.alias("i"), j.alias("j")
    )
    children = (
        explode_tile_sizes(
            _find_overfull_cells(centres, keys, min(tile_sizes)), tile_sizes
        )
        .filter("total > tile_size")
        .select("*", posexplode("quarters").alias("digit", "objects"))
        .selectExpr(
            *tiling_keys,
            "depth + 1 AS depth",
            "2 * i + digit % 2 AS i",
            "2 * j + digit DIV 2 AS j",
            "objects",
        )
    )
    return (
        roots.unionByName(children)
        .filter(f"objects <= tile_size OR depth = {MAX_DEPTH}")
        .join(extents.for_join.drop("objects"), list(keys))
        .select(*tiling_keys, _path(), "objects", *_bounds(Box.of("_all")).named())
    )
