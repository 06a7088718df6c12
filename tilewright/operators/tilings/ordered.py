"""Sort-based tilings that group every ``tile_size`` consecutive shapes into a tile.

A tile's bounding box encloses those of its members, so tiles may overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, row_number, sqrt

from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.hilbert import CURVE_BITS, hilbert_position, grid_cell
from tilewright.operators.extents import with_extent
from tilewright.operators.grids import explode_tile_sizes
from tilewright.operators.ranking import with_group_rank


def _runs(ranked: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    tile_id = (expr("position DIV tile_size") + 1).alias("tile_id")
    return ranked.groupBy(*keys, "tile_size", tile_id).agg(
        count("*").alias("objects"), *aggregates, *Box.of().extent().named()
    )


def _rank_by_x(
    shapes: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int], id_column: str
) -> DataFrame:
    boxes = shapes.select(*keys, id_column, *BBOX_COLUMNS)
    return explode_tile_sizes(
        with_group_rank(boxes, keys, [*Box.of().centre, id_column]), tile_sizes
    )


def strip_tiles(
    shapes: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int], id_column: str
) -> DataFrame:
    """Build vertical strips from shapes sorted by centre x, centre y and id."""
    return _runs(_rank_by_x(shapes, keys, tile_sizes, id_column), keys)


def sort_tile_recursive_tiles(
    shapes: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int], id_column: str
) -> DataFrame:
    """Build Sort-Tile-Recursive tiles: about sqrt(tile count) slabs along x, each split along y."""
    x, y = Box.of().centre
    num_tiles = ceil(col("group_size") / col("tile_size"))
    slabs = (
        _rank_by_x(shapes, keys, tile_sizes, id_column)
        .withColumn("slab_size", ceil(sqrt(num_tiles)) * col("tile_size"))
        .withColumn("slab_start", expr("position DIV slab_size * slab_size"))
    )
    # Slab size grows only with the square root of the group size, so a window sort is safe.
    slab_window = Window.partitionBy(*keys, "tile_size", "slab_start").orderBy(
        y, x, id_column
    )
    position = col("slab_start") + row_number().over(slab_window) - 1
    return _runs(slabs.withColumn("position", position), keys)


def hilbert_tiles(
    shapes: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int], id_column: str
) -> DataFrame:
    """Build tiles in Hilbert order, with ``first_position`` and ``last_position`` on the curve."""
    column, row = grid_cell(Box.of().centre, Box.of("_all"), CURVE_BITS)
    cells = with_extent(shapes, keys).withColumns({"column": column, "row": row})
    hilbert_index = hilbert_position(col("column"), col("row")).alias("place")
    boxes = cells.select(*keys, id_column, *BBOX_COLUMNS, hilbert_index)
    ranked = with_group_rank(boxes, keys, ["place", id_column])
    index_bounds = F.min("place").alias("first_position"), F.max("place").alias(
        "last_position"
    )
    return _runs(explode_tile_sizes(ranked, tile_sizes), keys, *index_bounds)
