"""Adaptive spatial tilings and a factory that selects a tiling method by name.

Each method takes a table of bounding boxes and returns one row per group, ``tile_size`` and tile,
with the tile's bounds and ``objects`` count. Shapes are assigned to tiles by bounding box centre.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tilewright.operators.extents import compute_extents
from tilewright.operators.grids import (
    TileTable,
    Tiling,
    fixed_grid,
    explode_tile_sizes,
    heatmap_grid,
)
from tilewright.operators.tilings.binary_space import binary_space_tiles
from tilewright.operators.tilings.ordered import (
    hilbert_tiles,
    sort_tile_recursive_tiles,
    strip_tiles,
)
from tilewright.operators.tilings.quadtree import quadtree_tiles
from tilewright.operators.tilings.quantile import quantile_tiles
from tilewright.workspace import materialize, sized

_SORT_BASED_METHODS = {
    "strip": strip_tiles,
    "sort_tile_recursive": sort_tile_recursive_tiles,
    "hilbert": hilbert_tiles,
    "binary_space": binary_space_tiles,
}
_COUNT_BASED_METHODS = {"quadtree": quadtree_tiles, "quantile": quantile_tiles}
TILING_METHODS = (
    "fixed_grid",
    "heatmap_grid",
    *_SORT_BASED_METHODS,
    *_COUNT_BASED_METHODS,
)


def validate_method(method: str) -> str:
    """Return the lowercase method name, raising ValueError if it is unknown."""
    if method.lower() not in TILING_METHODS:
        choices = ", ".join(TILING_METHODS)
        raise ValueError(f"unknown tiling method {method!r}; choose from {choices}")
    return method.lower()


def make_tiling(
    method: str, shapes: DataFrame, keys: Sequence[str], tile_size: int, id_column: str
) -> Tiling:
    """Tile each group with the given method, adding ``tile_size`` as a key of the result.

    ``tile_size`` is the target number of objects per tile, or tiles per axis for ``heatmap_grid``.
    """
    method = validate_method(method)
    tiling_keys = [*keys, "tile_size"]
    if method == "fixed_grid":
        return fixed_grid(sized(compute_extents(shapes, keys)), keys, [tile_size])
    if method == "heatmap_grid":
        extents = sized(explode_tile_sizes(compute_extents(shapes, keys), [tile_size]))
        return heatmap_grid(extents, tiling_keys, tile_size)
    if method in _SORT_BASED_METHODS:
        tiles = _SORT_BASED_METHODS[method](shapes, keys, [tile_size], id_column)
    else:
        tiles = _COUNT_BASED_METHODS[method](shapes, keys, [tile_size])
    label_column = "tile_path" if "tile_path" in tiles.columns else "tile_id"
    return TileTable(materialize(tiles), tiling_keys, label_column)
