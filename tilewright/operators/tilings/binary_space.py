"""Binary space partitioning: split overfull cells at the median along their longer axis."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from tilewright.frames import union_all
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators.extents import compute_extents
from tilewright.operators.grids import explode_tile_sizes
from tilewright.operators.ranking import with_group_rank
from tilewright.workspace import prepare_lookup, materialize_with_stats

# Cells with up to this many members are subdivided in one task; larger ones use a distributed sort.
TASK_MEMBERS = 250_000


def _bisect_cells(members: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Assign each member to the lower or upper child of its cell."""
    box = Box.of()
    split_on_x = box.width >= box.height
    centre = when(split_on_x, col("x")).otherwise(col("y"))
    lower_count = expr("(objects + 1) DIV 2")
    ranked = with_group_rank(members, cell_keys, [centre, "id"])
    median_rows = ranked.where(col("position").between(lower_count - 1, lower_count))
    splits = prepare_lookup(
        median_rows.groupBy(*cell_keys).agg(avg(centre).alias("cut"))
    )

    is_upper = col("position") >= lower_count
    split_point = col("cut")
    child_columns = {
        "minx": when(split_on_x & is_upper, split_point).otherwise(box.minx),
        "miny": when(~split_on_x & is_upper, split_point).otherwise(box.miny),
        "maxx": when(split_on_x & ~is_upper, split_point).otherwise(box.maxx),
        "maxy": when(~split_on_x & ~is_upper, split_point).otherwise(box.maxy),
        "tile_path": concat("tile_path", when(is_upper, "1").otherwise("0")),
        "objects": when(is_upper, col("objects") - lower_count).otherwise(lower_count),
        "parent_objects": col("objects"),
    }
    return (
        ranked.join(splits, cell_keys)
        .withColumns(child_columns)
        .select(*members.columns)
    )


def _build_subtree(members: pa.Table, capacity: int, schema: pa.Schema) -> pa.Table:
    """Return a cell and its descendants, splitting until no leaf exceeds ``capacity`` members."""
    ids = members["id"].to_numpy()
    centres = {axis: members[axis].to_numpy() for axis in "xy"}
    root = members.drop_columns(["id", "x", "y"]).slice(0, 1)
    cells = []
    stack = [(root.to_pylist()[0], np.arange(len(ids)))]
    while stack:
        cell, indices = stack.pop()
        cells.append(cell)
        if len(indices) <= capacity:
            continue
        axis = (
            "x" if cell["maxx"] - cell["minx"] >= cell["maxy"] - cell["miny"] else "y"
        )
        coords = centres[axis]
        lower, upper = np.array_split(
            indices[np.lexsort((ids[indices], coords[indices]))], 2
        )
        split_point = (coords[lower[-1]] + coords[upper[0]]) / 2
        for digit, child_indices, bound in ("0", lower, f"max{axis}"), (
            "1",
            upper,
            f"min{axis}",
        ):
            counts = {"objects": len(child_indices), "parent_objects": len(indices)}
            location = {"tile_path": cell["tile_path"] + digit, bound: split_point}
            stack.append((cell | counts | location, child_indices))
    return pa.Table.from_pylist(cells, schema)


def binary_space_tiles(
    shapes: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int], id_column: str
) -> DataFrame:
    """Return the leaf cells, which together cover each group's extent.

    ``tile_path`` is 'r' followed by one digit per split. Child 0 gets the first half of the members
    ordered by centre and id, including the extra one if the count is odd. The split point lies
    midway between the two halves.
    """
    cell_keys = [*keys, "tile_path"]
    x, y = Box.of().centre
    extents, stats = materialize_with_stats(
        compute_extents(shapes, keys), largest=F.max("objects")
    )
    members = (
        shapes.select(*keys, col(id_column).alias("id"), x.alias("x"), y.alias("y"))
        .join(extents.for_join, list(keys))
        .withColumns({"tile_path": lit("r"), "parent_objects": lit(None).cast("long")})
    )

    max_occupancy = stats["largest"] or 0
    task_limit = max(TASK_MEMBERS, *tile_sizes)
    small_cell_members = []
    while max_occupancy > task_limit:
        small_cell_members.append(members.where(col("objects") <= task_limit))
        members = _bisect_cells(members.where(col("objects") > task_limit), cell_keys)
        max_occupancy = math.ceil(max_occupancy / 2)

    capacity = min(tile_sizes)
    schema = members.drop("id", "x", "y").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    by_cell = union_all([*small_cell_members, members]).groupBy(*cell_keys)
    cells = by_cell.applyInArrow(
        lambda table: _build_subtree(table, capacity, arrow_schema), schema
    )
    leaves = explode_tile_sizes(cells, tile_sizes).where(
        "objects <= tile_size AND (parent_objects IS NULL OR parent_objects > tile_size)"
    )
    return leaves.select(*keys, "tile_size", "tile_path", "objects", *BBOX_COLUMNS)
