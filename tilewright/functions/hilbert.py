"""Hilbert curve indexing, which orders points while preserving spatial locality."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    get,
    least,
    lit,
    shiftright,
    try_divide,
)

from tilewright.frames import array_literal
from tilewright.functions.boxes import Box

CURVE_BITS = 16
# Number of bits per axis processed in each lookup table step.
_STEP_BITS = 4
# Quadrants (x, y) in traversal order for the curve's base orientation.
_QUADRANTS = [(0, 0), (0, 1), (1, 1), (1, 0)]


def _hilbert_transition(swapped: int, mirrored: int, cell_x: int, cell_y: int) -> int:
    """Compute a lookup table entry: the cell's Hilbert index, then its two orientation bits."""
    position = 0
    for bit in reversed(range(_STEP_BITS)):
        x = (cell_x >> bit & 1) ^ mirrored
        y = (cell_y >> bit & 1) ^ mirrored
        quadrant = _QUADRANTS.index((y, x) if swapped else (x, y))
        position = position * 4 + quadrant
        swapped ^= quadrant in (0, 3)
        mirrored ^= quadrant == 3
    return position << 2 | swapped << 1 | mirrored


def grid_cell(
    point: tuple[Column, Column], extent: Box, bits: int
) -> tuple[Column, Column]:
    """Return a point's (column, row) in a grid over ``extent`` with ``2**bits`` cells per axis."""

    def quantize(value: Column, low: Column, high: Column) -> Column:
        scaled = try_divide((value - low) * 2**bits, high - low)
        return least(coalesce(floor(scaled), lit(0)), lit(2**bits - 1))

    return quantize(point[0], *extent.x_range), quantize(point[1], *extent.y_range)


def hilbert_position(cell_x: Column, cell_y: Column) -> Column:
    """Return a cell's zero-based Hilbert index.

    The curve starts at the first cell of row 0 and ends at the last cell of that row.
    """
    grid_size = 2**_STEP_BITS
    table_keys = product((0, 1), (0, 1), range(grid_size), range(grid_size))
    lookup_table = array_literal(
        (_hilbert_transition(*key) for key in table_keys), "int"
    )
    position = lit(0).cast("long")
    orientation = lit(0)
    for shift in reversed(range(0, CURVE_BITS, _STEP_BITS)):
        x = shiftright(cell_x, shift).bitwiseAND(grid_size - 1)
        y = shiftright(cell_y, shift).bitwiseAND(grid_size - 1)
        entry = get(
            lookup_table, ((orientation * grid_size + x) * grid_size + y).cast("int")
        )
        position = position * grid_size**2 + shiftright(entry, 2)
        orientation = entry.bitwiseAND(3)
    return position
