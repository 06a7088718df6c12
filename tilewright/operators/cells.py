"""Square grid cells, used as shuffle keys to co-locate neighbouring shapes.

The cell size is a power of two chosen from the sizes of the shapes. It does not depend on the size
of a plane, so a plane with a third of all rows just has more cells.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    rint,
    sequence,
    xxhash64,
)

from tilewright.frames import union_all
from tilewright.functions.boxes import Box
from tilewright.workspace import estimate_row_bytes

CELL_COLUMNS = ("cell_x", "cell_y")
# log2(cell width / typical shape extent), chosen so that few shapes cross cell boundaries.
CELL_EXPONENT_OFFSET = 2
# log2 of the approximate limit on cells per shape; larger shapes use a coarser grid.
_MAX_CELLS_EXPONENT = 10
# The exponents representing zero extent and the largest finite extent.
_MIN_EXTENT_EXPONENT = -64
_MAX_EXTENT_EXPONENT = 1023
_SKETCH_BITS = 6


class SizeClass(NamedTuple):
    """A histogram bucket for one table's boxes of size up to ``2**width`` by ``2**height``.

    ``crowding`` estimates how many ordered pairs of them share a cell a few times their size.
    """

    width: int
    height: int
    rows: int
    bytes: int
    crowding: float = 0.0

    @property
    def extent(self) -> int:
        """The base-2 exponent of the longer side."""
        return max(self.width, self.height)

    @property
    def finest(self) -> int:
        """The base-2 exponent of the smallest cell size within the replication limit."""
        by_area = math.ceil((self.width + self.height - _MAX_CELLS_EXPONENT) / 2)
        return max(self.extent - _MAX_CELLS_EXPONENT, by_area)

    def placed_bytes(self, exponent: int) -> int:
        """Return an upper bound on the size in bytes after replicating the rows to their cells."""
        x_cells = 2 ** max(self.width - exponent, 0) + 1
        y_cells = 2 ** max(self.height - exponent, 0) + 1
        return self.bytes * x_cells * y_cells


def _exponent(length: Column) -> Column:
    exponent = ceil(log2(length))
    return least(
        greatest(exponent, lit(_MIN_EXTENT_EXPONENT)), lit(_MAX_EXTENT_EXPONENT)
    )


def extent_exponent(box: Box) -> Column:
    """Return the ``SizeClass.extent`` of a box."""
    return greatest(_exponent(box.width), _exponent(box.height))


def fits_cells(box: Box, exponent: int) -> Column:
    """Return whether a box is within the replication limit: ``exponent >= SizeClass.finest``."""
    log_x_cells = greatest(_exponent(box.width) - exponent, lit(0))
    log_y_cells = greatest(_exponent(box.height) - exponent, lit(0))
    return log_x_cells + log_y_cells <= _MAX_CELLS_EXPONENT


def _cell_hash(box: Box, on: Sequence[str]) -> Column:
    cell_size = F.pow(lit(2.0), extent_exponent(box) + CELL_EXPONENT_OFFSET)
    return xxhash64(*on, rint(box.minx / cell_size), rint(box.miny / cell_size))


def _second_moment_sketch() -> Column:
    """Estimate the sum of squared per-cell row counts without shuffling by cell.

    Uses an AMS sketch (Alon et al., 1996): each row adds +1 or -1 according to one bit of its cell
    hash, and the square of the total is an unbiased estimate.
    """
    squares = (
        f"pow(sum(2 * getbit(place, {bit}) - 1), 2)" for bit in range(_SKETCH_BITS)
    )
    return expr(" + ".join(squares)) / _SKETCH_BITS


def compute_size_classes(
    *tables: tuple[DataFrame, Box], on: Sequence[str] = ()
) -> list[list[SizeClass]]:
    """Compute each table's box size histogram in one pass. Its size is independent of row count."""
    sizes = union_all(
        df.select(
            lit(table_idx).alias("table"),
            _exponent(box.width).alias("width"),
            _exponent(box.height).alias("height"),
            estimate_row_bytes(df).alias("bytes"),
            _cell_hash(box, on).alias("place"),
        )
        for table_idx, (df, box) in enumerate(tables)
    )
    aggregates = count("*"), F.sum("bytes"), _second_moment_sketch()
    histogram = sizes.groupBy("table", "width", "height").agg(*aggregates)
    classes = [[] for _ in tables]
    for table_idx, *values in histogram.collect():
        classes[table_idx].append(SizeClass(*values))
    return classes


def median_extent(classes: Sequence[SizeClass]) -> int:
    """Return the base-2 exponent of the median box's longer side, ignoring points."""
    sorted_classes = sorted(
        (c for c in classes if c.extent > _MIN_EXTENT_EXPONENT), key=lambda c: c.extent
    )
    rows_to_median = sum(c.rows for c in sorted_classes) / 2
    for size_class in sorted_classes:
        rows_to_median -= size_class.rows
        if rows_to_median <= 0:
            return size_class.extent
    return 0


def point_to_cell(
    x: Column, y: Column, cell_size: Column | float, names: Sequence[str] = CELL_COLUMNS
) -> list[Column]:
    """Return the cell containing a point. Lower bounds are inclusive and upper bounds exclusive."""
    return [floor(x / cell_size).alias(names[0]), floor(y / cell_size).alias(names[1])]


def cell_box(cell_size: Column | float, names: Sequence[str] = CELL_COLUMNS) -> Box:
    """Return the bounding box of each row's cell."""
    x, y = (col(name).cast("double") for name in names)
    return Box(x * cell_size, y * cell_size, (x + 1) * cell_size, (y + 1) * cell_size)


def explode_axis(
    df: DataFrame, bounds: tuple[Column, Column], cell_size: float, name: str
) -> DataFrame:
    """Explode each row into one row per cell index between two coordinates on an axis."""
    return df.withColumn(
        name, explode(sequence(*(floor(bound / cell_size) for bound in bounds)))
    )


def explode_to_cells(
    df: DataFrame, box: Box, cell_size: float, names: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Explode each row into one row per cell that its box intersects."""
    return explode_axis(
        explode_axis(df, box.x_range, cell_size, names[0]),
        box.y_range,
        cell_size,
        names[1],
    )
