"""The flat-array view of one Arrow batch of geometries that the exact column functions share."""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, inline

from tilewright.functions.ragged import offsets

# Geometry keywords in the order of their WKB type codes, which start at 1.
GEOMETRY_TYPES = (
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
)
POINT, LINESTRING, POLYGON, MULTIPOINT, MULTILINESTRING, MULTIPOLYGON = range(1, 7)


def arrow_function(result_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Turn a function of Arrow arrays into a function of columns.

    Positional arguments are columns and keyword arguments are plain settings. The UDF is made
    per call, so importing a module needs no session and nothing outlives a session.
    """

    def decorate(compute: Callable) -> Callable[..., Column]:
        @functools.wraps(compute)
        def column_function(*columns: Column | str, **settings) -> Column:
            def evaluate(*arrays: pa.Array) -> pa.Array:
                with np.errstate(all="ignore"):
                    return compute(*arrays, **settings)

            evaluate.__name__ = compute.__name__
            return arrow_udf(evaluate, result_type)(*columns)

        return column_function

    return decorate


def fields(struct: Column) -> Column:
    """Select all fields of an Arrow function's result.

    Unlike ``struct.*``, a generator keeps Catalyst from copying the call into later filters,
    which would run it twice. Filters on other columns still move below it.
    """
    return inline(array(struct))


def make_struct_array(**columns) -> pa.StructArray:
    """An Arrow struct array with the given fields."""
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def scatter_to_rows(values: pa.Array, rows: np.ndarray, size: int) -> pa.Array:
    """Put values at the given rows of a batch and null everywhere else."""
    source = np.full(size, -1)
    source[rows] = np.arange(len(rows))
    return values.take(pa.array(source, mask=source < 0))


class Segments:
    """Directed straight segments; those of polygons have the interior on their left."""

    def __init__(self, x0, y0, x1, y1, ring):
        self.x0 = x0
        self.y0 = y0
        self.x1 = x1
        self.y1 = y1
        self.ring = ring
        self.left = np.minimum(x0, x1)
        self.right = np.maximum(x0, x1)
        self.bottom = np.minimum(y0, y1)
        self.top = np.maximum(y0, y1)
        self.heading = np.sign(x1 - x0)
        self.slope = np.divide(y1 - y0, x1 - x0, out=np.zeros(len(x0)), where=x0 != x1)

    def ends(self, index: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start x, start y, end x and end y of the chosen segments."""
        return self.x0[index], self.y0[index], self.x1[index], self.y1[index]

    def height(self, index: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The y of the chosen segments at x."""
        return self.y0[index] + (x - self.x0[index]) * self.slope[index]

    def gaps(
        self, i: np.ndarray, other: "Segments", j: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Start and width of two segments' common x range, and their gap in y at both its ends."""
        start = np.maximum(self.left[i], other.left[j])
        width = np.maximum(np.minimum(self.right[i], other.right[j]) - start, 0)
        slope, other_slope = self.slope[i], other.slope[j]
        rise = (start - self.x0[i]) * slope - (start - other.x0[j]) * other_slope
        gap = (self.y0[i] - other.y0[j]) + rise
        return start, width, gap, gap + width * (slope - other_slope)


class Shapes:
    """The geometries of a batch, ring by ring; a line or a point is a part with one ring.

    ``row`` is the batch row of each shape. Rows without rings have no shape.
    """

    def __init__(self, row_kind, ring_row, opens_part, ring_size, x, y):
        self.row_kind = row_kind
        self.ring_row = ring_row
        self.opens_part = opens_part
        self.ring_size, self.x, self.y = ring_size, x, y
        opens_shape = np.diff(ring_row, prepend=-1) != 0
        self.row = ring_row[opens_shape]
        self.kind = row_kind[self.row]
        self.dimension = (self.kind - 1) % 3
        self.ring_shape = np.cumsum(opens_shape) - 1
        self.ring_part = np.cumsum(opens_part) - 1
        self.ring_points = offsets(ring_size)
        self.shape_rings = np.append(np.flatnonzero(opens_shape), len(ring_row))
        self.shape_points = self.ring_points[self.shape_rings]

    def __len__(self) -> int:
        return len(self.row)

    @classmethod
    def of_rings(cls, ring_size: np.ndarray, x: np.ndarray, y: np.ndarray) -> "Shapes":
        """Each ring as a polygon of its own."""
        count = len(ring_size)
        return cls(
            np.full(count, POLYGON),
            np.arange(count),
            np.ones(count, bool),
            ring_size,
            x,
            y,
        )

    def subset(self, keep: np.ndarray) -> "Shapes":
        """The shapes where the mask is true, still tied to their batch rows."""
        if keep.all():
            return self
        rings = keep[self.ring_shape]
        points = np.repeat(rings, self.ring_size)
        per_ring = self.ring_row[rings], self.opens_part[rings], self.ring_size[rings]
        return Shapes(self.row_kind, *per_ring, self.x[points], self.y[points])

    def over_points(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce one value per vertex to one per shape."""
        return reducer.reduceat(values, self.shape_points[:-1])

    def over_rings(self, values: np.ndarray) -> np.ndarray:
        """Sum one value per ring to one per shape."""
        return np.add.reduceat(values, self.shape_rings[:-1])

    @functools.cached_property
    def box(self) -> tuple[np.ndarray, ...]:
        """Least x, least y, greatest x and greatest y of each shape."""
        reducers = (np.minimum, np.maximum)
        axes = (self.x, self.y)
        return tuple(
            self.over_points(reducer, axis) for reducer in reducers for axis in axes
        )

    @functools.cached_property
    def ring_area(self) -> np.ndarray:
        """Signed area of each ring, positive if it runs anticlockwise; 0 for lines and points."""
        first = self.ring_points[:-1]
        x, y = (
            axis - np.repeat(axis[first], self.ring_size) for axis in (self.x, self.y)
        )
        doubled = np.add.reduceat(x * np.roll(y, -1) - np.roll(x, -1) * y, first)
        return np.where(self.dimension[self.ring_shape] == 2, doubled / 2, 0.0)

    @functools.cached_property
    def ring_sense(self) -> np.ndarray:
        """1 for rings written with the interior on their left, -1 for the others."""
        return np.where(
            np.where(self.opens_part, self.ring_area < 0, self.ring_area > 0), -1, 1
        )

    @functools.cached_property
    def area(self) -> np.ndarray:
        """Area of each shape, with holes subtracted and parts added."""
        return self.over_rings(self.ring_area * self.ring_sense)

    @functools.cached_property
    def segments(self) -> Segments:
        """All segments in written order. Repeated vertices give none; a point has one."""
        ring = np.repeat(np.arange(len(self.ring_size)), self.ring_size)
        lone = (self.dimension == 0)[self.ring_shape][ring]
        starts = lone.copy()
        starts[:-1] |= (np.diff(ring) == 0) & (
            (np.diff(self.x) != 0) | (np.diff(self.y) != 0)
        )
        start = np.flatnonzero(starts)
        ring = ring[start]
        backwards = (self.ring_sense < 0)[ring]
        tail = start + backwards
        head = start + ~(backwards | lone[start])
        return Segments(self.x[tail], self.y[tail], self.x[head], self.y[head], ring)

    @functools.cached_property
    def ring_segments(self) -> np.ndarray:
        """Offsets of each ring's segments."""
        return offsets(np.bincount(self.segments.ring, minlength=len(self.ring_size)))

    @functools.cached_property
    def shape_segments(self) -> np.ndarray:
        """Offsets of each shape's segments."""
        return self.ring_segments[self.shape_rings]
