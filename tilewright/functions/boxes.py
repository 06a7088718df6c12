"""Axis-aligned bounding boxes stored as four columns, using only built-in Spark expressions."""

import functools
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, greatest, least, lit, sqrt

BBOX_COLUMNS = ("minx", "miny", "maxx", "maxy")


class Box(NamedTuple):
    """A bounding box with inclusive bounds."""

    minx: Column
    miny: Column
    maxx: Column
    maxy: Column

    @classmethod
    @functools.cache
    def of(cls, suffix: str = "") -> "Box":
        """Create a box from ``BBOX_COLUMNS``, with an optional column suffix such as ``_a``."""
        return cls(*(col(name + suffix) for name in BBOX_COLUMNS))

    @classmethod
    def at(cls, x: Column, y: Column) -> "Box":
        """Create the bounding box of a single point."""
        return cls(x, y, x, y)

    @property
    def x_range(self) -> tuple[Column, Column]:
        return self.minx, self.maxx

    @property
    def y_range(self) -> tuple[Column, Column]:
        return self.miny, self.maxy

    @property
    def width(self) -> Column:
        return self.maxx - self.minx

    @property
    def height(self) -> Column:
        return self.maxy - self.miny

    @property
    def centre(self) -> tuple[Column, Column]:
        return (self.minx + self.maxx) / 2, (self.miny + self.maxy) / 2

    def named(self, suffix: str = "") -> list[Column]:
        """Alias the bounds as ``BBOX_COLUMNS`` plus ``suffix``, for ``select`` or ``agg``."""
        return [bound.alias(name + suffix) for bound, name in zip(self, BBOX_COLUMNS)]

    def by_name(self) -> dict[str, Column]:
        """Return the bounds keyed by column name, for ``withColumns``."""
        return self._asdict()

    def extent(self) -> "Box":
        """Aggregate the boxes in a group into their overall bounding box."""
        return Box(
            F.min(self.minx), F.min(self.miny), F.max(self.maxx), F.max(self.maxy)
        )

    def grown(self, margin: Column | float) -> "Box":
        """Return the box expanded by ``margin`` on every side."""
        return Box(
            self.minx - margin,
            self.miny - margin,
            self.maxx + margin,
            self.maxy + margin,
        )

    def common(self, other: "Box") -> "Box":
        """Return the intersection of two boxes, assuming they intersect."""
        return Box(
            greatest(self.minx, other.minx),
            greatest(self.miny, other.miny),
            least(self.maxx, other.maxx),
            least(self.maxy, other.maxy),
        )

    def around(self, other: "Box") -> "Box":
        """Return the smallest box that covers both boxes."""
        return Box(
            least(self.minx, other.minx),
            least(self.miny, other.miny),
            greatest(self.maxx, other.maxx),
            greatest(self.maxy, other.maxy),
        )

    def nearest_part(self, other: "Box") -> "Box":
        """Return the part of this box nearest to ``other`` (their intersection, if any)."""
        xs = [least(greatest(x, self.minx), self.maxx) for x in other.x_range]
        ys = [least(greatest(y, self.miny), self.maxy) for y in other.y_range]
        return Box(xs[0], ys[0], xs[1], ys[1])

    def meets(self, other: "Box") -> Column:
        """Check whether the boxes intersect, including at their boundaries."""
        intersects_x = (self.minx <= other.maxx) & (other.minx <= self.maxx)
        return intersects_x & (self.miny <= other.maxy) & (other.miny <= self.maxy)

    def covers(self, other: "Box") -> Column:
        """Check whether ``other`` lies entirely within this box, boundary included."""
        covers_x = (self.minx <= other.minx) & (other.maxx <= self.maxx)
        return covers_x & (self.miny <= other.miny) & (other.maxy <= self.maxy)

    def equals(self, other: "Box") -> Column:
        """Check whether all four bounds are equal."""
        equals_x = (self.minx == other.minx) & (self.maxx == other.maxx)
        return equals_x & (self.miny == other.miny) & (self.maxy == other.maxy)

    def least_distance(self, other: "Box") -> Column:
        """Return the minimum distance between the boxes, a lower bound for their geometries."""
        dx = greatest(self.minx - other.maxx, other.minx - self.maxx, lit(0.0))
        dy = greatest(self.miny - other.maxy, other.miny - self.maxy, lit(0.0))
        return sqrt(dx * dx + dy * dy)

    def greatest_distance(self, other: "Box") -> Column:
        """Return the maximum distance between the boxes, an upper bound for their geometries."""
        dx = greatest(self.maxx - other.minx, other.maxx - self.minx)
        dy = greatest(self.maxy - other.miny, other.maxy - self.miny)
        return sqrt(dx * dx + dy * dy)

    def as_wkt(self) -> Column:
        """Format the box as a clockwise WKT POLYGON starting at (minx, miny)."""
        template = "POLYGON ((%1$s %2$s,%1$s %4$s,%3$s %4$s,%3$s %2$s,%1$s %2$s))"
        return format_string(template, *self)
