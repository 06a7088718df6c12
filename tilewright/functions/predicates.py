"""Topological predicates as Spark expressions over relation flags computed in one Arrow call."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tilewright.functions.batch import (
    POINT,
    Shapes,
    arrow_function,
    scatter_to_rows,
    make_struct_array,
)
from tilewright.functions.boxes import Box
from tilewright.functions.ragged import spread
from tilewright.functions.topology import relate
from tilewright.functions.wkb import read_wkb_deduplicated

_RELATION_FLAGS = (
    "meets",
    "interiors_meet",
    "a_outside",
    "b_outside",
    "shares_stretch",
)
RELATION_COLUMNS = (*_RELATION_FLAGS, "dimension_a", "dimension_b")
_RELATION_SCHEMA = (
    ", ".join(f"{flag} boolean" for flag in _RELATION_FLAGS)
    + ", intersection_area double, dimension_a tinyint, dimension_b tinyint"
)


def _compute_relations(
    a: Shapes, ia: np.ndarray, b: Shapes, ib: np.ndarray, with_area: bool
) -> pa.Array:
    rows = np.flatnonzero((ia >= 0) & (ib >= 0))
    relation = relate(a, ia[rows], b, ib[rows], with_area)
    if not with_area:
        relation = relation._replace(
            intersection_area=pa.nulls(len(rows), pa.float64())
        )
    values = make_struct_array(
        **relation._asdict(),
        dimension_a=a.dimension[ia[rows]].astype(np.int8),
        dimension_b=b.dimension[ib[rows]].astype(np.int8),
    )
    return scatter_to_rows(values, rows, len(ia))


@arrow_function(_RELATION_SCHEMA)
def st_relate(wkb_a, wkb_b, *, with_area: bool = True):
    """Compute the ``RELATION_COLUMNS`` and ``intersection_area`` of two valid shapes of any type.

    The area is exactly 0 for shapes that only touch, and exactly the smaller shape's area when
    one covers the other.
    """
    return _compute_relations(
        *read_wkb_deduplicated(wkb_a), *read_wkb_deduplicated(wkb_b), with_area
    )


@arrow_function(_RELATION_SCHEMA)
def st_relate_box(wkb, minx, miny, maxx, maxy, *, with_area: bool = True):
    """Compute ``st_relate`` against a bounding box, treating a degenerate box as a line or point."""
    shapes, index = read_wkb_deduplicated(wkb)
    rows = np.flatnonzero(index >= 0)
    x0, y0, x1, y1 = (bound.take(rows).to_numpy() for bound in (minx, miny, maxx, maxy))
    dimension = (x0 < x1).astype(int) + (y0 < y1)
    ring_size = np.array([1, 3, 5])[dimension]
    box, corner = spread(np.zeros_like(ring_size), ring_size)
    x = np.stack([x0, x1, x1, x0, x0])[corner, box]
    y = np.stack([y0, y0, y1, y1, y0])[corner, box]
    boxes = Shapes(
        POINT + dimension,
        np.arange(len(rows)),
        np.ones(len(rows), bool),
        ring_size,
        x,
        y,
    )
    return _compute_relations(
        shapes, index, boxes, np.cumsum(index >= 0) - 1, with_area
    )


def _both_lines() -> Column:
    return (col("dimension_a") == 1) & (col("dimension_b") == 1)


def _crosses() -> Column:
    return col("interiors_meet") & (
        when(col("dimension_a") < col("dimension_b"), col("a_outside"))
        .when(col("dimension_a") > col("dimension_b"), col("b_outside"))
        .otherwise(_both_lines() & ~col("shares_stretch"))
    )


def _overlaps() -> Column:
    interiors_overlap = when(_both_lines(), col("shares_stretch")).otherwise(
        col("interiors_meet")
    )
    same_dimension = col("dimension_a") == col("dimension_b")
    return same_dimension & interiors_overlap & col("a_outside") & col("b_outside")


PREDICATES: dict[str, Callable[[], Column]] = {
    "intersects": lambda: col("meets"),
    "adjacent": lambda: col("meets"),
    "disjoint": lambda: ~col("meets"),
    "touches": lambda: col("meets") & ~col("interiors_meet"),
    "crosses": _crosses,
    "contains": lambda: col("interiors_meet") & ~col("b_outside"),
    "within": lambda: col("interiors_meet") & ~col("a_outside"),
    "equals": lambda: ~col("a_outside") & ~col("b_outside"),
    "overlaps": _overlaps,
}


def holds(predicate: str) -> Column:
    """Evaluate ``predicate(a, b)`` with OGC semantics on rows that have the ``RELATION_COLUMNS``."""
    if predicate.lower() not in PREDICATES:
        raise ValueError(
            f"unknown predicate {predicate!r}; choose from {', '.join(PREDICATES)}"
        )
    return PREDICATES[predicate.lower()]()


def bbox_prefilter(predicate: str, a: Box, b: Box) -> Column:
    """Check if shapes with these intersecting bounding boxes can satisfy a lowercase predicate."""
    if predicate == "contains":
        return a.covers(b)
    if predicate == "within":
        return b.covers(a)
    if predicate == "equals":
        return a.equals(b)
    return lit(True)
