"""Spatial range queries against a single rectangular window or a table of windows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tilewright.functions.batch import fields
from tilewright.functions.boxes import Box
from tilewright.functions.predicates import RELATION_COLUMNS, holds, st_relate_box
from tilewright.operators.box_join import box_join


def range_query(
    shapes: DataFrame, window: Sequence[float], predicate: str = "intersects"
) -> DataFrame:
    """Filter shapes by ``predicate(shape, window)`` and flag those fully ``inside`` the window.

    The window is (minx, miny, maxx, maxy), boundary included. No shuffle is needed, and for stored
    tables the bounding box filter is pushed down to the Parquet scan.
    """
    minx, miny, maxx, maxy = window
    if not (all(map(math.isfinite, window)) and minx <= maxx and miny <= maxy):
        raise ValueError(f"not a window: {window}")
    window_box = Box(*(lit(float(bound)) for bound in window))
    bbox_intersects = Box.of().meets(window_box)
    condition = holds(predicate)
    if predicate.lower() == "disjoint":
        condition |= ~bbox_intersects
    else:
        shapes = shapes.filter(bbox_intersects)
    relation_fields = fields(
        st_relate_box(when(bbox_intersects, col("wkb")), *window_box, with_area=False)
    )
    matches = (
        shapes.select("*", relation_fields)
        .filter(condition)
        .drop(*RELATION_COLUMNS, "intersection_area")
    )
    return matches.withColumn("inside", window_box.covers(Box.of()))


def window_join(
    shapes: DataFrame, windows: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join shapes (``_a``) to the windows (``_b``) they intersect and add an ``inside`` flag.

    The exact geometry test runs only for shapes whose bounding box crosses the window boundary.
    """
    window_box = Box.of("_b")
    pairs = box_join(shapes, windows, on).withColumn(
        "inside", window_box.covers(Box.of("_a"))
    )
    relation = st_relate_box(
        when(~col("inside"), col("wkb_a")), *window_box, with_area=False
    )
    return pairs.filter(col("inside") | relation["meets"])
