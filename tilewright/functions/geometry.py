"""Column functions that parse, serialize and measure individual geometries.

A *shape table* is any DataFrame with the ``SHAPE_COLUMNS``: the geometry as little-endian WKB, plus
its type, bounding box and area as plain columns that Spark can filter, join and prune natively.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewright.functions.batch import (
    GEOMETRY_TYPES,
    Shapes,
    arrow_function,
    scatter_to_rows,
    make_struct_array,
)
from tilewright.functions.boxes import BBOX_COLUMNS
from tilewright.functions.ragged import blocks
from tilewright.functions.validity import is_valid
from tilewright.functions.wkb import read_wkb, write_wkb
from tilewright.functions.wkt import read_wkt, write_wkt

SHAPE_COLUMNS = ("kind", "wkb", *BBOX_COLUMNS, "area")
POLYGON_TYPES = ("POLYGON", "MULTIPOLYGON")
LINE_TYPES = ("LINESTRING", "MULTILINESTRING")

_SHAPE_SCHEMA = (
    "valid boolean, kind string, wkb binary, "
    "minx double, miny double, maxx double, maxy double, area double"
)


def _to_shape_structs(shapes: Shapes, batch_size: int) -> pa.Array:
    structs = make_struct_array(
        valid=is_valid(shapes),
        kind=pa.array(GEOMETRY_TYPES).take(shapes.kind - 1),
        wkb=write_wkb(shapes),
        **dict(zip(BBOX_COLUMNS, shapes.box)),
        area=shapes.area,
    )
    return scatter_to_rows(structs, shapes.row, batch_size)


def _read_in_blocks(values: pa.Array, parse: Callable[[pa.Array], Shapes]) -> pa.Array:
    """Parse and validate a batch in chunks, since memory use is tens of times the input size."""
    byte_lengths = pc.binary_length(values).fill_null(0).to_numpy()
    chunks = (values[rows] for rows in blocks(byte_lengths // 32))
    return pa.concat_arrays(
        [_to_shape_structs(parse(chunk), len(chunk)) for chunk in chunks]
    )


@arrow_function(_SHAPE_SCHEMA)
def st_from_text(wkt, *, near: Sequence[float] | None = None):
    """Parse WKT into a struct of ``SHAPE_COLUMNS`` and a ``valid`` flag.

    Return null for malformed, empty or non-finite geometries. If ``near`` specifies a query window
    (minx, miny, maxx, maxy), also return null when the bounding box does not intersect it.
    """

    def parse_and_filter(wkt_chunk: pa.Array) -> Shapes:
        shapes = read_wkt(wkt_chunk)
        if near is None:
            return shapes
        min_xy = np.column_stack(shapes.box[:2])
        max_xy = np.column_stack(shapes.box[2:])
        return shapes.subset(((min_xy <= near[2:]) & (max_xy >= near[:2])).all(axis=1))

    return _read_in_blocks(wkt, parse_and_filter)


@arrow_function(_SHAPE_SCHEMA)
def st_from_binary(wkb):
    """Parse WKB in either byte order. The schema and null handling match ``st_from_text``."""
    return _read_in_blocks(wkb, read_wkb)


@arrow_function("string")
def st_as_text(wkb):
    """Convert WKB to WKT with coordinates that round-trip exactly."""
    shapes = read_wkb(wkb)
    return scatter_to_rows(write_wkt(shapes), shapes.row, len(wkb))


@arrow_function(
    "parts int, holes int, vertices int, perimeter double, centroid_x double, centroid_y double"
)
def st_measures(wkb):
    """Compute part, hole and vertex counts, total ring or line length, and polygon centroids."""
    shapes = read_wkb(wkb)
    minx, miny, _, _ = shapes.box
    vertex_counts = np.diff(shapes.shape_points)
    x = shapes.x - np.repeat(minx, vertex_counts)
    y = shapes.y - np.repeat(miny, vertex_counts)
    next_x, next_y = np.roll(x, -1), np.roll(y, -1)
    ring_ends = shapes.ring_points[1:] - 1
    next_x[ring_ends], next_y[ring_ends] = x[ring_ends], y[ring_ends]
    cross_products = (x * next_y - next_x * y) * np.repeat(
        shapes.ring_sense, shapes.ring_size
    )

    def compute_centroid(origin, endpoint_sums):
        offset = shapes.over_points(np.add, endpoint_sums * cross_products) / (
            6 * shapes.area
        )
        return pa.array(origin + offset, mask=shapes.area == 0)

    part_counts = shapes.over_rings(shapes.opens_part)
    measures = make_struct_array(
        parts=part_counts.astype(np.int32),
        holes=(np.diff(shapes.shape_rings) - part_counts).astype(np.int32),
        vertices=vertex_counts.astype(np.int32),
        perimeter=shapes.over_points(np.add, np.hypot(next_x - x, next_y - y)),
        centroid_x=compute_centroid(minx, x + next_x),
        centroid_y=compute_centroid(miny, y + next_y),
    )
    return scatter_to_rows(measures, shapes.row, len(wkb))
