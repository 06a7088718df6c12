"""Vectorized reader and writer for well-known text (WKT), using Arrow string functions."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewright.functions.batch import (
    GEOMETRY_TYPES,
    MULTIPOINT,
    MULTIPOLYGON,
    POLYGON,
    Shapes,
)
from tilewright.functions.ragged import offsets
from tilewright.functions.text import DECIMAL_PATTERN

_SPACE = "[[:space:]]"


def _list_pattern(item: str) -> str:
    return rf"\({_SPACE}*{item}{_SPACE}*(?:,{_SPACE}*{item}{_SPACE}*)*\)"


_VERTEX_PATTERN = rf"{DECIMAL_PATTERN}(?:{_SPACE}+{DECIMAL_PATTERN}){{1,2}}"
_POINT_PATTERN = rf"\({_SPACE}*{_VERTEX_PATTERN}{_SPACE}*\)"
_BODY_PATTERNS = {
    "POINT": _POINT_PATTERN,
    "LINESTRING": _list_pattern(_VERTEX_PATTERN),
    "POLYGON": _list_pattern(_list_pattern(_VERTEX_PATTERN)),
    "MULTIPOINT": f"(?:{_list_pattern(_VERTEX_PATTERN)}|{_list_pattern(_POINT_PATTERN)})",
    "MULTILINESTRING": _list_pattern(_list_pattern(_VERTEX_PATTERN)),
    "MULTIPOLYGON": _list_pattern(_list_pattern(_list_pattern(_VERTEX_PATTERN))),
}
_GEOMETRY_PATTERN = "|".join(
    f"{kind}{_SPACE}*{body}" for kind, body in _BODY_PATTERNS.items()
)
_WKT_PATTERN = f"^{_SPACE}*(?:{_GEOMETRY_PATTERN}){_SPACE}*$"


def read_wkt(wkt: pa.Array) -> Shapes:
    """Parse WKT, keeping rows that contain a well-formed, non-empty and finite geometry."""
    wkt = pc.ascii_upper(wkt)
    wkt = pc.if_else(pc.match_substring_regex(wkt, _WKT_PATTERN), wkt, None)
    type_name = pc.struct_field(
        pc.extract_regex(wkt, f"^{_SPACE}*(?P<kind>[A-Z]+)"), "kind"
    )
    geom_type = (
        pc.index_in(type_name, pa.array(GEOMETRY_TYPES)).fill_null(-1).to_numpy() + 1
    )

    # The token before each closing parenthesis is a vertex list or, if blank, the end of a part.
    tokens = pc.split_pattern(wkt, ")")
    vertex_lists = pc.ascii_ltrim(
        tokens.flatten(), string.ascii_uppercase + string.whitespace + "(,"
    )
    has_vertices = pc.binary_length(vertex_lists).to_numpy() > 0
    ring_row = pc.list_parent_indices(tokens).to_numpy()[has_vertices]
    is_part_start = ~np.roll(has_vertices, 1)[has_vertices] | ~np.isin(
        geom_type[ring_row], (POLYGON, MULTIPOLYGON)
    )

    vertices = pc.split_pattern(vertex_lists.filter(has_vertices), ",")
    coord_strings = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(vertices.flatten())
    )
    coords = coord_strings.flatten().cast(pa.float64()).to_numpy()
    vertex_offsets = offsets(pc.list_value_length(coord_strings).to_numpy())[:-1]

    vertex_counts = pc.list_value_length(vertices).to_numpy()
    repeats = np.where(geom_type[ring_row] == MULTIPOINT, vertex_counts, 1)
    ring_arrays = (
        np.repeat(column, repeats)
        for column in (ring_row, is_part_start, vertex_counts // repeats)
    )
    shapes = Shapes(
        geom_type, *ring_arrays, coords[vertex_offsets], coords[vertex_offsets + 1]
    )
    is_finite = np.logical_and.reduceat(
        np.isfinite(coords), vertex_offsets[shapes.shape_points[:-1]]
    )
    return shapes.subset(is_finite)


def _join_in_parentheses(
    items: pa.Array, list_offsets: np.ndarray, parenthesize: np.ndarray | bool
) -> pa.Array:
    joined = pc.binary_join(pa.LargeListArray.from_arrays(list_offsets, items), ",")
    return pc.if_else(
        parenthesize, pc.binary_join_element_wise("(", joined, ")", ""), joined
    )


def write_wkt(shapes: Shapes) -> pa.Array:
    """Serialize each shape as WKT, using the shortest round-trip representation of each double."""
    x, y = (pa.array(axis).cast(pa.string()) for axis in (shapes.x, shapes.y))
    rings = _join_in_parentheses(
        pc.binary_join_element_wise(x, y, " "), shapes.ring_points, True
    )
    shells = np.flatnonzero(shapes.opens_part)
    is_polygonal = shapes.dimension[shapes.ring_shape[shells]] == 2
    parts = _join_in_parentheses(rings, np.append(shells, len(rings)), is_polygonal)
    bodies = _join_in_parentheses(
        parts, np.searchsorted(shells, shapes.shape_rings), shapes.kind > POLYGON
    )
    return pc.binary_join_element_wise(
        pa.array(GEOMETRY_TYPES).take(shapes.kind - 1), bodies, " "
    )
