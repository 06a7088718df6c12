"""Brute-force reference geometry using rational arithmetic. Shares no code with the library."""

import math
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations, pairwise, product

GEOMETRY_KINDS = [
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
]
NUMBER_PATTERN = re.compile(
    r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", re.ASCII | re.IGNORECASE
)


def parse_decimal(text):
    """Parse a finite decimal number, or return None."""
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def rational(value):
    return int(value) if value == int(value) else Fraction(value)


class Shape:
    """A geometry stored as nested lists: parts contain rings, and rings contain points."""

    def __init__(self, kind, parts):
        self.kind = kind
        self.parts = [
            [[tuple(map(rational, p)) for p in ring] for ring in part] for part in parts
        ]
        self.dimension = GEOMETRY_KINDS.index(kind) % 3
        self.rings = [ring for part in self.parts for ring in part]
        self.points = [point for ring in self.rings for point in ring]
        xs, ys = zip(*self.points)
        self.box = tuple(map(float, (min(xs), min(ys), max(xs), max(ys))))
        self.centre = (self.box[0] + self.box[2]) / 2, (self.box[1] + self.box[3]) / 2

    @cached_property
    def segments(self):
        if self.dimension == 0:
            return [(point, point) for point in self.points]
        return [(p, q) for ring in self.rings for p, q in pairwise(ring) if p != q]

    @cached_property
    def area(self):
        if self.dimension < 2:
            return 0
        ring_areas = ([abs(signed_area(ring)) for ring in part] for part in self.parts)
        return sum(shell - sum(holes) for shell, *holes in ring_areas)

    @cached_property
    def length(self):
        return float(sum(math.dist(p, q) for p, q in self.segments))

    @cached_property
    def line_ends(self):
        endpoint_counts = Counter(
            point for ring in self.rings for point in (ring[0], ring[-1])
        )
        return {point for point, count in endpoint_counts.items() if count % 2}


def signed_area(ring):
    return Fraction(sum(p[0] * q[1] - q[0] * p[1] for p, q in pairwise(ring)), 2)


def polygon(*rings):
    return Shape("POLYGON", [rings])


def rectangle(minx, miny, maxx, maxy):
    """Convert a bounding box to a polygon, or to a line or point if it is degenerate."""
    if (minx, miny) == (maxx, maxy):
        return Shape("POINT", [[[(minx, miny)]]])
    if minx == maxx or miny == maxy:
        return Shape("LINESTRING", [[[(minx, miny), (maxx, maxy)]]])
    return polygon(
        [(minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy), (minx, miny)]
    )


def _parse_nested(tokens, depth):
    if depth == 0:
        coords = []
        while tokens[-1] not in ",()":
            coords.append(parse_decimal(tokens.pop()))
        if len(coords) not in (2, 3) or None in coords:
            raise ValueError
        return tuple(coords[:2])
    if tokens.pop() != "(":
        raise ValueError
    items = [_parse_nested(tokens, depth - 1)]
    while (token := tokens.pop()) == ",":
        items.append(_parse_nested(tokens, depth - 1))
    if token != ")":
        raise ValueError
    return items


@cache
def parse_wkt(text):
    """Parse WKT without checking geometric validity. Return None if the text is malformed."""
    tokens = re.findall(r"[(),]|[^\s(),]+", text or "", re.ASCII)[::-1]
    try:
        kind = tokens.pop().upper()
        depth = dict(zip(GEOMETRY_KINDS, [1, 1, 2, 1 + (tokens[-2] == "("), 2, 3]))[
            kind
        ]
        body = _parse_nested(tokens, depth)
    except (IndexError, KeyError, ValueError):
        return None
    if kind == "MULTIPOINT" and depth == 1:
        body = [[point] for point in body]
    parts = body if kind.startswith("MULTI") else [body]
    parts = parts if kind.endswith("POLYGON") else [[part] for part in parts]
    if tokens or (kind.endswith("POINT") and any(len(part[0]) > 1 for part in parts)):
        return None
    return Shape(kind, parts)


def to_wkt(shape):
    def format_list(items):
        return "(" + ",".join(items) + ")"

    rings = [
        [format_list(f"{float(x)!r} {float(y)!r}" for x, y in r) for r in p]
        for p in shape.parts
    ]
    parts = [format_list(part) if shape.dimension == 2 else part[0] for part in rings]
    return f"{shape.kind} {format_list(parts) if shape.kind.startswith('MULTI') else parts[0]}"


def normalize_wkt(wkt):
    """Reformat WKT to match ``to_wkt`` output, preserving its vertices."""
    return to_wkt(parse_wkt(wkt))


def to_wkb(shape, byte_order="<"):
    def pack_uint32(number):
        return struct.pack(byte_order + "I", number)

    endian_flag = bytes([byte_order == "<"])
    data = b""
    if shape.kind.startswith("MULTI"):
        data = (
            endian_flag
            + pack_uint32(shape.dimension + 4)
            + pack_uint32(len(shape.parts))
        )
    for part in shape.parts:
        data += (
            endian_flag
            + pack_uint32(shape.dimension + 1)
            + pack_uint32(len(part)) * (shape.dimension == 2)
        )
        for ring in part:
            data += pack_uint32(len(ring)) * (shape.dimension > 0)
            data += b"".join(struct.pack(byte_order + "dd", *point) for point in ring)
    return data


def parse_polygon_wkb(data):
    """Parse polygon or multipolygon WKB without checking geometric validity.

    Return None for malformed data, trailing bytes or any other geometry type.
    """
    offset = 0

    def unpack_next(fmt):
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack(fmt, data[offset - struct.calcsize(fmt) : offset])

    def read_geometry(allowed_types):
        byte_order = "><"[unpack_next("B")[0]]
        type_code, count = unpack_next(byte_order + "II")
        if type_code not in allowed_types or not count:
            raise ValueError
        if type_code == 6:
            return "MULTIPOLYGON", [read_geometry([3])[1][0] for _ in range(count)]
        rings = [
            [
                unpack_next(byte_order + "dd")
                for _ in range(unpack_next(byte_order + "I")[0])
            ]
            for _ in range(count)
        ]
        return "POLYGON", [rings]

    try:
        shape = Shape(*read_geometry([3, 6]))
    except (struct.error, IndexError, OverflowError, TypeError, ValueError):
        return None
    return shape if offset == len(data) else None


def boxes_intersect(a, b, margin=0):
    return all(a[i] - margin <= b[i + 2] and b[i] - margin <= a[i + 2] for i in (0, 1))


def bounding_box(boxes):
    minx, miny, maxx, maxy = zip(*boxes)
    return min(minx), min(miny), max(maxx), max(maxy)


def _cross(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def _on(point, segment):
    return min(segment) <= point <= max(segment) and _cross(*segment, point) == 0


def segment_intersection(s, t):
    """Return a set of the segments' intersection point or overlap endpoints, empty if disjoint."""
    for axis in 0, 1:
        a = s[0][axis]
        b = s[1][axis]
        c = t[0][axis]
        d = t[1][axis]
        if max(a, b) < min(c, d) or max(c, d) < min(a, b):
            return set()
    start_cross = _cross(*t, s[0])
    end_cross = _cross(*t, s[1])
    if start_cross * end_cross < 0 and _cross(*s, t[0]) * _cross(*s, t[1]) < 0:
        return {
            tuple(
                p + Fraction(start_cross, start_cross - end_cross) * (q - p)
                for p, q in zip(*s)
            )
        }
    return {p for p in s if _on(p, t)} | {p for p in t if _on(p, s)}


def place(point, shape):
    """Locate a point relative to a shape: 'interior', 'boundary' or 'exterior'."""
    if any(_on(point, segment) for segment in shape.segments):
        return (
            "boundary"
            if shape.dimension == 2 or point in shape.line_ends
            else "interior"
        )
    upward_edges = (sorted(segment, key=lambda p: p[1]) for segment in shape.segments)
    crossings = sum(
        p[1] <= point[1] < q[1] and _cross(p, q, point) > 0 for p, q in upward_edges
    )
    return "interior" if shape.dimension == 2 and crossings % 2 else "exterior"


def _overlap_groups(shapes):
    groups = []
    for index, shape in enumerate(shapes):
        overlapping = [
            g
            for g in groups
            if any(boxes_intersect(shape.box, shapes[i].box) for i in g)
        ]
        groups = [g for g in groups if g not in overlapping] + [
            [index, *(i for g in overlapping for i in g)]
        ]
    return groups


def areas_by_cover(shapes, self_crossing=False):
    """Map each set of polygon indices to the area covered by exactly those polygons."""
    areas = defaultdict(int)
    for group in _overlap_groups(shapes):
        edges = [(*sorted(segment), i) for i in group for segment in shapes[i].segments]
        xs = {point[0] for i in group for point in shapes[i].points}
        for a, b in combinations([shapes[i] for i in group] * (1 + self_crossing), 2):
            if boxes_intersect(a.box, b.box):
                for s, t in product(a.segments, b.segments):
                    xs.update(x for x, _ in segment_intersection(s, t))
        pending, active = sorted(edges, reverse=True), []
        for left, right in pairwise(sorted(xs)):
            while pending and pending[-1][0][0] <= left:
                active.append(pending.pop())
            active = [edge for edge in active if edge[1][0] > left]
            x, cover = Fraction(left + right, 2), frozenset()
            heights = [
                (p[1] + (x - p[0]) * (q[1] - p[1]) / (q[0] - p[0]), i)
                for p, q, i in active
            ]
            for (low, i), (high, _) in pairwise(sorted(heights)):
                cover ^= {i}
                areas[cover] += (high - low) * (right - left)
    return {cover: area for cover, area in areas.items() if cover and area}


def areas_by_layers(layers):
    """Map each set of layer names to the area covered by exactly those polygon layers."""
    names = [name for name, shapes in layers.items() for _ in shapes]
    areas = defaultdict(int)
    for cover, area in areas_by_cover(
        [s for shapes in layers.values() for s in shapes]
    ).items():
        areas[frozenset(names[i] for i in cover)] += area
    return areas


def layer_overlap_areas(layer_a, layer_b):
    """Return the union area of each polygon layer and the area of their intersection."""
    areas = areas_by_layers({"a": layer_a, "b": layer_b})
    overlap_area = areas[frozenset("ab")]
    return (
        areas[frozenset("a")] + overlap_area,
        areas[frozenset("b")] + overlap_area,
        overlap_area,
    )


class Relation:
    """The intersection matrix of two shapes, computed by sampling every node, edge and face."""

    def __init__(self, a, b):
        self.a = a
        self.b = b
        self.matrix = {}
        self.shared = 0
        if a.dimension == b.dimension == 2:
            self.shared = areas_by_cover([a, b]).get(frozenset([0, 1]), 0)
            if self.shared or any(
                segment_intersection(*pair) for pair in product(a.segments, b.segments)
            ):
                self.matrix["boundary", "boundary"] = 0
        else:
            self._sample_linework()
        faces = {
            ("interior", "interior"): self.shared,
            ("interior", "exterior"): a.area - self.shared,
            ("exterior", "interior"): b.area - self.shared,
        }
        self.matrix |= {cell: 2 for cell, area in faces.items() if area}

    def _sample_linework(self):
        for shape, other in (self.a, self.b), (self.b, self.a):
            for s in shape.segments:
                nodes = sorted(
                    {
                        *s,
                        *(
                            p
                            for t in other.segments
                            for p in segment_intersection(s, t)
                        ),
                    }
                )
                midpoints = [
                    tuple(Fraction(u + v, 2) for u, v in zip(*e))
                    for e in pairwise(nodes)
                ]
                for dimension, points in enumerate([nodes, midpoints]):
                    for point in points:
                        cell = place(point, self.a), place(point, self.b)
                        self.matrix[cell] = max(dimension, self.matrix.get(cell, 0))

    @property
    def jaccard(self):
        return float(self.shared / (self.a.area + self.b.area - self.shared))

    @property
    def dice(self):
        return float(2 * self.shared / (self.a.area + self.b.area))

    def holds(self, predicate):
        intersects = any("exterior" not in cell for cell in self.matrix)
        interior_dim = self.matrix.get(("interior", "interior"), -1)
        a_outside = any(cell[1] == "exterior" for cell in self.matrix)
        b_outside = any(cell[0] == "exterior" for cell in self.matrix)
        dim_a, dim_b = self.a.dimension, self.b.dimension
        lower_dim_outside = a_outside if dim_a < dim_b else b_outside
        crosses = (
            (dim_a, interior_dim) == (1, 0)
            if dim_a == dim_b
            else interior_dim >= 0 and lower_dim_outside
        )
        return {
            "intersects": intersects,
            "adjacent": intersects,
            "disjoint": not intersects,
            "touches": intersects and interior_dim < 0,
            "crosses": crosses,
            "contains": interior_dim >= 0 and not b_outside,
            "within": interior_dim >= 0 and not a_outside,
            "equals": not a_outside and not b_outside,
            "overlaps": dim_a == dim_b == interior_dim and a_outside and b_outside,
        }[predicate]


relation = cache(Relation)


@cache
def meets(a, b):
    if not boxes_intersect(a.box, b.box):
        return False
    starts = [
        (ring[0], other) for shape, other in ((a, b), (b, a)) for ring in shape.rings
    ]
    return any(place(*start) != "exterior" for start in starts) or any(
        segment_intersection(*pair) for pair in product(a.segments, b.segments)
    )


def distance_to_linework(point, shape):
    point = complex(*map(float, point))
    min_distance = math.inf
    for segment in shape.segments:
        p, q = (complex(*map(float, endpoint)) for endpoint in segment)
        projection = min(max(((point - p) / (q - p)).real, 0), 1) if p != q else 0
        min_distance = min(min_distance, abs(point - p - projection * (q - p)))
    return min_distance


@cache
def distance(a, b):
    if meets(a, b):
        return 0.0
    vertex_shape_pairs = (
        (point, other) for shape, other in ((a, b), (b, a)) for point in shape.points
    )
    return min(
        distance_to_linework(point, other) for point, other in vertex_shape_pairs
    )


def _is_simple(ring):
    segments = polygon(ring).segments
    if ring[0] != ring[-1] or len(segments) < 3:
        return False
    return all(
        len(segment_intersection(s, t)) == (j - i in (1, len(segments) - 1))
        for (i, s), (j, t) in combinations(enumerate(segments), 2)
    )


def _segment_intersections(ring_a, ring_b):
    pairs = product(polygon(ring_a).segments, polygon(ring_b).segments)
    return [segment_intersection(s, t) for s, t in pairs]


def _is_interior_connected(rings):
    labels = {}
    edges = {
        (ring_index, point)
        for i, j in combinations(range(len(rings)), 2)
        for point in set().union(*_segment_intersections(rings[i], rings[j]))
        for ring_index in (i, j)
    }
    for ring_index, point in edges:
        ring_label, point_label = labels.setdefault(
            ring_index, ring_index
        ), labels.setdefault(point, point)
        if ring_label == point_label:
            return False
        labels = {
            node: ring_label if label == point_label else label
            for node, label in labels.items()
        }
    return True


@cache
def is_valid(shape):
    if shape.dimension < 2:
        return all(len(set(ring)) > shape.dimension for ring in shape.rings)
    if not all(map(_is_simple, shape.rings)):
        return False
    if any(
        len(points) > 1
        for pair in combinations(shape.rings, 2)
        for points in _segment_intersections(*pair)
    ):
        return False
    for part in (part for part in shape.parts if len(part) > 1):
        covers = areas_by_cover([polygon(ring) for ring in part])
        if any(
            0 not in cover or len(cover) > 2 for cover in covers
        ) or not _is_interior_connected(part):
            return False
    parts = [polygon(*part) for part in shape.parts]
    return len(parts) == 1 or all(len(cover) == 1 for cover in areas_by_cover(parts))


def usable(shape, *kinds):
    """Return the shape if it is valid and one of ``kinds`` (default: polygon types), else None."""
    kinds = kinds or ("POLYGON", "MULTIPOLYGON")
    return shape if shape and shape.kind in kinds and is_valid(shape) else None
