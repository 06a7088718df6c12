"""Exact topological relations between pairs of shapes, computed from determinant signs.

Intersection points are never constructed, so a single shared vertex or a sliver overlap can be
distinguished from a near miss without a tolerance.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tilewright.functions.batch import Segments, Shapes
from tilewright.functions.ragged import (
    blocks,
    indices_to_mask,
    members,
    find_overlaps_between,
    concat_blocks,
)

# Bound on the relative error of a 2 by 2 determinant of differences (Shewchuk, 1997).
_DETERMINANT_ERROR = 4 * 2.0**-53
# Products of multiples of 1/256 are exact in floating point below this magnitude.
_SUBPIXELS, _EXACT_PRODUCT = 256, 2.0**36


class Relation(NamedTuple):
    """Per-pair intersection area and the flags from which all topological predicates are derived."""

    meets: np.ndarray
    interiors_meet: np.ndarray
    a_outside: np.ndarray
    b_outside: np.ndarray
    shares_stretch: np.ndarray
    intersection_area: np.ndarray


def orientation(x0, y0, x1, y1, x, y) -> np.ndarray:
    """Return 1 where (x, y) is left of the directed line, -1 where right and 0 where collinear."""
    det_left = (x1 - x0) * (y - y0)
    det_right = (y1 - y0) * (x - x0)
    determinant = det_left - det_right
    magnitude = np.abs(det_left) + np.abs(det_right)
    sign = np.sign(determinant)
    # Fall back to exact rational arithmetic where rounding could have changed the sign.
    uncertain = np.flatnonzero(~(np.abs(determinant) >= _DETERMINANT_ERROR * magnitude))
    uncertain = uncertain[
        (x[uncertain] != x1[uncertain]) | (y[uncertain] != y1[uncertain])
    ]
    if not len(uncertain):
        return sign
    points = np.array([coord[uncertain] for coord in (x0, y0, x1, y1, x, y)])
    scaled = points * _SUBPIXELS
    exact = (scaled == np.floor(scaled)).all(axis=0) & (
        magnitude[uncertain] < _EXACT_PRODUCT
    )
    for index, coords in zip(uncertain[~exact], points.T[~exact].tolist()):
        ax, ay, bx, by, px, py = map(Fraction, coords)
        exact_det = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        sign[index] = (exact_det > 0) - (exact_det < 0)
    return sign


def find_segment_intersections(
    a: Segments, i: np.ndarray, b: Segments, j: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of crossing pairs, and (pair, x, y) for endpoints on the other segment."""
    ends_a, ends_b = a.ends(i), b.ends(j)
    crossing, touches = np.ones(len(i), bool), []
    for segments, index, ends, other_ends in (
        (a, i, ends_a, ends_b),
        (b, j, ends_b, ends_a),
    ):
        sides = orientation(*ends, *other_ends[:2]), orientation(*ends, *other_ends[2:])
        crossing &= sides[0] * sides[1] < 0
        for sign, (xs, ys) in zip(sides, (other_ends[:2], other_ends[2:])):
            pair = np.flatnonzero(sign == 0)
            x, y, k = xs[pair], ys[pair], index[pair]
            on_segment = (segments.left[k] <= x) & (x <= segments.right[k])
            on_segment &= (segments.bottom[k] <= y) & (y <= segments.top[k])
            touches.append((pair[on_segment], x[on_segment], y[on_segment]))
    return np.flatnonzero(crossing), *concat_blocks(touches)


def locate(shapes: Shapes, shape_index, x, y, to_x, to_y) -> tuple[np.ndarray, ...]:
    """Locate (x, y) relative to a shape after an infinitesimal step towards (to_x, to_y).

    Returns three masks: strictly inside the shape, on its linework in the same direction, and on
    its linework in the opposite direction. A zero-length step locates the point itself.
    """
    segments = shapes.segments
    unique_shapes, group = np.unique(shape_index, return_inverse=True)
    candidate_group, candidate = members(shapes.shape_segments, unique_shapes)
    intervals = candidate_group, segments.left[candidate], segments.right[candidate]
    step_x = np.sign(to_x - x)
    step_y = np.sign(to_y - y)
    ray_hits = np.zeros(len(x), int)
    same_dir = np.zeros(len(x), bool)
    opposite_dir = np.zeros(len(x), bool)

    def perturbed_le(bound, value, step):
        return (bound < value) | ((bound == value) & (step >= 0))

    for probe, k in find_overlaps_between((group, x, x), intervals):
        k = candidate[k]
        px = x[probe]
        py = y[probe]
        dx = step_x[probe]
        dy = step_y[probe]
        x0, y0, x1, y1 = segments.ends(k)
        sign = orientation(x0, y0, x1, y1, px, py)
        collinear = np.flatnonzero(sign == 0)
        sign[collinear] = orientation(
            *segments.ends(k[collinear]), to_x[probe[collinear]], to_y[probe[collinear]]
        )
        # Ray casting: a point is inside if an odd number of segments pass above it.
        spans_x = perturbed_le(x0, px, dx) != perturbed_le(x1, px, dx)
        ray_hits += np.bincount(
            probe[spans_x & (sign * segments.heading[k] < 0)], minlength=len(x)
        )
        on_segment = (
            (sign == 0)
            & perturbed_le(segments.left[k], px, dx)
            & perturbed_le(px, segments.right[k], -dx)
        )
        on_segment &= perturbed_le(segments.bottom[k], py, dy) & perturbed_le(
            py, segments.top[k], -dy
        )
        is_reverse = (x1 - x0) * dx + (y1 - y0) * dy < 0
        same_dir[probe[on_segment & ~is_reverse]] = opposite_dir[
            probe[on_segment & is_reverse]
        ] = True
    return (
        (ray_hits % 2 == 1)
        & (shapes.dimension[shape_index] == 2)
        & ~same_dir
        & ~opposite_dir,
        same_dir,
        opposite_dir,
    )


def _segments_in_window(shapes: Shapes, shape_index, pairs, window, ignore_y: bool):
    """Select one side's segments whose bounds intersect the window of each given pair.

    Returns the segment indices and their (pair, left, right) intervals.
    """
    segments, (left, bottom, right, top) = shapes.segments, window
    position, k = members(shapes.shape_segments, shape_index[pairs])
    pair = pairs[position]
    keep = np.flatnonzero(
        (segments.left[k] <= right[pair]) & (segments.right[k] >= left[pair])
    )
    pair, k = pair[keep], k[keep]
    if not ignore_y:
        keep = np.flatnonzero(
            (segments.bottom[k] <= top[pair]) & (segments.top[k] >= bottom[pair])
        )
        pair, k = pair[keep], k[keep]
    return k, (pair, segments.left[k], segments.right[k])


def _compare_segments(a: Shapes, ia, b: Shapes, ib, with_area: bool):
    """Return crossings (pair, seg_a, seg_b), touches (pair, seg_a, seg_b, x, y) and intersection areas.

    The intersection area is a signed sum of the areas between all segment pairs that overlap in x.
    Without ``with_area``, only segments in the intersection of the bounding boxes are needed.
    """
    sa, sb = a.segments, b.segments
    bound_ops = np.maximum, np.maximum, np.minimum, np.minimum
    window = [
        op(bound_a[ia], bound_b[ib])
        for op, bound_a, bound_b in zip(bound_ops, a.box, b.box)
    ]
    ka, intervals_a = _segments_in_window(a, ia, np.arange(len(ia)), window, with_area)
    candidate_pairs = np.flatnonzero(indices_to_mask(intervals_a[0], len(ia)))
    kb, intervals_b = _segments_in_window(b, ib, candidate_pairs, window, with_area)

    area = np.zeros(len(ia))
    crossings = []
    touches = []
    for i, j in find_overlaps_between(intervals_a, intervals_b):
        pair = intervals_a[0][i]
        seg_a = ka[i]
        seg_b = kb[j]
        if with_area:
            _, width, start_gap, end_gap = sa.gaps(seg_a, sb, seg_b)
            gap_sum = np.abs(start_gap) + np.abs(end_gap)
            twice_mean_gap = gap_sum + 2 * np.minimum(start_gap * end_gap, 0) / (
                gap_sum + np.finfo(float).tiny
            )
            area -= (
                np.bincount(
                    pair,
                    sa.heading[seg_a] * sb.heading[seg_b] * width * twice_mean_gap,
                    len(ia),
                )
                / 4
            )
        overlaps_y = np.flatnonzero(
            (sa.bottom[seg_a] <= sb.top[seg_b]) & (sb.bottom[seg_b] <= sa.top[seg_a])
        )
        pair = pair[overlaps_y]
        seg_a = seg_a[overlaps_y]
        seg_b = seg_b[overlaps_y]
        crossing, touch, x, y = find_segment_intersections(sa, seg_a, sb, seg_b)
        crossings.append((pair[crossing], seg_a[crossing], seg_b[crossing]))
        touches.append((pair[touch], seg_a[touch], seg_b[touch], x, y))
    return concat_blocks(crossings), concat_blocks(touches), area


def _reclassify_vertex_crossings(sa: Segments, sb: Segments, crossings, touches):
    """Reclassify crossings at a third segment's vertex as touch points, since they are inconclusive."""
    (pair, seg_a, seg_b), (touch_pair, _, _, x, y) = crossings, touches
    i, j = concat_blocks(
        find_overlaps_between(
            (pair, sa.left[seg_a], sa.right[seg_a]), (touch_pair, x, x)
        )
    )
    at_vertex = (orientation(*sa.ends(seg_a[i]), x[j], y[j]) == 0) & (
        orientation(*sb.ends(seg_b[i]), x[j], y[j]) == 0
    )
    i, j = i[at_vertex], j[at_vertex]
    return np.delete(pair, i), concat_blocks(
        [touches, (pair[i], seg_a[i], seg_b[i], x[j], y[j])]
    )


def _classify_linework(
    shapes: Shapes, shape_index, other: Shapes, other_index, unresolved_pairs, touches
):
    """Classify each shape's linework relative to the other shape in its pair.

    Returns four per-pair masks: inside, outside, coincident in the same direction and coincident
    in the opposite direction. Apart from crossings, linework can only change sides at touch
    points, so it is enough to test just past each touch point and at the start of each ring.
    """
    segments, (pair, k, x, y) = shapes.segments, touches
    before_end = (x != segments.x1[k]) | (y != segments.y1[k])
    position, ring = members(shapes.shape_rings, shape_index[unresolved_pairs])
    first = shapes.ring_segments[ring]
    ring_starts = (
        unresolved_pairs[position],
        first,
        segments.x0[first],
        segments.y0[first],
    )
    pair, k, x, y = concat_blocks(
        [ring_starts, (pair[before_end], k[before_end], x[before_end], y[before_end])]
    )
    minx, miny, maxx, maxy = (bound[other_index[pair]] for bound in other.box)
    in_bbox = (minx <= x) & (x <= maxx) & (miny <= y) & (y <= maxy)
    step = x[in_bbox], y[in_bbox], segments.x1[k[in_bbox]], segments.y1[k[in_bbox]]
    inside, same_dir, opposite_dir = np.zeros((3, len(pair)), bool)
    inside[in_bbox], same_dir[in_bbox], opposite_dir[in_bbox] = locate(
        other, other_index[pair[in_bbox]], *step
    )
    outside = ~(inside | same_dir | opposite_dir)
    return [
        indices_to_mask(pair[mask], len(shape_index))
        for mask in (inside, outside, same_dir, opposite_dir)
    ]


def _is_line_boundary(shapes: Shapes, shape_index, x, y) -> np.ndarray:
    """Check if each point matches an odd number of a line's part endpoints (the OGC mod-2 rule)."""
    lines = np.flatnonzero(shapes.dimension[shape_index] == 1)
    line, ring = members(shapes.shape_rings, shape_index[lines])
    point = lines[line]
    endpoint_count = np.zeros(len(shape_index))
    for endpoint in (shapes.ring_points[ring], shapes.ring_points[ring + 1] - 1):
        matches = (shapes.x[endpoint] == x[point]) & (shapes.y[endpoint] == y[point])
        endpoint_count += np.bincount(point[matches], minlength=len(shape_index))
    return endpoint_count % 2 == 1


def _clamp_intersection_area(
    raw_area: np.ndarray, smaller_area: np.ndarray, interiors_meet, both_outside
) -> np.ndarray:
    """Clamp the area to match the exact flags: zero, the smaller shape's area or strictly between."""
    partial_area = np.clip(
        raw_area, smaller_area * np.finfo(float).eps ** 2, np.nextafter(smaller_area, 0)
    )
    return np.where(
        interiors_meet, np.where(both_outside, partial_area, smaller_area), 0.0
    )


def _relate_block(a: Shapes, ia, b: Shapes, ib, with_area: bool) -> Relation:
    pair_count = len(ia)
    is_polygon_a = a.dimension[ia] == 2
    is_polygon_b = b.dimension[ib] == 2
    both_polygons = is_polygon_a & is_polygon_b
    crossings, touches, area = _compare_segments(a, ia, b, ib, with_area)

    # Fast path: most pairs are single-ring polygons whose boundaries cross, which determines all flags.
    single_ring = (
        both_polygons
        & (np.diff(a.shape_rings)[ia] == 1)
        & (np.diff(b.shape_rings)[ib] == 1)
    )
    resolved = single_ring & indices_to_mask(crossings[0], pair_count)
    crossings = [column[~resolved[crossings[0]]] for column in crossings]
    touches = [column[~resolved[touches[0]]] for column in touches]
    crossing_pairs, touches = _reclassify_vertex_crossings(
        a.segments, b.segments, crossings, touches
    )
    has_crossing = resolved | indices_to_mask(crossing_pairs, pair_count)

    # For the remaining pairs, classify each shape's linework relative to the other shape.
    unresolved = np.flatnonzero(~resolved)
    pair, seg_a, seg_b, x, y = touches
    a_in, a_out, same_dir, opposite_dir = _classify_linework(
        a, ia, b, ib, unresolved, (pair, seg_a, x, y)
    )
    b_in, b_out, _, _ = _classify_linework(
        b, ib, a, ia, unresolved, (pair, seg_b, x, y)
    )
    shares_path = (same_dir | opposite_dir) & (a.dimension[ia] > 0)

    # For lines and points, any contact away from a line's boundary is an interior intersection.
    on_boundary = _is_line_boundary(a, ia[pair], x, y) | _is_line_boundary(
        b, ib[pair], x, y
    )
    nonareal_interiors_meet = (
        ~is_polygon_a
        & ~is_polygon_b
        & (shares_path | indices_to_mask(pair[~on_boundary], pair_count))
    )

    # Interiors lie on the same side of a shared edge if its directions match, else on opposite sides.
    interiors_meet = (
        has_crossing
        | a_in
        | b_in
        | (both_polygons & same_dir)
        | nonareal_interiors_meet
    )
    a_outside = (
        a_out
        | b_in
        | np.where(
            is_polygon_b, has_crossing | (both_polygons & opposite_dir), is_polygon_a
        )
    )
    b_outside = (
        b_out
        | a_in
        | np.where(
            is_polygon_a, has_crossing | (both_polygons & opposite_dir), is_polygon_b
        )
    )

    intersects = interiors_meet | indices_to_mask(pair, pair_count)
    area = _clamp_intersection_area(
        area, np.minimum(a.area[ia], b.area[ib]), interiors_meet, a_outside & b_outside
    )
    return Relation(intersects, interiors_meet, a_outside, b_outside, shares_path, area)


def split_pairs_into_blocks(
    a: Shapes, ia: np.ndarray, b: Shapes, ib: np.ndarray
) -> list[slice]:
    """Split shape pairs into slices with similar vertex counts."""
    return blocks((np.diff(a.shape_points)[ia] + np.diff(b.shape_points)[ib]) // 2)


def relate(
    a: Shapes, ia: np.ndarray, b: Shapes, ib: np.ndarray, with_area=False
) -> Relation:
    """Compute the relations of valid shapes a[ia] and b[ib]. Partial overlap areas need ``with_area``."""
    results = (
        _relate_block(a, ia[s], b, ib[s], with_area)
        for s in split_pairs_into_blocks(a, ia, b, ib)
    )
    return Relation(*concat_blocks(results))
