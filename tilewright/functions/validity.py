"""Vectorized OGC Simple Features validity checks. Invalid geometries are not repaired."""

import numpy as np

from tilewright.functions.batch import POLYGON, Shapes
from tilewright.functions.ragged import (
    indices_to_mask,
    label_components,
    find_overlaps,
    concat_blocks,
)
from tilewright.functions.topology import (
    find_segment_intersections,
    relate,
    orientation,
)


def _find_degenerate_rings(shapes: Shapes) -> np.ndarray:
    """Find zero-length lines and polygon rings that are open, too short or collinear triangles."""
    segments = shapes.segments
    segment_counts = np.diff(shapes.ring_segments)
    first = shapes.ring_points[:-1]
    last = shapes.ring_points[1:] - 1
    is_closed = (shapes.x[first] == shapes.x[last]) & (
        shapes.y[first] == shapes.y[last]
    )
    is_polygonal = shapes.dimension[shapes.ring_shape] == 2
    is_degenerate = np.where(
        is_polygonal, ~is_closed | (segment_counts < 3), segment_counts == 0
    )
    triangles = np.flatnonzero(is_polygonal & (segment_counts == 3))
    edge_a, edge_b = (
        segments.ends(shapes.ring_segments[triangles] + k) for k in (0, 1)
    )
    is_degenerate[triangles] |= (orientation(*edge_a, *edge_b[:2]) == 0) & (
        orientation(*edge_a, *edge_b[2:]) == 0
    )
    return np.flatnonzero(is_degenerate)


def _find_intersecting_rings(shapes: Shapes) -> np.ndarray:
    """Find rings that cross any ring, self-touch, or disconnect the interior by touching others."""
    segments = shapes.segments
    segment_counts = np.diff(shapes.ring_segments)
    invalid_rings, touch_points = [], []
    for i, j in find_overlaps(
        (shapes.ring_shape[segments.ring], segments.left, segments.right)
    ):
        candidates = (segments.bottom[i] <= segments.top[j]) & (
            segments.bottom[j] <= segments.top[i]
        )
        candidates = np.flatnonzero(
            candidates & (np.abs(i - j) > 1) | (segments.ring[i] != segments.ring[j])
        )
        i, j = i[candidates], j[candidates]
        ring_a = segments.ring[i]
        ring_b = segments.ring[j]
        non_adjacent = (ring_a != ring_b) | (
            np.abs(i - j) != segment_counts[ring_a] - 1
        )
        ring_a = ring_a[non_adjacent]
        ring_b = ring_b[non_adjacent]
        crosses, touches, x, y = find_segment_intersections(
            segments, i[non_adjacent], segments, j[non_adjacent]
        )
        invalid_rings += [
            ring_a[crosses],
            ring_a[touches][ring_a[touches] == ring_b[touches]],
        ]
        touch_points += [(ring_a[touches], x, y), (ring_b[touches], x, y)]
    return np.concatenate(
        [
            *invalid_rings,
            _find_disconnecting_rings(shapes, *concat_blocks(touch_points)),
        ]
    )


def _find_disconnecting_rings(
    shapes: Shapes, ring_idx: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Find rings that disconnect an interior, using cycles in the ring/touch-point graph."""
    ring_count = len(shapes.ring_size)
    point_keys = np.column_stack([shapes.ring_part[ring_idx], x + 0.0, y + 0.0])
    unique_points, point_idx = np.unique(point_keys, axis=0, return_inverse=True)
    ring_idx, point_idx = np.unique(
        np.column_stack([ring_idx, point_idx.ravel() + ring_count]), axis=0
    ).T
    components = label_components(ring_idx, point_idx, ring_count + len(unique_points))
    edge_counts, node_counts = (
        np.bincount(labels, minlength=len(components))
        for labels in (components[ring_idx], components)
    )
    return ring_idx[(edge_counts >= node_counts)[components[ring_idx]]]


def _find_overlapping_pieces(
    shapes: Shapes, indices: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Find the selected shapes that share area or a boundary segment with another in their group."""
    i, j = concat_blocks(
        find_overlaps((group_ids, shapes.box[0][indices], shapes.box[2][indices]))
    )
    relation = relate(shapes, indices[i], shapes, indices[j])
    return indices[i][relation.interiors_meet | relation.shares_stretch]


def _find_misplaced_rings(shapes: Shapes) -> np.ndarray:
    """Find holes not contained in their shell, overlapping holes, and shells of overlapping parts."""
    shells = np.flatnonzero(shapes.opens_part)
    holes = np.flatnonzero(~shapes.opens_part)
    rings = Shapes.of_rings(shapes.ring_size, shapes.x, shapes.y)
    ring_arrays = shapes.ring_part, shapes.opens_part, shapes.ring_size
    parts = Shapes(np.full(len(shells), POLYGON), *ring_arrays, shapes.x, shapes.y)
    shell_relation = relate(rings, holes, rings, shells[shapes.ring_part[holes]])
    return np.concatenate(
        [
            holes[shell_relation.a_outside | shell_relation.shares_stretch],
            _find_overlapping_pieces(rings, holes, shapes.ring_part[holes]),
            shells[
                _find_overlapping_pieces(
                    parts, np.arange(len(shells)), shapes.ring_shape[shells]
                )
            ],
        ]
    )


def is_valid(shapes: Shapes) -> np.ndarray:
    """Return a validity mask. Each check runs only on shapes that passed the previous checks."""
    valid_mask = ~indices_to_mask(
        shapes.ring_shape[_find_degenerate_rings(shapes)], len(shapes)
    )
    is_polygonal = shapes.dimension == 2
    has_multiple_rings = is_polygonal & (np.diff(shapes.shape_rings) > 1)
    for check, is_applicable in (_find_intersecting_rings, is_polygonal), (
        _find_misplaced_rings,
        has_multiple_rings,
    ):
        check_mask = valid_mask & is_applicable
        if check_mask.any():
            subset = shapes.subset(check_mask)
            valid_mask[check_mask] = ~indices_to_mask(
                subset.ring_shape[check(subset)], len(subset)
            )
    return valid_mask
