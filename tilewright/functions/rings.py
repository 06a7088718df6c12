"""Assemble the unordered boundary edges of an overlay into valid polygons."""

import numpy as np

from tilewright.functions.batch import MULTIPOLYGON, POLYGON, Shapes
from tilewright.functions.ragged import (
    members,
    offsets,
    argsort_within_groups,
    find_overlaps_between,
    spread,
    concat_blocks,
)
from tilewright.functions.topology import locate


def _build_directed_edges(
    node_count: int, left, right, heading, slope
) -> list[np.ndarray]:
    """Return the directed edges (tail, head, dx, dy) of a closed boundary.

    Coincident edges with opposite headings cancel. Nodes on a slab boundary are numbered bottom-up,
    so the cumulative sum of in-degree minus out-degree gives the vertical edges between them.
    """
    _, first, inverse = np.unique(
        left * node_count + right, return_index=True, return_inverse=True
    )
    net_heading = np.bincount(inverse, heading).astype(int)
    k = np.repeat(first, np.abs(net_heading))
    dx = np.repeat(np.sign(net_heading), np.abs(net_heading))
    tail = np.where(dx > 0, left[k], right[k])
    head = np.where(dx > 0, right[k], left[k])
    flow = np.cumsum(
        np.bincount(head, None, node_count) - np.bincount(tail, None, node_count)
    )
    lower_node = np.repeat(np.arange(node_count), np.abs(flow))
    dy = np.sign(flow[lower_node])
    vertical_edges = (
        lower_node + (dy < 0),
        lower_node + (dy > 0),
        np.zeros(len(lower_node)),
        dy,
    )
    return concat_blocks([(tail, head, dx, dx * slope[k]), vertical_edges])


def _find_successors(tail, head, dx, dy) -> np.ndarray:
    """For each edge, find the outgoing edge at its head that makes the sharpest left turn."""
    out_angle = np.arctan2(dy, dx)
    in_angle = np.arctan2(-dy, -dx)
    out_edges = argsort_within_groups(tail, out_angle)
    in_edges = argsort_within_groups(head, in_angle)
    _, first, degree = np.unique(tail[out_edges], return_index=True, return_counts=True)
    node, position = spread(np.zeros_like(first), degree)
    shift = in_angle[in_edges[first]] < out_angle[out_edges[first]]
    successor = np.empty_like(out_edges)
    successor[in_edges] = out_edges[
        first[node] + (position - shift[node]) % degree[node]
    ]
    return successor


def _find_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest edge index in each edge's cycle and the number of steps to reach it."""
    min_edge = np.arange(len(successor))
    steps = np.zeros_like(successor)
    stride = 1
    while (improved := min_edge[successor] < min_edge).any():
        steps = np.where(improved, steps[successor] + stride, steps)
        min_edge = np.minimum(min_edge, min_edge[successor])
        successor = successor[successor]
        stride = stride * 2
    return min_edge, steps


def _extract_simple_rings(tail, head, dx, dy) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and nodes of simple closed rings, dropping redundant collinear vertices."""
    degree = np.bincount(tail)
    out_edge = np.zeros_like(degree)
    out_edge[tail] = np.arange(len(tail))
    collinear = (
        (degree[head] == 1) & (dx[out_edge[head]] == dx) & (dy[out_edge[head]] == dy)
    )
    corner = np.arange(len(degree))
    corner[head[collinear]] = head[out_edge[head[collinear]]]
    while not np.array_equal(compressed := corner[corner], corner):
        corner = compressed
    keep = corner[tail] == tail
    tail = tail[keep]
    head = corner[head[keep]]
    dx = dx[keep]
    dy = dy[keep]

    # Left turns separate touching polygons; right turns then separate touching holes.
    face_offset = _find_cycles(_find_successors(tail, head, dx, dy))[0] * len(degree)
    ring, steps = _find_cycles(
        _find_successors(face_offset + tail, face_offset + head, dx, -dy)
    )
    size = np.bincount(ring)
    start = offsets(size)[:-1][size > 2]
    size = size[size > 2]
    ring_index, position = spread(np.zeros_like(size), size + 1)
    return (
        size + 1,
        tail[np.lexsort((-steps, ring))][
            start[ring_index] + position % size[ring_index]
        ],
    )


def _assign_shells(rings: Shapes, group: np.ndarray) -> np.ndarray:
    """Map shells to themselves, holes to their smallest enclosing shell, and other rings to -1."""
    shells = np.flatnonzero(rings.ring_area > 0)
    holes = np.flatnonzero(rings.ring_area < 0)
    minx, miny, maxx, maxy = rings.box
    hole_probes = group[holes], minx[holes], minx[holes]
    i, j = concat_blocks(
        find_overlaps_between(hole_probes, (group[shells], minx[shells], maxx[shells]))
    )
    within_y = (miny[shells[j]] <= miny[holes[i]]) & (maxy[holes[i]] <= maxy[shells[j]])
    hole = holes[i[within_y]]
    shell = shells[j[within_y]]
    inside, _, _ = locate(rings, shell, *rings.segments.ends(rings.ring_segments[hole]))
    hole, shell = hole[inside], shell[inside]
    order = argsort_within_groups(hole, rings.area[shell])
    hole, smallest = np.unique(hole[order], return_index=True)
    parent_shell = np.full(len(rings), -1)
    parent_shell[shells], parent_shell[hole] = shells, shell[order][smallest]
    return parent_shell


def polygons_from_boundary(nodes, edges, group_count: int) -> Shapes:
    """Build one polygon or multipolygon for each group that has a boundary.

    ``nodes`` holds (group, x, y), sorted in that order. ``edges`` holds (left node, right node,
    heading, slope), where the heading is 1 if the interior lies above the edge and -1 if below.
    """
    node_group, x, y = nodes
    size, node = _extract_simple_rings(*_build_directed_edges(len(x), *edges))
    rings = Shapes.of_rings(size, x[node], y[node])
    group = node_group[node[rings.ring_points[:-1]]]
    shell = _assign_shells(rings, group)
    is_shell = rings.ring_area > 0
    order = np.lexsort((~is_shell, shell, group))
    order = order[shell[order] >= 0]
    geom_type = np.where(
        np.bincount(group[is_shell], minlength=group_count) > 1, MULTIPOLYGON, POLYGON
    )
    _, point = members(rings.ring_points, order)
    return Shapes(
        geom_type,
        group[order],
        is_shell[order],
        size[order],
        rings.x[point],
        rings.y[point],
    )
