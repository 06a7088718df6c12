"""Minimum Euclidean distance between two geometries, including their interiors."""

import numpy as np
import pyarrow as pa

from tilewright.functions.batch import Shapes, arrow_function, scatter_to_rows
from tilewright.functions.ragged import members, offsets, spread_in_blocks
from tilewright.functions.topology import split_pairs_into_blocks, relate
from tilewright.functions.wkb import read_wkb_deduplicated


def _squared_bbox_distance(bbox_a, bbox_b) -> np.ndarray:
    """Return the squared distance between bounding boxes given as (minx, miny, maxx, maxy)."""
    dx = np.maximum(np.maximum(bbox_a[0] - bbox_b[2], bbox_b[0] - bbox_a[2]), 0)
    dy = np.maximum(np.maximum(bbox_a[1] - bbox_b[3], bbox_b[1] - bbox_a[3]), 0)
    return dx * dx + dy * dy


def _nearest_vertex(
    vertices, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the vertex nearest to each pair's query point, given (pair index, x, y) arrays."""
    pair_idx, xs, ys = vertices
    dist_sq = (xs - x[pair_idx]) ** 2 + (ys - y[pair_idx]) ** 2
    min_dist_sq = np.full(len(x), np.inf)
    np.minimum.at(min_dist_sq, pair_idx, dist_sq)
    matches = np.flatnonzero(dist_sq == min_dist_sq[pair_idx])
    nearest_idx = np.zeros(len(x), int)
    nearest_idx[pair_idx[matches]] = matches
    return xs[nearest_idx], ys[nearest_idx]


def _update_min_distance(
    min_dist_sq: np.ndarray, vertices, bbox, other: Shapes, other_idx, other_bbox
) -> None:
    """Update ``min_dist_sq`` in place with any smaller squared vertex-to-segment distances."""
    segments, (vertex_pair, x, y) = other.segments, vertices
    is_candidate = (
        _squared_bbox_distance(
            (x, y, x, y), [bound[vertex_pair] for bound in other_bbox]
        )
        <= min_dist_sq[vertex_pair]
    )
    vertex_pair, x, y = vertex_pair[is_candidate], x[is_candidate], y[is_candidate]
    segment_pair, k = members(other.shape_segments, other_idx)
    segment_bbox = (
        segments.left[k],
        segments.bottom[k],
        segments.right[k],
        segments.top[k],
    )
    is_candidate = (
        _squared_bbox_distance(segment_bbox, [bound[segment_pair] for bound in bbox])
        <= min_dist_sq[segment_pair]
    )
    x0, y0, x1, y1 = segments.ends(k[is_candidate])
    counts = np.bincount(segment_pair[is_candidate], minlength=len(min_dist_sq))
    run = x1 - x0
    rise = y1 - y0
    for i, j in spread_in_blocks(offsets(counts)[vertex_pair], counts[vertex_pair]):
        px = x[i] - x0[j]
        py = y[i] - y0[j]
        dx = run[j]
        dy = rise[j]
        t = np.clip(
            (px * dx + py * dy) / (dx * dx + dy * dy + np.finfo(float).tiny), 0, 1
        )
        np.minimum.at(
            min_dist_sq, vertex_pair[i], (px - t * dx) ** 2 + (py - t * dy) ** 2
        )


def _outline_distance(
    a: Shapes, ia: np.ndarray, b: Shapes, ib: np.ndarray
) -> np.ndarray:
    """Compute the minimum distance between the outlines of each pair of geometries.

    Two nearby vertices give an initial upper bound that prunes most vertices and segments.
    """
    (pair_a, ka), (pair_b, kb) = members(a.shape_points, ia), members(
        b.shape_points, ib
    )
    vertices_a = (pair_a, a.x[ka], a.y[ka])
    vertices_b = (pair_b, b.x[kb], b.y[kb])
    bbox_a = [bound[ia] for bound in a.box]
    bbox_b = [bound[ib] for bound in b.box]
    bx, by = _nearest_vertex(
        vertices_b, (bbox_a[0] + bbox_a[2]) / 2, (bbox_a[1] + bbox_a[3]) / 2
    )
    ax, ay = _nearest_vertex(vertices_a, bx, by)
    min_dist_sq = (ax - bx) ** 2 + (ay - by) ** 2
    _update_min_distance(min_dist_sq, vertices_a, bbox_a, b, ib, bbox_b)
    _update_min_distance(min_dist_sq, vertices_b, bbox_b, a, ia, bbox_a)
    return np.sqrt(min_dist_sq)


@arrow_function("double")
def st_distance(wkb_a, wkb_b):
    """Return the distance between two valid geometries of any type; exactly 0 if they intersect."""
    (a, ia), (b, ib) = read_wkb_deduplicated(wkb_a), read_wkb_deduplicated(wkb_b)
    row_indices = np.flatnonzero((ia >= 0) & (ib >= 0))
    ia, ib = ia[row_indices], ib[row_indices]
    intersects = (
        _squared_bbox_distance(
            [bound[ia] for bound in a.box], [bound[ib] for bound in b.box]
        )
        == 0
    )
    intersects[intersects] = relate(a, ia[intersects], b, ib[intersects]).meets
    ia, ib, distances = ia[~intersects], ib[~intersects], np.zeros(len(row_indices))
    disjoint_distances = [
        _outline_distance(a, ia[s], b, ib[s])
        for s in split_pairs_into_blocks(a, ia, b, ib)
    ]
    distances[~intersects] = np.concatenate(disjoint_distances)
    return scatter_to_rows(pa.array(distances), row_indices, len(wkb_a))
