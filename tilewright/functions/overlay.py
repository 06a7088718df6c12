"""Column functions that overlay small arrays of polygons: coverage areas, outlines and buffers.

Each array is decomposed into vertical slabs at every vertex and segment crossing. Within a slab
the segments are ordered by y, so a bottom-up cumulative sum gives the layers that cover the region
between adjacent segments. A layer's votes are counted once, even where its polygons overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct, transform

from tilewright.functions.batch import (
    Segments,
    Shapes,
    arrow_function,
    scatter_to_rows,
    make_struct_array,
)
from tilewright.functions.boxes import BBOX_COLUMNS
from tilewright.functions.ragged import (
    blocks,
    offsets,
    argsort_within_groups,
    find_overlaps,
    spread,
    stable_argsort,
    concat_blocks,
)
from tilewright.functions.rings import polygons_from_boundary
from tilewright.functions.wkb import read_wkb, write_wkb
from tilewright.functions.wkt import read_wkt

# Relative tolerance within which computed coordinates are treated as equal.
_RESOLUTION = 2.0**-44
# The error in a segment's y grows with its slope; this caps the factor applied to the tolerance.
_MAX_SLOPE = 1e4
# Chords spanning this angle deviate from the arc by at most 0.22% of the radius.
_ARC_STEP = np.pi / 24
_OUTLINE_SCHEMA = (
    "wkb binary, minx double, miny double, maxx double, maxy double, area double"
)


def _snap(
    group: np.ndarray, value: np.ndarray, tolerance: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Cluster nearby values within each group and snap them to the one with the lowest tolerance.

    Returns each input's cluster ID, and each cluster's group and value. IDs follow sort order.
    """
    order = argsort_within_groups(group, value)
    group = group[order]
    value = value[order]
    tolerance = tolerance[order]
    starts_cluster = np.ones(len(order), bool)
    starts_cluster[1:] = (np.diff(group) != 0) | (
        np.diff(value) > np.maximum(tolerance[1:], tolerance[:-1])
    )
    rank = np.cumsum(starts_cluster) - 1
    cluster_id = np.empty_like(order)
    cluster_id[order] = rank
    most_precise = (
        tolerance
        == np.minimum.reduceat(tolerance, np.flatnonzero(starts_cluster))[rank]
    )
    snapped = value[starts_cluster]
    snapped[rank[most_precise]] = value[most_precise]
    return cluster_id, group[starts_cluster], snapped


def _find_crossings(
    segments: Segments, group: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (segment, x) for the crossings between segments of the same group."""
    for i, j in find_overlaps((group, segments.left, segments.right)):
        overlaps_y = (segments.bottom[i] < segments.top[j]) & (
            segments.bottom[j] < segments.top[i]
        )
        i, j = i[overlaps_y], j[overlaps_y]
        start, width, start_gap, end_gap = segments.gaps(i, segments, j)
        k = np.flatnonzero(start_gap * end_gap < 0)
        yield i[k], start[k] + width[k] * start_gap[k] / (start_gap[k] - end_gap[k])


class _Slabs:
    """Slab k lies between ``x[k]`` and ``x[k + 1]``; a segment spans ``first`` to ``last``."""

    def __init__(self, segments: Segments, group, left, right, splits):
        self.segments = segments
        self.tolerance = np.zeros(group.max(initial=0) + 1)
        magnitude = np.maximum(np.abs(segments.x0), np.abs(segments.y0))
        np.maximum.at(self.tolerance, group, magnitude * _RESOLUTION)
        split_segment, split_x = concat_blocks(splits)
        x_group = np.concatenate([group, group, group[split_segment]])
        x_tolerance = self.tolerance[x_group] * np.repeat(
            [0.5, 1.0], [2 * len(group), len(split_segment)]
        )
        x_index, self.group, self.x = _snap(
            x_group, np.concatenate([left, right, split_x]), x_tolerance
        )
        self.first = x_index[: len(group)]
        self.last = x_index[len(group) : 2 * len(group)]

    def sweep(
        self, layer, votes, even_odd: bool = False
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (segment, slab, y at the slab midpoint, vote total above the segment), bottom-up."""
        starts, ends = (
            np.bincount(index, minlength=len(self.x))
            for index in (self.first, self.last)
        )
        mid_x = (self.x[:-1] + self.x[1:]) / 2
        for block in blocks(np.cumsum(starts - ends)):
            active = np.flatnonzero(
                (self.first < block.stop) & (self.last > block.start)
            )
            first = np.maximum(self.first[active], block.start)
            run, slab = spread(first, np.minimum(self.last[active], block.stop) - first)
            y = self.segments.height(active[run], mid_x[slab])
            order = argsort_within_groups(slab - block.start, y)
            k = active[run[order]]
            slab = slab[order]
            y = y[order]
            # The vote total changes only where the sweep enters or leaves a layer's coverage.
            layer_order = stable_argsort(layer[k])
            coverage_delta = np.empty(len(k), int)
            winding = np.cumsum(self.segments.heading[k[layer_order]])
            covered = (winding % 2 if even_odd else winding) > 0
            coverage_delta[layer_order] = np.diff(covered, prepend=0)
            yield k, slab, y, np.cumsum(coverage_delta * votes[k])


def _build_outlines(
    segments: Segments, group, layer, votes, needed, even_odd: bool = False
) -> pa.Array:
    """Polygonize the region of each group that has at least ``needed`` votes."""
    slabs = _Slabs(
        segments, group, segments.left, segments.right, _find_crossings(segments, group)
    )
    # The boundary consists of the edges, one slab wide, where the vote total crosses the threshold.
    boundary = []
    for k, slab, _, total in slabs.sweep(layer, votes, even_odd):
        heading = np.diff(total >= needed[slabs.group[slab]], prepend=0)
        transitions = np.flatnonzero(heading)
        boundary.append((k[transitions], slab[transitions], heading[transitions]))
    k, slab, heading = concat_blocks(boundary)

    # Snap nearly coincident endpoints to one node, preferring input vertices to computed points.
    seg = np.tile(k, 2)
    x_index = np.concatenate([slab, slab + 1])
    at_left = x_index == slabs.first[seg]
    at_right = x_index == slabs.last[seg]
    at_vertex = at_left | at_right
    vertex_y = np.where(
        at_left == (segments.heading[seg] > 0), segments.y0[seg], segments.y1[seg]
    )
    y = np.where(at_vertex, vertex_y, segments.height(seg, slabs.x[x_index]))
    error_factor = np.where(
        at_vertex, 0.5, 1 + np.minimum(np.abs(segments.slope[seg]), _MAX_SLOPE)
    )
    node, node_x_index, node_y = _snap(
        x_index, y, slabs.tolerance[group[seg]] * error_factor
    )

    nodes = slabs.group[node_x_index], slabs.x[node_x_index], node_y
    edges = node[: len(k)], node[len(k) :], heading, segments.slope[k]
    shapes = polygons_from_boundary(nodes, edges, len(needed))
    values = make_struct_array(
        wkb=write_wkb(shapes), **dict(zip(BBOX_COLUMNS, shapes.box)), area=shapes.area
    )
    return scatter_to_rows(values, shapes.row, len(needed))


def _read_overlay_inputs(ballots: pa.Array) -> Iterator[tuple]:
    """Yield each block's row slice, segments, and per-segment block-local row, layer and votes."""
    wkb_bytes = pc.binary_length(ballots.flatten().field("wkb")).fill_null(0).to_numpy()
    row_bytes = np.bincount(
        pc.list_parent_indices(ballots).to_numpy(), wkb_bytes, len(ballots)
    )
    for block in blocks(row_bytes.astype(int) // 16):
        wkb, layer, votes = map(
            ballots[block].flatten().field, ("wkb", "layer", "votes")
        )
        count = pc.list_value_length(ballots[block]).fill_null(0).to_numpy()
        shapes = read_wkb(wkb)
        shapes = shapes.subset(shapes.dimension == 2)
        polygon = shapes.ring_row[shapes.segments.ring]
        layer = layer.dictionary_encode(null_encoding="encode").indices.to_numpy()
        row = np.repeat(np.arange(len(count)), count)
        yield block, shapes.segments, row[polygon], layer[polygon], votes.to_numpy()[
            polygon
        ]


def overlay_input(wkb: Column, layer: Column, votes: Column) -> Column:
    """Build an overlay input struct. All polygons in a layer must have the same integer ``votes``."""
    return struct(
        wkb.alias("wkb"), layer.alias("layer"), votes.cast("long").alias("votes")
    )


def _find_slab_boundaries(
    segments: Segments, group, window, scan_step: float | None
) -> list[tuple]:
    """Return (segment, x) splits at the window's bottom and top, and at crossings or scan lines."""
    left, bottom, right, top = window
    splits = []
    for y in bottom, top:
        k = np.flatnonzero((segments.bottom < y) & (y < segments.top))
        splits.append((k, segments.x0[k] + (y[k] - segments.y0[k]) / segments.slope[k]))
    if scan_step is None:
        splits.extend(_find_crossings(segments, group))
    else:
        start, stop = (np.ceil(x / scan_step).astype(int) for x in (left, right))
        k, scan_line = spread(start, stop - start)
        splits.append((k, scan_line * scan_step))
    return [(k, np.clip(x, left[k], right[k])) for k, x in splits]


def _sum_area_by_votes(
    row: np.ndarray, votes: np.ndarray, area: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum area by row and vote total, returning (row, votes, area) for the nonzero sums."""
    encoded = pa.array(votes).dictionary_encode()
    totals = encoded.dictionary.to_numpy()
    first_row = row[0] if len(row) else 0
    group_key = (row - first_row) * len(totals) + encoded.indices.to_numpy()
    area_sums = np.bincount(group_key, area).astype(float)
    nonzero = np.flatnonzero(area_sums)
    return (
        first_row + nonzero // len(totals),
        totals[nonzero % len(totals)],
        area_sums[nonzero],
    )


@arrow_function("array<struct<votes bigint, area double>>")
def st_vote_areas(ballots, minx, miny, maxx, maxy, *, scan_step: float | None = None):
    """Return the area within a bounding box for each positive vote total; totals may repeat.

    Setting ``scan_step`` skips crossing detection and caps the slab width at that value instead.
    This is cheaper and introduces error only in slabs where polygon boundaries cross.
    """
    bbox = [bound.to_numpy() for bound in (minx, miny, maxx, maxy)]
    results = []
    for rows, segments, group, layer, votes in _read_overlay_inputs(ballots):
        x0, y0, x1, y1 = (bound[rows] for bound in bbox)
        left = np.maximum(segments.left, x0[group])
        right = np.minimum(segments.right, x1[group])
        keep = np.flatnonzero(left < right)
        segments = Segments(*segments.ends(keep), segments.ring[keep])
        group = group[keep]
        window = left[keep], y0[group], right[keep], y1[group]
        splits = _find_slab_boundaries(segments, group, window, scan_step)
        slabs = _Slabs(segments, group, left[keep], right[keep], splits)
        width = np.diff(slabs.x)
        for _, slab, y, total in slabs.sweep(layer[keep], votes[keep]):
            k = np.flatnonzero(total)
            row = slabs.group[slab[k]]
            height = np.minimum(y[k + 1], y1[row]) - np.maximum(y[k], y0[row])
            trapezoid_area = np.where(
                height > slabs.tolerance[row], height * width[slab[k]], 0
            )
            results.append(
                _sum_area_by_votes(rows.start + row, total[k], trapezoid_area)
            )
    row, total, area = concat_blocks(results)
    list_offsets = offsets(np.bincount(row, minlength=len(ballots))).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, make_struct_array(votes=total, area=area)
    )


@arrow_function(_OUTLINE_SCHEMA)
def st_vote_outline(ballots, needed):
    """Return the region with at least ``needed`` votes, its bounding box and area; null if empty."""
    needed = needed.to_numpy()
    outlines = [
        _build_outlines(*linework, needed[rows])
        for rows, *linework in _read_overlay_inputs(ballots)
    ]
    return pa.concat_arrays(outlines)


def st_union(polygons: Column) -> Column:
    """Return the union of an array of polygons, with the same schema as ``st_vote_outline``."""
    inputs = transform(polygons, lambda wkb: overlay_input(wkb, lit(0), lit(1)))
    return st_vote_outline(inputs, lit(1))


def st_intersection(wkb_a: Column, wkb_b: Column) -> Column:
    """Return the intersection of two polygons, with the same schema as ``st_vote_outline``."""
    inputs = array(
        overlay_input(wkb_a, lit(0), lit(1)), overlay_input(wkb_b, lit(1), lit(1))
    )
    return st_vote_outline(inputs, lit(2))


@arrow_function("array<binary>")
def st_enclosed_parts(wkt):
    """Return the region enclosed by each part of a possibly invalid polygon; empty parts are null.

    Rings are closed and filled by the even-odd rule, and later rings are subtracted from the first.
    """
    shapes = read_wkt(wkt)
    part_row = shapes.ring_row[shapes.opens_part]
    next_vertex = np.arange(1, len(shapes.x) + 1)
    next_vertex[shapes.ring_points[1:] - 1] = shapes.ring_points[:-1]
    ring = np.repeat(np.arange(len(shapes.ring_size)), shapes.ring_size)
    edges = Segments(
        shapes.x, shapes.y, shapes.x[next_vertex], shapes.y[next_vertex], ring
    )
    votes = np.where(shapes.opens_part, 1, -1)[ring]
    min_votes = np.ones(len(part_row))
    parts = _build_outlines(
        edges, shapes.ring_part[ring], ring, votes, min_votes, even_odd=True
    )
    list_offsets = offsets(np.bincount(part_row, minlength=len(wkt)))
    return pa.ListArray.from_arrays(list_offsets, parts.field("wkb"))


def _offset_curves(lines: Shapes, distance: float) -> Segments:
    """Build closed offset curves enclosing exactly the region within ``distance`` of each line.

    Each curve follows the right side of its line forward and then in reverse. Left turns get a
    round join, and right turns are routed through the original vertex.
    """
    segments = lines.segments
    count = np.diff(lines.ring_segments)
    ring, step = spread(np.zeros_like(count), 2 * count)
    is_reverse = step >= count[ring]
    k = lines.ring_segments[ring] + np.where(
        is_reverse, 2 * count[ring] - 1 - step, step
    )
    x0, y0, x1, y1 = segments.ends(k)
    x = np.where(is_reverse, x0, x1)
    y = np.where(is_reverse, y0, y1)
    direction = np.where(is_reverse, -1, 1) * ((x1 - x0) + 1j * (y1 - y0))
    next_index = np.arange(len(ring)) - step + (step + 1) % (2 * count[ring])
    turn = np.angle(direction[next_index] * direction.conj())
    turn[np.isclose(turn, -np.pi)] = np.pi

    chord_count = np.where(turn < 0, 2, np.ceil(turn / _ARC_STEP)).astype(int)
    corner, chord = spread(np.zeros_like(chord_count), chord_count + 1)
    rotation = np.exp(1j * turn[corner] * chord / np.maximum(chord_count, 1)[corner])
    offset = (-1j * distance * direction / np.abs(direction))[corner] * rotation
    offset[(turn[corner] < 0) & (chord == 1)] = 0
    x = x[corner] + offset.real
    y = y[corner] + offset.imag
    ring = ring[corner]
    ring_offsets = offsets(np.bincount(ring))
    next_index = np.arange(1, len(ring) + 1)
    next_index[ring_offsets[1:] - 1] = ring_offsets[:-1]
    return Segments(x, y, x[next_index], y[next_index], ring)


@arrow_function(_OUTLINE_SCHEMA)
def st_buffer_line(wkb, *, distance: float):
    """Buffer a valid line by a positive distance, with the same schema as ``st_vote_outline``."""
    buffers = []
    for rows in blocks(pc.binary_length(wkb).fill_null(0).to_numpy()):
        shapes = read_wkb(wkb[rows])
        lines = shapes.subset(shapes.dimension == 1)
        curves = _offset_curves(lines, distance)
        ones = np.ones(len(curves.ring), int)
        min_votes = np.ones(rows.stop - rows.start)
        buffers.append(
            _build_outlines(curves, lines.ring_row[curves.ring], ones, ones, min_votes)
        )
    return pa.concat_arrays(buffers)
