"""Expected results for spatial joins, nearest-neighbour queries and range queries."""

import math
from types import SimpleNamespace

from tests.expected.tiles import fixed_grid
from tests.support import exact
from tests.support.rows import assert_same_rows
from tests.support.study import (
    BASIN,
    NEW,
    OLD,
    box_pairs,
    by_case,
    dataset_pairs,
    field,
    meeting,
    related_pairs,
)


def _pair_ids(a, b):
    return a.case_id, a.line_id, b.line_id


def spatial_join_all_pairs(study):
    for key, left, right in dataset_pairs(study.objects):
        for a, b, r in related_pairs(left, right):
            areas = r.a.area, r.b.area, r.shared, r.a.area + r.b.area - r.shared
            yield *key, a.line_id, b.line_id, *areas, r.jaccard, r.dice


def spatial_join_tiled(study):
    for (case_id, _, _), left, right in dataset_pairs(study.of(OLD, NEW)):
        grid = fixed_grid(left + right, 512)
        for a, b, r in related_pairs(left, right):
            pair = a.line_id, b.line_id, field(a.line, 0), field(b.line, 0)
            for tile_id in grid.met_by(a.box) & grid.met_by(b.box):
                yield case_id, tile_id, *pair, r.a.area, r.b.area, r.jaccard, r.dice


def check_spatial_join_records(study, rows):
    wkt = {o.line_id: exact.to_wkt(o.shape) for o in study.objects}
    expected = [
        (case_id, 1, id_a, wkt[a], 2, id_b, wkt[b], *metrics, str(tile_id))
        for case_id, tile_id, a, b, id_a, id_b, *metrics in spatial_join_tiled(study)
    ]
    actual = [
        (*r[:3], exact.normalize_wkt(r[3]), *r[4:6], exact.normalize_wkt(r[6]), *r[7:])
        for r in rows
    ]
    assert_same_rows(actual, expected)


def join_prepared_datasets(study):
    for (case_id, _, _), left, right in dataset_pairs(study.of(BASIN, NEW)):
        for (
            predicate
        ) in "intersects adjacent touches crosses contains within equals overlaps".split():
            matched_ids = [
                a.line_id for a, _, _ in related_pairs(left, right, predicate)
            ]
            yield case_id, predicate, len(matched_ids), len(set(matched_ids))


def join_box_candidates(study):
    for a, b in box_pairs(study.of(OLD), study.of(NEW)):
        width, height = (
            min(a.box[i + 2], b.box[i + 2]) - max(a.box[i], b.box[i]) for i in (0, 1)
        )
        yield *_pair_ids(a, b), width * height, exact.bounding_box(
            [a.box, b.box]
        ) == a.box, a.box == b.box


def join_touches(study):
    return [
        _pair_ids(a, b)
        for a, b, _ in related_pairs(study.of(OLD), study.of(NEW), "touches")
    ]


def join_overlaps(study):
    for a, b, r in related_pairs(study.of(OLD), study.of(NEW), "overlaps"):
        yield *_pair_ids(
            a, b
        ), r.shared, r.a.area - r.shared, r.b.area - r.shared, r.jaccard


def join_equals(study):
    return [
        (*_pair_ids(a, b), r.shared)
        for a, b, r in related_pairs(study.of(OLD), study.of(NEW), "equals")
    ]


def join_within(study):
    for a, b, r in related_pairs(study.of(BASIN), study.of(OLD), "within"):
        yield *_pair_ids(a, b), r.a.area, r.b.area, r.jaccard


def join_disjoint(study):
    for a, b, r in related_pairs(study.of(OLD), study.of(NEW), "disjoint"):
        yield *_pair_ids(a, b), exact.distance(r.a, r.b)


def join_within_distance(study):
    for a, b in box_pairs(study.of(OLD), study.of(NEW), margin=16):
        if round(distance := exact.distance(a.shape, b.shape), 6) <= 15:
            yield *_pair_ids(a, b), distance


def self_join_intersects(study):
    for algo in {o.algo for o in study.objects}:
        for a, b, r in related_pairs(study.of(algo), study.of(algo)):
            if a is not b:
                yield algo, *_pair_ids(a, b), r.shared, r.jaccard


def join_projected_fields(study):
    for d, o in meeting(study.detections, study.of(OLD)):
        projected = (field(d.line, position - 1, "|") for position in (3, 1, 5))
        left_fields = "\t".join(text for text in projected if text is not None)
        yield d.detection_id, o.line_id, left_fields, field(o.line, 0)


def join_contains(study):
    pairs = related_pairs(study.regions, study.objects, "contains")
    return [(region.region_id, o.line_id, o.case_id, o.algo) for region, o, _ in pairs]


def join_crosses(study):
    pairs = related_pairs(study.traces, study.objects, "crosses")
    return [(trace.trace_id, o.line_id, o.case_id, o.algo) for trace, o, _ in pairs]


def join_adjacent(study):
    for a, b, r in related_pairs(study.regions, study.regions):
        if a.region_id < b.region_id:
            yield a.case_id, a.region_id, b.region_id, r.shared, r.jaccard


def join_crossing_traces(study):
    pairs = related_pairs(study.traces, study.traces, "crosses")
    return [
        (a.case_id, a.trace_id, b.trace_id)
        for a, b, _ in pairs
        if a.trace_id < b.trace_id
    ]


def join_marks_to_regions(study):
    for mark, region in meeting(study.marks, study.regions):
        location = exact.place(mark.shape.points[0], region.shape)
        yield mark.mark_id, region.region_id, mark.case_id, location == "boundary"


def _box_distance(a, b):
    return math.hypot(*(max(a[i] - b[i + 2], b[i] - a[i + 2], 0) for i in (0, 1)))


def nearest(probe, targets, k, id_field="line_id"):
    """Return (id, distance) for the k nearest targets, pruning only by bounding box distance."""
    top_k = []
    for target in sorted(
        targets, key=lambda target: _box_distance(probe.box, target.box)
    ):
        if (
            len(top_k) == k
            and _box_distance(probe.box, target.box) > top_k[-1][0] + 1e-3
        ):
            break
        distance = exact.distance(probe.shape, target.shape)
        top_k = sorted(
            [*top_k, (round(distance, 6), getattr(target, id_field), distance)]
        )[:k]
    return [entry[1:] for entry in top_k]


def neighbours(probes, targets, k):
    cases = by_case(targets)
    for a in probes:
        matches = nearest(a, [b for b in cases[a.case_id] if b is not a], k)
        yield from (
            (a.case_id, a.line_id, rank, *entry)
            for rank, entry in enumerate(matches, 1)
        )


def knn_join(study):
    return neighbours(study.of(OLD), study.of(NEW), 5)


def knn_join_bounded(study):
    return [
        row
        for row in neighbours(study.of(BASIN), study.of(OLD), 5)
        if round(row[-1], 6) < 25
    ]


def knn_self_join(study):
    rows = list(neighbours(study.of(OLD), study.of(OLD), 5))
    edges = {(row[1], row[3]) for row in rows}
    return [(*row, (row[3], row[1]) in edges) for row in rows]


def _is_within_box(o, box):
    return exact.bounding_box([o.box, box]) == box


def range_window(study):
    window = exact.rectangle(1080, 1080, 1592, 1464)
    for o in study.objects:
        if exact.meets(o.shape, window):
            is_within = _is_within_box(o, window.box)
            yield o.line_id, o.algo, o.case_id, field(
                o.line, 0
            ), o.shape.area, is_within


def window_matches(study):
    """Yield each valid window with the objects it intersects."""
    cases = by_case(study.objects)
    for w in {row.window_id: row for row in study.table("view_windows")}.values():
        box = w.minx, w.miny, w.maxx, w.maxy
        if None in (w.case_id, w.algo, *box) or not all(map(math.isfinite, box)):
            continue
        if w.minx <= w.maxx and w.miny <= w.maxy:
            shape = exact.rectangle(*box)
            matches = [
                o
                for o in cases[w.case_id]
                if o.algo == w.algo and exact.meets(o.shape, shape)
            ]
            yield SimpleNamespace(**vars(w), box=box), matches


def range_window_batch(study):
    for window, objects in window_matches(study):
        yield from (
            (window.window_id, o.line_id, _is_within_box(o, window.box))
            for o in objects
        )
