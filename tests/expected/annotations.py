"""Expected results for queries on regions, traces and marks."""

import cmath
import math
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

from tests.expected.joins import nearest
from tests.expected.tiles import extent
from tests.support import exact
from tests.support.rows import assert_same_rows, close, group_by
from tests.support.study import OLD, by_case, meeting, related_pairs, shapes

# Area error allowed in a computed polygon because its intersection points are rounded to doubles.
_AREA_TOLERANCE = 1e-6


def parse_and_validate_polygon(wkt, area):
    """Parse ``wkt``, assert that it is a valid polygon with the given area, and return it."""
    shape = exact.usable(exact.parse_wkt(wkt))
    assert shape, wkt
    assert close(area, shape.area)
    return shape


def check_dissolve_regions(study, rows):
    groups = group_by(
        study.regions, lambda region: (region.case_id, region.tissue_type)
    )
    expected = [
        (*key, len(members), *extent(members)) for key, members in groups.items()
    ]
    assert_same_rows([(*row[:3], *row[4:8]) for row in rows], expected)
    for case_id, tissue_type, _, area, *box, wkt in rows:
        union = parse_and_validate_polygon(wkt, area)
        area_a, area_b, overlap = exact.layer_overlap_areas(
            [union], shapes(groups[case_id, tissue_type])
        )
        assert (
            area_a + area_b - 2 * overlap < _AREA_TOLERANCE and list(union.box) == box
        )


def check_clip_objects_to_regions(study, rows):
    pairs = related_pairs(study.regions, study.of(OLD))
    pairs = {
        (region.region_id, o.line_id, o.case_id): r
        for region, o, r in pairs
        if r.shared
    }
    expected = [(*key, r.shared, r.shared / r.b.area) for key, r in pairs.items()]
    assert_same_rows([row[:-1] for row in rows], expected)
    for *key, area, _, wkt in rows:
        clipped = parse_and_validate_polygon(wkt, area)
        relation = pairs[tuple(key)]
        overlap = exact.areas_by_cover([clipped, relation.a, relation.b])[
            frozenset([0, 1, 2])
        ]
        assert clipped.area - overlap < _AREA_TOLERANCE


def check_buffer_traces(study, rows):
    traces = {trace.trace_id: trace for trace in study.traces}
    assert_same_rows(
        [row[:2] for row in rows], [(t.trace_id, t.case_id) for t in traces.values()]
    )
    for trace_id, _, area, wkt in rows:
        buffer, line = parse_and_validate_polygon(wkt, area), traces[trace_id].shape
        midpoints = [((p[0] + q[0]) / 2, (p[1] + q[1]) / 2) for p, q in buffer.segments]
        for point in buffer.points + midpoints:
            assert 19.9 < exact.distance_to_linework(point, line) < 20.001
        for i, (x, y) in enumerate(line.points):
            offset = cmath.rect(19.8, i * math.e)
            assert exact.place((x + offset.real, y + offset.imag), buffer) == "interior"


def objects_outside_regions(study):
    matched_ids = {o.line_id for o, _ in meeting(study.objects, study.regions)}
    regions = by_case(study.regions)
    for o in study.objects:
        if o.line_id not in matched_ids:
            yield o.line_id, o.algo, o.case_id, len(regions[o.case_id])


def nearest_margin(study):
    margins = by_case(trace for trace in study.traces if trace.trace_type == "margin")
    for o in study.of(OLD):
        matches = nearest(o, margins[o.case_id], 1, "trace_id") or [(None, None)]
        yield o.line_id, o.case_id, *matches[0]


def margin_infiltration(study):
    margins = by_case(trace for trace in study.traces if trace.trace_type == "margin")
    bands = defaultdict(Counter)
    for mark in study.marks:
        if mark.cell_type is not None:
            for _, distance in nearest(mark, margins[mark.case_id], 1, "trace_id"):
                bands[round(distance, 6) // 50 * 50][mark.cell_type] += 1
    for start, counts in bands.items():
        yield from (
            (cell_type, start, n, n / counts.total()) for cell_type, n in counts.items()
        )


def objects_by_region(study) -> dict:
    region_objects = defaultdict(list)
    for o, region in meeting(study.of(OLD), study.regions):
        region_objects[region.region_id].append(o)
    return region_objects


def region_cell_density(study):
    region_objects = objects_by_region(study)
    for region in study.regions:
        objects = region_objects[region.region_id]
        area, _, covered_area = exact.layer_overlap_areas(
            [region.shape], shapes(objects)
        )
        metrics = area, len(objects), len(objects) * 10**6 / area, covered_area / area
        yield region.region_id, region.case_id, region.tissue_type, *metrics


def mark_recall(study):
    hits = {(mark.mark_id, o.algo) for mark, o in meeting(study.marks, study.objects)}
    marks = by_case(study.marks)
    outcomes = defaultdict(list)
    for algo, case_id in {(o.algo, o.case_id) for o in study.objects}:
        for mark in marks[case_id]:
            outcomes[algo, mark.cell_type].append((mark.mark_id, algo) in hits)
    return [
        (*key, len(hit), sum(hit), sum(hit) / len(hit)) for key, hit in outcomes.items()
    ]


def annotator_agreement(study):
    labelled = (r for r in study.regions if None not in (r.annotator, r.tissue_type))
    for key, regions in group_by(
        labelled, lambda r: (r.case_id, r.tissue_type)
    ).items():
        by_annotator = group_by(regions, lambda region: region.annotator)
        for pair in combinations(sorted(by_annotator), 2):
            a, b, overlap = exact.layer_overlap_areas(
                *(shapes(by_annotator[name]) for name in pair)
            )
            yield *key, *pair, a, b, overlap, 2 * overlap / (a + b)


def cell_colocalization(study):
    for case_id, marks in by_case(
        m for m in study.marks if m.cell_type is not None
    ).items():
        counts = Counter(m.cell_type for m in marks)
        n_ordered_pairs = len(marks) * (len(marks) - 1)
        for radius in 25, 50, 100, 200:
            observed = Counter(
                tuple(sorted((a.cell_type, b.cell_type)))
                for a, b in combinations(marks, 2)
                if round(math.dist(a.box[:2], b.box[:2]), 6) <= radius
            )
            for a, b in combinations_with_replacement(sorted(counts), 2):
                n_type_pairs = counts[a] * (counts[a] - 1 if a == b else 2 * counts[b])
                expected = observed.total() * n_type_pairs / max(n_ordered_pairs, 1)
                enrichment = observed[a, b] / expected if expected else None
                yield case_id, radius, a, b, counts[a], counts[b], observed[
                    a, b
                ], expected, enrichment
