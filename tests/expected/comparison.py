"""Expected results for agreement, matching and clustering queries."""

import math
from collections import defaultdict

from tests.expected.annotations import parse_and_validate_polygon
from tests.support import exact
from tests.support.graphs import components
from tests.support.rows import assert_same_rows, group_by, mean
from tests.support.study import (
    BASIN,
    NEW,
    OLD,
    box_pairs,
    by_case,
    dataset_pairs,
    meeting,
    related_pairs,
    shapes,
)


def dissolved_area(study):
    for key, objects in group_by(study.objects, lambda o: (o.algo, o.case_id)).items():
        union_area = sum(exact.areas_by_cover(shapes(objects)).values())
        yield *key, len(objects), sum(o.shape.area for o in objects), union_area


def slide_agreement(study):
    for key, left, right in dataset_pairs(study.objects):
        a, b, overlap = exact.layer_overlap_areas(shapes(left), shapes(right))
        yield *key, a, b, overlap, overlap / (a + b - overlap), 2 * overlap / (a + b)


def consensus_area(study):
    for case_id, objects in by_case(study.objects).items():
        layers = {
            algo: shapes(objs)
            for algo, objs in group_by(objects, lambda o: o.algo).items()
        }
        areas = exact.areas_by_layers(layers)
        for min_votes in range(1, len(layers) + 1):
            area = sum(area for algos, area in areas.items() if len(algos) >= min_votes)
            yield case_id, min_votes, area, area / sum(areas.values())


def _candidates(study, left_algo=OLD, right_algo=NEW):
    """Return the pairs with a nonzero intersection area, by descending Jaccard score."""
    pairs = [
        pair
        for pair in related_pairs(study.of(left_algo), study.of(right_algo))
        if pair[2].shared
    ]
    return sorted(
        pairs, key=lambda p: (-round(p[2].jaccard, 9), p[0].line_id, p[1].line_id)
    )


def best_match(study, left_algo=OLD, right_algo=NEW):
    candidates = group_by(
        _candidates(study, left_algo, right_algo), lambda pair: pair[0].line_id
    )
    for a in study.of(left_algo):
        matches = [
            (b.line_id, relation.jaccard) for _, b, relation in candidates[a.line_id]
        ]
        yield a.case_id, a.line_id, len(matches), *(
            matches[0] if matches else (None, 0)
        )


def one_to_one_matching(study):
    matched_ids = set()
    for a, b, relation in _candidates(study):
        if matched_ids.isdisjoint([a.line_id, b.line_id]):
            matched_ids |= {a.line_id, b.line_id}
            yield a.case_id, a.line_id, b.line_id, relation.jaccard


def panoptic_quality(study):
    matches = group_by(one_to_one_matching(study), lambda row: row[0])
    for (case_id, _, _), old, new in dataset_pairs(study.of(OLD, NEW)):
        scores = [row[-1] for row in matches[case_id] if round(row[-1], 9) > 0.5]
        mean_jaccard = mean(scores, 0)
        f1 = 2 * len(scores) / (len(old) + len(new))
        yield case_id, len(old), len(new), len(
            scores
        ), mean_jaccard, f1, mean_jaccard * f1


def segmentation_errors(study):
    overlap_ratios = defaultdict(list)
    for a, b, relation in _candidates(study):
        for obj, other in (a, b), (b, a):
            overlap_ratios[obj.line_id].append(
                round(relation.shared / other.shape.area, 9)
            )
    for _, old, new in dataset_pairs(study.of(OLD, NEW)):
        for objects, no_match_error, multi_match_error in (old, "missed", "split"), (
            new,
            "spurious",
            "merged",
        ):
            for o in objects:
                n_overlaps = len(overlap_ratios[o.line_id])
                n_fragments = sum(r > 0.5 for r in overlap_ratios[o.line_id])
                if not n_overlaps or n_fragments >= 2:
                    error = multi_match_error if n_overlaps else no_match_error
                    yield o.line_id, o.algo, o.case_id, error, n_overlaps, n_fragments


def detection_scores(study):
    for key, left, right in dataset_pairs(study.objects):
        for threshold_pct in 50, 75, 90:
            pairs = [
                p
                for p in related_pairs(left, right)
                if round(p[2].jaccard, 9) > threshold_pct / 100
            ]
            match_counts = [
                len({pair[side].line_id for pair in pairs}) for side in (0, 1)
            ]
            recall = match_counts[0] / len(left)
            precision = match_counts[1] / len(right)
            f1 = 2 * recall * precision / (recall + precision) if pairs else 0
            yield *key, threshold_pct, len(left), len(
                right
            ), *match_counts, recall, precision, f1


def _confidence_sort_key(detection):
    return detection.score is None, -(detection.score or 0), detection.detection_id


def suppress_duplicate_detections(study):
    pairs = related_pairs(study.detections, study.detections)
    conflicts = {
        (a.detection_id, b.detection_id)
        for a, b, r in pairs
        if round(r.jaccard, 9) > 0.5
    }
    kept_ids = []
    for d in sorted(study.detections, key=_confidence_sort_key):
        suppressed_by = next(
            (other for other in kept_ids if (other, d.detection_id) in conflicts), None
        )
        if suppressed_by is None:
            kept_ids.append(d.detection_id)
        yield d.detection_id, d.case_id, suppressed_by is None, suppressed_by


def _jaccard_scores(study) -> dict:
    pairs = {key: related_pairs(a, b) for key, a, b in dataset_pairs(study.objects)}
    return {
        key: sorted(r.jaccard for _, _, r in group)
        for key, group in pairs.items()
        if group
    }


def check_approx_jaccard_quantiles(study, rows):
    scores = _jaccard_scores(study)
    assert_same_rows(
        [row[:4] for row in rows], [(*key, len(s)) for key, s in scores.items()]
    )
    for row in rows:
        assert row[4] <= row[5] <= row[6]
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            ranks = (
                n for n, s in enumerate(scores[row[:3]], 1) if abs(s - estimate) <= 1e-6
            )
            assert any(abs(rank - quantile * row[3]) <= 1 for rank in ranks)


def cohort_agreement(study):
    cohorts = defaultdict(lambda: defaultdict(list))
    for (case_id, *algos), scores in _jaccard_scores(study).items():
        if case_id in study.cohorts:
            cohorts[study.cohorts[case_id]][tuple(algos)].append(mean(scores))
    for cohort, pairs in cohorts.items():
        ranking = sorted(
            pairs.items(), key=lambda entry: (-round(mean(entry[1]), 9), entry[0])
        )
        for rank, (algos, scores) in enumerate(ranking, 1):
            yield cohort, *algos, len(scores), mean(scores), min(scores), max(
                scores
            ), rank


def agreement_by_tissue(study):
    object_regions = defaultdict(set)
    relations = defaultdict(list)
    for o, region in meeting(study.objects, study.regions):
        if region.tissue_type is not None:
            object_regions[o.line_id].add((region.region_id, region.tissue_type))
    for (_, *algos), left, right in dataset_pairs(study.objects):
        for a, b, relation in related_pairs(left, right):
            tissues = {
                tissue
                for _, tissue in object_regions[a.line_id] & object_regions[b.line_id]
            }
            for tissue in tissues or [None]:
                relations[*algos, tissue].append(relation)
    for key, group in relations.items():
        yield *key, len(group), mean(r.jaccard for r in group), mean(
            r.dice for r in group
        )


def _group_by_component(study, is_connected) -> dict:
    pairs = related_pairs(study.objects, study.objects)
    edges = (
        (a.line_id, b.line_id) for a, b, relation in pairs if is_connected(relation)
    )
    component_ids = components([o.line_id for o in study.objects], edges)
    return group_by(study.objects, lambda o: component_ids[o.line_id])


def overlap_components(study):
    for component_id, members in _group_by_component(study, lambda r: r.shared).items():
        n_algos = len({o.algo for o in members})
        yield from (
            (o.line_id, o.case_id, component_id, len(members), n_algos) for o in members
        )


def density_clusters(study):
    neighbours = defaultdict(list)
    for a, b in box_pairs(study.of(OLD), study.of(OLD), margin=40):
        if math.dist(a.shape.centre, b.shape.centre) <= 40:
            neighbours[a.line_id].append(b.line_id)
    core_ids = {line_id for line_id, others in neighbours.items() if len(others) >= 5}
    labels = components(
        core_ids, ((a, b) for a in core_ids for b in neighbours[a] if b in core_ids)
    )
    for o in study.of(OLD):
        label = min(
            (labels[other] for other in neighbours[o.line_id] if other in core_ids),
            default=None,
        )
        role = (
            "core" if o.line_id in core_ids else "noise" if label is None else "border"
        )
        yield o.line_id, o.case_id, role, label


def align_datasets(study):
    for (case_id, _, _), moving, fixed in dataset_pairs(study.of(BASIN, OLD)):
        shift, offsets = 0j, {}
        for _ in range(5):
            offsets = defaultdict(list)
            for a, b in box_pairs(moving, fixed, margin=abs(shift) + 11):
                offset = complex(*b.shape.centre) - complex(*a.shape.centre)
                if (distance := round(abs(offset - shift), 6)) <= 10:
                    offsets[a.line_id].append((distance, b.line_id, offset))
            if offsets:
                shift = sum(
                    min(candidates)[2] for candidates in offsets.values()
                ) / len(offsets)
        yield case_id, shift.real, shift.imag, len(offsets)


def _pooled_dice(study) -> dict:
    return {
        pair: float(2 * sum(s[5] for s in slides) / sum(s[3] + s[4] for s in slides))
        for pair, slides in group_by(
            slide_agreement(study), lambda row: row[1:3]
        ).items()
    }


def check_algorithm_reliability(study, rows):
    """Assert that perturbing one reliability never makes the products fit the Dice scores better."""
    by_algo = group_by(study.objects, lambda o: o.algo)
    expected = [(algo, len(by_case(objs)), len(objs)) for algo, objs in by_algo.items()]
    assert_same_rows([row[:3] for row in rows], expected)
    scores = _pooled_dice(study)

    def squared_error(values):
        return sum(
            (values[a] * values[b] - score) ** 2 for (a, b), score in scores.items()
        )

    fitted = {row[0]: row[3] for row in rows}
    for algo, value in fitted.items():
        for perturbed in max(value - 0.01, 0), min(value + 0.01, 1):
            assert squared_error(fitted) <= squared_error(fitted | {algo: perturbed})


def _vote_weights(study) -> dict:
    """Fit reliabilities by damped fixed-point iteration and return them scaled by 1000."""
    pairwise_dice = defaultdict(dict)
    for (a, b), score in _pooled_dice(study).items():
        pairwise_dice[a][b] = pairwise_dice[b][a] = score
    reliabilities = {o.algo: 0.5 for o in study.objects}
    for _ in range(200):
        prev = dict(reliabilities)
        for algo, scores in pairwise_dice.items():
            optimum = sum(s * prev[p] for p, s in scores.items()) / sum(
                prev[p] ** 2 for p in scores
            )
            reliabilities[algo] = min(max((prev[algo] + optimum) / 2, 0.001), 1)
    return {algo: round(1000 * value) for algo, value in reliabilities.items()}


def check_fuse_segmentations(study, rows):
    nuclei = _group_by_component(study, lambda r: round(r.jaccard, 9) > 0.5)
    sources = (source.rsplit(":", 1) for row in rows for source in row[3].split(","))
    weights = _vote_weights(study)
    assert all(
        weights[algo] == round(1000 * float(reliability))
        for algo, reliability in sources
    )
    case_algos = {
        case_id: {o.algo for o in objs}
        for case_id, objs in by_case(study.objects).items()
    }

    def vote_share(algos, case_id):
        return sum(weights[algo] for algo in algos) / sum(
            weights[algo] for algo in case_algos[case_id]
        )

    expected = []
    for nucleus_id, members in nuclei.items():
        case_id, layers = members[0].case_id, group_by(members, lambda o: o.algo)
        areas = exact.areas_by_layers(
            {algo: shapes(objs) for algo, objs in layers.items()}
        )
        if area := sum(
            area for algos, area in areas.items() if vote_share(algos, case_id) > 0.5
        ):
            expected.append(
                (case_id, nucleus_id, len(members), vote_share(layers, case_id), area)
            )
    assert_same_rows([(*row[:3], *row[4:6]) for row in rows], expected)
    for *_, area, wkt in rows:
        parse_and_validate_polygon(wkt, area)
