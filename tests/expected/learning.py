"""Checks for ML queries: exact labels and counts, plus held-out quality given enough data."""

import math
import statistics
from collections import Counter

import numpy as np

from tests.expected.annotations import objects_by_region
from tests.expected.comparison import best_match
from tests.expected.loading import circularity
from tests.support.rows import assert_same_rows, mean
from tests.support.study import BASIN, OLD, meeting


def _check_predictions(rows, enough, margin):
    """Validate predictions given as (case ID, true label, predicted label) rows.

    With at least ``enough`` labelled rows, accuracy must beat the majority class by ``margin``.
    """
    labelled = [row for row in rows if row[1] is not None]
    case_labels = {row[:2] for row in labelled}
    for case_id, predicted in {(row[0], row[2]) for row in rows}:
        assert predicted in (
            {label for other, label in case_labels if other != case_id} or {None}
        )
    if len(labelled) >= enough:
        baseline = max(Counter(row[1] for row in labelled).values()) / len(labelled)
        assert (
            mean(label == predicted for _, label, predicted in labelled)
            >= baseline + margin
        )


def check_classify_cell_types(study, rows):
    labels = {}
    for mark, o in sorted(
        meeting(study.marks, study.of(OLD)), key=lambda pair: pair[0].mark_id
    ):
        if mark.cell_type is not None:
            labels.setdefault(o.line_id, mark.cell_type)
    expected = [(o.line_id, o.case_id, labels.get(o.line_id)) for o in study.of(OLD)]
    assert_same_rows([row[:3] for row in rows], expected)
    _check_predictions([row[1:] for row in rows], enough=500, margin=0.25)


def check_classify_tissue_regions(study, rows):
    region_objects = objects_by_region(study)
    expected = [
        (
            region.region_id,
            region.case_id,
            region.tissue_type,
            len(region_objects[region.region_id]),
        )
        for region in study.regions
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    _check_predictions(
        [(row[1], row[2], row[4]) for row in rows], enough=100, margin=0.15
    )


def check_predict_outline_quality(study, rows):
    reference_cases = {o.case_id for o in study.of(OLD)}
    expected = [
        (line_id, case_id, score if case_id in reference_cases else None)
        for case_id, line_id, *_, score in best_match(study, BASIN, OLD)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] <= 1 for row in rows)
    labelled = [row[2:] for row in rows if row[2] is not None]
    if len(labelled) >= 1000:
        mse = mean((label - predicted) ** 2 for label, predicted in labelled)
        assert mse <= 0.85 * statistics.pvariance(label for label, _ in labelled)


def check_cluster_shapes(study, rows):
    expected = [
        (o.line_id, math.log(o.shape.area), circularity(o.shape)) for o in study.objects
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({row[1:3] for row in rows}) == len({row[1:] for row in rows})
    assert {row[3] for row in rows} <= {0, 1, 2, 3}
    if len(rows) >= 500:
        features, labels = np.array([row[1:3] for row in rows]), np.array(
            [row[3] for row in rows]
        )
        assert len(set(labels)) == 4
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array([features[labels == n].mean(axis=0) for n in range(4)])
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
        assert (
            squared_distances[np.arange(len(rows)), labels].sum()
            <= 0.45 * (features**2).sum()
        )
