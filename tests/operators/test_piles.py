"""On hotspots of distinct shapes, results match brute force and exact comparisons scale linearly."""

import math
import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col

from tests.operators.test_search import brute_force_knn
from tests.support import exact
from tests.support.frames import create_objects_df, create_shapes_df
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.analysis.fusion import fuse_by_majority_vote
from tilewright.analysis.groups import with_components
from tilewright.analysis.suppression import suppress_overlaps
from tilewright.operators import spatial_join
from tilewright.operators.knn import knn_join
from tilewright.workspace import materialize


def pile(rng, count: int, x: float = 0, y: float = 0, jitter: int = 4) -> list:
    """Generate a hotspot of similarly sized, randomly jittered triangles near (x, y)."""

    def make_triangle():
        corners = (x, y), (x + 20, y), (x, y + 20)
        ring = [
            tuple(coord + rng.randrange(16 * jitter) / 16 for coord in corner)
            for corner in corners
        ]
        return exact.polygon([*ring, ring[0]])

    return [make_triangle() for _ in range(count)]


def make_neighbouring_hotspots(seed: int) -> list:
    """Generate overlapping, barely intersecting and disjoint hotspots, plus scattered shapes."""
    rng = random.Random(seed)
    shapes = (
        pile(rng, 40)
        + pile(rng, 30, 11, 11, 3)
        + pile(rng, 30, 6, 0)
        + pile(rng, 30, 50, 0)
    )
    shapes += [
        pile(rng, 1, rng.randrange(-60, 110), rng.randrange(-60, 90))[0]
        for _ in range(15)
    ]
    return rng.sample(shapes, len(shapes))


def table(spark, shapes):
    scores = [index * 7 % 11 / 11 for index in range(len(shapes))]
    df = create_shapes_df(spark, shapes, score=scores, case_id=["c"] * len(shapes))
    return materialize(
        df.withColumns(dict.fromkeys(["line_id", "detection_id"], col("id")))
    )


def jaccard(a, b):
    return (
        round(exact.relation(a, b).jaccard, 9)
        if exact.boxes_intersect(a.box, b.box)
        else 0
    )


def count_comparisons(spark, monkeypatch, function_name: str):
    """Patch an exact geometry function and return an accumulator counting the pairs it evaluates."""
    calls = spark.sparkContext.accumulator(0)
    original_fn = getattr(spatial_join, function_name)

    @arrow_udf("binary")
    def count_rows(wkb: pa.Array) -> pa.Array:
        calls.add(len(wkb))
        return wkb

    monkeypatch.setattr(
        spatial_join,
        function_name,
        lambda a, b, **kwargs: original_fn(count_rows(a), b, **kwargs),
    )
    return calls


@pytest.fixture
def small_fronts(monkeypatch):
    monkeypatch.setattr("tilewright.operators.piles.FRONT_SIZE", 2)
    monkeypatch.setattr("tilewright.operators.knn._WAVE_GROWTH", 2)
    monkeypatch.setattr("tilewright.operators.knn._LARGEST_WAVE", 8)


@pytest.mark.parametrize("limit", [math.inf, 3])
def test_knn_join_matches_brute_force_in_and_near_hotspots(spark, small_fronts, limit):
    probes = make_neighbouring_hotspots(1)[:40]
    targets = make_neighbouring_hotspots(2)
    probes += pile(random.Random(3), 5, 25, 0) + pile(random.Random(3), 5, 500, 0)
    result_df = knn_join(
        table(spark, probes), table(spark, targets), 2, ("id", "id"), (), limit
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_knn(probes, targets, 2, limit)
    )


@pytest.mark.parametrize("threshold", [0, 0.8])
def test_components_connect_through_low_ranked_hotspot_members(
    spark, small_fronts, threshold
):
    shapes = make_neighbouring_hotspots(4)
    labels = list(range(len(shapes)))
    for i, j in combinations(range(len(shapes)), 2):
        if labels[i] != labels[j] and jaccard(shapes[i], shapes[j]) > threshold:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    result_df = with_components(
        table(spark, shapes), col("jaccard") > threshold, statistics=True
    )
    assert_same_rows(
        collect_rows(result_df.select("id", "component_id")), list(enumerate(labels))
    )


def test_suppression_matches_brute_force_in_hotspots(spark, small_fronts):
    shapes, kept_ids, expected_rows = make_neighbouring_hotspots(5), [], []
    for i in sorted(range(len(shapes)), key=lambda i: (-(i * 7 % 11), i)):
        suppressor_id = next(
            (j for j in kept_ids if jaccard(shapes[j], shapes[i]) > 0.7), None
        )
        kept_ids += [i] if suppressor_id is None else []
        expected_rows.append((i, "c", suppressor_id is None, suppressor_id))
    assert_same_rows(
        collect_rows(suppress_overlaps(table(spark, shapes), 0.7)), expected_rows
    )


@pytest.mark.parametrize(
    "function, operator",
    [
        ("st_distance", lambda df: knn_join(df, df, 5, ("id", "id"))),
        ("st_relate", lambda df: with_components(df, col("interiors_meet"), False)),
        ("st_relate", lambda df: suppress_overlaps(df, 0.5)),
    ],
    ids=["nearest", "components", "suppression"],
)
def test_comparisons_scale_linearly_with_hotspot_size(
    spark, monkeypatch, function, operator
):
    calls = count_comparisons(spark, monkeypatch, function)
    counts = []
    for size in 1000, 2000:
        collect_rows(operator(table(spark, pile(random.Random(6), size, 4, 4))))
        counts.append(calls.value - sum(counts))
    assert counts[0] < 50 * 1000
    assert counts[1] < 2.3 * counts[0]


def test_jaccard_bound_prunes_comparisons_without_dropping_matches(spark, monkeypatch):
    shapes = make_neighbouring_hotspots(7)[:60]
    calls = count_comparisons(spark, monkeypatch, "st_relate")
    df = table(spark, shapes)
    prefilter = spatial_join.jaccard_may_exceed(0.5)
    pairs_df = spatial_join.spatial_join(
        df, df, where=spatial_join.is_canonical_pair("id") & prefilter
    )
    actual_rows = collect_rows(
        pairs_df.filter("round(jaccard, 9) > 0.5").select("id_a", "id_b")
    )
    candidates = [
        (i, j)
        for i, j in combinations(range(len(shapes)), 2)
        if exact.boxes_intersect(shapes[i].box, shapes[j].box)
    ]
    assert_same_rows(
        actual_rows,
        [(i, j) for i, j in candidates if jaccard(shapes[i], shapes[j]) > 0.5],
    )
    assert 0 < len(actual_rows) <= calls.value < 0.8 * len(candidates)


def test_fusion_compares_only_candidates_for_the_same_nucleus(spark, monkeypatch):
    calls = count_comparisons(spark, monkeypatch, "st_relate")
    squares = [exact.rectangle(x, 0, x + 10, 10) for x in range(0, 160, 8)]
    rows = [(algo, "c", square) for square in squares for algo in "ab"]
    rows += [("a", "c", squares[0])] * 40
    fused_df = fuse_by_majority_vote(materialize(create_objects_df(spark, rows)))
    actual_rows = collect_rows(
        fused_df.select("nucleus_id", "outlines", "sources", "support", "area")
    )
    expected_rows = [
        (2 * i, 2 if i else 42, "a:1.0,b:1.0", 1.0, 100.0) for i in range(len(squares))
    ]
    assert_same_rows(actual_rows, expected_rows)
    # Copies of the first square are deduplicated, so they need no comparison.
    assert calls.value == len(squares) - 1
