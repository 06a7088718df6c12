"""Test k-nearest-neighbour joins and range queries against brute-force results."""

import math
import random

import pytest

from tests.support import exact
from tests.support.frames import get_physical_plan, create_shapes_df
from tests.support.random_shapes import random_scattered_shapes, scale_and_translate
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.functions.predicates import PREDICATES
from tilewright.operators.knn import knn_join, knn_self_join
from tilewright.operators.range_query import range_query


def make_skewed_shapes(rng, kinds) -> list:
    """Generate a dense cluster, a sparse background, distant outliers and duplicates of one shape."""
    shapes = random_scattered_shapes(rng, 40, kinds, 10) + random_scattered_shapes(
        rng, 25, kinds, 2000
    )
    return shapes + random_scattered_shapes(rng, 3, kinds, 10**7) + shapes[:1] * 12


def brute_force_knn(probes, targets, k, max_distance=math.inf, skip_own=False) -> list:
    rows = []
    for i, probe in enumerate(probes):
        candidates = (j for j in range(len(targets)) if not (skip_own and i == j))
        ranking = sorted(
            (round(exact.distance(probe, targets[j]), 6), j) for j in candidates
        )
        neighbours = [j for distance, j in ranking[:k] if distance < max_distance]
        rows += [
            (i, rank, j, exact.distance(probe, targets[j]))
            for rank, j in enumerate(neighbours, 1)
        ]
    return rows


@pytest.mark.parametrize(
    "kinds, k, limit",
    [
        (exact.GEOMETRY_KINDS, 3, math.inf),
        (["POINT"], 1, math.inf),
        (exact.GEOMETRY_KINDS, 4, 700),
    ],
    ids=["mixed", "points", "long_limit"],
)
def test_knn_join_matches_brute_force_on_skewed_data(spark, any_scale, kinds, k, limit):
    rng = random.Random(12)
    probes = make_skewed_shapes(rng, kinds)
    targets = make_skewed_shapes(rng, kinds)
    input_dfs = create_shapes_df(spark, probes), create_shapes_df(spark, targets)
    result_df = knn_join(*input_dfs, k, ("id", "id"), max_distance=limit)
    assert_same_rows(
        collect_rows(result_df), brute_force_knn(probes, targets, k, limit)
    )


def test_max_distance_is_exclusive(spark):
    square = exact.rectangle(0, 0, 4, 4)
    targets_df = create_shapes_df(
        spark, [scale_and_translate(square, dx=dx) for dx in (6, 7, 8)]
    )
    result_df = knn_join(
        create_shapes_df(spark, [square]), targets_df, 5, ("id", "id"), max_distance=3
    )
    assert collect_rows(result_df) == [(0, 1, 0, 2.0)]


@pytest.mark.parametrize("target_count", [0, 1, 2])
def test_knn_join_handles_fewer_than_k_targets(spark, target_count):
    points = [exact.rectangle(x, 0, x, 0) for x in (0, 5, 9)]
    points_df = create_shapes_df(spark, points)
    result_df = knn_join(
        points_df, points_df.filter(f"id < {target_count}"), 4, ("id", "id")
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_knn(points, points[:target_count], 4)
    )


def test_knn_self_join_flags_mutual_neighbours(spark):
    shapes = make_skewed_shapes(random.Random(13), exact.GEOMETRY_KINDS)
    expected_rows = brute_force_knn(shapes, shapes, 2, skip_own=True)
    edges = {(i, j) for i, _, j, _ in expected_rows}
    result_df = knn_self_join(create_shapes_df(spark, shapes), 2, "id")
    assert_same_rows(
        collect_rows(result_df),
        [(*row, (row[2], row[0]) in edges) for row in expected_rows],
    )


@pytest.mark.parametrize("k, limit", [(0, 1), (1, -1), (1, math.nan)])
def test_knn_join_rejects_invalid_arguments(spark, k, limit):
    shapes_df = create_shapes_df(spark, [exact.rectangle(0, 0, 1, 1)])
    with pytest.raises(ValueError):
        knn_join(shapes_df, shapes_df, k, ("id", "id"), max_distance=limit)


@pytest.mark.parametrize("window", [(0, 0, 5, 5), (2, -3, 2, 6), (1, 1, 1, 1)], ids=str)
def test_range_query_matches_brute_force_for_every_predicate(spark, window):
    window_shape = exact.rectangle(*window)
    shapes = [window_shape, *random_scattered_shapes(random.Random(14), 150, span=5)]
    shapes_df = create_shapes_df(spark, shapes)
    for predicate in PREDICATES:
        expected_rows = [
            (i,)
            for i, s in enumerate(shapes)
            if exact.relation(s, window_shape).holds(predicate)
        ]
        assert_same_rows(
            collect_rows(range_query(shapes_df, window, predicate).select("id")),
            expected_rows,
        )


def test_range_query_pushes_down_window_filter_without_shuffle(spark, tmp_path):
    create_shapes_df(spark, [exact.rectangle(0, 0, 1, 1)]).write.parquet(
        f"{tmp_path}/shapes"
    )
    plan = get_physical_plan(
        range_query(spark.read.parquet(f"{tmp_path}/shapes"), (0, 0, 7, 9))
    )
    assert "LessThanOrEqual(minx,7.0)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "window", [(1, 0, 0, 1), (0, 0, math.nan, 1), (0, 0, math.inf, 1)]
)
def test_range_query_rejects_invalid_windows(spark, window):
    with pytest.raises(ValueError, match="not a window"):
        range_query(create_shapes_df(spark, [exact.rectangle(0, 0, 1, 1)]), window)
