"""Test bounding-box and spatial joins against brute-force pairwise comparison."""

import random
from itertools import permutations, product

import pytest
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id, when

from tests.support import exact
from tests.support.frames import create_boxes_df, get_physical_plan, create_shapes_df
from tests.support.random_shapes import random_scattered_shapes
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.functions.boxes import Box
from tilewright.functions.predicates import PREDICATES
from tilewright.operators.box_join import box_join
from tilewright.operators.spatial_join import self_join, spatial_join


def make_mixed_size_boxes(rng, count) -> list:
    lengths = [0, 0.01, 1, 2, 3, 3, 4, 4, 4, 300, 1e5, 1e15]
    boxes = []
    for _ in range(count):
        x, y = rng.randint(-32, 32), rng.randint(-32, 32)
        boxes.append((x, y - rng.choice(lengths), x + rng.choice(lengths), y))
    tiny_box_origins = (
        (rng.randrange(12) / 1024, rng.randrange(12) / 1024) for _ in range(count // 3)
    )
    return boxes + [(x, y, x + 1 / 512, y + 1 / 512) for x, y in tiny_box_origins]


@pytest.mark.parametrize("margin", [None, 2.0])
def test_box_join_returns_each_pair_once_for_mixed_sizes(spark, any_scale, margin):
    rng = random.Random(10)
    left = make_mixed_size_boxes(rng, 120)
    right = make_mixed_size_boxes(rng, 90)
    left_df, right_df = (
        create_boxes_df(spark, boxes).withColumn("plane", col("id") % 2)
        for boxes in (left, right)
    )
    expected = [
        (i, j)
        for (i, left_box), (j, right_box) in product(enumerate(left), enumerate(right))
        if i % 2 == j % 2 and exact.boxes_intersect(left_box, right_box, margin or 0)
    ]
    assert_same_rows(
        collect_rows(
            box_join(left_df, right_df, ["plane"], margin).select("id_a", "id_b")
        ),
        expected,
    )


def test_box_join_with_empty_side_preserves_schema(spark):
    boxes_df = create_boxes_df(spark, [(0, 0, 1, 1)])
    joined_df = box_join(boxes_df, boxes_df.filter("id < 0"))
    assert joined_df.dtypes == box_join(boxes_df, boxes_df).dtypes
    assert joined_df.isEmpty()


def test_large_inputs_use_sort_merge_join_without_broadcast(spark, as_if_large):
    boxes_df = create_boxes_df(spark, [(x, 0, x + 1, 1) for x in range(50)])
    plan = get_physical_plan(box_join(boxes_df, boxes_df))
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_skewed_cell_is_spread_across_partitions(spark, as_if_large):
    skewed_df = create_boxes_df(spark, [(1, 1, 2, 2)] * 64)
    partition_counts = collect_rows(
        box_join(skewed_df, skewed_df).groupBy(spark_partition_id()).count()
    )
    assert sum(count for _, count in partition_counts) == 64 * 64
    assert max(count for _, count in partition_counts) < 64 * 64 / 2


def test_skewed_cell_is_spread_even_when_small_enough_to_broadcast(spark):
    skewed_df = create_boxes_df(spark, [(1, 1, 2, 2)] * 4000).coalesce(1)
    partition_counts = collect_rows(
        box_join(skewed_df, skewed_df).groupBy(spark_partition_id()).count()
    )
    assert sum(count for _, count in partition_counts) == 4000**2
    assert max(count for _, count in partition_counts) < 4000**2 / 2


def test_box_join_skips_comparisons_within_same_source(spark):
    """The input is too large for an all-pairs comparison to finish in reasonable time."""
    boxes_df = spark.range(1_000_000).selectExpr(
        "id",
        "0 AS plane",
        "if(id < 2, id, 2) AS source",
        "1 + id / 1e6 AS minx",
        "1D AS miny",
    )
    boxes_df = boxes_df.withColumns({"maxx": lit(3.0), "maxy": lit(3.0)})
    assert (
        box_join(boxes_df, boxes_df, ["plane"], ascending="source").count()
        == 999_999 + 999_998
    )


def test_dense_cell_of_tiny_boxes_is_subdivided(spark):
    """A third of the rows lie within one unit, so comparing them pairwise would be too slow."""
    box_size = when(col("id") < 400_000, 2.0**-20).otherwise(8.0)
    x = expr("id % 1000 * 2") * box_size
    y = expr("id DIV 1000 * 2") * box_size
    boxes_df = spark.range(1_200_000).select(
        "id", *Box(x, y, x + box_size, y + box_size).named()
    )
    match_counts_df = (
        box_join(boxes_df, boxes_df).groupBy(col("id_a") == col("id_b")).count()
    )
    assert collect_rows(match_counts_df) == [(True, 1_200_000)]


@pytest.fixture(scope="module")
def sides():
    rng = random.Random(11)
    left = random_scattered_shapes(rng, 50, span=5)
    right = random_scattered_shapes(rng, 50, span=5)
    return left + left[:4] * 3, right + left[:6] * 3


@pytest.mark.parametrize("predicate", PREDICATES)
def test_spatial_join_handles_mixed_geometry_types(spark, sides, predicate):
    expected = [
        (i, j, exact.relation(a, b).shared)
        for (i, a), (j, b) in product(*map(enumerate, sides))
        if exact.boxes_intersect(a.box, b.box) and exact.relation(a, b).holds(predicate)
    ]
    pairs_df = spatial_join(
        *(create_shapes_df(spark, side) for side in sides), predicate.upper()
    )
    assert expected
    assert_same_rows(
        collect_rows(pairs_df.select("id_a", "id_b", "intersection_area")), expected
    )


@pytest.mark.parametrize("limit", [0, 2])
def test_distance_join_limit_is_inclusive(spark, any_scale, sides, limit):
    expected = [
        (i, j, exact.distance(a, b))
        for (i, a), (j, b) in product(*map(enumerate, sides))
        if round(exact.distance(a, b), 6) <= limit
    ]
    pairs_df = spatial_join(
        *(create_shapes_df(spark, side) for side in sides), "dwithin", distance=limit
    )
    assert_same_rows(
        collect_rows(pairs_df.select("id_a", "id_b", "distance")), expected
    )


@pytest.mark.parametrize("predicate", ["touches", "contains"])
def test_self_join_matches_duplicates_but_excludes_self_pairs(
    spark, any_scale, sides, predicate
):
    expected = [
        (i, j, a.area, b.area)
        for (i, a), (j, b) in permutations(enumerate(sides[0]), 2)
        if exact.boxes_intersect(a.box, b.box) and exact.relation(a, b).holds(predicate)
    ]
    pairs_df = self_join(create_shapes_df(spark, sides[0]), "id", predicate)
    assert_same_rows(
        collect_rows(pairs_df.select("id_a", "id_b", "area_a", "area_b")), expected
    )


def test_self_join_skips_comparisons_between_duplicates(spark):
    """The input is too large for an all-pairs comparison to finish in reasonable time."""
    lines = map(exact.parse_wkt, ["LINESTRING (0 0,4 4)", "LINESTRING (0 4,4 0)"])
    ids = explode(expr("if(id = 0, array(0), sequence(1, 100000))"))
    shapes_df = create_shapes_df(spark, list(lines)).withColumn("id", ids)
    assert self_join(shapes_df, "id", "crosses").count() == 2 * 100_000


@pytest.mark.parametrize(
    "predicate, distance",
    [("nearby", None), ("dwithin", None), ("dwithin", -1), ("intersects", 1)],
)
def test_spatial_join_rejects_invalid_arguments(spark, predicate, distance):
    shapes_df = create_shapes_df(spark, [exact.rectangle(0, 0, 1, 1)])
    with pytest.raises(ValueError):
        spatial_join(shapes_df, shapes_df, predicate, distance=distance)
