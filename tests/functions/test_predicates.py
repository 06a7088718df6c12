"""Tests comparing predicates, intersection areas and distances with exact rational arithmetic."""

import random

import pytest

from tests.support import exact
from tests.support.frames import frame
from tests.support.random_shapes import (
    random_scattered_shapes,
    scale_and_translate,
    random_valid_shape,
)
from tests.support.rows import collect_rows
from tilewright.functions.batch import fields
from tilewright.functions.distance import st_distance
from tilewright.functions.predicates import PREDICATES, holds, st_relate


def create_pairs_df(spark, pairs):
    wkbs_a, wkbs_b = ([exact.to_wkb(shape) for shape in side] for side in zip(*pairs))
    return frame(spark, a=wkbs_a, b=wkbs_b)


def assert_exact_relations(spark, pairs):
    relations_df = create_pairs_df(spark, pairs).select(fields(st_relate("a", "b")))
    rows = collect_rows(
        relations_df.select("intersection_area", *map(holds, PREDICATES))
    )
    for (a, b), (area, *predicate_results) in zip(pairs, rows):
        relation, wkts = exact.Relation(a, b), (exact.to_wkt(a), exact.to_wkt(b))
        assert predicate_results == [relation.holds(name) for name in PREDICATES], wkts
        assert area == pytest.approx(float(relation.shared), abs=1e-9), wkts
        assert (area == 0) == (relation.shared == 0), wkts


def test_all_geometry_types_on_integer_grid(spark):
    rng = random.Random(3)
    pairs = [
        (random_valid_shape(rng, size=3), random_valid_shape(rng, size=3))
        for _ in range(1500)
    ]
    assert_exact_relations(spark, pairs + [(a, a) for a, _ in pairs[:100]])


def test_polygons_with_holes_and_multiple_parts(spark):
    rng = random.Random(4)
    shapes = [random_valid_shape(rng, ["POLYGON", "MULTIPOLYGON"]) for _ in range(100)]
    assert_exact_relations(spark, [rng.sample(shapes, 2) for _ in range(800)])


def test_nearly_touching_geometries_after_floating_point_rounding(spark):
    rng = random.Random(5)
    transformed = (
        scale_and_translate(random_valid_shape(rng, size=4), 0.1, 1000.3, -7.7)
        for _ in range(150)
    )
    shapes = [shape for shape in transformed if exact.is_valid(shape)]
    assert_exact_relations(spark, [rng.sample(shapes, 2) for _ in range(600)])


def test_known_intersection_areas(spark):
    box = "POLYGON ((0 0,4 0,4 3,0 3,0 0))"
    c_shape = "POLYGON ((0 0,5 0,5 1,1 1,1 4,5 4,5 5,0 5,0 0))"
    expected_areas = {
        (box, "POLYGON ((2 1,7 1,7 6,2 6,2 1))"): 4,
        (box, "POLYGON ((0 0,4 0,4 3,0 3,0 0),(1 1,2 1,2 2,1 2,1 1))"): 11,
        (box, "POLYGON ((4 0,5 0,5 1,4 1,4 0))"): 0,
        ("POLYGON ((0 0,4 0,2 4,0 0))", "POLYGON ((0 3,4 3,2 -1,0 3))"): 5.25,
        (c_shape, "POLYGON ((0.5 -1,4.5 2,3 6,0.5 -1))"): 2.5625,
    }
    pairs_df = create_pairs_df(
        spark, [map(exact.parse_wkt, wkts) for wkts in expected_areas]
    )
    actual = collect_rows(pairs_df.select(st_relate("a", "b")["intersection_area"]))
    assert [area for (area,) in actual] == pytest.approx(list(expected_areas.values()))


def test_distance_is_exact_and_zero_only_for_intersecting_geometries(spark):
    rng = random.Random(6)
    shapes = random_scattered_shapes(rng, 200, span=3)
    pairs = [rng.sample(shapes, 2) for _ in range(2000)]
    actual = [
        row[0]
        for row in collect_rows(
            create_pairs_df(spark, pairs).select(st_distance("a", "b"))
        )
    ]
    assert actual == pytest.approx(
        [exact.distance(a, b) for a, b in pairs], rel=1e-12, abs=0
    )


def test_rejects_unknown_predicate():
    with pytest.raises(ValueError, match="unknown predicate"):
        holds("near")
