"""Test covered areas and unions for heavily overlapping polygons of widely varying sizes."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.expected.annotations import parse_and_validate_polygon
from tests.support import exact
from tests.support.frames import create_shapes_df
from tests.support.random_shapes import random_scattered_shapes, scale_and_translate
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.functions.boxes import Box
from tilewright.functions.geometry import POLYGON_TYPES
from tilewright.operators.coverage import compare_coverage, covered_area
from tilewright.operators.dissolve import dissolve

TRIANGLE = exact.parse_wkt("POLYGON ((0 0,8 1,3 7,0 0))")


@pytest.mark.parametrize("focus", [None, (-21.0, -3.0, 50.0, 19.0)], ids=str)
def test_compare_coverage_handles_dense_overlap_and_oversized_polygon(
    spark, any_scale, focus
):
    rng = random.Random(19)
    overlapping = [
        scale_and_translate(TRIANGLE, 1, step / 16, step / 32) for step in range(12)
    ]
    layer_a = (
        random_scattered_shapes(rng, 25, POLYGON_TYPES) + overlapping + [TRIANGLE] * 120
    )
    layer_b = random_scattered_shapes(rng, 25, POLYGON_TYPES) + [
        exact.rectangle(3, -1e6, 1e6, 2)
    ]
    shapes_df = create_shapes_df(spark, layer_a + layer_b).withColumn("plane", lit(0))
    focus = focus and Box(*map(lit, focus))
    areas_df = compare_coverage(
        shapes_df, ["plane"], col("id") < len(layer_a), focus=focus
    )
    assert_same_rows(
        collect_rows(areas_df),
        [(0, *exact.layer_overlap_areas(list(set(layer_a)), layer_b))],
    )


def test_covered_area_excludes_uncovered_parts_of_holes(spark):
    with_hole = exact.parse_wkt("POLYGON ((0 0,9 0,9 9,0 9,0 0),(3 3,6 3,6 6,3 6,3 3))")
    shapes_df = create_shapes_df(
        spark, [with_hole, with_hole, exact.rectangle(0, 0, 9, 4)], plane=[0, 1, 1]
    )
    assert_same_rows(
        collect_rows(covered_area(shapes_df, ["plane"])), [(0, 72), (1, 75)]
    )


def test_dissolve_merges_large_groups_and_keeps_null_keys(spark, any_scale):
    border_cells = [
        (x, y) for x in range(12) for y in range(12) if not (0 < x < 11 and 0 < y < 11)
    ]
    border = [exact.rectangle(x, y, x + 1, y + 1) for x, y in border_cells]
    disjoint = [TRIANGLE, scale_and_translate(TRIANGLE, dx=50)]
    shapes_df = create_shapes_df(
        spark, border + disjoint, label=["wall"] * len(border) + [None] * 2
    )
    merged = {row.label: row for row in dissolve(shapes_df, ["label"], "id").collect()}

    assert (merged["wall"].members, merged["wall"].area) == (44, 44)
    assert [
        len(ring) for ring in parse_and_validate_polygon(merged["wall"].wkt, 44).rings
    ] == [5, 5]
    assert merged[None].area == pytest.approx(float(2 * TRIANGLE.area))
    assert (
        len(parse_and_validate_polygon(merged[None].wkt, merged[None].area).parts) == 2
    )
