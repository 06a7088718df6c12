"""Tests for unions, intersections and buffers."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tests.expected.annotations import parse_and_validate_polygon
from tests.support import exact
from tests.support.frames import frame
from tests.support.random_shapes import random_scattered_shapes
from tests.support.rows import collect_rows
from tilewright.functions.batch import fields
from tilewright.functions.geometry import POLYGON_TYPES, st_as_text
from tilewright.functions.overlay import st_buffer_line, st_intersection, st_union


def outlines(df, column) -> list:
    return collect_rows(df.select(fields(column)).select(st_as_text("wkb"), "area"))


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(7)
    shapes = random_scattered_shapes(rng, 80, POLYGON_TYPES, span=2)
    return [rng.choices(shapes, k=rng.randint(2, 4)) for _ in range(120)]


@pytest.fixture
def polygon_lists(spark, groups):
    return frame(
        spark, polygons=[[exact.to_wkb(shape) for shape in group] for group in groups]
    )


def test_union_is_valid_and_covers_same_region_as_inputs(groups, polygon_lists):
    for group, result in zip(
        groups, outlines(polygon_lists, st_union(col("polygons")))
    ):
        actual_area, expected_area, overlap_area = exact.layer_overlap_areas(
            [parse_and_validate_polygon(*result)], group
        )
        assert actual_area + expected_area - 2 * overlap_area < 1e-9


def test_intersection_is_valid_or_null_for_zero_area(groups, polygon_lists):
    intersection = st_intersection(col("polygons")[0], col("polygons")[1])
    for (a, b, *_), (wkt, area) in zip(groups, outlines(polygon_lists, intersection)):
        if expected_area := exact.Relation(a, b).shared:
            overlap_area = exact.areas_by_cover(
                [parse_and_validate_polygon(wkt, area), a, b]
            )[frozenset([0, 1, 2])]
            assert [area, float(overlap_area)] == pytest.approx(
                [float(expected_area)] * 2
            )
        else:
            assert wkt is None


def test_buffers_have_round_caps_and_dissolve_overlaps(spark):
    disc_area = math.pi * 10**2
    expected_areas = {
        "LINESTRING (0 0,100 0)": 2000 + disc_area,
        "LINESTRING (0 0,0 100,0 0,0 50)": 2000 + disc_area,
        "LINESTRING (0 0,0.001 0.001)": disc_area,
        "LINESTRING (0 0,100 0,100 100,0 100,0 0)": 100**2 - 80**2 + 4000 + disc_area,
        "MULTILINESTRING ((0 0,60 80),(500 0,560 80))": 2 * (2000 + disc_area),
        "MULTILINESTRING ((-50 0,50 0),(0 -50,0 50))": 2 * (2000 + disc_area) - 400,
    }
    lines_df = frame(
        spark, line=[exact.to_wkb(exact.parse_wkt(wkt)) for wkt in expected_areas]
    )
    buffers = [
        parse_and_validate_polygon(*row)
        for row in outlines(lines_df, st_buffer_line("line", distance=10))
    ]
    assert [float(buffer.area) for buffer in buffers] == pytest.approx(
        list(expected_areas.values()), rel=0.003
    )
    assert [len(buffer.rings) for buffer in buffers] == [1, 1, 1, 2, 2, 1]
