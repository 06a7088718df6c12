"""Test tilings with small tile sizes, so that a few hundred boxes force many splits."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.expected import tiles as expected
from tests.support import exact
from tests.support.frames import create_boxes_df
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators import tilings

CASE = ["case_id"]


@pytest.fixture(scope="module")
def objects():
    """A grid-aligned cluster, a sparse background, and more duplicate centres than fit in a tile."""
    rng = random.Random(20)
    corners = [
        (rng.randrange(span), rng.randrange(span)) for span in [40] * 90 + [4000] * 40
    ]
    shapes = [
        exact.rectangle(x - 9, y, x - 6, y + 2) for x, y in corners + [(7, 7)] * 15
    ]
    return [
        SimpleNamespace(case_id="c", line_id=line_id, shape=shape, box=shape.box)
        for line_id, shape in enumerate(shapes)
    ]


@pytest.fixture
def boxes(spark, objects):
    return create_boxes_df(spark, [o.box for o in objects]).withColumn(
        "case_id", lit("c")
    )


@pytest.mark.parametrize(
    "method", ["strip", "sort_tile_recursive", "hilbert", "binary_space"]
)
def test_sort_based_tilings_match_reference(any_scale, objects, boxes, method):
    tiles_df = getattr(tilings, f"{method}_tiles")(boxes, CASE, [1, 7], "id")
    expected_rows = [
        ("c", size, *t)
        for size in (1, 7)
        for t in getattr(expected, method)(objects, size)
    ]
    assert_same_rows(collect_rows(tiles_df), expected_rows)


def test_quadtree_stops_splitting_duplicate_centres(any_scale, objects, boxes):
    expected_rows = [
        ("c", size, *t) for size in (7, 20) for t in expected.quadtree(objects, size)
    ]
    assert max(len(row[2]) for row in expected_rows) == 21
    assert_same_rows(
        collect_rows(tilings.quadtree_tiles(boxes, CASE, [7, 20])), expected_rows
    )


@pytest.mark.parametrize("size", [10, 100])
def test_quantile_tiles_are_balanced_in_large_and_small_cases(spark, any_scale, size):
    rng = random.Random(21)
    corners = [(rng.expovariate(0.01), rng.gauss(0, 50)) for _ in range(3200)]
    shapes = [exact.rectangle(x, x + y, x + 1, x + y + 1) for x, y in corners]
    case_ids = ["large"] * 3000 + ["small"] * 200
    records = [
        SimpleNamespace(case_id=c, shape=s, box=s.box) for c, s in zip(case_ids, shapes)
    ]
    boxes_df = create_boxes_df(spark, [shape.box for shape in shapes], case_id=case_ids)
    tiles_df = tilings.quantile_tiles(boxes_df, CASE, [size]).drop("tile_size")
    expected.check_approx_balanced_tiles(
        SimpleNamespace(objects=records), collect_rows(tiles_df), size
    )


@pytest.mark.parametrize("method", tilings.TILING_METHODS)
def test_assigns_each_box_to_all_intersecting_tiles(objects, boxes, method):
    tiling = tilings.make_tiling(method.upper(), boxes, CASE, 17, "id")
    tiles = collect_rows(tiling.tiles().select(tiling.label, *BBOX_COLUMNS))
    expected_rows = [
        (o.line_id, t[0])
        for o in objects
        for t in tiles
        if exact.boxes_intersect(o.box, t[1:])
    ]
    assert {line_id for line_id, _ in expected_rows} == set(range(len(objects)))
    assert_same_rows(
        collect_rows(tiling.place(boxes, Box.of()).select("id", tiling.label)),
        expected_rows,
    )


@pytest.mark.parametrize(
    "points, count", [([(3, 3)] * 6, 1), ([(x, 3) for x in range(6)], 3)]
)
def test_grid_over_degenerate_extent_covers_all_points(spark, points, count):
    boxes_df = create_boxes_df(spark, [point * 2 for point in points]).withColumn(
        "case_id", lit("c")
    )
    grid = tilings.make_tiling("fixed_grid", boxes_df, CASE, 2, "id")
    assert grid.tiles().count() == count
    assert grid.place(boxes_df, Box.of()).select("id").distinct().count() == 6


@pytest.mark.parametrize(
    "method, size", [("voronoi", 8), ("strip", 0), ("heatmap_grid", 1)]
)
def test_make_tiling_rejects_invalid_arguments(boxes, method, size):
    with pytest.raises(ValueError):
        tilings.make_tiling(method, boxes, CASE, size, "id")
