"""Tests for the analyses, using synthetic input with known results."""

import random
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.expected.comparison import align_datasets, density_clusters
from tests.support import exact
from tests.support.frames import create_objects_df, create_shapes_df
from tests.support.rows import assert_same_rows, collect_rows
from tests.support.study import BASIN, OLD
from tilewright.analysis.alignment import estimate_shifts
from tilewright.analysis.clusters import dbscan
from tilewright.analysis.cross_fit import classify_held_out, regress_held_out
from tilewright.analysis.fusion import fuse_by_majority_vote, rate_algorithms
from tilewright.analysis.join_size import estimate_candidates
from tilewright.analysis.learning import predict_cell_types, shape_clusters
from tilewright.analysis.maps import coverage_preview
from tilewright.operators.pairwise import DatasetPairs, filter_by_algo


def square(x, y, side=10):
    return exact.rectangle(x, y, x + side, y + side)


def make_study(rows):
    """Build a stub study for the brute-force implementations from (algorithm, case, shape) rows."""
    objects = [
        SimpleNamespace(
            line_id=line_id, algo=algo, case_id=case_id, shape=shape, box=shape.box
        )
        for line_id, (algo, case_id, shape) in enumerate(rows)
    ]
    return SimpleNamespace(of=lambda *algos: [o for o in objects if o.algo in algos])


def test_fusion_favours_algorithms_that_agree(spark):
    positions = [(30 * i, 30 * j) for i, j in product(range(4), repeat=2)]
    rows = [
        (algo, "c", square(x, y)) for algo in ("good", "fine") for x, y in positions
    ]
    rows += [("poor", "c", square(x + 3, y)) for x, y in positions[:8]]
    rows += [("poor", "c", square(500, 500)), ("poor", "c", square(58, 58, 44))]
    objects = create_objects_df(spark, rows)

    reliability = dict(
        collect_rows(rate_algorithms(objects).select("algo", "reliability"))
    )
    assert reliability["good"] == reliability["fine"] == 1 and reliability["poor"] < 0.5
    outlines = [
        exact.parse_wkt(wkt)
        for (wkt,) in collect_rows(fuse_by_majority_vote(objects).select("wkt"))
    ]
    expected = [(100, *square(x, y).box) for x, y in positions]
    assert_same_rows([(shape.area, *shape.box) for shape in outlines], expected)


def test_shift_can_exceed_initial_search_radius(spark):
    """Each iteration brings more distant matches into range, which increases the shift."""
    offsets = [9] + [18] * 4 + [25] * 16
    rows = [("moving", "c", square(0, 100 * n)) for n in range(len(offsets))]
    rows += [
        ("fixed", "c", square(offset, 100 * n)) for n, offset in enumerate(offsets)
    ]
    objects = create_objects_df(spark, rows)
    shifts = estimate_shifts(
        filter_by_algo(objects, "moving"), filter_by_algo(objects, "fixed"), 10, steps=5
    )
    assert_same_rows(collect_rows(shifts), [("c", (18 * 4 + 25 * 16) / 20, 0, 20)])


def test_shifts_match_brute_force_for_dense_centres(spark):
    rng = random.Random(25)
    spans = [12] * 300 + [300] * 60
    corners = [
        (rng.randrange(4 * span) / 4, rng.randrange(4 * span) / 4) for span in spans
    ]
    rows = [(OLD, "c", square(x, y)) for x, y in corners]
    rows += [(BASIN, "c", square(x - 3, y + 1.5)) for x, y in corners]
    objects = create_objects_df(spark, rows)
    shifts = estimate_shifts(
        filter_by_algo(objects, BASIN), filter_by_algo(objects, OLD), reach=10, steps=5
    )
    assert_same_rows(collect_rows(shifts), align_datasets(make_study(rows)))


def test_dbscan_merges_dense_cells_only_if_they_have_neighbouring_sites(
    spark, any_scale
):
    rng = random.Random(24)
    hotspots = [(rng.randrange(400), rng.randrange(400)) for _ in range(30)]
    corners = [(x + rng.randrange(16), y + rng.randrange(16)) for x, y in hotspots * 20]
    corners += [(rng.randrange(-200, 600), rng.randrange(-200, 600)) for _ in range(80)]
    rows = [(OLD, "c", square(x, y)) for x, y in corners]
    expected = list(density_clusters(make_study(rows)))
    assert {row[2] for row in expected} == {"core", "border", "noise"}

    objects = create_objects_df(spark, rows)
    assert_same_rows(
        collect_rows(dbscan(objects, radius=40, min_neighbours=5)), expected
    )


def test_join_size_estimates_are_accurate_across_densities(spark):
    rng = random.Random(23)

    def make_scattered_squares(span):
        return [square(rng.randrange(span), rng.randrange(span)) for _ in range(1200)]

    def make_overlapping_squares():
        return [
            square(rng.randrange(256) / 16, rng.randrange(256) / 16)
            for _ in range(1200)
        ]

    cases = {
        "dense": (make_scattered_squares(200), make_scattered_squares(200)),
        "sparse": (make_scattered_squares(4000), make_scattered_squares(4000)),
        "giant": (
            make_scattered_squares(200) + [square(0, 0, 200)],
            make_scattered_squares(200),
        ),
        "pile": (make_overlapping_squares(), make_overlapping_squares()),
        "copies": (
            make_scattered_squares(200),
            make_scattered_squares(200) + [square(90, 90)] * 600,
        ),
    }
    rows = [
        (algo, case_id, shape)
        for case_id, sides in cases.items()
        for algo, shapes in zip("ab", sides)
        for shape in shapes
    ]
    estimates_df = estimate_candidates(create_objects_df(spark, rows))
    estimates = dict(collect_rows(estimates_df.select("case_id", "estimated_pairs")))
    exact_counts = {
        case_id: sum(exact.boxes_intersect(a.box, b.box) for a, b in product(*sides))
        for case_id, sides in cases.items()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.15)
    assert estimates["sparse"] == exact_counts["sparse"]


def test_coverage_preview_overlays_only_tiles_containing_centres(spark):
    """The large outline spans forty billion tiles, far too many to overlay."""
    rows = [
        ("a", "c", square(0, 0, 10**8)),
        ("a", "c", square(5, 5)),
        ("b", "c", square(9, 9)),
    ]
    tiles = coverage_preview(
        DatasetPairs(create_objects_df(spark, rows)), side=512, scan_step=2.0
    )
    areas = tiles.select("objects", "area_a", "shared_area")
    assert_same_rows(collect_rows(areas), [(2, 512**2, 100), (1, 512**2, 0)])


def test_classification_handles_many_classes_and_writes_accuracy_report(
    spark, tmp_path
):
    columns = (
        "string(id % 4) AS case_id",
        "string(id DIV 8) AS label",
        "id DIV 8 + id % 8 / 99 x",
    )
    df = spark.range(130 * 8).selectExpr(*columns)
    report_path = f"{tmp_path}/report"
    predictions = classify_held_out(df, [col("x")], "label", report_path)
    assert predictions.filter("prediction = label").count() == 130 * 8
    expected = [(None, 1040, 1.0), *((case_id, 260, 1.0) for case_id in "0123")]
    assert_same_rows(collect_rows(spark.read.parquet(report_path)), expected)


def test_regression_writes_held_out_error_report(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "string(id % 4) AS case_id", "id AS x", "2D * id AS y"
    )
    regress_held_out(df, [col("x").cast("double")], "y", f"{tmp_path}/report")
    overall = spark.read.parquet(f"{tmp_path}/report").filter("case_id IS NULL").first()
    assert overall.mean_squared_error < 0.01 and overall.variance == pytest.approx(3333)


def test_identical_shapes_form_one_cluster(spark):
    objects = create_objects_df(spark, [("a", "c", square(x, 0)) for x in range(5)])
    assert (
        collect_rows(shape_clusters(objects, count=4).select("cluster_id"))
        == [(0,)] * 5
    )


@pytest.mark.parametrize(
    "labels, wanted",
    [
        ({"a": "x", "b": "y"}, {"a": "y", "b": "x"}),
        ({"a": "x", "b": None}, {"a": None, "b": "x"}),
    ],
)
def test_predictions_do_not_leak_labels_from_the_same_case(spark, labels, wanted):
    objects = create_objects_df(
        spark, [("algo", case_id, square(0, 0)) for case_id in labels]
    )
    clicks = [exact.parse_wkt("POINT (1 1)")] * len(labels)
    marks = create_shapes_df(
        spark, clicks, case_id=list(labels), cell_type=list(labels.values())
    )
    predictions = predict_cell_types(objects, marks.withColumnRenamed("id", "mark_id"))
    assert dict(collect_rows(predictions.select("case_id", "predicted_type"))) == wanted
