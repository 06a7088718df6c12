"""Tests for spatial joins that read their inputs from file paths."""

from itertools import combinations

import pytest

from tests.jobs.conftest import SPECIAL_CHARS_FILE_NAME
from tests.jobs.test_heatmaps import write_datasets
from tests.support import exact
from tests.support.rows import assert_same_rows, collect_rows
from tests.support.study import BASIN, NEW, OLD, box_pairs, field, related_pairs
from tilewright.jobs.joins import join_files


def of(objects, algo, case_id=None) -> list:
    return [o for o in objects if o.algo == algo and case_id in (None, o.case_id)]


def test_joins_datasets_pairwise_in_input_order(spark, base, objects, tmp_path):
    algos = [NEW, "missing", OLD, BASIN]
    paths = [f"{base}/{algo}" for algo in algos]
    report_path = f"{tmp_path}/empty"
    pairs_df = join_files(
        spark, paths, "contains", None, by_case=True, empty_report=report_path
    )
    expected = [
        (a.case_id, i, j, field(a.line, 0), field(b.line, 0), relation.jaccard)
        for (i, algo_a), (j, algo_b) in combinations(enumerate(algos, 1), 2)
        for a, b, relation in related_pairs(
            of(objects, algo_a), of(objects, algo_b), "contains"
        )
    ]
    columns = (
        "case_id",
        "set_number_a",
        "set_number_b",
        "object_id_a",
        "object_id_b",
        "jaccard",
    )
    assert_same_rows(collect_rows(pairs_df.select(*columns)), expected)
    assert collect_rows(spark.read.parquet(report_path)) == [(3, "junk")]


@pytest.mark.parametrize(
    "tiling", ["fixed_grid", "heatmap_grid", "hilbert", "quadtree"]
)
def test_distance_join_finds_all_pairs_even_with_disjoint_bounding_boxes(
    spark, base, objects, tiling
):
    paths = [f"{base}/{algo}/{SPECIAL_CHARS_FILE_NAME}" for algo in (OLD, NEW)]
    pairs_df = join_files(spark, paths, "dwithin", tiling, 4, distance=6)
    candidates = box_pairs(
        of(objects, OLD, SPECIAL_CHARS_FILE_NAME),
        of(objects, NEW, SPECIAL_CHARS_FILE_NAME),
        margin=6,
    )
    distances = [exact.distance(a.shape, b.shape) for a, b in candidates]
    deduplicated_df = pairs_df.dropDuplicates(["line_id_a", "line_id_b"]).select(
        "distance"
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(distance,) for distance in distances if distance <= 6],
    )


def test_reports_case_with_extreme_coordinates_and_joins_remaining_cases(
    spark, tmp_path, caplog
):
    write_datasets(tmp_path, "a/fine", "b/fine", "a/extreme", "b/extreme")
    with open(tmp_path / "a" / "extreme", "a") as file:
        file.write("\n2\tPOLYGON ((1e300 0,2e300 0,1e300 1,1e300 0))")
    pairs_df = join_files(spark, [f"{tmp_path}/a", f"{tmp_path}/b"], by_case=True)
    assert collect_rows(pairs_df.select("case_id")) == [("fine",)]
    report_df = spark.read.parquet(caplog.records[-1].args[0])
    assert collect_rows(report_df.select("case_id")) == [("extreme",)]


@pytest.mark.parametrize(
    "arguments",
    [(["a", "b"], "near"), (["a", "b"], "touches", "voronoi"), (["a"],)],
    ids=str,
)
def test_rejects_invalid_join_arguments(spark, arguments):
    with pytest.raises(ValueError):
        join_files(spark, *arguments)
