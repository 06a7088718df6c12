"""Tests for merging edits into stored lines and refreshing stored heatmaps."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from tests.jobs.test_heatmaps import crash, indexed_tiles
from tests.support import exact
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.jobs.edits import (
    merge_edits,
    refresh_maps,
    write_heatmaps_from_lines,
    to_merge_target,
)
from tilewright.jobs.heatmaps import HeatmapSettings
from tilewright.sinks.heatmap_store import HeatmapStore
from tilewright.sinks.versioned import VersionedTable
from tilewright.sources.tables import SCHEMAS

SQUARE = "1\t" + exact.to_wkt(exact.rectangle(0, 0, 4, 4))
HALF_SQUARE = "1\t" + exact.to_wkt(exact.rectangle(0, 0, 4, 2))


@pytest.fixture
def lines(spark):
    datasets = [
        (algo, case_id) for case_id in ("calm", "redrawn", "loses") for algo in "ab"
    ]
    rows = [
        (n, *dataset, SQUARE, None)
        for n, dataset in enumerate([*datasets, ("a", "gains")])
    ]
    return to_merge_target(spark.createDataFrame(rows, SCHEMAS["polygon_lines"]))


@pytest.fixture
def edits(spark):
    geometry_edit = 1, 3, "upsert", "b", "redrawn", HALF_SQUARE, None
    case_id_edit = 2, 5, "upsert", "b", "gains", SQUARE, None
    return spark.createDataFrame(
        [geometry_edit, case_id_edit], SCHEMAS["polygon_edits"]
    )


def test_merge_edits_is_idempotent(spark, lines, edits, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(lines)
    merge_edits(table, edits)
    first_merge_rows = collect_rows(table.latest())
    assert (5, "b", "gains", SQUARE, 2) in first_merge_rows
    merge_edits(table, edits)
    assert_same_rows(collect_rows(table.latest()), first_merge_rows)


def test_failed_commit_leaves_table_unchanged(spark, lines, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(lines)
    failing_df = lines.withColumn(
        "line", when(col("line_id") == 6, raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.commit(failing_df.withColumn("line", col("line").cast("string")))
    assert list(table.attempts()) == [0]
    assert_same_rows(collect_rows(table.latest()), collect_rows(lines))


def test_refresh_recomputes_only_changed_cases(spark, lines, edits, tmp_path):
    store = HeatmapStore(spark, str(tmp_path))
    settings = HeatmapSettings(("a", "b"), grid_size=2)
    write_heatmaps_from_lines(store, lines, settings)
    first_run = store.manifest().first().run
    refresh_maps(store, lines, edits, settings)

    unchanged_df = store.manifest().filter(col("run") == first_run).select("case_id")
    assert collect_rows(unchanged_df) == [("calm",)]
    for tiles_df in store.tiles(), store.text_tiles():
        scores = collect_rows(
            tiles_df.filter("tile_id = 1").select("case_id", "statistic")
        )
        assert sorted(scores) == [("calm", 1), ("gains", 1), ("redrawn", 0.5)]


def test_text_output_has_one_current_heatmap_per_pair_after_crash_and_two_refreshes(
    spark, lines, edits, tmp_path, monkeypatch
):
    store = HeatmapStore(spark, str(tmp_path))
    settings = HeatmapSettings(("a", "b"), grid_size=2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "text", crash)
        write_heatmaps_from_lines(store, lines, settings)
    for _ in range(2):
        refresh_maps(store, lines, edits, settings)
    scores = [(tile[0], tile[-1]) for tile in indexed_tiles(tmp_path) if tile[3] == 1]
    assert sorted(scores) == [("calm", 1), ("gains", 1), ("redrawn", 0.5)]
