"""Test that streaming results match batch results regardless of batching or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.expected import streams as expected
from tests.support.frames import create_boxes_df
from tests.support.rows import assert_same_rows, collect_rows
from tests.support.study import NEW, OLD
from tilewright.functions.boxes import Box
from tilewright.sinks.versioned import IncrementalTable, VersionedTable
from tilewright.sinks.zoned import ZonedTable
from tilewright.sources.tables import Tables
from tilewright.streaming.documents import DocumentExportStream
from tilewright.streaming.edits import EditStream
from tilewright.streaming.lines import HeatmapStream, LoadStream, RegionCountStream
from tilewright.streaming.viewer import RangeQueryStream

NUM_BATCHES = 4


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr("tilewright.sinks.versioned.SNAPSHOT_EVERY", 2)
    monkeypatch.setattr("tilewright.sinks.zoned.MERGED_EVERY", 2)


@pytest.fixture
def tables(spark, awkward_study):
    return Tables(spark, awkward_study.folder)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def interrupted(spark, awkward_study, tmp_path):
    """Return a runner that streams a table in shuffled batches, replaying one already written."""

    def run(job, table_name: str) -> list[tuple]:
        table = pq.read_table(f"{awkward_study.folder}/{table_name}.parquet")
        indices = random.Random(22).sample(range(len(table)), len(table))
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()

        def process_batches(batch_ids: range):
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(indices[batch_id::NUM_BATCHES]),
                    source_dir / f"{batch_id}.parquet",
                )
            return job.catch_up(
                Tables(spark, str(tmp_path)).stream(table_name, batch_bytes=1)
            )

        process_batches(range(2))
        # Delete the second batch's commit log entry so Spark treats it as incomplete and replays it.
        for filename in "1", ".1.crc":
            (tmp_path / "job" / "progress" / "commits" / filename).unlink()
        return collect_rows(process_batches(range(2, NUM_BATCHES)))

    return run


def test_load_stream_matches_batch(spark, awkward_study, folder, interrupted):
    job = LoadStream(spark, folder)
    totals = interrupted(job, "polygon_lines")
    assert_same_rows(totals, expected.stream_load_polygons(awkward_study))

    valid_ids = {o.line_id for o in awkward_study.objects}
    quarantined_ids = {
        row.line_id for row in awkward_study.table("polygon_lines")
    } - valid_ids
    for table, ids in (job.objects, valid_ids), (job.quarantine, quarantined_ids):
        assert sorted(
            row[0] for row in collect_rows(table.read().select("line_id"))
        ) == sorted(ids)


def test_heatmap_stream_matches_batch(spark, awkward_study, folder, interrupted):
    tiles = interrupted(HeatmapStream(spark, folder, (OLD, NEW), 256), "polygon_lines")
    assert_same_rows(tiles, expected.stream_heatmap(awkward_study))


def test_region_count_stream_matches_batch(
    spark, awkward_study, tables, folder, interrupted
):
    counts = interrupted(
        RegionCountStream(spark, folder, tables.regions()), "polygon_lines"
    )
    assert_same_rows(counts, expected.stream_region_counts(awkward_study))


def test_range_query_stream_matches_batch(
    spark, awkward_study, tables, folder, interrupted
):
    results = interrupted(
        RangeQueryStream(spark, folder, tables.objects()), "view_windows"
    )
    assert_same_rows(results, expected.stream_range_queries(awkward_study))


def test_edit_stream_matches_batch(spark, awkward_study, folder, interrupted):
    states = interrupted(EditStream(spark, folder), "polygon_edits")
    assert_same_rows(states, expected.stream_apply_edits(awkward_study))


def test_document_export_stream_matches_batch(
    spark, awkward_study, tables, folder, interrupted
):
    job = DocumentExportStream(spark, folder, tables.read("slide_images"))
    summary = interrupted(job, "segmentation_docs")
    assert_same_rows(summary, expected.stream_export_documents(awkward_study))
    document_ids = {row.object_id for row in awkward_study.table("segmentation_docs")}
    assert job.written_lines().count() == len(document_ids)


def test_empty_export_returns_no_rows(spark, tables, folder):
    job = DocumentExportStream(spark, folder, tables.read("slide_images"))
    assert (
        collect_rows(
            job.catch_up(tables.stream("segmentation_docs").filter("object_id = ''"))
        )
        == []
    )


def test_incremental_table_skips_files_before_latest_snapshot(spark, folder):
    table = IncrementalTable(
        VersionedTable(spark, folder), lambda df: df.selectExpr("sum(id) AS id")
    )
    for batch_id in 0, 1, 2, 2, 3:
        table.update(
            spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1), batch_id
        )
    assert collect_rows(table.current()) == [(1111,)]
    assert len(table.current().inputFiles()) == 2


def get_scan_metrics(df) -> tuple[int, int]:
    """Execute a DataFrame and return the number of files and rows read by its Parquet scan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    leaves = plan.collectLeaves()
    (scan,) = (
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    )
    return tuple(
        scan.metrics().apply(name).value() for name in ("numFiles", "numOutputRows")
    )


def test_scan_size_depends_on_queried_zones_not_table_history(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("tilewright.sinks.zoned.PAGE_ROWS", 100)
    monkeypatch.setattr("tilewright.sinks.zoned.MERGED_EVERY", 4)
    table = ZonedTable(spark, folder)
    window = create_boxes_df(spark, [(0, 0, 9, 9)], case_id=["c"])
    for batch_id in range(20):
        x = expr(f"{1024 * batch_id}D + id % 100")
        y = expr("id DIV 100 * 1024D")
        boxes = spark.range(1000).select(
            lit("c").alias("case_id"), *Box.at(x, y).named()
        )
        table.commit(boxes, batch_id)
    for num_batches, max_files in (1, 1), (7, 4), (20, 2):
        nearby = table.near(window, num_batches)
        num_files, num_rows = get_scan_metrics(nearby)
        assert nearby.count() == 100 and num_rows <= 200 and num_files <= max_files
    assert (
        table.near(
            create_boxes_df(spark, [(0, 0, 1e9, 1e9)], case_id=["c"]), 19
        ).count()
        == 19_000
    )
