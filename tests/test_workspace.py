"""Tests for intermediate result storage and broadcast decisions."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import udf

from tests.support.frames import get_physical_plan
from tests.support.rows import collect_rows
from tilewright import workspace
from tilewright.sources.tables import Tables


def mock_cluster_session(conf: dict):
    """Return a mock cluster session and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_folder_comes_from_session_config():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.scratch_folder(session, "maps").startswith("hdfs:///shared/maps-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_folder():
    session, checkpoint_dirs = mock_cluster_session({})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
    assert not checkpoint_dirs


def test_materialized_rows_survive_loss_of_cache_and_shuffle_output(spark):
    noise_udf = udf(lambda: random.random(), "double").asNondeterministic()
    df = workspace.materialize(
        spark.range(50).withColumn("noise", noise_udf()).repartition("id")
    )
    before = collect_rows(df)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_rows(df) == before


@pytest.mark.parametrize("text_length, broadcast", [(10, True), (1000, False)])
def test_broadcast_depends_on_measured_size(spark, monkeypatch, text_length, broadcast):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 5000)
    lookup = spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text")
    assert (
        "Broadcast"
        in get_physical_plan(
            spark.range(99).join(workspace.prepare_lookup(lookup), "id")
        )
    ) == broadcast


def test_bbox_scan_of_large_input_prunes_geometry_column(
    spark, as_if_large, small_study
):
    objects = Tables(spark, small_study.folder).objects()
    assert all(
        workspace.shared_folder(spark).split(":")[-1] in f for f in objects.inputFiles()
    )
    assert "ReadSchema: struct<minx:double>" in get_physical_plan(
        objects.select("minx")
    )


def test_algo_filter_is_pushed_down_and_lines_are_parsed_once(spark, small_study):
    plan = get_physical_plan(
        Tables(spark, small_study.folder).parsed_objects("edge-v1").select("area")
    )
    assert "EqualTo(algo,edge-v1)" in plan
    assert "written_at" not in plan
    assert plan.count("st_from_text(") == 1
