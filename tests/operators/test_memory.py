"""Test that Python worker memory usage stays bounded regardless of row size."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.accumulators import AccumulatorParam
from pyspark.sql.functions import arrow_udf

from tests.support import exact
from tests.support.frames import create_shapes_df
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.analysis.annotated import clip_to_regions
from tilewright.functions.geometry import st_from_binary, st_from_text
from tilewright.operators import graphs, spatial_join

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, value1, value2):
        return max(value1, value2)


@pytest.fixture
def unconfigured(spark):
    """Yield the Spark session with the Arrow batch byte limit unset."""
    spark.conf.unset(BATCH_BYTES_KEY)
    yield spark
    spark.conf.unset(BATCH_BYTES_KEY)


def test_region_with_many_vertices_is_processed_in_small_batches(
    unconfigured, monkeypatch
):
    spark = unconfigured
    original_relate = spatial_join.st_relate
    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

    @arrow_udf("binary")
    def record_batch_bytes(wkb: pa.Array) -> pa.Array:
        max_batch_bytes.add(wkb.nbytes)
        return wkb

    monkeypatch.setattr(
        spatial_join,
        "st_relate",
        lambda a, b, **kwargs: original_relate(record_batch_bytes(a), b, **kwargs),
    )
    zigzag_coords = [(x, 100 + x % 2) for x in range(4000, -1, -1)]
    outline = exact.polygon([(0, 0), (4000, 0), *zigzag_coords, (0, 0)])
    region_df = create_shapes_df(spark, [outline], case_id=["c"])
    squares = [exact.rectangle(x, -4, x + 8, 4) for x in range(0, 4000, 10)]
    objects_df = create_shapes_df(spark, squares, case_id=["c"] * len(squares))
    clipped_df = clip_to_regions(
        region_df.coalesce(1), objects_df.coalesce(1)
    ).coalesce(1)
    actual = collect_rows(clipped_df.select("id_b", "intersection_area"))
    assert_same_rows(actual, [(object_id, 32.0) for object_id in range(len(squares))])
    assert 0 < max_batch_bytes.value < 5 << 20


def test_join_preserves_user_configured_batch_limit(unconfigured):
    unconfigured.conf.set(BATCH_BYTES_KEY, "123456")
    shapes_df = create_shapes_df(unconfigured, [exact.rectangle(0, 0, 1, 1)])
    assert spatial_join.spatial_join(shapes_df, shapes_df).count() == 1
    assert unconfigured.conf.get(BATCH_BYTES_KEY) == "123456"


def track_max_task_bytes(spark, monkeypatch, func_name: str):
    """Patch a function in `graphs` and return an accumulator of its maximum input bytes per task."""
    max_task_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_func = getattr(graphs, func_name)

    def record_task_bytes(batches):
        batches = list(batches)
        max_task_bytes.add(sum(batch.nbytes for batch in batches))
        return original_func(iter(batches))

    monkeypatch.setattr(graphs, func_name, record_task_bytes)
    return max_task_bytes


def test_wide_claim_rows_are_spread_across_more_tasks(spark, monkeypatch):
    max_task_bytes = track_max_task_bytes(spark, monkeypatch, "_choose_in_stretch")
    claims_df = spark.range(40_000).selectExpr(
        "id AS item",
        "id DIV 4 AS resource",
        "id AS priority",
        "repeat('x', 1500) AS note",
    )
    selected = collect_rows(
        graphs.select_claims_greedily(claims_df, ["resource"]).select("item")
    )
    assert sorted(selected) == [(item,) for item in range(0, 40_000, 4)]
    assert 0 < max_task_bytes.value < 20 << 20


def test_wide_edge_rows_are_spread_across_more_tasks(spark, monkeypatch):
    max_task_bytes = track_max_task_bytes(spark, monkeypatch, "_label_stretch")
    edges_df = spark.range(40_000).selectExpr(
        "id AS node_a", "id + 1 AS node_b", "repeat('x', 1500) AS plane"
    )
    actual = collect_rows(graphs.connected_components(edges_df, ["plane"]))
    assert sorted(actual) == [(node, 0) for node in range(40_001)]
    assert 0 < max_task_bytes.value < 20 << 20


def measure_peak_memory(udf, values):
    tracemalloc.start()
    try:
        return udf.__wrapped__(values), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_parsing_full_batch_of_regions_uses_bounded_memory():
    def make_region_wkt(height):
        zigzag_coords = ",".join(f"{x} {height + x % 2}" for x in range(100, -1, -1))
        return f"POLYGON ((0 0,100 0,{zigzag_coords},0 0))"

    heights = [height if height % 7 else None for height in range(1, 6000)]
    wkts = pa.array([height and make_region_wkt(height) for height in heights])
    from_text, text_peak = measure_peak_memory(st_from_text, wkts)
    from_binary, binary_peak = measure_peak_memory(
        st_from_binary, from_text.field("wkb")
    )
    areas = [shape and shape["area"] for shape in from_text.to_pylist()]
    assert areas == [height and 100 * height + 50 for height in heights]
    assert from_binary == from_text
    assert max(text_peak, binary_peak) < 40 << 20
