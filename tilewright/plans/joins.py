"""Queries that join geometries by topological predicate, distance or viewer window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilewright.functions.boxes import Box
from tilewright.functions.predicates import holds
from tilewright.jobs.joins import (
    count_by_predicate,
    join_datasets,
    range_query_from_lines,
)
from tilewright.operators import knn
from tilewright.operators.box_join import box_join
from tilewright.operators.pairwise import (
    DATASET_KEYS,
    DATASET_PAIR_KEYS,
    filter_by_algo,
)
from tilewright.operators.range_query import window_join
from tilewright.operators.spatial_join import (
    is_canonical_pair,
    self_join,
    spatial_join,
    with_distance,
)
from tilewright.plans import BASIN, EDGE_V1, EDGE_V2
from tilewright.sinks.records import projected_fields
from tilewright.sources.tables import Tables
from tilewright.sources.windows import clean_window_requests
from tilewright.workspace import materialize, scratch_folder

_CASE_KEYS = ["case_id"]
_PAIR_KEYS = ["case_id", "line_id_a", "line_id_b"]
_OBJECT_B_EXPRS = ["line_id_b AS line_id", "case_id", "algo_b AS algo"]


def _load_dataset_pair(
    spark: SparkSession, folder: str, algo_a: str, algo_b: str
) -> list[DataFrame]:
    objects = Tables(spark, folder).objects(algo_a, algo_b)
    return [filter_by_algo(objects, algo_a), filter_by_algo(objects, algo_b)]


def spatial_join_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all intersecting object pairs from different algorithms, with overlap metrics."""
    lines = Tables(spark, folder).spread("polygon_lines")
    pairs = join_datasets(lines, empty_report=scratch_folder(spark, "empty-datasets"))
    metric_cols = (
        "area_a",
        "area_b",
        "intersection_area",
        "union_area",
        "jaccard",
        "dice",
    )
    return pairs.select(*DATASET_PAIR_KEYS, "line_id_a", "line_id_b", *metric_cols)


def join_prepared_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the baseline/edge v2 object pairs that satisfy each topological predicate."""
    predicates = (
        "intersects adjacent touches crosses contains within equals overlaps".split()
    )
    return count_by_predicate(
        *_load_dataset_pair(spark, folder, BASIN, EDGE_V2), predicates
    )


def join_box_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find edge v1/v2 candidate pairs using only bounding box intersection."""
    boxes = Tables(spark, folder).boxes(EDGE_V1, EDGE_V2)
    a, b = Box.of("_a"), Box.of("_b")
    return box_join(
        filter_by_algo(boxes, EDGE_V1), filter_by_algo(boxes, EDGE_V2), _CASE_KEYS
    ).select(
        *_PAIR_KEYS,
        (a.common(b).width * a.common(b).height).alias("box_overlap"),
        a.covers(b).alias("box_contains"),
        a.equals(b).alias("box_equals"),
    )


def join_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Find edge v1/v2 polygon pairs that touch without overlapping."""
    datasets = _load_dataset_pair(spark, folder, EDGE_V1, EDGE_V2)
    return spatial_join(*datasets, "touches", _CASE_KEYS, statistics=False).select(
        *_PAIR_KEYS
    )


def join_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find partially overlapping edge v1/v2 polygon pairs and the area exclusive to each side."""
    pairs = spatial_join(
        *_load_dataset_pair(spark, folder, EDGE_V1, EDGE_V2), "overlaps", _CASE_KEYS
    )
    return pairs.selectExpr(
        *_PAIR_KEYS,
        "intersection_area",
        "area_a - intersection_area AS only_a_area",
        "area_b - intersection_area AS only_b_area",
        "jaccard",
    )


def join_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Find topologically equal edge v1/v2 polygon pairs, regardless of representation."""
    pairs = spatial_join(
        *_load_dataset_pair(spark, folder, EDGE_V1, EDGE_V2),
        "equals",
        _CASE_KEYS,
        statistics=False,
    )
    return pairs.select(*_PAIR_KEYS, col("area_a").alias("area"))


def join_within(spark: SparkSession, folder: str) -> DataFrame:
    """Find baseline polygons fully contained in an edge v1 polygon."""
    pairs = spatial_join(
        *_load_dataset_pair(spark, folder, BASIN, EDGE_V1), "within", _CASE_KEYS
    )
    return pairs.select(*_PAIR_KEYS, "area_a", "area_b", "jaccard")


def join_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    """Find disjoint edge v1/v2 polygon pairs whose bounding boxes intersect."""
    datasets = _load_dataset_pair(spark, folder, EDGE_V1, EDGE_V2)
    disjoint_pairs = spatial_join(*datasets, "disjoint", _CASE_KEYS, statistics=False)
    return with_distance(disjoint_pairs).select(*_PAIR_KEYS, "distance")


def join_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find edge v1/v2 polygon pairs at most 15 pixels apart."""
    datasets = _load_dataset_pair(spark, folder, EDGE_V1, EDGE_V2)
    pairs = spatial_join(
        *datasets, "dwithin", _CASE_KEYS, distance=15, statistics=False
    )
    return pairs.select(*_PAIR_KEYS, "distance")


def self_join_intersects(spark: SparkSession, folder: str) -> DataFrame:
    """Find touching, overlapping or duplicate polygons within each dataset."""
    pairs = self_join(Tables(spark, folder).objects(), "line_id", on=DATASET_KEYS)
    return pairs.select("algo", *_PAIR_KEYS, "intersection_area", "jaccard")


def join_projected_fields(
    spark: SparkSession, folder: str, projection="3,1,5:1"
) -> DataFrame:
    """Join detections to edge v1 polygons, projecting selected fields from each input line."""
    tables = Tables(spark, folder)
    datasets = tables.detections("line"), tables.objects(EDGE_V1, extra=["line"])
    return spatial_join(*datasets, on=_CASE_KEYS, statistics=False).select(
        col("detection_id_a").alias("detection_id"),
        col("line_id_b").alias("line_id"),
        *projected_fields(projection, delimiters=("|", "\t")),
    )


def join_contains(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects fully contained in each annotated region."""
    tables = Tables(spark, folder)
    pairs = spatial_join(
        tables.regions(), tables.objects(), "contains", _CASE_KEYS, statistics=False
    )
    return pairs.selectExpr("region_id_a AS region_id", *_OBJECT_B_EXPRS)


def join_crosses(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects crossed by each line annotation."""
    tables = Tables(spark, folder)
    pairs = spatial_join(
        tables.traces(), tables.objects(), "crosses", _CASE_KEYS, statistics=False
    )
    return pairs.selectExpr("trace_id_a AS trace_id", *_OBJECT_B_EXPRS)


def join_adjacent(spark: SparkSession, folder: str) -> DataFrame:
    """Build the adjacency graph of annotated regions that share at least one point."""
    regions = Tables(spark, folder).regions()
    pairs = spatial_join(
        regions, regions, "adjacent", _CASE_KEYS, where=is_canonical_pair("region_id")
    )
    return pairs.select(
        "case_id", "region_id_a", "region_id_b", "intersection_area", "jaccard"
    )


def join_crossing_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Find line annotations that cross each other."""
    traces = Tables(spark, folder).traces()
    is_canonical = is_canonical_pair("trace_id")
    pairs = spatial_join(
        traces, traces, "crosses", _CASE_KEYS, where=is_canonical, statistics=False
    )
    return pairs.select("case_id", "trace_id_a", "trace_id_b")


def join_marks_to_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Join point annotations to the regions they intersect, flagging points on a boundary."""
    tables = Tables(spark, folder)
    pairs = spatial_join(
        tables.marks(), tables.regions(), on=_CASE_KEYS, statistics=False
    )
    return pairs.select(
        col("mark_id_a").alias("mark_id"),
        col("region_id_b").alias("region_id"),
        "case_id",
        holds("touches").alias("on_boundary"),
    )


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest edge v2 polygons for each edge v1 polygon."""
    return knn.knn_join(
        *_load_dataset_pair(spark, folder, EDGE_V1, EDGE_V2),
        5,
        ("line_id", "line_id"),
        _CASE_KEYS,
    )


def knn_join_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """For each baseline polygon, find up to five nearest edge v1 polygons closer than 25 pixels."""
    datasets = _load_dataset_pair(spark, folder, BASIN, EDGE_V1)
    return knn.knn_join(
        *datasets, 5, ("line_id", "line_id"), _CASE_KEYS, max_distance=25
    )


def knn_self_join(spark: SparkSession, folder: str) -> DataFrame:
    """Build the k-nearest-neighbour graph (k=5) of edge v1 nuclei."""
    return knn.knn_self_join(
        Tables(spark, folder).objects(EDGE_V1), 5, "line_id", _CASE_KEYS
    )


def range_window(spark: SparkSession, folder: str) -> DataFrame:
    """Run a range query for a single window across all datasets."""
    lines = Tables(spark, folder).spread("polygon_lines")
    matches = range_query_from_lines(lines, window=(1080, 1080, 1592, 1464))
    return matches.select("line_id", *DATASET_KEYS, "object_id", "area", "inside")


def range_window_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the objects in each window of the viewer's request log."""
    tables = Tables(spark, folder)
    windows = materialize(clean_window_requests(tables.read("view_windows")))
    matches = window_join(tables.objects(), windows, DATASET_KEYS)
    return matches.selectExpr(
        "window_id_b AS window_id", "line_id_a AS line_id", "inside"
    )
