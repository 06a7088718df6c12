"""Queries that compare, match and combine the algorithms' outputs."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.analysis import agreement, areas, groups, matching
from tilewright.analysis.alignment import estimate_shifts
from tilewright.analysis.clusters import dbscan
from tilewright.analysis.fusion import fuse_by_majority_vote, rate_algorithms
from tilewright.analysis.suppression import suppress_overlaps
from tilewright.operators.pairwise import DatasetPairs, filter_by_algo
from tilewright.plans import BASIN, EDGE_V1, EDGE_V2
from tilewright.sources.case_list import parse_case_list
from tilewright.sources.tables import Tables

_EDGE_ALGOS = (EDGE_V1, EDGE_V2)


def dissolved_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the union area of each dataset, counting overlaps once."""
    return areas.dataset_coverage(Tables(spark, folder).objects())


def slide_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute area-based agreement for each algorithm pair on each slide."""
    return areas.pairwise_coverage(Tables(spark, folder).objects(), ["case_id"], "algo")


def consensus_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area of each slide covered by at least N algorithms, for each N."""
    return areas.area_by_votes(Tables(spark, folder).objects())


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best-matching edge v2 polygon for each edge v1 polygon."""
    return matching.best_matches(
        Tables(spark, folder).objects(*_EDGE_ALGOS), *_EDGE_ALGOS
    )


def one_to_one_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily match edge v1 and v2 polygons one-to-one, highest overlap first."""
    return matching.match_one_to_one(
        Tables(spark, folder).objects(*_EDGE_ALGOS), *_EDGE_ALGOS
    )


def panoptic_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-slide panoptic quality (detection and segmentation) between edge v1 and v2."""
    return matching.panoptic_scores(
        Tables(spark, folder).objects(*_EDGE_ALGOS), *_EDGE_ALGOS
    )


def segmentation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """List missed, spurious, split and merged objects in edge v2 relative to v1."""
    return matching.version_errors(
        Tables(spark, folder).objects(*_EDGE_ALGOS), *_EDGE_ALGOS
    )


def detection_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for each algorithm pair on each slide."""
    return matching.match_scores(
        DatasetPairs(Tables(spark, folder).objects()), [50, 75, 90]
    )


def suppress_duplicate_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply non-maximum suppression to overlapping detection boxes."""
    return suppress_overlaps(Tables(spark, folder).detections("score"), threshold=0.5)


def approx_jaccard_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate Jaccard quantiles for each algorithm pair on each slide."""
    datasets = DatasetPairs(Tables(spark, folder).objects())
    return agreement.score_quantiles(datasets, {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def cohort_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Rank algorithm pairs by agreement within each study cohort."""
    tables = Tables(spark, folder)
    cohorts = parse_case_list(tables.read("case_list"))
    return agreement.agreement_by_cohort(DatasetPairs(tables.objects()), cohorts)


def agreement_by_tissue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate algorithm agreement by tissue type."""
    tables = Tables(spark, folder)
    return agreement.agreement_in_tissue(
        DatasetPairs(tables.objects()), tables.regions()
    )


def overlap_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components (nuclei or clumps) of overlapping polygons across algorithms."""
    return groups.overlap_groups(Tables(spark, folder).objects())


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN on edge v1 nuclei to find dense clusters, such as immune aggregates."""
    return dbscan(Tables(spark, folder).boxes(EDGE_V1), radius=40, min_neighbours=5)


def align_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the offset between the baseline and edge v1 on each slide."""
    boxes = Tables(spark, folder).boxes(BASIN, EDGE_V1)
    return estimate_shifts(
        filter_by_algo(boxes, BASIN), filter_by_algo(boxes, EDGE_V1), reach=10, steps=5
    )


def algorithm_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each algorithm by its agreement with all the others, without ground truth."""
    return rate_algorithms(Tables(spark, folder).objects())


def fuse_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Fuse all segmentations into one polygon per nucleus by reliability-weighted majority vote."""
    return fuse_by_majority_vote(Tables(spark, folder).objects())
