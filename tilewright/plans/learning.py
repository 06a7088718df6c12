"""Queries that train models on polygon geometry. Each model's holdout metrics are saved."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.analysis import learning
from tilewright.plans import BASIN, EDGE_V1
from tilewright.sources.tables import Tables
from tilewright.workspace import scratch_folder


def classify_cell_types(spark: SparkSession, folder: str) -> DataFrame:
    """Classify edge v1 nuclei using a model trained on point annotations from other slides."""
    tables = Tables(spark, folder)
    report_dir = scratch_folder(spark, "cell-type-accuracy")
    return learning.predict_cell_types(
        tables.objects(EDGE_V1), tables.marks(), report_dir
    )


def classify_tissue_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each region's tissue type from its nuclei, to impute and validate labels."""
    tables = Tables(spark, folder)
    report_dir = scratch_folder(spark, "tissue-type-accuracy")
    return learning.predict_tissue_types(
        tables.regions(), tables.objects(EDGE_V1), report_dir
    )


def predict_outline_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each baseline polygon's agreement with edge v1 using only baseline features."""
    tables = Tables(spark, folder)
    report_dir = scratch_folder(spark, "outline-quality-error")
    return learning.predict_agreement(
        tables.objects(BASIN, EDGE_V1), BASIN, EDGE_V1, report_dir
    )


def cluster_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Group all polygons into four clusters by size and circularity."""
    return learning.shape_clusters(Tables(spark, folder).parsed_objects(), count=4)
