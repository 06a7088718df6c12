"""Queries on manual annotations: regions, traced lines and point marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilewright.analysis import annotated
from tilewright.analysis.areas import pairwise_coverage
from tilewright.analysis.colocalization import type_enrichment
from tilewright.functions.batch import fields
from tilewright.functions.geometry import st_as_text
from tilewright.functions.overlay import st_buffer_line
from tilewright.operators.dissolve import dissolve
from tilewright.plans import EDGE_V1
from tilewright.sources.annotations import load_layer
from tilewright.sources.tables import Tables


def dissolve_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge regions into a single geometry per slide and tissue type."""
    merged = dissolve(
        Tables(spark, folder).regions(), ["case_id", "tissue_type"], "region_id"
    )
    return merged.withColumnRenamed("members", "regions")


def clip_objects_to_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Clip ``EDGE_V1`` objects to each region they overlap with positive area."""
    tables = Tables(spark, folder)
    clipped = annotated.clip_to_regions(tables.regions(), tables.objects(EDGE_V1))
    return clipped.filter("intersection_area > 0").select(
        col("region_id_a").alias("region_id"),
        col("line_id_b").alias("line_id"),
        "case_id",
        col("intersection_area").alias("clipped_area"),
        (col("intersection_area") / col("area_b")).alias("kept_share"),
        st_as_text("wkb").alias("wkt"),
    )


def buffer_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-pixel buffer around each traced line."""
    traces = load_layer(Tables(spark, folder).spread("traced_lines"), "trace")
    buffers = traces.select(
        "trace_id", "case_id", fields(st_buffer_line("wkb", distance=20.0))
    )
    return buffers.select("trace_id", "case_id", "area", st_as_text("wkb").alias("wkt"))


def objects_outside_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find objects that do not intersect any region on their slide."""
    tables = Tables(spark, folder)
    outside = annotated.filter_outside_regions(tables.objects(), tables.regions())
    return outside.select("line_id", "algo", "case_id", "regions")


def nearest_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each ``EDGE_V1`` nucleus to the nearest annotated tumor margin."""
    tables = Tables(spark, folder)
    margins = tables.traces().filter("trace_type = 'margin'")
    nuclei = annotated.with_nearest_trace(tables.objects(EDGE_V1), "line_id", margins)
    return nuclei.select("line_id", "case_id", "trace_id", "distance")


def margin_infiltration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of marked cell types by distance from a tumor margin."""
    tables = Tables(spark, folder)
    margins = tables.traces().filter("trace_type = 'margin'")
    typed_marks = tables.marks().filter("cell_type IS NOT NULL")
    return annotated.clicks_by_distance(typed_marks, margins, band_width=50)


def cell_colocalization(spark: SparkSession, folder: str) -> DataFrame:
    """Measure colocalization of marked cell types relative to chance, at four radii."""
    return type_enrichment(Tables(spark, folder).marks(), radii=(25, 50, 100, 200))


def region_cell_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and area coverage of ``EDGE_V1`` nuclei in each region."""
    tables = Tables(spark, folder)
    return annotated.region_density(tables.regions(), tables.objects(EDGE_V1))


def mark_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each algorithm's recall: the fraction of marked cells that it segmented."""
    tables = Tables(spark, folder)
    return annotated.click_recall(tables.objects(), tables.marks())


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pairwise inter-annotator agreement on regions, per slide and tissue type."""
    regions = (
        Tables(spark, folder).regions().dropna(subset=["annotator", "tissue_type"])
    )
    return pairwise_coverage(regions, ["case_id", "tissue_type"], "annotator").drop(
        "jaccard"
    )
