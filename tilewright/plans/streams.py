"""Streaming queries that process all available rows of a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.plans import EDGE_V1, EDGE_V2
from tilewright.sources.tables import Tables
from tilewright.streaming.documents import DocumentExportStream
from tilewright.streaming.edits import EditStream
from tilewright.streaming.lines import HeatmapStream, LoadStream, RegionCountStream
from tilewright.streaming.viewer import RangeQueryStream
from tilewright.workspace import scratch_folder


def stream_load_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest polygon lines incrementally, updating each dataset's counts and bounding box."""
    job = LoadStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(Tables(spark, folder).stream("polygon_lines"))


def stream_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update an edge v1/v2 agreement heatmap on 256-pixel tiles."""
    job = HeatmapStream(
        spark, scratch_folder(spark, "stream"), (EDGE_V1, EDGE_V2), tile_side=256
    )
    return job.catch_up(Tables(spark, folder).stream("polygon_lines"))


def stream_region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count objects per region and hour to monitor a running segmentation."""
    tables = Tables(spark, folder)
    job = RegionCountStream(spark, scratch_folder(spark, "stream"), tables.regions())
    return job.catch_up(tables.stream("polygon_lines"))


def stream_range_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Run range queries for a deduplicated stream of viewer requests."""
    tables = Tables(spark, folder)
    job = RangeQueryStream(spark, scratch_folder(spark, "stream"), tables.objects())
    return job.catch_up(tables.stream("view_windows"))


def stream_apply_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest state of each edited line, handling out-of-order edits."""
    job = EditStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(Tables(spark, folder).stream("polygon_edits"))


def stream_export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export incoming documents as polygon files and return a summary of the output."""
    tables = Tables(spark, folder)
    job = DocumentExportStream(
        spark, scratch_folder(spark, "stream"), tables.read("slide_images")
    )
    return job.catch_up(tables.stream("segmentation_docs"))
