"""Queries that load, decode and measure geometries."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.analysis.features import with_measures
from tilewright.functions.boxes import BBOX_COLUMNS
from tilewright.functions.geometry import st_as_text, st_measures
from tilewright.jobs.edits import merge_edits, to_merge_target
from tilewright.jobs.prepare import (
    export_polygon_files,
    prepare_annotations,
    quarantine_lines,
    repair_datasets,
)
from tilewright.sinks.versioned import VersionedTable
from tilewright.sources.binary import parse_binary
from tilewright.sources.detections import load_detections
from tilewright.sources.lines import parse_lines
from tilewright.sources.tables import Tables
from tilewright.workspace import scratch_folder


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine input lines without a valid polygon, recording the rejection reason."""
    parsed = parse_lines(Tables(spark, folder).spread("polygon_lines"))
    return quarantine_lines(parsed, scratch_folder(spark, "quarantine"))


def repair_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Repair unclosed rings, self-intersections and invalid holes, and write corrected files."""
    lines = Tables(spark, folder).spread("polygon_lines")
    return repair_datasets(lines, scratch_folder(spark, "repaired"))


def load_delimited_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load pipe-delimited detections with their class and score."""
    return load_detections(Tables(spark, folder).spread("detection_lines")).select(
        "detection_id", "case_id", "object_id", "class_name", "score", *BBOX_COLUMNS
    )


def decode_wkb(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all WKB records, adding size, bounding box and WKT for the valid ones."""
    records = parse_binary(Tables(spark, folder).spread("wkb_objects"))
    vertices = st_measures("wkb")["vertices"].alias("vertices")
    wkt = st_as_text("wkb").alias("wkt")
    return records.select(
        "record_id", "usable", "kind", vertices, "area", *BBOX_COLUMNS, wkt
    )


def object_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, centroid and circularity of each polygon."""
    count_cols = "parts", "holes", "vertices"
    measure_cols = "area", "perimeter", "centroid_x", "centroid_y", "circularity"
    objects = with_measures(Tables(spark, folder).parsed_objects())
    return objects.select("line_id", "algo", "case_id", *count_cols, *measure_cols)


def load_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid region, line and point annotations to a single table."""
    table_names = {
        "region": "tissue_regions",
        "trace": "traced_lines",
        "mark": "cell_marks",
    }
    layers = {
        layer: Tables(spark, folder).read(name) for layer, name in table_names.items()
    }
    annotations = prepare_annotations(layers, scratch_folder(spark, "annotations"))
    length = st_measures("wkb")["perimeter"].alias("total_length")
    return annotations.select(
        "layer", "shape_id", "case_id", "kind", *BBOX_COLUMNS, "area", length
    )


def export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export segmentation documents as pixel polygon files, partitioned by execution and slide."""
    tables = Tables(spark, folder)
    documents = tables.spread("segmentation_docs")
    images = tables.read("slide_images")
    return export_polygon_files(documents, images, scratch_folder(spark, "exported"))


def merge_polygon_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines to a table, merge the curators' change log and return the latest version."""
    tables = Tables(spark, folder)
    target_table = VersionedTable(spark, scratch_folder(spark, "lines"))
    target_table.commit(to_merge_target(tables.read("polygon_lines")))
    merge_edits(target_table, tables.read("polygon_edits"))
    return target_table.latest()
