"""Streaming export of segmentation documents to polygon files in pixel coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, to_json, when
from pyspark.sql.streaming import DataStreamWriter

from tilewright.frames import once_per_id
from tilewright.functions.boxes import Box
from tilewright.functions.text import split_fields
from tilewright.operators.pairwise import DATASET_KEYS
from tilewright.sinks.partitioned import restore_empty_keys
from tilewright.sources.documents import (
    flatten_documents,
    format_polygon_line,
    to_pixels,
)
from tilewright.sources.lines import ID_TAB_POLYGON, parse_lines
from tilewright.storage import glob_paths
from tilewright.streaming.base import StreamJob

EXPORT_SUMMARY_SQL = r"""
WITH images AS (
    SELECT * FROM slide_images
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY image_id) = 1
), rings AS (
    SELECT DISTINCT
        object_id,
        provenance.analysis_execution_id AS execution_id,
        provenance.image.case_id AS case_id,
        regexp_extract_all(geometry.coordinates[1][1], '[^[:space:],]+') AS pieces
    FROM segmentation_docs
), numbers AS (
    SELECT object_id, execution_id, case_id, width, height,
        unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM rings JOIN images USING (case_id)
    WHERE execution_id IS NOT NULL
        AND isfinite(width) AND isfinite(height) AND width > 0 AND height > 0
), outlines AS (
    SELECT execution_id, case_id, count(*) // 2 AS vertices,
        min(TRY_CAST(piece AS DOUBLE) * width) FILTER (place % 2 = 1) AS minx,
        min(TRY_CAST(piece AS DOUBLE) * height) FILTER (place % 2 = 0) AS miny,
        max(TRY_CAST(piece AS DOUBLE) * width) FILTER (place % 2 = 1) AS maxx,
        max(TRY_CAST(piece AS DOUBLE) * height) FILTER (place % 2 = 0) AS maxy
    FROM numbers
    GROUP BY object_id, execution_id, case_id
    HAVING count(*) % 2 = 0 AND bool_and(
        regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(TRY_CAST(piece AS DOUBLE)), false)
    )
)
SELECT execution_id, case_id, count(*) AS documents, CAST(sum(vertices) AS BIGINT) AS vertices,
    min(minx) AS minx, min(miny) AS miny, max(maxx) AS maxx, max(maxy) AS maxy
FROM outlines
GROUP BY execution_id, case_id
"""


class DocumentExportStream(StreamJob):
    """Exports each document exactly once, regardless of how late its duplicates arrive.

    Lines are written to ``files/status=exported``, partitioned by execution and case. Rejected
    documents are written as JSON, with the rejection reason as their ``status``. Spark's file
    sink tracks committed files in its metadata log.
    """

    def __init__(self, spark: SparkSession, folder: str, images: DataFrame):
        super().__init__(spark, folder)
        self.images = images
        self.files = f"{folder}/files"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        documents = flatten_documents(stream)
        is_usable = col("reason").isNull()
        document_json = to_json(struct(*documents.columns))
        lines = to_pixels(once_per_id(documents, "object_id"), self.images).select(
            coalesce("reason", lit("exported")).alias("status"),
            when(is_usable, col("execution_id")).alias("algo"),
            when(is_usable, col("case_id")).alias("case_id"),
            when(is_usable, format_polygon_line())
            .otherwise(document_json)
            .alias("line"),
        )
        sink = lines.writeStream.format("text").option("path", self.files)
        return sink.partitionBy("status", *DATASET_KEYS)

    def written_lines(self) -> DataFrame:
        """Read ``status``, ``algo``, ``case_id`` and ``line`` from all committed files."""
        schema = "line string, status string, algo string, case_id string"
        if not glob_paths(self.spark, self.files, "status=*"):
            return self.spark.createDataFrame([], schema)
        return restore_empty_keys(
            self.spark.read.schema(schema).text(self.files), DATASET_KEYS
        )

    def result(self) -> DataFrame:
        polygons = parse_lines(self.written_lines().filter("status = 'exported'"))
        return polygons.groupBy(col("algo").alias("execution_id"), "case_id").agg(
            count("*").alias("documents"),
            F.sum(size(split_fields(ID_TAB_POLYGON.field(1), ","))).alias("vertices"),
            *Box.of().extent().named(),
        )
