"""Readers for a study's input directory of Parquet tables, each named ``NAME.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilewright.functions.boxes import BBOX_COLUMNS
from tilewright.session import core_count
from tilewright.sources.annotations import load_layer
from tilewright.sources.detections import load_detections
from tilewright.sources.documents import DOCUMENT_SCHEMA, IMAGE_SCHEMA
from tilewright.sources.lines import load_objects, materialize_objects
from tilewright.storage import literal, stored_bytes
from tilewright.workspace import materialize_parsed

_DATASET_DDL = "algo string, case_id string"
_ANNOTATION_DDL = "case_id string, annotator string"
SCHEMAS = {
    "polygon_lines": f"line_id bigint, {_DATASET_DDL}, line string, written_at timestamp",
    "polygon_edits": (
        f"edit_id bigint, line_id bigint, op string, {_DATASET_DDL}, line string, edited_at timestamp"
    ),
    "segmentation_docs": DOCUMENT_SCHEMA,
    "slide_images": IMAGE_SCHEMA,
    "case_list": "line_no bigint, line string",
    "wkb_objects": f"record_id bigint, {_DATASET_DDL}, wkb binary",
    "detection_lines": "detection_id bigint, case_id string, line string",
    "tissue_regions": f"region_id bigint, {_ANNOTATION_DDL}, tissue_type string, wkt string",
    "traced_lines": f"trace_id bigint, {_ANNOTATION_DDL}, trace_type string, wkt string",
    "cell_marks": f"mark_id bigint, {_ANNOTATION_DDL}, cell_type string, wkt string",
    "view_windows": (
        "window_id bigint, case_id string, algo string, "
        "minx double, miny double, maxx double, maxy double, requested_at timestamp"
    ),
}
# Below this size per core, a scan has too few partitions to use all cores for parsing.
_SMALL_BYTES_PER_CORE = 4 << 20


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas and builds shape tables from them."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(literal(self._path(name)))

    def spread(self, name: str) -> DataFrame:
        """Read a table for parsing, repartitioning it across all cores if it is small."""
        df = self.read(name)
        num_cores = core_count(self.spark)
        if (
            stored_bytes(self.spark, self._path(name))
            > num_cores * _SMALL_BYTES_PER_CORE
        ):
            return df
        return df.repartition(num_cores, df.columns[0])

    def stream(self, name: str, batch_bytes: int = 8 << 30) -> DataFrame:
        """Read a table as a file stream with size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # Use a glob so the path can be either a single file or a directory.
        pattern = f"{literal(self.folder)}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def parsed_objects(self, *algos: str) -> DataFrame:
        """Load objects for the given algorithms (all by default), reparsing on every action."""
        lines = self.spread("polygon_lines")
        return load_objects(lines.filter(col("algo").isin(*algos)) if algos else lines)

    def objects(self, *algos: str, extra: Sequence[str] = ()) -> DataFrame:
        """Load and materialize objects so they are parsed and validated only once."""
        return materialize_objects(self.parsed_objects(*algos), *extra)

    def boxes(self, *algos: str) -> DataFrame:
        """Load and materialize object bounding boxes, without the geometry."""
        objects = self.parsed_objects(*algos)
        return materialize_parsed(
            objects.select("line_id", "algo", "case_id", *BBOX_COLUMNS)
        )

    def regions(self) -> DataFrame:
        """Load and materialize region annotations."""
        return materialize_parsed(load_layer(self.spread("tissue_regions"), "region"))

    def traces(self) -> DataFrame:
        """Load and materialize line annotations."""
        return materialize_parsed(load_layer(self.spread("traced_lines"), "trace"))

    def marks(self) -> DataFrame:
        """Load and materialize point annotations."""
        return materialize_parsed(load_layer(self.spread("cell_marks"), "mark"))

    def detections(self, *attribute_cols: str) -> DataFrame:
        """Load and materialize detection boxes with the given attribute columns."""
        detections = load_detections(self.spread("detection_lines"))
        shape_cols = "detection_id", "case_id", "wkb", *BBOX_COLUMNS, "area"
        return materialize_parsed(detections.select(*shape_cols, *attribute_cols))
