"""Read and write spatial join results as TSV."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from tilewright.functions.geometry import st_as_text
from tilewright.functions.text import select_fields, split_fields, format_tsv_record
from tilewright.session import limit_listing_parallelism
from tilewright.sinks.partitioned import restore_empty_keys
from tilewright.storage import literal

# Record schema, in field order. "tile" is the tile ID or path, or empty if no tiling was used.
RECORD_FIELDS = {
    "set_number_a": "int",
    "object_id_a": "string",
    "wkt_a": "string",
    "set_number_b": "int",
    "object_id_b": "string",
    "wkt_b": "string",
    "area_a": "double",
    "area_b": "double",
    "jaccard": "double",
    "dice": "double",
    "tile": "string",
}
_POSITIONS_PATTERN = r"(?:[1-9][0-9]*(?:,[1-9][0-9]*)*)?"


def write_join_records(pairs: DataFrame, path: str) -> None:
    """Write the output of ``join_files`` as TSV using the ``RECORD_FIELDS`` schema.

    IDs and tiles are scoped to a slide, so the output is partitioned by ``case_id`` if present.
    """
    tile_cols = [
        col(name) for name in ("tile_id", "tile_path") if name in pairs.columns
    ]
    wkt_cols = {"wkt_a": st_as_text("wkb_a"), "wkt_b": st_as_text("wkb_b")}
    records = pairs.withColumns(
        wkt_cols | {"tile": tile_cols[0] if tile_cols else lit(None)}
    )
    partition_cols = [key for key in ["case_id"] if key in pairs.columns]
    lines = records.select(
        *partition_cols, format_tsv_record(*RECORD_FIELDS).alias("line")
    )
    lines = lines.hint("rebalance", *partition_cols) if partition_cols else lines
    lines.write.partitionBy(*partition_cols).text(path, lineSep="\n")


def read_join_records(spark: SparkSession, path: str) -> DataFrame:
    """Read join records as ``case_id`` (possibly empty) followed by the typed record fields."""
    values = split_fields("value", "\t")
    columns = (
        get(values, position).try_cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(RECORD_FIELDS.items())
    )
    with limit_listing_parallelism(spark):
        lines = spark.read.schema("value string, case_id string").text(
            literal(path), lineSep="\n"
        )
    return restore_empty_keys(lines, ["case_id"]).select("case_id", *columns)


def _parse_positions(spec: str) -> list[int]:
    return [int(position) for position in spec.split(",") if position]


def projected_fields(
    projection: str, delimiters: tuple[str, str] = ("\t", "\t")
) -> list[Column]:
    """Project fields of ``line_a`` and ``line_b`` into ``left_fields`` and ``right_fields``.

    A projection such as ``3,1:2`` lists 1-based field positions, with the left side before the
    colon. A side without positions keeps all its fields.
    """
    if not re.fullmatch(f"{_POSITIONS_PATTERN}(?::{_POSITIONS_PATTERN})?", projection):
        raise ValueError(f"not a projection: {projection!r}")
    left, _, right = projection.partition(":")
    return [
        select_fields("line_a", delimiters[0], _parse_positions(left)).alias(
            "left_fields"
        ),
        select_fields("line_b", delimiters[1], _parse_positions(right)).alias(
            "right_fields"
        ),
    ]
