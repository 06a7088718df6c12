"""Readers for polygon text files partitioned as ``base/algo/case_id``.

A dataset may be a single file or a directory of part files. Hive-style partition paths, such as
``algo=edge/case_id=17``, are equivalent to plain directory names.
"""

import logging
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)

from tilewright.frames import union_all
from tilewright.functions.text import format_tsv_record
from tilewright.session import limit_listing_parallelism
from tilewright.sources.lines import ID_TAB_POLYGON, LineFormat
from tilewright.storage import (
    HIVE_DEFAULT_PARTITION,
    folder_uri,
    literal,
    glob_paths,
    stored_bytes,
)

log = logging.getLogger(__name__)

# Auxiliary files and directories that writers create alongside datasets.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_unusable|\..*\.crc")
# Line terminators and the escape character are percent-encoded in numbered files.
_PERCENT_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


class DatasetPath(NamedTuple):
    """The location of one algorithm's output for one case."""

    algo: str
    case_id: str
    path: str

    @property
    def is_hidden(self) -> bool:
        """Whether Spark skips the dataset because its name or parent starts with ``_`` or ``.``."""
        return any(name.startswith(("_", ".")) for name in self.path.split("/")[-2:])

    def is_of(
        self, algos: Collection[str] | None, cases: Collection[str] | None
    ) -> bool:
        """Return whether the dataset matches the algorithm and case filters; None matches all."""
        return (algos is None or self.algo in algos) and (
            cases is None or self.case_id in cases
        )


def _parse_partition_value(name: str, key: str) -> str:
    if not name.startswith(f"{key}="):
        return name
    return (
        ""
        if name == f"{key}={HIVE_DEFAULT_PARTITION}"
        else unquote(name.removeprefix(f"{key}="))
    )


def _unescape(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def _partition_value_column(key: str) -> Column:
    """Parse the directory name in column ``key``, mirroring ``_parse_partition_value``."""
    name = col(key)
    value = substr(name, lit(len(key) + 2))
    decoded = when(value != HIVE_DEFAULT_PARTITION, _unescape(value))
    # Keep the key non-nullable, or every join on it would recompute it for a null check.
    return coalesce(when(name.startswith(f"{key}="), decoded).otherwise(name), lit(""))


def _with_partition_values(
    lines: DataFrame, base_path: str, keys: Sequence[str]
) -> DataFrame:
    """Add partition columns parsed from ``file_path``, one per level under ``base_path``."""
    path = col("file_path")
    prefix = folder_uri(lines.sparkSession, base_path)
    path_error = raise_error(concat(path, lit(f" is not in the folder {prefix}")))
    relative_path = when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
    lines = lines.withColumn(
        "_names", split(relative_path.otherwise(path_error), "/", len(keys) + 1)
    )
    for level, key in enumerate(keys):
        lines = lines.withColumn(key, _unescape(get("_names", level)))
        lines = lines.withColumn(key, _partition_value_column(key))
    return lines.drop("_names")


def list_datasets(
    spark: SparkSession,
    base_path: str,
    algos: Collection[str] | None = None,
    cases: Collection[str] | None = None,
) -> list[DatasetPath]:
    """List the datasets under ``base_path``, optionally filtered by algorithm and case.

    Hidden datasets are included with a warning, but read as empty.
    """
    cases = None if cases is None else set(cases)
    datasets = []
    for path in glob_paths(spark, base_path, "*/*"):
        segments = path.split("/")[-2:]
        dataset = DatasetPath(
            *map(_parse_partition_value, segments, ("algo", "case_id")), path
        )
        if dataset.is_of(algos, cases) and not any(
            map(_METADATA_FILE_PATTERN.fullmatch, segments)
        ):
            datasets.append(dataset)
            if dataset.is_hidden:
                log.warning(
                    "%s cannot be read unless it is renamed to start otherwise", path
                )
    return datasets


def format_numbered_line(line_id: Column | str, line: Column | str) -> Column:
    """Prefix a line with its ID, percent-encoding embedded line breaks to preserve them."""
    for char, escape in _PERCENT_ESCAPES.items():
        line = replace(line, lit(char), lit(escape))
    return format_tsv_record(line_id, line)


def _parse_numbered_line(raw_line: Column) -> tuple[Column, Column]:
    """Invert ``format_numbered_line``. Lines without a numeric ID are returned unchanged."""
    id_text = substring_index(raw_line, "\t", 1)
    line = substr(raw_line, length(id_text) + 2)
    decoded = line
    for char, escape in reversed(_PERCENT_ESCAPES.items()):
        decoded = replace(decoded, lit(escape), lit(char))
    line_id = id_text.try_cast("long")
    restored_line = when(line_id.isNull(), raw_line).when(
        raw_line.contains("%"), decoded
    )
    return line_id, restored_line.otherwise(line)


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_format: LineFormat = ID_TAB_POLYGON
) -> DataFrame:
    """Read ``line_id``, ``line`` and ``file_path`` from all files in a single scan.

    Lines may end in LF, CRLF or CR. For unnumbered files, the generated IDs are unique but
    nondeterministic until the lines are materialized.
    """
    if not paths:
        return spark.createDataFrame(
            [], "line_id bigint, line string, file_path string"
        )
    with limit_listing_parallelism(spark):
        raw_df = spark.read.text([*map(literal, paths)], recursiveFileLookup=True)
    line_id = monotonically_increasing_id()
    line = col("value")
    if line_format.numbered:
        line_id, line = _parse_numbered_line(line)
    return raw_df.select(
        line_id.alias("line_id"), line.alias("line"), "_metadata.file_path"
    )


def read_datasets(
    spark: SparkSession,
    base_path: str,
    datasets: Sequence[DatasetPath],
    line_format: LineFormat,
) -> DataFrame:
    """Read ``line_id``, ``algo``, ``case_id`` and ``line`` from datasets under ``base_path``."""
    paths = [dataset.path for dataset in datasets if not dataset.is_hidden]
    lines = read_lines(spark, paths, line_format)
    lines = _with_partition_values(lines, base_path, ["algo", "case_id"])
    return lines.select("line_id", "algo", "case_id", "line")


def read_partitioned_lines(
    spark: SparkSession,
    base_path: str,
    algos: Collection[str] | None = None,
    cases: Collection[str] | None = None,
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Read the datasets under ``base_path``, pruning partitions by algorithm and case."""
    return read_datasets(
        spark, base_path, list_datasets(spark, base_path, algos, cases), line_format
    )


def read_sets(
    spark: SparkSession,
    paths: Sequence[str],
    by_case: bool = False,
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Read datasets from arbitrary paths, using each path's 1-based index as its ``algo``.

    With ``by_case``, each path is a directory partitioned by case; otherwise ``case_id`` is empty.
    """
    dfs = []
    for index, path in enumerate(paths, 1):
        input_paths = [path] if stored_bytes(spark, path) else []
        if not input_paths:
            log.warning("skipping %s, which is empty or missing", path)
        lines = read_lines(spark, input_paths, line_format).withColumn(
            "algo", lit(index)
        )
        if by_case:
            lines = _with_partition_values(lines, path, ["case_id"])
        else:
            lines = lines.withColumn("case_id", lit(""))
        if not line_format.numbered:
            lines = lines.withColumn("line_id", col("line_id") * len(paths) + index)
        dfs.append(lines.select("line_id", "algo", "case_id", "line"))
    return union_all(dfs)
