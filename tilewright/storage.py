"""Read-only utilities for Hadoop-compatible file systems."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Spark's placeholder for a null or empty partition value in directory names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum number of files sampled to estimate input size.
_FILE_SAMPLE_SIZE = 8


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def literal(location: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def folder_uri(spark: SparkSession, directory: str) -> str:
    """Return the URI prefix of ``_metadata.file_path`` for all files under a directory."""
    fs, path = _get_fs_and_path(spark, directory)
    _, qualified_path = _get_fs_and_path(spark, fs.makeQualified(path).toString())
    return qualified_path.toUri().toString().rstrip("/") + "/"


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths under a directory that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, f"{literal(directory)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def stored_sizes(spark: SparkSession, locations: Sequence[str]) -> list[int]:
    """Return each path's size in bytes, or 0 if missing. All paths must be on one file system."""
    if not locations:
        return []
    fs, _ = _get_fs_and_path(spark, locations[0])
    paths = map(spark._jvm.org.apache.hadoop.fs.Path, locations)
    return [
        fs.getContentSummary(path).getLength() if fs.exists(path) else 0
        for path in paths
    ]


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    return stored_sizes(spark, [location])[0]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from a sample."""
    files = df.inputFiles()
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    sampled_bytes = sum(
        stored_sizes(df.sparkSession, [unquote(file) for file in sampled_files])
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)
