"""Versioned Parquet tables with atomic, idempotent commits."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tilewright.storage import literal, glob_paths

# An incremental table writes a full snapshot at every version that is a multiple of this.
SNAPSHOT_EVERY = 32


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per write attempt, committed by Spark's ``_SUCCESS`` marker.

    Interrupted writes are invisible to readers, and committing an existing version is a no-op.
    Versions may be increments (``read``) or snapshots (``latest``). They are numbered
    consecutively from 0. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def attempts(self, versions: Collection[int] | None = None) -> dict[int, str]:
        """Map each committed version to the ID of its successful attempt.

        If ``versions`` is given, only those directories are listed, regardless of table size.
        """
        markers = (
            marker
            for version in (["*"] if versions is None else versions)
            for marker in glob_paths(
                self.spark, self.path, f"version={version}/attempt=*/_SUCCESS"
            )
        )
        matches = (
            re.search(r"/version=(\d+)/attempt=([^/]+)/_SUCCESS$", path)
            for path in markers
        )
        return {int(match[1]): match[2] for match in matches}

    def last_version(self) -> int:
        """Return the latest committed version, or -1. Uses binary search, as there are no gaps."""

        def is_missing(version: int) -> bool:
            return not self.attempts([version])

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return (
            bisect_left(
                range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
            )
            - 1
        )

    def _folder(self, version: int, attempt: str) -> str:
        return f"{self.path}/version={version}/attempt={attempt}"

    def commit(
        self, rows: DataFrame, version: int | None = None, attempt: str = "", **options
    ) -> int:
        """Write a version (the next by default) unless already committed, and return its number."""
        version = self.last_version() + 1 if version is None else version
        if not self.attempts([version]):
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            attempt_dir = self._folder(version, attempt or str(uuid.uuid4()))
            writer.save(attempt_dir, self.file_format, **options)
        return version

    def read(self, versions: Collection[int] | None = None) -> DataFrame:
        """Read the given committed versions (all by default), including a ``version`` column."""
        paths = [
            literal(self._folder(*item)) for item in self.attempts(versions).items()
        ]
        if not paths:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self.spark.read.load(paths, self.file_format, basePath=self.path).drop(
            "attempt"
        )

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read([self.last_version()]).drop("version")


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that a stream can update without a full rewrite per batch.

    Each batch writes only its changes. ``combine`` merges these rows, which include ``version``,
    into one current row per key. Periodic snapshots limit the number of versions to read.
    """

    versions: VersionedTable
    combine: Callable[[DataFrame], DataFrame]

    def _since_snapshot(self, end_version: int) -> DataFrame:
        return self.versions.read(
            range(end_version - end_version % SNAPSHOT_EVERY, end_version + 1)
        )

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes idempotently."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            versioned_df = changes.withColumn("version", lit(batch_id))
            changes = self.combine(
                self._since_snapshot(batch_id - 1).unionByName(versioned_df)
            )
        self.versions.commit(changes, batch_id)

    def current(self) -> DataFrame:
        """Return the merged table as of the latest committed batch."""
        return self.combine(self._since_snapshot(self.versions.last_version()))
