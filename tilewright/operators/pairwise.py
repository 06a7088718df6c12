"""Pairwise comparison of each case's datasets in a single query plan.

A *dataset* is the set of objects for one ``algo`` and ``case_id``; each object has a ``line_id``.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest

from tilewright.frames import add_column_suffix
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators.copies import (
    DuplicateGroups,
    find_duplicates,
    collapse_duplicates,
    pair_weight,
)
from tilewright.operators.extents import compute_extents
from tilewright.operators.spatial_join import is_canonical_pair, spatial_join
from tilewright.workspace import materialize_with_stats

DATASET_KEYS = ["algo", "case_id"]
DATASET_PAIR_KEYS = ["case_id", "algo_a", "algo_b"]


def filter_by_algo(objects: DataFrame, algo: str | int) -> DataFrame:
    """Return one algorithm's objects across all cases."""
    return objects.filter(col("algo") == algo)


def summarize_datasets(objects: DataFrame) -> DataFrame:
    """Return each dataset's ``objects`` count, extent and ``most_copies``.

    ``most_copies`` is the largest number of objects sharing the same bounding box.
    """
    box_counts = (
        objects.groupBy(*DATASET_KEYS, *BBOX_COLUMNS).count().groupBy(*DATASET_KEYS)
    )
    max_duplicates = F.max("count").alias("most_copies")
    return box_counts.agg(
        F.sum("count").alias("objects"), *Box.of().extent().named(), max_duplicates
    )


class DatasetPairs:
    """All pairs of non-empty datasets within each case, with ``algo_a < algo_b``.

    ``frames`` has one row per pair: ``objects_a``, ``objects_b``, their sum ``objects`` and the
    combined bounding box. It excludes the pairs in ``without``. Passing a precomputed ``summary``
    from ``summarize_datasets`` avoids scanning the objects for extents and duplicate counts.
    """

    def __init__(
        self,
        objects: DataFrame,
        summary: DataFrame | None = None,
        without: DataFrame | None = None,
    ):
        self.objects = objects
        summary = summarize_datasets(objects) if summary is None else summary
        left, right = (
            add_column_suffix(summary, suffix, ["case_id"]) for suffix in ("_a", "_b")
        )
        pairs = left.join(right.hint("merge"), "case_id").filter(
            is_canonical_pair("algo")
        )
        max_duplicates = F.max(greatest("most_copies_a", "most_copies_b"))
        pairs = pairs.withColumn(
            "most_copies", max_duplicates.over(Window.partitionBy("case_id"))
        )
        if without is not None:
            pairs = pairs.join(without, DATASET_PAIR_KEYS, "left_anti")
        pair_extents = pairs.select(
            *DATASET_PAIR_KEYS,
            "objects_a",
            "objects_b",
            (col("objects_a") + col("objects_b")).alias("objects"),
            *Box.of("_a").around(Box.of("_b")).named(),
            "most_copies",
        )
        self.frames, self._totals = materialize_with_stats(
            pair_extents,
            most_copies=F.max("most_copies"),
            first_a=F.min("algo_a"),
            last_a=F.max("algo_a"),
            first_b=F.min("algo_b"),
            last_b=F.max("algo_b"),
        )

    @classmethod
    def unjoined(cls, objects: DataFrame) -> "DatasetPairs":
        """Build pairs without the shuffle that counts duplicates, for jobs that join no objects."""
        return cls(
            objects,
            compute_extents(objects, DATASET_KEYS).withColumn(
                "most_copies", col("objects")
            ),
        )

    @cached_property
    def copies(self) -> DuplicateGroups:
        """The large groups of duplicate geometries within each dataset."""
        return find_duplicates(
            self.objects, DATASET_KEYS, "line_id", at_most=self._totals["most_copies"]
        )

    def members(self, objects: DataFrame) -> DataFrame:
        """Replicate each object once per pair that includes its dataset."""
        algo = explode(array("algo_a", "algo_b")).alias("algo")
        return objects.join(
            self.frames.for_join.select(*DATASET_PAIR_KEYS, algo), DATASET_KEYS
        )

    def _join_originals(self, predicate: str, **options) -> DataFrame:
        # A self-join needs only one shuffle, regardless of the number of algorithms.
        left = right = self.copies.originals
        stats = self._totals
        if stats["first_a"] == stats["last_a"] and stats["first_b"] == stats["last_b"]:
            left = filter_by_algo(left, stats["first_a"])
            right = filter_by_algo(right, stats["first_b"])
        return spatial_join(
            left, right, predicate, ["case_id"], ascending="algo", **options
        )

    def join(
        self, predicate: str = "intersects", distance: float | None = None
    ) -> DataFrame:
        """Run ``spatial_join`` on every dataset pair."""
        pairs = self._join_originals(predicate, distance=distance).drop(
            "copies_a", "copies_b"
        )
        return self.copies.unfold(self.copies.unfold(pairs, "_a"), "_b")

    def weighted_join(
        self, predicate: str = "intersects", where: Column | None = None
    ) -> DataFrame:
        """Like ``join``, but keep duplicates collapsed and add a ``weight`` for aggregation."""
        return self._join_originals(predicate, where=where).withColumn(
            "weight", pair_weight()
        )


def weighted_pairs(objects: DataFrame, algo: str) -> DataFrame:
    """Return intersecting pairs between ``algo`` (``_a``) and all others, each with a ``weight``."""
    deduplicated = collapse_duplicates(objects, DATASET_KEYS, "line_id")
    other_objects = deduplicated.filter(col("algo") != algo)
    pairs = spatial_join(
        filter_by_algo(deduplicated, algo), other_objects, on=["case_id"]
    )
    return pairs.withColumn("weight", pair_weight())
