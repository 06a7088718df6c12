"""Non-maximum suppression: keep the highest-scoring of a detector's overlapping boxes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
)

from tilewright.frames import explode_pair_sides
from tilewright.functions.scores import round_score
from tilewright.operators.copies import find_duplicates
from tilewright.operators.graphs import select_claims_greedily
from tilewright.operators.piles import split_dense_clusters
from tilewright.operators.spatial_join import is_canonical_pair, spatial_join
from tilewright.workspace import materialize_as_table

# Keep pruning dense clusters while each pass shrinks them by more than this fraction.
_MIN_PROGRESS_RATIO = 0.1


def _find_conflicts(
    suppressors: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    pairs = spatial_join(
        suppressors, targets, on=["case_id"], where=is_canonical_pair("priority")
    )
    return pairs.filter(round_score("jaccard") > threshold)


def _filter_undominated(candidates: DataFrame, conflicts: DataFrame) -> DataFrame:
    dominated = conflicts.select(col("item_b").alias("item"))
    return materialize_as_table(candidates.join(dominated, "item", "left_anti"))


def _prune_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Drop boxes suppressed by each dense cluster's top detections; they cannot suppress others."""
    clusters = split_dense_clusters(candidates, ["case_id"], "priority")
    previous_count = math.inf
    while 0 < clusters.rows_behind < (1 - _MIN_PROGRESS_RATIO) * previous_count:
        undominated = _filter_undominated(
            clusters.front, _find_conflicts(candidates, clusters.front, threshold)
        )
        candidates = _filter_undominated(
            candidates, _find_conflicts(undominated, candidates, threshold)
        )
        clusters, previous_count = (
            split_dense_clusters(candidates, ["case_id"], "priority"),
            clusters.rows_behind,
        )
    return candidates


def _resolve_conflicts(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return conflicts whose higher-priority side is kept, treating each as an exclusive resource."""
    conflicts = _find_conflicts(candidates, candidates, threshold)
    numbered = conflicts.withColumn("resource", monotonically_increasing_id())
    sides = explode_pair_sides("item", "priority", "minx")
    claims = numbered.select("*", sides).select(
        "case_id", "resource", "item_b", "own.*"
    )
    selected = select_claims_greedily(claims, ["case_id", "minx"])
    return selected.filter("item != item_b").selectExpr(
        "item item_a", "priority priority_a", "item_b"
    )


def _priority() -> Column:
    return struct(coalesce(0.0 - col("score"), lit(math.inf)).alias("rank"), "item")


def suppress_overlaps(detections: DataFrame, threshold: float) -> DataFrame:
    """Mark each detection as ``kept`` unless it overlaps a kept detection of higher priority.

    Priority is by descending ``score``, then ascending ``detection_id``. Overlap means a Jaccard
    above the threshold. ``suppressed_by`` is the highest-priority kept detection that overlaps.
    """
    if not 0 <= threshold < 1:
        raise ValueError("the threshold must be at least 0 and below 1")
    items = detections.withColumnRenamed("detection_id", "item").withColumn(
        "priority", _priority()
    )
    duplicates = find_duplicates(items, ["case_id"], "item", order=col("priority"))
    candidates = duplicates.originals

    remaining = _prune_candidates(candidates, threshold)
    suppressions = _resolve_conflicts(remaining, threshold)
    if remaining is not candidates:
        suppressions = _find_conflicts(
            _filter_undominated(remaining, suppressions), candidates, threshold
        )
    suppressed = suppressions.groupBy(col("item_b").alias("copy_of"))
    suppressed = suppressed.agg(min_by("item_a", "priority_a").alias("victor"))
    # A duplicate inherits its original's suppressor, or is suppressed by the original itself.
    suppressor = nullif(coalesce("victor", "copy_of"), col("item"))
    return duplicates.share(suppressed).select(
        col("item").alias("detection_id"),
        "case_id",
        suppressor.isNull().alias("kept"),
        suppressor.alias("suppressed_by"),
    )
