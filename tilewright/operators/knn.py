"""Exact k-nearest-neighbour joins by the distance between shapes, interiors included.

A single distance join, with each probe's radius estimated from local density, resolves most
probes. The rest traverse a ``Pyramid`` of counts, so an isolated probe never scans its entire
plane. Duplicate probes share one search, and only the first k duplicates of a target are kept.

Dense clusters of targets are searched in rounds, in ascending ID order. A probe enters a later
round only if the remaining targets' bounding box and IDs could improve on its k-th neighbour.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from tilewright.frames import add_column_suffix
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.scores import DISTANCE_TOLERANCE, round_distance
from tilewright.operators import piles
from tilewright.operators.box_join import box_join
from tilewright.operators.copies import DuplicateGroups, find_duplicates
from tilewright.operators.pyramid import Pyramid, Spread
from tilewright.operators.spatial_join import pairs_within, with_distance
from tilewright.session import run_concurrently, task_count
from tilewright.workspace import (
    SizedDataFrame,
    materialize,
    materialize_as_table,
    sized,
)

# A distance limit up to this multiple of the typical target size yields few enough candidates
# to compare them all.
_SHORT_DISTANCE_LIMIT = 2
_PROBES_PER_TASK = 250_000
# Per-round growth factor and cap for a cluster's batch size. Above the cap, the round processes
# all remaining targets.
_WAVE_GROWTH, _LARGEST_WAVE = 8, 1000


def _top_k(pairs: DataFrame, k: int, on: Sequence[str]) -> DataFrame:
    nearest_first = Window.partitionBy("id_a").orderBy(
        round_distance("distance"), "id_b"
    )
    rank = F.row_number().over(nearest_first).alias("neighbor_rank")
    return pairs.select(*on, "id_a", rank, "id_b", "distance").filter(
        col("neighbor_rank") <= k
    )


class _KnnSearch:
    """Search for the k nearest targets strictly within ``max_distance``, which may be infinite."""

    def __init__(
        self, targets: DataFrame, k: int, max_distance: float, on: Sequence[str]
    ):
        self.targets = targets
        self.k = k
        self.limit = max_distance
        self.on = on

    def best(self, pairs: DataFrame) -> DataFrame:
        return _top_k(
            pairs.filter(round_distance("distance") < self.limit), self.k, self.on
        )

    def _within(self, probes: DataFrame, radius: Column | float) -> DataFrame:
        return self.best(pairs_within(probes, self.targets, radius, self.on))

    def _anywhere(self, probes: SizedDataFrame, pyramid: Pyramid) -> DataFrame:
        num_partitions = task_count(
            probes.frame.sparkSession, probes.rows, _PROBES_PER_TASK
        )
        left = add_column_suffix(probes.frame, "_a", self.on).repartition(
            num_partitions, "id_a"
        )
        right = add_column_suffix(self.targets.select("id", "wkb"), "_b")
        pairs = pyramid.candidates(left, self.limit).select("id_a", "id_b")
        return self.best(with_distance(pairs.join(left, "id_a").join(right, "id_b")))

    def neighbours(self, probes: DataFrame) -> DataFrame:
        target_stats = Spread.of(self.targets)
        if not target_stats.rows:
            return self._within(probes, 0.0)
        if self.limit <= _SHORT_DISTANCE_LIMIT * target_stats.usual_size:
            return self._within(probes, self.limit)

        pyramid = Pyramid(self.targets, target_stats, self.k, self.on)
        probes = materialize(pyramid.with_likely_radius(probes))
        matches = self._within(probes, least("radius_a", lit(self.limit)))
        matches = matches.withColumn(
            "found", count("*").over(Window.partitionBy("id_a"))
        )
        resolved = materialize(matches.filter(col("found") == self.k).drop("found"))

        resolved_ids = resolved.filter("neighbor_rank = 1").select(
            col("id_a").alias("id")
        )
        unresolved = sized(probes.join(resolved_ids, "id", "left_anti"))
        return (
            resolved.unionByName(self._anywhere(unresolved, pyramid))
            if unresolved.rows
            else resolved
        )


def _find_duplicate_shapes(
    shapes: DataFrame, id_column: str, on: Sequence[str]
) -> DuplicateGroups:
    projected = shapes.select(*on, col(id_column).alias("id"), "wkb", *BBOX_COLUMNS)
    return find_duplicates(projected, on, "id")


def _first_k_duplicates(duplicates: DuplicateGroups, k: int) -> DataFrame:
    """Keep the first k rows of each duplicate group, ordered by ID."""
    df = duplicates.marked
    if duplicates.groups is not None:
        # Spark applies the window limit per partition before shuffling, so large groups are safe.
        row_number = F.row_number().over(Window.partitionBy("copy_of").orderBy("id"))
        first_k = (
            df.filter("copies > 1")
            .withColumn("turn", row_number)
            .filter(col("turn") <= k)
        )
        df = df.filter("copies = 1").unionByName(materialize(first_k.drop("turn")))
    return df.drop("copy_of", "copies")


def _with_pruning_bound(
    probes: DataFrame, neighbours: DataFrame, k: int, max_distance: float
) -> DataFrame:
    """Add each probe's distance upper bound (``bar``) and tie-breaking ID (``bar_id``)."""
    kth_neighbour = neighbours.filter(col("neighbor_rank") == k).select(
        col("id_a").alias("id"),
        round_distance("distance").alias("bar"),
        col("id_b").alias("bar_id"),
    )
    return (
        probes.join(kth_neighbour, "id", "left")
        .fillna(max_distance, ["bar"])
        .filter(col("bar") < math.inf)
    )


def _find_candidates(
    probes: DataFrame, boxes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return probe-box pairs whose minimum distance and ``id`` could improve on the probe's bound."""
    min_distance = round_distance(
        Box.of("_a").least_distance(Box.of("_b")) * (1 - 1e-12)
    )
    wins_tie = (min_distance == col("bar_a")) & (col("id_b") < col("bar_id_a"))
    pairs = box_join(probes, boxes, on, col("bar_a") + DISTANCE_TOLERANCE)
    return pairs.filter((min_distance < col("bar_a")) | wins_tie)


def _search_in_rounds(
    probes: DataFrame,
    targets: DataFrame,
    k: int,
    max_distance: float,
    on: Sequence[str],
) -> DataFrame:
    """Search the first batch of each dense cluster, then growing batches for unresolved probes."""
    batch_size = max(piles.FRONT_SIZE, 2 * k)
    batch, remaining, _ = piles.split_dense_clusters(targets, on, "id", batch_size)
    search = _KnnSearch(batch, k, max_distance, on)
    neighbours = search.neighbours(probes)
    while remaining is not None:
        neighbours = materialize_as_table(neighbours)
        batch_size = batch_size * _WAVE_GROWTH
        clusters = remaining.groupBy(*on, piles.spot(on))
        clusters = materialize(
            clusters.agg(F.min("id").alias("id"), *Box.of().extent().named())
        )
        bounded_probes = materialize(
            _with_pruning_bound(probes, neighbours, k, max_distance)
        )
        unresolved_ids = _find_candidates(bounded_probes, clusters, on).select(
            col("id_a").alias("id")
        )
        unresolved = sized(bounded_probes.join(unresolved_ids, "id", "left_semi"))
        if not unresolved.rows:
            break
        batch, remaining = remaining, None
        if batch_size <= _LARGEST_WAVE:
            batch, remaining, _ = piles.split_dense_clusters(
                batch, on, "id", batch_size
            )
        candidates = with_distance(_find_candidates(unresolved.frame, batch, on))
        neighbours = search.best(
            neighbours.unionByName(candidates, allowMissingColumns=True)
        )
    return neighbours


def _find_neighbours(
    left: DuplicateGroups,
    right: DuplicateGroups,
    k: int,
    max_distance: float,
    on: Sequence[str],
) -> DataFrame:
    neighbours = _search_in_rounds(
        left.originals.drop("copies"),
        _first_k_duplicates(right, k),
        k,
        max_distance,
        on,
    )
    return left.unfold(neighbours, "_a")


def _validate_knn_args(k: int, max_distance: float) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if not max_distance >= 0:
        raise ValueError("the distance must not be negative")


def knn_join(
    left: DataFrame,
    right: DataFrame,
    k: int,
    id_columns: tuple[str, str],
    on: Sequence[str] = (),
    max_distance: float = math.inf,
) -> DataFrame:
    """Join each left shape to its k nearest right shapes strictly within ``max_distance``.

    ``id_columns`` names a unique column on each side. The result has the ``on`` columns, both IDs
    suffixed ``_a`` and ``_b``, a 1-based ``neighbor_rank`` and ``distance``. Ties are broken by
    the smaller ID. Shapes with fewer than k neighbours produce fewer rows.
    """
    _validate_knn_args(k, max_distance)
    sides = [(left, id_columns[0]), (right, id_columns[1])]
    duplicates = run_concurrently(
        left.sparkSession, lambda side: _find_duplicate_shapes(*side, on), sides
    )
    neighbours = _find_neighbours(*duplicates, k, max_distance, on)
    return neighbours.withColumnsRenamed(
        {"id_a": f"{id_columns[0]}_a", "id_b": f"{id_columns[1]}_b"}
    )


def knn_self_join(
    shapes: DataFrame, k: int, id_column: str, on: Sequence[str] = ()
) -> DataFrame:
    """Self-join like ``knn_join``, excluding self-matches. ``mutual`` flags reciprocal neighbours."""
    _validate_knn_args(k, math.inf)
    duplicates = _find_duplicate_shapes(shapes, id_column, on)
    neighbours = _find_neighbours(duplicates, duplicates, k + 1, math.inf, on).filter(
        "id_a != id_b"
    )
    edge_window = Window.partitionBy(least("id_a", "id_b"), greatest("id_a", "id_b"))
    graph = _top_k(neighbours, k, on).withColumn(
        "mutual", count("*").over(edge_window) == 2
    )
    return graph.withColumnsRenamed(
        {"id_a": f"{id_column}_a", "id_b": f"{id_column}_b"}
    )
