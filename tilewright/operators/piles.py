"""Detect dense clusters: many distinct shapes of similar size at nearly the same location.

Almost every pair of shapes in a dense cluster intersects. Operators that do not need all pairs
process a few representatives per cluster, then check which other shapes can affect the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, xxhash64

from tilewright.functions.boxes import Box
from tilewright.operators.cells import extent_exponent
from tilewright.workspace import materialize, sized, materialize_with_stats

# Representatives per cluster. A cluster is dense if it has more than twice this many shapes.
FRONT_SIZE = 12


def spot(on: Sequence[str]) -> Column:
    """Return a cluster key that hashes the ``on`` columns, box size and box location.

    Boxes are bucketed by power-of-two size, then by the grid cell of their centre at that scale.
    """
    exponent = extent_exponent(Box.of())
    cell = (rint(coord / F.pow(lit(2.0), exponent - 1)) for coord in Box.of().centre)
    return xxhash64(*on, exponent, *cell).alias("spot")


class DenseClusters(NamedTuple):
    """Result of splitting dense clusters.

    ``front`` holds all unclustered shapes and each cluster's representatives. ``behind`` holds
    the remaining cluster members, or is None if there are no dense clusters.
    """

    front: DataFrame
    behind: DataFrame | None
    rows_behind: int


def split_dense_clusters(
    shapes: DataFrame,
    on: Sequence[str],
    order_column: str,
    front_size: int | None = None,
) -> DenseClusters:
    """Split off the non-representative rows of each cluster. ``order_column`` must be unique."""
    limit = front_size or FRONT_SIZE
    keyed = shapes.select("*", spot(on))
    dense_counts = keyed.groupBy("spot").count().filter(col("count") > 2 * limit)
    clusters, stats = materialize_with_stats(dense_counts, members=F.sum("count"))
    if not clusters.rows:
        return DenseClusters(shapes, None, 0)

    # Spark applies the limit in each task before the shuffle, so this scales to any cluster size.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("spot").orderBy(order_column))
        .alias("turn")
    )
    clustered = keyed.join(clusters.for_join, "spot", "left_semi")
    representatives = sized(
        clustered.select("*", row_number)
        .filter(col("turn") <= limit)
        .select(shapes.columns)
    )
    unclustered = keyed.join(clusters.for_join, "spot", "left_anti").select(
        shapes.columns
    )
    remaining = clustered.join(
        representatives.for_join, order_column, "left_anti"
    ).select(shapes.columns)
    return DenseClusters(
        unclustered.union(representatives.frame),
        materialize(remaining),
        stats["members"] - representatives.rows,
    )
