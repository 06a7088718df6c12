"""Estimate the offset between two algorithms' outputs using iterative closest point (ICP)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hypot, lit, sqrt, struct

from tilewright.analysis.sites import boxes_within, centre_sites, split_dense_sites
from tilewright.functions.boxes import Box
from tilewright.functions.scores import (
    DISTANCE_TOLERANCE,
    round_distance,
    weighted_mean,
)
from tilewright.operators.pyramid import Pyramid
from tilewright.workspace import SizedDataFrame, materialize, materialize_with_stats


def _offsets_within_radius(
    moving: DataFrame, fixed: DataFrame, radius: float
) -> DataFrame:
    """Return ``x``, ``y`` offsets from each unshifted centre to all fixed centres within ``radius``."""
    pairs = boxes_within(moving, fixed, radius)
    offset_exprs = "minx_b - minx_a AS x", "miny_b - miny_a AS y"
    return materialize(
        pairs.selectExpr("case_id", "node_a", "node_b", "copies_a", *offset_exprs)
    )


def _nearest_offsets(
    moving: DataFrame, fixed_index: Pyramid, shifts: SizedDataFrame, reach: float
) -> DataFrame:
    """Like ``_offsets_within_radius``, but only for the nearest fixed centres after shifting."""
    shifted = Box.at(col("minx") + col("shift_x"), col("miny") + col("shift_y"))
    original = struct("node", "copies", "minx", "miny").alias("id_a")
    probes = moving.join(shifts.for_join, "case_id").select(
        "case_id", original, *shifted.named("_a")
    )
    return fixed_index.candidates(probes, reach).selectExpr(
        "case_id",
        "id_a.node AS node_a",
        "id_b AS node_b",
        "id_a.copies AS copies_a",
        "minx_b - id_a.minx AS x",
        "miny_b - id_a.miny AS y",
    )


def _update_shifts(
    offsets: DataFrame, shifts: SizedDataFrame, reach: float
) -> DataFrame:
    dx = col("x") - col("shift_x")
    dy = col("y") - col("shift_y")
    distance = round_distance(sqrt(dx * dx + dy * dy))
    mean_offsets = (
        offsets.join(shifts.for_join, "case_id")
        .filter(distance <= reach)
        .groupBy("node_a", "case_id", "copies_a")
        .agg(F.min(struct(distance, "node_b", "x", "y")).alias("nearest"))
        .groupBy("case_id")
        .agg(
            weighted_mean("nearest.x", "copies_a").alias("x"),
            weighted_mean("nearest.y", "copies_a").alias("y"),
            F.sum("copies_a").alias("centres"),
        )
    )
    return shifts.frame.join(mean_offsets, "case_id", "left").select(
        "case_id",
        coalesce("x", "shift_x").alias("shift_x"),
        coalesce("y", "shift_y").alias("shift_y"),
        coalesce("centres", lit(0)).alias("matched"),
    )


def estimate_shifts(
    moving: DataFrame, fixed: DataFrame, reach: float, steps: int
) -> DataFrame:
    """Return ``shift_x``, ``shift_y`` and the ``matched`` centre count per case in both inputs.

    Each iteration matches every shifted centre to the nearest fixed centre within ``reach`` and
    uses the mean offset as the new shift. One spatial join with a padded radius is reused across
    iterations and recomputed only if a shift exceeds the padding. Fixed centres in dense cells
    use a nearest-neighbour search on every iteration instead.
    """
    moving = centre_sites(moving)
    fixed = centre_sites(fixed)
    sparse, dense = split_dense_sites(fixed, 2 * reach)
    dense_index = dense.nearest_search("case_id") if dense else None

    cases = (
        moving.select("case_id")
        .distinct()
        .join(fixed.select("case_id").distinct(), "case_id")
    )
    shifts = cases.selectExpr(
        "case_id", "0D AS shift_x", "0D AS shift_y", "0L AS matched"
    )
    sparse_offsets, radius = None, 0.0
    for _ in range(steps):
        current_shifts, stats = materialize_with_stats(
            shifts, longest=F.max(hypot("shift_x", "shift_y"))
        )
        required_radius = (stats["longest"] or 0.0) + reach + DISTANCE_TOLERANCE
        if required_radius > radius:
            radius = required_radius + reach
            sparse_offsets = _offsets_within_radius(moving, sparse, radius)
        offsets = sparse_offsets
        if dense_index:
            offsets = offsets.unionByName(
                _nearest_offsets(moving, dense_index, current_shifts, reach)
            )
        shifts = _update_shifts(offsets, current_shifts, reach)
    return shifts
