"""Overlap scores, and the precision at which scores and distances are compared."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide

# Decimal places used in comparisons, so that floating-point noise never breaks a tie.
SCORE_DECIMALS = 9
DISTANCE_DECIMALS = 6
# Added to search radii so that every match whose rounded distance is within the radius is found.
DISTANCE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS


def jaccard(intersection_area: Column, area_a: Column, area_b: Column) -> Column:
    """Return the intersection area over the union area, or null if both areas are zero."""
    return try_divide(intersection_area, area_a + area_b - intersection_area)


def dice(intersection_area: Column, area_a: Column, area_b: Column) -> Column:
    """Return the intersection area over the mean of the two areas, or null if both are zero."""
    return try_divide(2 * intersection_area, area_a + area_b)


def _round_to_decimals(value: Column | str, decimals: int) -> Column:
    return (
        rint((col(value) if isinstance(value, str) else value) * 10**decimals)
        / 10**decimals
    )


def round_score(score: Column | str) -> Column:
    """Round a score for sorting and threshold comparisons."""
    return _round_to_decimals(score, SCORE_DECIMALS)


def round_distance(distance: Column | str) -> Column:
    """Round a distance for sorting and threshold comparisons."""
    return _round_to_decimals(distance, DISTANCE_DECIMALS)


def weighted_mean(value: str, weight: Column | str = "weight") -> Column:
    """Return an aggregate expression for the mean of ``value`` weighted by ``weight``."""
    weight = col(weight) if isinstance(weight, str) else weight
    return F.sum(col(value) * weight) / F.sum(weight)
