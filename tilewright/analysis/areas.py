"""Agreement metrics based on covered area, counting overlapping areas only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
)

from tilewright.frames import explode_pair_sides, add_column_suffix
from tilewright.functions.scores import dice, jaccard
from tilewright.operators.coverage import (
    covered_area,
    side_area_aggregates,
    compute_vote_areas,
)
from tilewright.operators.pairwise import DATASET_KEYS
from tilewright.workspace import prepare_lookup, materialize

# Sources per bucket (``team``), sized so two buckets fit in one vote bitmask at one bit per source.
TEAM_SIZE = 31


def dataset_coverage(objects: DataFrame) -> DataFrame:
    """Return each dataset's ``objects`` count, ``summed_area`` and union area (``dissolved_area``)."""
    totals = objects.groupBy(*DATASET_KEYS).agg(
        count("*").alias("objects"), F.sum("area").alias("summed_area")
    )
    dissolved_area = least("covered_area", "summed_area").alias("dissolved_area")
    coverage = totals.join(covered_area(objects, DATASET_KEYS), DATASET_KEYS, "left")
    return coverage.select(*totals.columns, dissolved_area)


def _source_pairs(
    shapes: DataFrame, keys: Sequence[str], source_column: str
) -> DataFrame:
    """Return all source pairs per group, with each source's bucket (``team``) and overlay ``bit``."""
    source_index = (
        row_number().over(Window.partitionBy(*keys).orderBy(source_column)) - 1
    )
    sources = (
        shapes.select(*keys, source_column)
        .distinct()
        .withColumn("number", source_index)
    )
    sources = sources.selectExpr(
        *keys,
        source_column,
        f"number DIV {TEAM_SIZE} AS team",
        f"1L << (number % {TEAM_SIZE}) AS bit",
    )
    return (
        add_column_suffix(sources, "_a", keys)
        .join(add_column_suffix(sources, "_b", keys).hint("merge"), list(keys))
        .filter(f"{source_column}_a < {source_column}_b")
        .withColumn("bit_b", expr(f"if(team_a = team_b, bit_b, bit_b << {TEAM_SIZE})"))
    )


def pairwise_coverage(
    shapes: DataFrame, keys: Sequence[str], source_column: str
) -> DataFrame:
    """Return the covered areas, ``shared_area`` and overlap scores for each source pair in a group.

    ``source_column`` identifies who produced a shape, such as ``algo`` or ``annotator``. Each
    source has its own bit in the vote bitmask, so one overlay covers all pairs drawn from the
    same one or two buckets of ``TEAM_SIZE`` sources.
    """
    overlay_keys = [*keys, "team_a", "team_b"]
    pairs = materialize(_source_pairs(shapes, keys, source_column))
    source_bits = pairs.select(
        *overlay_keys, explode_pair_sides(source_column, "bit")
    ).select(*overlay_keys, "own.*")
    shapes_with_bits = shapes.join(
        prepare_lookup(source_bits.distinct()), [*keys, source_column]
    )
    areas = col("shared_area"), col("area_a"), col("area_b")
    return (
        compute_vote_areas(shapes_with_bits, overlay_keys, col("bit"), col("bit"))
        .groupBy(*overlay_keys, "votes")
        .agg(F.sum("area").alias("area"))
        .join(pairs, overlay_keys)
        .groupBy(*keys, f"{source_column}_a", f"{source_column}_b")
        .agg(*side_area_aggregates(col("bit_a"), col("bit_b")))
        .withColumns({"jaccard": jaccard(*areas), "dice": dice(*areas)})
    )


def area_by_votes(objects: DataFrame) -> DataFrame:
    """Return the ``area`` covered by at least ``min_votes`` algorithms, and its share, per case."""
    exact_vote_areas = (
        compute_vote_areas(objects, ["case_id"], col("algo"), lit(1))
        .groupBy("case_id", col("votes").alias("min_votes"))
        .agg(F.sum("area").alias("area"))
    )
    algo_counts = objects.groupBy("case_id").agg(
        count_distinct("algo").cast("int").alias("algos")
    )
    thresholds = algo_counts.select(
        "case_id", explode(sequence(lit(1), "algos")).alias("min_votes")
    )
    case_window = Window.partitionBy("case_id")
    return (
        thresholds.join(exact_vote_areas, ["case_id", "min_votes"], "left")
        .fillna(0, ["area"])
        .withColumn("area", F.sum("area").over(case_window.orderBy(desc("min_votes"))))
        .withColumn("area_share", try_divide("area", F.max("area").over(case_window)))
    )
