"""Measure which annotated cell types are colocalized more often than expected by chance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tilewright.frames import add_column_suffix
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.scores import DISTANCE_TOLERANCE, round_distance
from tilewright.operators.box_join import box_join
from tilewright.workspace import prepare_lookup, materialize

_TYPE_PAIR_KEYS = ["case_id", "radius", "type_a", "type_b"]


def _count_nearby_pairs(sites: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Count ``pairs`` per case, radius and type pair, using one self-join at the largest radius."""
    distance = round_distance(Box.of("_a").least_distance(Box.of("_b")))
    radius_bucket = coalesce(
        *(when(distance <= radius, radius) for radius in sorted(radii))
    )
    site_a, site_b = (
        struct(*(f"{name}_{side}" for name in ("type", "minx", "miny")))
        for side in "ab"
    )
    same_site_pairs = expr("copies_a * (copies_a - 1) DIV 2")
    pair_count = when(site_a == site_b, same_site_pairs).otherwise(
        col("copies_a") * col("copies_b")
    )
    return (
        box_join(sites, sites, ["case_id"], max(radii) + DISTANCE_TOLERANCE)
        .filter(site_a <= site_b)
        .groupBy("case_id", "type_a", "type_b", radius_bucket.alias("ring"))
        .agg(F.sum(pair_count).alias("pairs"))
        .withColumn("radius", explode(lit(list(radii))))
        .filter("ring <= radius")
        .groupBy(*_TYPE_PAIR_KEYS)
        .agg(F.sum("pairs").alias("pairs"))
    )


def type_enrichment(marks: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Return nearby ``pairs`` and the observed/expected ratio per case, radius and cell type pair.

    ``expected_pairs`` is the mean count under random permutation of types over the same locations.
    Marks without a type are excluded.
    """
    typed_marks = marks.filter("cell_type IS NOT NULL").withColumnRenamed(
        "cell_type", "type"
    )
    sites = typed_marks.groupBy("case_id", "type", *BBOX_COLUMNS).agg(
        count("*").alias("copies")
    )
    sites = materialize(sites)
    pair_counts = materialize(_count_nearby_pairs(sites, radii))
    pair_totals = pair_counts.groupBy("case_id", "radius").agg(
        F.sum("pairs").alias("all_pairs")
    )
    mark_totals = sites.groupBy("case_id").agg(
        F.sum("copies").cast("double").alias("all_marks")
    )

    type_counts = sites.groupBy("case_id", "type").agg(F.sum("copies").alias("marks"))
    counts_a, counts_b = (
        add_column_suffix(type_counts, suffix, ["case_id"]) for suffix in ("_a", "_b")
    )
    num_ordered_pairs = expr(
        "double(marks_a) * if(type_a = type_b, marks_a - 1, 2 * marks_b)"
    )
    expected = try_divide(
        col("all_pairs") * num_ordered_pairs, expr("all_marks * (all_marks - 1)")
    )
    return (
        counts_a.join(counts_b, "case_id")
        .filter("type_a <= type_b")
        .withColumn("radius", explode(lit(list(radii))))
        .join(prepare_lookup(mark_totals), "case_id")
        .join(prepare_lookup(pair_totals), ["case_id", "radius"], "left")
        .join(pair_counts, _TYPE_PAIR_KEYS, "left")
        .fillna(0, ["pairs"])
        .withColumn("expected_pairs", coalesce(expected, lit(0.0)))
        .select(*_TYPE_PAIR_KEYS, "marks_a", "marks_b", "pairs", "expected_pairs")
        .withColumn("enrichment", try_divide("pairs", "expected_pairs"))
    )
