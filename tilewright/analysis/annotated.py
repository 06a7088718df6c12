"""Compare objects with manual annotations: regions, traces and clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tilewright.functions.batch import fields
from tilewright.functions.boxes import Box
from tilewright.functions.overlay import st_intersection
from tilewright.functions.predicates import holds
from tilewright.functions.scores import round_distance
from tilewright.operators.copies import find_duplicates, collapse_duplicates
from tilewright.operators.coverage import covered_area
from tilewright.operators.knn import knn_join
from tilewright.operators.pairwise import DATASET_KEYS
from tilewright.operators.spatial_join import spatial_join
from tilewright.workspace import prepare_lookup, materialize


def clip_to_regions(regions: DataFrame, objects: DataFrame) -> DataFrame:
    """Join regions (``_a``) to intersecting objects (``_b``) and add their intersection as ``wkb``.

    ``wkb`` is null if they only touch. Only outlines that cross a region's boundary are clipped.
    """
    overlapping_wkbs = (
        when(holds("overlaps"), col(name)) for name in ("wkb_a", "wkb_b")
    )
    clipped = struct(st_intersection(*overlapping_wkbs)["wkb"].alias("wkb"))
    intersection = (
        when(holds("contains"), col("wkb_b"))
        .when(holds("within"), col("wkb_a"))
        .otherwise(col("wkb"))
    )
    pairs = spatial_join(regions, objects, on=["case_id"])
    return pairs.select("*", fields(clipped)).withColumn("wkb", intersection)


def region_density(regions: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each region's count of intersecting ``objects``, density per megapixel and coverage."""
    duplicates = find_duplicates(regions, ["case_id"], "region_id")
    clipped = clip_to_regions(
        duplicates.originals, collapse_duplicates(objects, ["case_id"], "line_id")
    )
    region_key = col("region_id_a").alias("copy_of")
    box = Box.of("_a").common(Box.of("_b"))
    clipped = materialize(clipped.select(region_key, "copies_b", "wkb", *box.named()))
    counts = clipped.groupBy("copy_of").agg(F.sum("copies_b").alias("objects"))
    coverage = covered_area(clipped.filter("wkb IS NOT NULL"), ["copy_of"])
    region_stats = duplicates.share(counts.join(coverage, "copy_of", "left"))
    return region_stats.fillna(0, ["objects", "covered_area"]).select(
        "region_id",
        "case_id",
        "tissue_type",
        col("area").alias("region_area"),
        "objects",
        try_divide(col("objects") * 1e6, "area").alias("density"),
        least(try_divide("covered_area", "area"), lit(1.0)).alias("covered_share"),
    )


def filter_outside_regions(objects: DataFrame, regions: DataFrame) -> DataFrame:
    """Return objects that intersect no region, with the count of ``regions`` in their case."""
    region_counts = prepare_lookup(
        regions.groupBy("case_id").agg(count("*").alias("regions"))
    )
    deduped_regions = collapse_duplicates(regions, ["case_id"], "region_id")
    matches = spatial_join(objects, deduped_regions, on=["case_id"], statistics=False)
    unmatched = objects.join(
        matches.select(col("line_id_a").alias("line_id")), "line_id", "left_anti"
    )
    return unmatched.join(region_counts, "case_id", "left").fillna(0, ["regions"])


def click_recall(objects: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the fraction of clicks that hit an object, per algorithm and ``cell_type``.

    Only cases in which the algorithm has objects are evaluated.
    """
    keys = ["algo", "cell_type"]
    click_counts = marks.groupBy("case_id", "cell_type").agg(count("*").alias("marks"))
    dataset_clicks = (
        objects.select(*DATASET_KEYS).distinct().join(click_counts, "case_id")
    )
    deduped_objects = collapse_duplicates(objects, DATASET_KEYS, "line_id")
    hits = spatial_join(deduped_objects, marks, on=["case_id"], statistics=False)
    hits = hits.selectExpr(
        "algo_a AS algo", "cell_type_b AS cell_type", "mark_id_b"
    ).distinct()
    return (
        dataset_clicks.selectExpr(*keys, "marks", "0 AS hit")
        .unionByName(hits.selectExpr(*keys, "0 AS marks", "1 AS hit"))
        .groupBy(*keys)
        .agg(F.sum("marks").alias("marks"), F.sum("hit").alias("hit_marks"))
        .withColumn("recall", col("hit_marks") / col("marks"))
    )


def with_nearest_trace(
    shapes: DataFrame, id_column: str, traces: DataFrame
) -> DataFrame:
    """Add the ``trace_id`` and ``distance`` of the nearest trace; null if the case has none."""
    nearest = knn_join(
        shapes, traces, 1, (id_column, "trace_id"), ["case_id"]
    ).selectExpr(f"{id_column}_a AS {id_column}", "trace_id_b AS trace_id", "distance")
    return shapes.join(nearest, id_column, "left")


def clicks_by_distance(
    marks: DataFrame, traces: DataFrame, band_width: float
) -> DataFrame:
    """Bin clicks by distance to the nearest trace and return each ``cell_type``'s count and share.

    ``band_start`` is the lower bound of a distance band. Cases without a trace are excluded.
    """
    band_start = floor(round_distance("distance") / band_width) * float(band_width)
    band_counts = (
        with_nearest_trace(marks, "mark_id", traces)
        .filter("distance IS NOT NULL")
        .groupBy("cell_type", band_start.alias("band_start"))
        .agg(count("*").alias("marks"))
    )
    band_total = F.sum("marks").over(Window.partitionBy("band_start"))
    return band_counts.withColumn("share_of_band", col("marks") / band_total)
