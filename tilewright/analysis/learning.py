"""Models trained on outline geometry: cell types, tissue types, agreement and shape clusters.

Each prediction function can write its metrics on held-out cases to a small table at ``report``.
"""

from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    log,
    min_by,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from tilewright.analysis.cross_fit import (
    classify_held_out,
    feature_vector,
    regress_held_out,
)
from tilewright.analysis.features import (
    SHAPE_FEATURES,
    NEIGHBOURHOOD_FEATURES,
    with_measures,
    with_neighbourhood_features,
)
from tilewright.analysis.matching import best_matches
from tilewright.functions.finite import finite_or_zero, is_finite
from tilewright.functions.scores import weighted_mean
from tilewright.operators.copies import find_duplicates, collapse_duplicates
from tilewright.operators.pairwise import filter_by_algo
from tilewright.operators.spatial_join import spatial_join
from tilewright.workspace import (
    prepare_lookup,
    materialize,
    materialize_and_observe,
    sized,
)

# Grid cell size in pixels. An object's neighbourhood is the 3x3 block of cells around it.
NEIGHBOURHOOD_CELL_SIZE = 48.0
# Resolution of the histogram used to cluster shapes.
_BINS_PER_STDDEV = 32


def _extract_features(objects: DataFrame) -> DataFrame:
    measured = materialize(with_measures(objects).drop("wkb"))
    features = with_neighbourhood_features(measured, NEIGHBOURHOOD_CELL_SIZE)
    return features.select(
        "line_id", "case_id", *SHAPE_FEATURES, *NEIGHBOURHOOD_FEATURES
    )


def predict_cell_types(
    objects: DataFrame, marks: DataFrame, report: str | None = None
) -> DataFrame:
    """Return each object's ``known_type`` (from its first labelled mark) and ``predicted_type``."""
    typed_marks = collapse_duplicates(
        marks.filter("cell_type IS NOT NULL"), ["case_id"], "mark_id"
    )
    object_marks = spatial_join(objects, typed_marks, on=["case_id"], statistics=False)
    labels = object_marks.groupBy(col("line_id_a").alias("line_id")).agg(
        min_by("cell_type_b", "mark_id_b").alias("known_type")
    )
    rows = _extract_features(objects).join(labels, "line_id", "left")
    features = [col(name) for name in SHAPE_FEATURES + NEIGHBOURHOOD_FEATURES]
    return classify_held_out(rows, features, "known_type", report).selectExpr(
        "line_id", "case_id", "known_type", "prediction AS predicted_type"
    )


def _with_object_stats(regions: DataFrame, objects: DataFrame) -> DataFrame:
    """Add each region's object count and mean shape features, using global means if it is empty."""
    nuclei = with_measures(collapse_duplicates(objects, ["case_id"], "line_id"))
    nuclei, global_means = materialize_and_observe(
        nuclei, **{name: avg(name) for name in SHAPE_FEATURES}
    )
    duplicates = find_duplicates(regions, ["case_id"], "region_id")
    region_stats = (
        spatial_join(duplicates.originals, nuclei, on=["case_id"], statistics=False)
        .groupBy(col("region_id_a").alias("copy_of"))
        .agg(
            F.sum("copies_b").alias("objects"),
            *(
                weighted_mean(f"{name}_b", "copies_b").alias(name)
                for name in SHAPE_FEATURES
            ),
        )
    )
    defaults = {"objects": 0} | {
        name: value or 0.0 for name, value in global_means.items()
    }
    return duplicates.share(region_stats).drop("wkb").fillna(defaults)


def predict_tissue_types(
    regions: DataFrame, objects: DataFrame, report: str | None = None
) -> DataFrame:
    """Predict each region's tissue type from the size, circularity and density of its objects.

    Density is normalised against the slide's regions because it varies between slides.
    """
    rows = materialize(_with_object_stats(regions, objects))
    log_density = log(try_divide(col("objects") + 0.5, "area"))
    means = prepare_lookup(
        rows.groupBy("case_id").agg(avg(log_density).alias("usual_density"))
    )
    features = [*map(col, SHAPE_FEATURES), log_density - col("usual_density")]
    predictions = classify_held_out(
        rows.join(means, "case_id"), features, "tissue_type", report
    )
    return predictions.selectExpr(
        "region_id", "case_id", "tissue_type", "objects", "prediction AS predicted_type"
    )


def predict_agreement(
    objects: DataFrame, algo: str, other_algo: str, report: str | None = None
) -> DataFrame:
    """Return each outline's actual and predicted best Jaccard score against ``other_algo``."""
    cases = prepare_lookup(
        filter_by_algo(objects, other_algo)
        .selectExpr("case_id", "true AS has_other")
        .distinct()
    )
    labels = (
        best_matches(objects, algo, other_algo)
        .join(cases, "case_id", "left")
        .selectExpr(
            "line_id_a AS line_id", "if(has_other, jaccard, NULL) AS best_jaccard"
        )
    )
    rows = _extract_features(filter_by_algo(objects, algo)).join(labels, "line_id")
    features = [col(name) for name in SHAPE_FEATURES + NEIGHBOURHOOD_FEATURES]
    features += [
        col(a) * col(b) for a, b in combinations_with_replacement(SHAPE_FEATURES, 2)
    ]
    clamped_score = (
        "least(greatest(coalesce(prediction, 0.5D), 0), 1) AS predicted_jaccard"
    )
    predictions = regress_held_out(rows, features, "best_jaccard", report)
    return predictions.selectExpr("line_id", "case_id", "best_jaccard", clamped_score)


def _standardise_features(measured: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the materialized rows and their shape features scaled to mean 0 and variance 1."""
    stat_aggs = {}
    for name in SHAPE_FEATURES:
        finite = when(is_finite(col(name)), col(name))
        stat_aggs |= {f"mean {name}": avg(finite), f"spread {name}": stddev_pop(finite)}
    rows, stats = materialize_and_observe(measured, **stat_aggs)
    scaled = (
        try_divide(col(name) - stats[f"mean {name}"], lit(stats[f"spread {name}"]))
        for name in SHAPE_FEATURES
    )
    return rows, [finite_or_zero(value) for value in scaled]


def shape_clusters(objects: DataFrame, count: int, seed: int = 1) -> DataFrame:
    """Assign each object a ``cluster_id`` by k-means on standardised log area and circularity.

    The model is fitted to a weighted histogram to avoid rescanning the objects on each iteration.
    """
    rows, scaled = _standardise_features(
        with_measures(objects).select("line_id", *SHAPE_FEATURES)
    )
    binned = (rint(value * _BINS_PER_STDDEV) / _BINS_PER_STDDEV for value in scaled)
    bins = sized(rows.groupBy(*binned).count().toDF(*SHAPE_FEATURES, "count"))
    if bins.rows < 2:
        return rows.withColumn("cluster_id", lit(0))

    points = bins.frame.withColumn(
        "features", feature_vector([*map(col, SHAPE_FEATURES)])
    )
    model = KMeans(k=count, seed=seed, maxIter=50, tol=1e-3, weightCol="count").fit(
        points
    )
    clustered = model.transform(rows.withColumn("features", feature_vector(scaled)))
    return clustered.select(*rows.columns, col("prediction").alias("cluster_id"))
