"""Aggregate pairwise overlap scores into quantiles and per-cohort and per-tissue summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rint, row_number, when

from tilewright.functions.scores import round_score, weighted_mean
from tilewright.operators.copies import collapse_duplicates
from tilewright.operators.pairwise import DATASET_PAIR_KEYS, DatasetPairs
from tilewright.operators.spatial_join import spatial_join
from tilewright.workspace import materialize

_SCORE_BINS = 2**20
_ALGO_COLUMNS = ["algo_a", "algo_b"]


def score_quantiles(
    datasets: DatasetPairs, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the ``pairs`` count and the named Jaccard quantiles for each dataset pair.

    Quantiles are approximated from a histogram with an error below 1e-6. This bounds the rows
    to sort by the number of bins rather than the number of pairs.
    """
    score = (rint(col("jaccard") * _SCORE_BINS) / _SCORE_BINS).alias("score")
    histogram = (
        datasets.weighted_join()
        .groupBy(*DATASET_PAIR_KEYS, score)
        .agg(F.sum("weight").alias("n"))
    )
    pair_window = Window.partitionBy(*DATASET_PAIR_KEYS)
    cumulative_share = F.sum("n").over(pair_window.orderBy("score")) / F.sum("n").over(
        pair_window
    )
    quantile_aggs = [
        F.min(when(col("share") >= probability, col("score"))).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy(*DATASET_PAIR_KEYS)
        .agg(F.sum("n").alias("pairs"), *quantile_aggs)
    )


def agreement_by_cohort(datasets: DatasetPairs, cohorts: DataFrame) -> DataFrame:
    """Rank algorithm pairs by mean Jaccard within each ``cohort``, weighting cases equally."""
    rank_window = Window.partitionBy("cohort").orderBy(
        -round_score("mean_score"), *_ALGO_COLUMNS
    )
    return (
        datasets.weighted_join()
        .groupBy(*DATASET_PAIR_KEYS)
        .agg(weighted_mean("jaccard").alias("score"))
        .join(cohorts, "case_id")
        .groupBy("cohort", *_ALGO_COLUMNS)
        .agg(
            count("*").alias("cases"),
            avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .withColumn("pair_rank", row_number().over(rank_window))
    )


def agreement_in_tissue(datasets: DatasetPairs, regions: DataFrame) -> DataFrame:
    """Return mean scores per algorithm pair and ``tissue_type``.

    An object pair is assigned a tissue type if a single region of that type intersects both
    objects. Pairs with no such region are grouped under a null ``tissue_type``.
    """
    typed_regions = regions.filter("tissue_type IS NOT NULL")
    typed_regions = collapse_duplicates(
        typed_regions, ["case_id", "tissue_type"], "region_id"
    )
    matches = spatial_join(
        typed_regions, datasets.copies.originals, on=["case_id"], statistics=False
    )
    matches = materialize(matches.select("line_id_b", "region_id_a", "tissue_type_a"))

    # Join on the smaller object to limit fan-out, as a very large one may intersect every region.
    pair_keys = ["smaller", "larger"]
    pairs = datasets.weighted_join().selectExpr(
        *_ALGO_COLUMNS,
        "if(area_a <= area_b, line_id_a, line_id_b) AS smaller",
        "if(area_a <= area_b, line_id_b, line_id_a) AS larger",
        "weight",
        "jaccard",
        "dice",
    )
    pairs = materialize(pairs)
    pair_tissues = (
        pairs.join(matches.toDF("smaller", "region_id", "tissue_type"), "smaller")
        .join(
            matches.toDF("larger", "region_id", "_"),
            ["larger", "region_id"],
            "left_semi",
        )
        .select(*pair_keys, "tissue_type")
        .distinct()
    )
    return (
        pairs.join(pair_tissues, pair_keys, "left")
        .groupBy(*_ALGO_COLUMNS, "tissue_type")
        .agg(
            F.sum("weight").alias("pairs"),
            weighted_mean("jaccard").alias("mean_jaccard"),
            weighted_mean("dice").alias("mean_dice"),
        )
    )
