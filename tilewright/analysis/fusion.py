"""Fuse the output of several algorithms into one outline per nucleus, without ground truth.

1. Group outlines that share most of their area, treating each group as one nucleus.
2. Estimate each algorithm's reliability from its agreement with the others. Assuming independent
   errors, the agreement of two algorithms is roughly the product of their reliabilities.
3. Take a reliability-weighted vote among each slide's algorithms and keep the area with a majority.
   This removes false positives, splits and merges introduced by a single unreliable algorithm.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    create_map,
    expr,
    lit,
    rint,
    sort_array,
    struct,
)

from tilewright.analysis.areas import pairwise_coverage
from tilewright.analysis.groups import with_components
from tilewright.functions.batch import fields
from tilewright.functions.finite import is_finite
from tilewright.functions.geometry import st_as_text
from tilewright.functions.overlay import overlay_input, st_vote_outline
from tilewright.functions.scores import round_score, dice
from tilewright.operators.dissolve import tree_reduce_polygons
from tilewright.operators.pairwise import DATASET_KEYS
from tilewright.operators.spatial_join import jaccard_may_exceed
from tilewright.session import run_concurrently
from tilewright.workspace import prepare_lookup, materialize

# Jaccard score above which two outlines are treated as the same nucleus. At 0.5 or higher, an
# outline around a clump cannot transitively link the separate nuclei inside it.
SAME_NUCLEUS_THRESHOLD = 0.5
# Fallback for an algorithm that shares no slide with any other.
_DEFAULT_RELIABILITY = 0.5
_MAX_VOTE_WEIGHT = 1000
_FIT_ITERATIONS = 200


def _fit_reliabilities(scores: list[tuple[str, str, float]]) -> dict[str, float]:
    """Fit one factor per algorithm so that pairwise products approximate the pairwise scores."""
    algos = sorted({algo for algo_a, algo_b, _ in scores for algo in (algo_a, algo_b)})
    agreement, observed_mask = np.zeros((2, len(algos), len(algos)))
    for algo_a, algo_b, score in scores:
        i, j = algos.index(algo_a), algos.index(algo_b)
        agreement[i, j] = agreement[j, i] = score
        observed_mask[i, j] = observed_mask[j, i] = 1
    factors = np.full(len(algos), _DEFAULT_RELIABILITY)
    for _ in range(_FIT_ITERATIONS):
        least_squares_update = agreement @ factors / (observed_mask @ factors**2)
        factors = np.clip((factors + least_squares_update) / 2, 1 / _MAX_VOTE_WEIGHT, 1)
    return dict(zip(algos, factors.round(3).tolist()))


def estimate_reliability(objects: DataFrame) -> Column:
    """Return a column with the reliability of each row's ``algo``, from 0 to 1.

    Only one aggregated Dice score per algorithm pair is collected to the driver.
    """
    score = dice(F.sum("shared_area"), F.sum("area_a"), F.sum("area_b"))
    case_coverage = pairwise_coverage(objects, ["case_id"], "algo")
    scores = case_coverage.groupBy("algo_a", "algo_b").agg(score.alias("score"))
    fitted = _fit_reliabilities(scores.filter(is_finite(col("score"))).collect())
    reliability_map = create_map(
        *(lit(item) for entry in fitted.items() for item in entry)
    )
    reliability = reliability_map.cast("map<string, double>")[col("algo")]
    return coalesce(reliability, lit(_DEFAULT_RELIABILITY))


def rate_algorithms(objects: DataFrame) -> DataFrame:
    """Return each algorithm's ``cases`` and ``objects`` counts and its voting ``reliability``."""
    count_aggs = count_distinct("case_id").alias("cases"), count("*").alias("objects")
    algo_counts = objects.groupBy("algo").agg(*count_aggs)
    return algo_counts.withColumn("reliability", estimate_reliability(objects))


def _with_nucleus_components(objects: DataFrame) -> DataFrame:
    same_nucleus = round_score("jaccard") > SAME_NUCLEUS_THRESHOLD
    prefilter = jaccard_may_exceed(SAME_NUCLEUS_THRESHOLD)
    return materialize(
        with_components(objects, same_nucleus, statistics=True, possible=prefilter)
    )


def fuse_by_majority_vote(objects: DataFrame) -> DataFrame:
    """Return one row per nucleus that receives a weighted majority of the votes.

    ``nucleus_id`` is the smallest ``line_id`` among its ``outlines``. ``sources`` lists the
    algorithms that detected it as ``algo:reliability``, and ``support`` is their share of the
    slide's votes. ``wkt`` and ``area`` describe the consensus outline.
    """
    steps = estimate_reliability, _with_nucleus_components
    reliability, members = run_concurrently(
        objects.sparkSession, lambda step: step(objects), steps
    )
    votes = rint(reliability * _MAX_VOTE_WEIGHT).cast("int")
    voters = objects.select(*DATASET_KEYS).distinct()
    vote_totals = prepare_lookup(
        voters.groupBy("case_id").agg(F.sum(votes).alias("all_votes"))
    )
    majority_threshold = expr("all_votes DIV 2 + 1")

    nucleus_keys = ["component_id", "case_id"]
    voter = struct(
        concat_ws(":", "algo", reliability).alias("source"), votes.alias("votes")
    )
    vote_columns = {
        "sources": array_join(sort_array("voters.source"), ","),
        "votes": aggregate("voters.votes", lit(0).cast("long"), lambda acc, x: acc + x),
    }
    # Partial aggregation does not shrink collected lists, so repartition before grouping.
    return (
        tree_reduce_polygons(members, [*nucleus_keys, "algo"])
        .repartition(*nucleus_keys)
        .groupBy(*nucleus_keys)
        .agg(
            F.sum("made_from").alias("outlines"),
            collect_set(voter).alias("voters"),
            collect_list(overlay_input(col("wkb"), col("algo"), votes)).alias(
                "ballots"
            ),
        )
        .withColumns(vote_columns)
        .join(vote_totals, "case_id")
        .filter(col("votes") >= majority_threshold)
        .select("*", fields(st_vote_outline("ballots", majority_threshold)))
        .filter("wkb IS NOT NULL")
        .select(
            "case_id",
            col("component_id").alias("nucleus_id"),
            "outlines",
            "sources",
            (col("votes") / col("all_votes")).alias("support"),
            "area",
            st_as_text("wkb").alias("wkt"),
        )
    )
