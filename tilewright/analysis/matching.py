"""Object matching between two algorithms."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
)

from tilewright.frames import explode_pair_sides, add_column_suffix
from tilewright.functions.scores import round_score
from tilewright.operators.copies import DuplicateGroups, find_duplicates
from tilewright.operators.graphs import select_claims_greedily
from tilewright.operators.group_join import with_group_values
from tilewright.operators.heatmap import side_count_aggregates
from tilewright.operators.pairwise import (
    DATASET_KEYS,
    DATASET_PAIR_KEYS,
    DatasetPairs,
    filter_by_algo,
)
from tilewright.operators.ranking import with_group_rank
from tilewright.operators.spatial_join import jaccard_may_exceed, spatial_join
from tilewright.workspace import prepare_lookup, materialize


def _overlapping_pairs(
    objects: DataFrame, algo_a: str, algo_b: str, above: float | None = None
) -> tuple[DuplicateGroups, DataFrame]:
    """Deduplicate two algorithms' objects and return the duplicate groups and overlapping pairs."""
    duplicates = find_duplicates(
        objects.filter(col("algo").isin(algo_a, algo_b)), DATASET_KEYS, "line_id"
    )
    left = filter_by_algo(duplicates.originals, algo_a)
    right = filter_by_algo(duplicates.originals, algo_b)
    if above is None:
        return duplicates, spatial_join(left, right, on=["case_id"]).filter(
            "intersection_area > 0"
        )
    pairs = spatial_join(left, right, on=["case_id"], where=jaccard_may_exceed(above))
    return duplicates, pairs.filter(round_score("jaccard") > above)


def best_matches(objects: DataFrame, algo_a: str, algo_b: str) -> DataFrame:
    """Return the ``candidates`` count and best match by Jaccard for each object of ``algo_a``."""
    duplicates, pairs = _overlapping_pairs(objects, algo_a, algo_b)
    matches = pairs.groupBy(col("line_id_a").alias("copy_of")).agg(
        F.sum("copies_b").alias("candidates"),
        F.min(struct(-round_score("jaccard"), "line_id_b", "jaccard")).alias("best"),
    )
    line_id_a = col("line_id").alias("line_id_a")
    return (
        filter_by_algo(duplicates.share(matches), algo_a)
        .select("case_id", line_id_a, "candidates", "best.line_id_b", "best.jaccard")
        .fillna(0, ["candidates", "jaccard"])
    )


def match_scores(
    datasets: DatasetPairs, thresholds_percent: Sequence[int]
) -> DataFrame:
    """Compute recall, precision and F1, counting objects above each Jaccard threshold as matched."""
    threshold = explode(lit(list(thresholds_percent)))
    keys = [*DATASET_PAIR_KEYS, "threshold_percent"]
    min_threshold = min(thresholds_percent) / 100
    match_counts = (
        datasets.weighted_join(where=jaccard_may_exceed(min_threshold))
        .filter(round_score("jaccard") > min_threshold)
        .select(
            *DATASET_PAIR_KEYS,
            "jaccard",
            explode_pair_sides("algo", "line_id", "copies"),
        )
        .groupBy(*DATASET_PAIR_KEYS, "own.algo", "own.line_id", "own.copies")
        .agg(round_score(F.max("jaccard")).alias("best"))
        .withColumn("threshold_percent", threshold)
        .filter("best > threshold_percent / 100")
        .groupBy(*keys)
        .agg(*side_count_aggregates(col("copies"), "matched"))
    )
    recall = col("matched_a") / col("objects_a")
    precision = col("matched_b") / col("objects_b")
    f1 = coalesce(try_divide(2 * recall * precision, recall + precision), lit(0.0))
    return (
        datasets.frames.frame.withColumn("threshold_percent", threshold)
        .select(*keys, "objects_a", "objects_b")
        .join(match_counts, keys, "left")
        .fillna(0, ["matched_a", "matched_b"])
        .withColumns({"recall_a": recall, "precision_b": precision, "f1": f1})
    )


def version_errors(objects: DataFrame, old_algo: str, new_algo: str) -> DataFrame:
    """Find old objects that the new version missed or split, and spurious or merged new objects.

    ``pieces`` counts the overlapping objects (``partners``) with over half their area inside it.
    """
    duplicates, pairs = _overlapping_pairs(objects, old_algo, new_algo)
    is_fragment = round_score(try_divide("intersection_area", "other.area")) > 0.5
    overlap_counts = (
        pairs.select(
            "intersection_area", explode_pair_sides("line_id", "copies", "area")
        )
        .groupBy(col("own.line_id").alias("copy_of"))
        .agg(
            F.sum("other.copies").alias("partners"),
            F.sum(when(is_fragment, col("other.copies"))).alias("pieces"),
        )
    )
    cases = duplicates.marked.groupBy("case_id").agg(
        count_distinct("algo").alias("versions")
    )
    is_old = col("algo") == old_algo
    unmatched_label = when(is_old, "missed").otherwise("spurious")
    split_merge_label = when(is_old, "split").otherwise("merged")
    error = when(col("partners") == 0, unmatched_label).when(
        col("pieces") >= 2, split_merge_label
    )
    return (
        duplicates.share(overlap_counts)
        .join(prepare_lookup(cases.filter("versions = 2")), "case_id", "left_semi")
        .fillna(0, ["partners", "pieces"])
        .select(
            "line_id", *DATASET_KEYS, error.alias("error_type"), "partners", "pieces"
        )
        .filter("error_type IS NOT NULL")
    )


def _expand_candidates(candidates: DataFrame, duplicates: DuplicateGroups) -> DataFrame:
    """Expand candidate pairs of duplicate groups into the pairs of members that could match.

    Duplicates are matched in ID order, so member i of one group can match member j of another
    only if the groups have enough other candidates to account for the difference between i and j.
    """
    rows = duplicates.marked.select("copy_of", "line_id", "copies")
    repeated = with_group_rank(
        rows.filter("copies > 1"), ["copy_of"], ["line_id"]
    ).drop("group_size")
    ranked = (
        rows.filter("copies = 1").withColumn("position", lit(0)).unionByName(repeated)
    )

    group_pairs = candidates.withColumnsRenamed(
        {"line_id_a": "copy_of", "line_id_b": "copy_of_b"}
    )
    counts_a = group_pairs.groupBy("copy_of").agg(F.sum("copies_b").alias("partners_a"))
    counts_b = group_pairs.groupBy("copy_of_b").agg(
        F.sum("copies_a").alias("partners_b")
    )
    group_pairs = with_group_values(group_pairs, counts_a, ["copy_of"], "partners_a")
    group_pairs = with_group_values(group_pairs, counts_b, ["copy_of_b"], "partners_b")

    first = expr("greatest(position - (partners_a - copies_b), 0)")
    last = expr("least(position + (partners_b - copies_a), copies_b - 1)")
    return (
        replace(duplicates, marked=ranked)
        .share(group_pairs, "inner")
        .withColumnRenamed("line_id", "line_id_a")
        .withColumn("position_b", explode(when(first <= last, sequence(first, last))))
        .join(
            add_column_suffix(ranked.drop("copies"), "_b"), ["copy_of_b", "position_b"]
        )
    )


def match_one_to_one(
    objects: DataFrame, algo_a: str, algo_b: str, above: float | None = None
) -> DataFrame:
    """Match greedily by descending Jaccard, accepting a pair if both objects are still unmatched.

    Lower-scoring pairs never displace higher-scoring ones, so ``above`` is applied before matching.
    """
    id_columns = ["line_id_a", "line_id_b"]
    output_columns = ["case_id", *id_columns, "jaccard"]
    duplicates, pairs = _overlapping_pairs(objects, algo_a, algo_b, above)
    if duplicates.groups is not None:
        pairs = materialize(
            pairs.select(*output_columns, "minx_a", "copies_a", "copies_b")
        )
        pairs = _expand_candidates(pairs, duplicates)
    claims = pairs.withColumn("item", monotonically_increasing_id()).select(
        *output_columns,
        "minx_a",
        "item",
        struct((-round_score("jaccard")).alias("rank"), *id_columns).alias("priority"),
        explode(array(*id_columns)).alias("resource"),
    )
    selected = select_claims_greedily(claims, ["case_id", "minx_a"])
    return selected.filter("resource = line_id_a").select(*output_columns)


def panoptic_scores(objects: DataFrame, algo_a: str, algo_b: str) -> DataFrame:
    """Compute panoptic quality (Kirillov et al., 2019) for each case that has both algorithms.

    ``matched`` counts the one-to-one pairs with a Jaccard above 0.5. ``detection_quality`` is the
    fraction of all objects in such a pair, and ``segmentation_quality`` is the pairs' mean Jaccard.
    """
    match_stats = (
        match_one_to_one(objects, algo_a, algo_b, above=0.5)
        .groupBy("case_id")
        .agg(count("*").alias("matched"), avg("jaccard").alias("segmentation_quality"))
    )
    object_counts = objects.groupBy("case_id").agg(
        count_if(col("algo") == algo_a).alias("objects_a"),
        count_if(col("algo") == algo_b).alias("objects_b"),
    )
    return (
        object_counts.filter("objects_a > 0 AND objects_b > 0")
        .join(match_stats, "case_id", "left")
        .fillna(0)
        .withColumn("detection_quality", expr("2 * matched / (objects_a + objects_b)"))
        .withColumn(
            "panoptic_quality", expr("segmentation_quality * detection_quality")
        )
    )
