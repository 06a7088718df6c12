"""Grades documents by ordinal regression with a cumulative logit link.

A linear model over hashed text features gives each document a score s, and ordered thresholds map
it to a distribution over grades: P(grade >= g) = sigmoid(s - threshold[g]).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit, log, when, xxhash64

from tilewright.llm.arrays import HashIndex
from tilewright.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    pack_row_with_text,
    with_text_columns,
)
from tilewright.llm.ordinal import Design, fit_ordinal_regression, sigmoid
from tilewright.llm.text_features import extract_hashed_features
from tilewright.workspace import prepare_lookup, materialize_as_table

# Minimum G statistic against the grades for a feature to be eligible for selection.
_MIN_G_STATISTIC = 10.0


def _build_feature_index(features: np.ndarray) -> HashIndex:
    return HashIndex(_widen_to_uint64(features))


def _widen_to_uint64(features: np.ndarray) -> np.ndarray:
    return features.astype(np.uint64) << np.uint64(32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of sorted hashed features, and a threshold for each grade except the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each grade g."""
        text_idx, hashes = extract_hashed_features(texts)
        matched, feature_idx = _build_feature_index(self.features).matches(
            _widen_to_uint64(hashes)
        )
        scores = np.bincount(text_idx[matched], self.weights[feature_idx], len(texts))
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, sample_size: int
) -> DataFrame:
    """Return distinct ``grade`` and ``features`` rows for a hash-based sample of rated texts."""
    ratings = ratings.selectExpr("doc_id", "double(grade) AS grade").dropna().distinct()
    matched_ratings = ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_ratings.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(
        sample_size
    )
    texts = docs.selectExpr("doc_id", "string(text) AS text").filter("text IS NOT NULL")

    def featurize(batch: pa.RecordBatch) -> Columns:
        return batch["grade"], to_list_array(
            *extract_hashed_features(batch["text"]), len(batch)
        )

    sampled_texts = texts.join(prepare_lookup(sample), "doc_id")
    return map_texts(
        sampled_texts, featurize, "grade double, features array<long>"
    ).distinct()


def _select_features(
    examples: DataFrame, grade_counts: dict[float, int], k: int
) -> np.ndarray:
    """Select up to k features whose presence is most associated with the grade, by G-test."""
    total = sum(grade_counts.values())
    doc_freq = F.count("*")
    g_statistic = lit(0.0)
    for grade, count in grade_counts.items():
        grade_freq = count_if(col("grade") == grade)
        for observed, marginal in (grade_freq, doc_freq), (
            count - grade_freq,
            total - doc_freq,
        ):
            g_statistic += when(
                observed > 0, 2 * observed * log(observed / marginal * total / count)
            ).otherwise(0)
    exploded = examples.select("grade", explode("features").alias("feature"))
    scored = exploded.groupBy("feature").agg(g_statistic.alias("evidence"))
    ranked = scored.filter(col("evidence") >= _MIN_G_STATISTIC).orderBy(
        desc("evidence"), "feature"
    )
    return np.sort(np.array([row.feature for row in ranked.take(k)], np.int64))


def _build_design_matrix(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each example's ``grade`` and feature indices (``known``) in deterministic order."""

    def index_features(batch: pa.RecordBatch) -> Columns:
        row_idx = np.repeat(np.arange(len(batch)), batch["features"].value_lengths())
        hashes = _widen_to_uint64(batch["features"].flatten().to_numpy())
        matched, feature_idx = _build_feature_index(features).matches(hashes)
        return (
            batch["order"],
            batch["grade"],
            to_list_array(row_idx[matched], feature_idx, len(batch)),
        )

    with_sort_key = examples.withColumn("order", xxhash64("grade", "features"))
    schema = "order long, grade double, known array<int>"
    design = map_batches(
        with_sort_key, lambda batches: map(index_features, batches), schema
    )
    return design.toArrow().sort_by("order")


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_size: int = 20_000,
    max_features: int = 2048,
    penalty: float = 2.0,
) -> QualityModel:
    """Fit a model to ``ratings`` of ``doc_id`` and a numeric ``grade``, where higher is better.

    At most ``sample_size`` ratings are used. Spark hashes their texts and selects the top
    ``max_features`` features; only the design matrix, bounded by both limits, is fitted on the
    driver, with an L1 ``penalty``. Ratings with a null id, grade or text are ignored, texts are
    deduplicated within each grade, and conflicting ratings are all kept. The model predicts a
    constant if there is only one grade, and nulls if there are none.
    """
    examples = materialize_as_table(
        _sample_training_examples(docs, ratings, sample_size)
    )
    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    grades = np.array(list(grade_counts))
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
    selected = _select_features(examples, grade_counts, max_features)
    design = _build_design_matrix(examples, selected)
    indices = design["known"].combine_chunks()
    labels = np.searchsorted(grades, design["grade"])
    row_idx = np.repeat(np.arange(len(indices)), indices.value_lengths())
    feature_idx = indices.flatten().to_numpy().astype(np.int64)
    weights, thresholds = fit_ordinal_regression(
        Design(row_idx, feature_idx, labels, len(selected)), penalty
    )
    return QualityModel(
        grades, thresholds, selected[weights != 0], weights[weights != 0]
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is P(grade >= ``min_grade``).

    Existing columns with these names are replaced and all others pass through. A row's grade
    depends only on its full ``text``, so duplicate rows get equal grades; null text is treated as
    empty. Empty input gives empty output.
    """

    def grade_batch(batch: pa.RecordBatch) -> Columns:
        if not len(model.grades):
            return [pa.nulls(len(batch))] * 2
        tail_probs = model.tail_probabilities(batch["text"])
        expected = (tail_probs * np.diff(model.grades, prepend=0)).sum(axis=1)
        return expected, tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0)

    return with_text_columns(
        docs, grade_batch, "expected_grade double, tail_probability double"
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, confidence: float = 0.5
) -> DataFrame:
    """Keep rows where P(grade >= ``min_grade``) is at least ``confidence``, preserving the schema.

    A model fitted without any ratings keeps every row.
    """
    tail_prob = col("tail_probability")
    graded = grade_documents(pack_row_with_text(docs), model, min_grade)
    return graded.filter(tail_prob.isNull() | (tail_prob >= confidence)).select("row.*")
