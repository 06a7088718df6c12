"""Test the ordinal model on held-out documents and its gradients against finite differences."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
)
from tilewright.llm.corpus import CLEAN, JUNK, TOXIC, Corpus
from tilewright.llm.ordinal import Design, fit_ordinal_regression, sigmoid
from tilewright.llm.quality import fit_quality_model, grade_documents, select_documents
from tilewright.llm.queries import quality_grades

RATING_SCHEMA = "doc_id long, grade int"


def make_rated_text(seed: int, grade: int) -> str:
    """Generate synthetic text with one extra marker word for each level below grade 5."""
    return " ".join(
        random_words(seed, 40, 300) + ["meh", "bad", "awful"][: (5 - grade + 1) // 2]
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = random.Random(1).choices([0, 1, 3, 5], k=400)
    docs = [(i, make_rated_text(i, grade)) for i, grade in enumerate(grades)] + [
        (400, None)
    ]
    ratings = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 9),
        (400, 9),
        (999, 9),
    ]
    return fit_quality_model(
        documents(spark, docs), spark.createDataFrame(ratings, RATING_SCHEMA)
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    assert (
        model.grades.tolist() == [0, 1, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    docs_df = documents(
        spark, [(grade, make_rated_text(1000 + grade, grade)) for grade in (0, 1, 3, 5)]
    )
    for row in grade_documents(docs_df, model, 3).collect():
        assert row.expected_grade == pytest.approx(row.doc_id, abs=0.25)
        assert row.tail_probability == pytest.approx(int(row.doc_id >= 3), abs=0.1)


def test_grades_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = " ".join(random_words(5, 100_000, 300))
    rows = [
        (1, long_text),
        (2, f"{long_text} meh bad"),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    graded = grade_documents(documents(spark, rows), model, 3).collect()
    tail_probs = {row.text: row.tail_probability for row in graded}
    assert len(graded) == len(rows) and all(
        0 <= prob <= 1 for prob in tail_probs.values()
    )
    assert (
        tail_probs[long_text] > 0.5 > tail_probs[f"{long_text} meh bad"]
        and tail_probs[None] == tail_probs[""]
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, make_rated_text(1, 5))]), "tail_probability"
    )
    assert_extra_columns_preserved(
        grade_documents(docs_df, model, 3), docs_df, "tail_probability"
    )
    assert_extra_columns_preserved(select_documents(docs_df, model, 3), docs_df)
    assert select_documents(docs_df.limit(0), model, 3).collect() == []


@pytest.mark.parametrize(
    "ratings, wanted", [([], (None, None)), ([(1, 4)], (4.0, 1.0))]
)
def test_fit_handles_fewer_than_two_grades(spark, ratings, wanted):
    docs_df = documents(spark, [(1, "some text")])
    model = fit_quality_model(docs_df, spark.createDataFrame(ratings, RATING_SCHEMA))
    assert tuple(grade_documents(docs_df, model, 3).first())[2:] == wanted
    assert select_documents(docs_df, model, 3).count() == 1


def test_fit_recovers_known_parameters_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 0.5, 2.0])
    features = rng.random((20_000, 4)) < 0.4
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    design = Design(*np.nonzero(features), labels, 4)
    true_params = np.append(weights, thresholds)
    assert np.append(*fit_ordinal_regression(design, 0.01)) == pytest.approx(
        true_params, abs=0.1
    )

    loss, *gradients = design.loss(weights, thresholds)
    perturbed_losses = [
        design.loss(*np.split(true_params + step, [4]))[0] for step in 1e-7 * np.eye(7)
    ]
    assert np.append(*gradients) == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=0.01
    )


def test_fit_converges_with_many_predictive_features():
    example_ids = np.arange(15_000)
    feature_ids = example_ids % 1500
    design = Design(example_ids, feature_ids, feature_ids % 2, 1500)
    weights, thresholds = fit_ordinal_regression(design, 2.0)
    # At the optimum, the residuals of a feature's ten examples sum to its regularization penalty.
    residuals = np.abs(np.arange(1500) % 2 - sigmoid(weights - thresholds))
    assert 10 * residuals == pytest.approx(2.0 / design.leanings(), rel=0.01)


def test_held_out_accuracy_on_corpus_labels(spark, corpus):
    large_corpus = Corpus(spark, corpus.replace("sf0.01", "sf0.1"))
    model = fit_quality_model(
        large_corpus.texts(), large_corpus.ratings().filter("doc_id % 4 != 0")
    )
    held_out_df = large_corpus.texts().join(
        large_corpus.ratings().filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rate = avg((col("tail_probability") >= 0.5).cast("int"))
    rate_by_grade = dict(
        grade_documents(held_out_df, model, CLEAN)
        .groupBy("grade")
        .agg(keep_rate)
        .collect()
    )
    assert (
        rate_by_grade[CLEAN] > 0.98
        and rate_by_grade[JUNK] < 0.05
        and rate_by_grade[TOXIC] < 0.1
    )


def test_query_grades_every_document(spark, corpus):
    rows = quality_grades(spark, corpus).collect()
    assert len(rows) == Corpus(spark, corpus).texts().count()
    assert all(0 <= row.expected_grade <= CLEAN for row in rows)
    assert 0.6 < sum(row.kept for row in rows) / len(rows) < 0.9
