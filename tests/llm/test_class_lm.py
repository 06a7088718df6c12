"""Tests for class-based LM scores against reference counts, and clustering on a toy grammar."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tilewright.llm import class_lm, word_classes
from tilewright.llm.class_lm import fit_class_model, score_documents
from tilewright.llm.corpus import Corpus
from tilewright.llm.queries import language_model_scores

END = " "
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(12)] for prefix in ("the", "cat", "sees")
]


def tokenize(text) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


def base_score(counts: Counter, total: int, text) -> float:
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return sum(
        log10((counts[token] + 0.5) / smoothed_total) for token in tokenize(text)
    )


def test_scores_match_reference_counts_for_learned_classes(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT_ONE_IN", 400)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(i % 30, 80, 300)) for i in range(40)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(train_texts)), "word", "rare", "score"
    )
    model = fit_class_model(docs_df, classes=6, passes=1)

    def get_transitions(text):
        classes = [*model.classes_of(text or ""), 0]
        return zip(tokenize(text), [0, *classes], classes)

    transitions = [t for text in train_texts for t in get_transitions(text)]
    token_counts = Counter(t[0] for t in transitions)
    class_counts = Counter(t[2] for t in transitions)
    bigrams = Counter(t[1:] for t in transitions)
    vocab_sizes = Counter(
        class_id
        for _, class_id in {(token, class_id) for token, _, class_id in transitions}
    )
    texts = [*train_texts, "never seen words", " ".join(random_words(99, 50_000, 900))]
    rows = [*enumerate(texts), (None, texts[-2]), (3, texts[3])]
    scored_rows = score_documents(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        text = texts[-2 if row.doc_id is None else row.doc_id]
        expected_score = sum(
            log10(
                (bigrams[prev_class_id, class_id] + 0.5)
                / (class_counts[prev_class_id] + 0.5 * 6)
            )
            + log10(
                (token_counts[token] + 0.5)
                / (
                    class_counts[class_id]
                    + 0.5 * (vocab_sizes[class_id] + (class_id > 0))
                )
            )
            for token, prev_class_id, class_id in get_transitions(text)
        )
        assert row.n_tokens == len(tokenize(text))
        assert row.n_known == sum(token in token_counts for token in tokenize(text))
        assert row.base_score == pytest.approx(
            base_score(token_counts, len(transitions), text)
        )
        assert row.score == pytest.approx(expected_score)
    assert score_documents(docs_df.limit(0), model).collect() == []


def test_exchange_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choice(words) for words in WORD_CLASSES * 5) for _ in range(200)
    ]
    model = fit_class_model(documents(spark, enumerate(texts)), classes=4)
    classes = [list(set(model.classes_of(" ".join(words)))) for words in WORD_CLASSES]
    assert sorted(classes) == [[1], [2], [3]]


@pytest.mark.parametrize(
    "one_in", [class_lm.FREQUENT_ONE_IN, 100], ids=["broadcast", "joined"]
)
def test_rare_words_with_shared_suffix_are_clustered_by_context(
    spark, monkeypatch, one_in
):
    monkeypatch.setattr(class_lm, "FREQUENT_ONE_IN", one_in)
    monkeypatch.setattr(word_classes, "_TEAM_TOKENS", 1000, raising=False)
    words_by_prefix = {
        prefix: [f"{prefix}{i}ing" for i in range(2500)] for prefix in "ab"
    }
    texts = [
        f"{prefix}-first {word} {prefix}-last"
        for prefix in words_by_prefix
        for word in words_by_prefix[prefix]
    ] * 3
    model = fit_class_model(documents(spark, enumerate(texts)), classes=16)
    classes_a, classes_b = (
        set(model.classes_of(" ".join(words))) for words in words_by_prefix.values()
    )
    assert not classes_a & classes_b


def neighbour_counts(units, pair_counts: np.ndarray) -> tuple:
    counts_by_side = np.stack([pair_counts, pair_counts.T], axis=1)[units]
    unit_idx, side, neighbour = np.nonzero(counts_by_side)
    return (
        np.array(units)[unit_idx],
        side,
        neighbour,
        counts_by_side[unit_idx, side, neighbour],
    )


def test_batched_exchange_matches_single_unit_exchange():
    pair_counts = np.zeros((40, 40))
    sequence = np.random.default_rng(3).integers(0, 40, 500)
    np.add.at(pair_counts, (np.roll(sequence, 1), sequence), 1)

    def run_exchange(units: list[int]) -> list[int]:
        classes = np.append(0, 1 + np.arange(39) % 4)
        bigrams = np.eye(5)[classes].T @ pair_counts @ np.eye(5)[classes]
        word_classes._run_exchange_step(
            neighbour_counts(units, pair_counts), classes, bigrams
        )
        assert (
            bigrams == np.eye(5)[classes].T @ pair_counts @ np.eye(5)[classes]
        ).all()
        return classes[units].tolist()

    assert run_exchange([*range(40)]) == [run_exchange([unit])[0] for unit in range(40)]


def test_exchange_step_picks_maximum_likelihood_class():
    rng = np.random.default_rng(2)
    sequence = rng.integers(0, 12, 400) ** 2 // 11
    pair_counts = np.zeros((12, 12))
    np.add.at(pair_counts, (np.roll(sequence, 1), sequence), 1)
    classes = np.append(0, 1 + np.arange(11) % 3)

    def count_bigrams_after_move(unit: int, class_id: int) -> np.ndarray:
        membership = np.eye(4)[np.where(np.arange(12) == unit, class_id, classes)]
        return membership.T @ pair_counts @ membership

    for unit in range(1, 12):
        best_score = max(
            word_classes.log_likelihood(count_bigrams_after_move(unit, class_id))
            for class_id in (1, 2, 3)
        )
        bigrams = count_bigrams_after_move(unit, classes[unit])
        word_classes._run_exchange_step(
            neighbour_counts([unit], pair_counts), classes, bigrams
        )
        assert (bigrams == count_bigrams_after_move(unit, classes[unit])).all()
        assert word_classes.log_likelihood(bigrams) == pytest.approx(best_score)


def test_handles_empty_training_set(spark):
    model = fit_class_model(documents(spark, []), classes=10, passes=1)
    (row,) = score_documents(documents(spark, [(1, "any words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
        (3, 0, 0, -3)
    )


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus
):
    texts = dict(Corpus(spark, corpus).texts().collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        t for i, text in texts.items() if i not in held_out_ids for t in tokenize(text)
    )
    rows = language_model_scores(spark, corpus).collect()
    total = counts.total()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(
            base_score(counts, total, texts[row.doc_id])
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
