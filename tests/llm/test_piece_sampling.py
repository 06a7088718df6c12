"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    sorted_rows,
    random_words,
    with_conflicting_columns,
)
from tilewright.llm.corpus import Corpus, get_tokenizer_path
from tilewright.llm.piece_lattice import PieceVocabulary
from tilewright.llm.piece_sampling import (
    _sample_batch,
    decode_pieces,
    sample_segmentations,
)
from tilewright.llm.queries import PIECE_MODEL, sampled_pieces

MODEL = get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(MODEL)


def segmentation_probabilities(
    library, vocabulary, text: str, power: float
) -> dict[tuple, float]:
    def enumerate_segmentations(suffix: str):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if piece_id := library.piece_to_id(suffix[:size]):
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[size:])
                )

    paths = list(enumerate_segmentations(f" {text}".replace(" ", "▁")))
    weights = np.exp([power * vocabulary.weights[list(path)].sum() for path in paths])
    return dict(zip(paths, weights / weights.sum()))


def drawn(
    vocabulary, text: str, num_rows: int, num_samples: int, power: float
) -> list[list[dict]]:
    seeds = np.random.default_rng(1).integers(0, 2**64, num_rows, np.uint64)
    return _sample_batch(
        vocabulary, pa.array([text] * num_rows), seeds, num_samples, power
    ).to_pylist()


def test_oversampling_returns_each_segmentation_once(library, vocabulary):
    probs = segmentation_probabilities(library, vocabulary, "the  é", 1.0)
    for samples in drawn(vocabulary, "the  é", 3, len(probs) + 2, 1.0):
        assert len(samples) == len(probs)
        assert {
            tuple(s["ids"]): math.exp(s["log_prob"]) for s in samples
        } == pytest.approx(probs)
        assert all(s["log_inclusion"] == 0 for s in samples)


def test_frequencies_match_sampling_without_replacement(library, vocabulary):
    probs = segmentation_probabilities(library, vocabulary, "on it", 0.15)
    num_rows = 40_000
    samples = drawn(vocabulary, "on it", num_rows, 3, 0.15)
    first_counts, second_counts = (
        Counter(tuple(row[draw]["ids"]) for row in samples) for draw in (0, 1)
    )
    weighted_counts = Counter()
    for sample in (sample for row in samples for sample in row):
        weighted_counts[tuple(sample["ids"])] += math.exp(
            sample["log_prob"] - sample["log_inclusion"]
        )
    for path, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other, p in probs.items() if other != path
        )
        assert first_counts[path] / num_rows == pytest.approx(prob, abs=0.01)
        assert second_counts[path] / num_rows == pytest.approx(
            second_draw_prob, abs=0.01
        )
        assert weighted_counts[path] / num_rows == pytest.approx(prob, abs=0.01)


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, " ", "\U0010ffff็", " ".join(random_words(1, 100_000))]
    encoded_df = sample_segmentations(
        documents(spark, enumerate(texts)), MODEL, samples=3
    )
    samples_df = encoded_df.selectExpr("doc_id", "inline(segmentations)")
    rows = decode_pieces(samples_df, MODEL).collect()
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows)
    assert Counter(row.doc_id for row in rows)[len(texts) - 1] == 3
    assert [row.ids for row in rows if not texts[row.doc_id]] == [[], []]
    for row in rows:
        assert row.round_trip and library.decode(row.ids) == row.text == (
            texts[row.doc_id] or ""
        )


def test_samples_depend_only_on_text_key_and_seed(spark):
    text = " ".join(random_words(2, 300))
    docs_df = documents(
        spark, [(key, text) for key in (1, 1, 2, None)] + [(3, "more words")]
    )

    def collect_samples(df, **options):
        return sorted_rows(
            sample_segmentations(df, MODEL, **options).drop("text").collect()
        )

    rows = collect_samples(docs_df)
    assert (
        rows == collect_samples(docs_df.coalesce(1)) != collect_samples(docs_df, seed=1)
    )
    assert rows[0] == rows[1] and rows[1][1] != rows[2][1]


def test_decode_handles_null_empty_and_invalid_ids(spark):
    ids = [(None,), ([],), ([1, 272, None, 99999, -1, 2],), ([3 + 0xFF],)]
    decoded = decode_pieces(
        spark.createDataFrame(ids, "ids array<int>"), MODEL
    ).collect()
    assert [row.text for row in decoded] == [None, "", "the", "�"]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, None)]), "segmentations")
    assert_extra_columns_preserved(
        sample_segmentations(docs_df, MODEL), docs_df, "segmentations"
    )
    assert sample_segmentations(docs_df.limit(0), MODEL).collect() == []


def test_query_returns_two_encodings_per_document(spark, corpus, library):
    texts = dict(Corpus(spark, corpus).texts().collect())
    rows = sampled_pieces(spark, corpus).toArrow().to_pylist()
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == 2 * len(texts)
    assert all(library.decode(row["ids"]) == texts[row["doc_id"]] for row in rows)
