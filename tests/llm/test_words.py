"""Test word tokenization, hashing and span removal, using regular expressions as a reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, split_words
from tilewright.llm.arrays import sort_with_indices
from tilewright.llm.batches import rebatch_by_text_size, rebatch_by_key
from tilewright.llm.words import (
    ALPHANUMERIC_TABLE,
    LOWER_CASE_TABLE,
    VERBATIM_TABLE,
    TokenizedTexts,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAé中 \t\n.\x00", max_size=30), max_size=6
)
PROPERTY_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    words = [
        word[:-1].decode()
        for word in tokenized.phrases(np.arange(len(tokenized)), 1).to_pylist()
    ]
    return [
        words[start:stop] for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@PROPERTY_SETTINGS
@given(TEXTS_STRATEGY)
def test_tokenization_matches_reference_regex(texts):
    texts = texts + EDGE_CASE_TEXTS
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    alphanumeric_words = [
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text)) for text in texts
    ]
    assert decode_words(TokenizedTexts(array, VERBATIM_TABLE)) == [
        split_words(text) for text in texts
    ]
    assert decode_words(TokenizedTexts(array, LOWER_CASE_TABLE)) == [
        split_words(ascii_lower(text)) for text in texts
    ]
    assert decode_words(TokenizedTexts(array, ALPHANUMERIC_TABLE)) == alphanumeric_words


@PROPERTY_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    tokenized = TokenizedTexts(pa.array(texts * 2, pa.string()), VERBATIM_TABLE)
    starts = tokenized.windows(length)
    ngrams = tokenized.phrases(starts, length).to_pylist()
    hashes = tokenized.phrase_hashes(starts, length)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_span_removal_preserves_other_characters():
    tokenized = TokenizedTexts(pa.array([" a\nb  c\td ", None, "é f"]), VERBATIM_TABLE)
    remaining = tokenized.without(np.array([1, 3, 5]), np.array([2, 4, 6]))
    assert remaining.to_pylist() == [b" a\nc\t", b"", "é ".encode()]


def test_rebatch_by_text_size_preserves_rows_and_order():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 7)] * 3
    batches = [
        pa.record_batch({"text": texts[start : start + 5]})
        for start in range(0, len(texts), 5)
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_text_size(batches, 1000)
    ]
    assert sum(rebatched, []) == texts
    assert all(sum(map(len, rows[:-1])) < 1000 for rows in rebatched)


def test_rebatch_by_key_does_not_split_groups():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4])]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1], [2, 2, 2, 2, 3], [4]]


def test_sorting_is_stable_for_small_and_large_values():
    for scale in 1, 2**60:
        sorted_values, indices = sort_with_indices(np.array([3, 1, 3, 0]) * scale)
        assert (sorted_values // scale).tolist() == [
            0,
            1,
            3,
            3,
        ] and indices.tolist() == [3, 1, 0, 2]
