"""Hashed binary text features: words, stems and token statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tilewright.functions.ragged import spread, concat_blocks
from tilewright.llm.arrays import GOLDEN_RATIO_64, distinct_pairs, mixed
from tilewright.llm.words import ALPHANUMERIC_TABLE, VERBATIM_TABLE, TokenizedTexts

# Prefixes of these lengths approximate stems, so inflected forms of a word share features.
_STEM_BYTES = 4, 5, 6, 7
# Each token statistic, as a fraction of the text's tokens, emits one feature per threshold reached.
_RATIO_THRESHOLDS = np.array([1 / 32, 1 / 16, 1 / 8, 1 / 4, 3 / 8, 1 / 2, 3 / 4])

# Unlisted bytes, including lowercase letters and all non-ASCII bytes, map to class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id * (chr(b) in chars)
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        )
        for b in range(256)
    ]
)
_TOKEN_LENGTH_CAP = 16


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64)


def _count_token_stats(tokens: TokenizedTexts) -> np.ndarray:
    """Count token shapes, token lengths, consecutive repeats and duplicate trigrams per text."""
    num_texts = len(tokens.counts)
    num_classes = len(_CHAR_CLASSES) + 1

    def histogram(bin_ids: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            tokens.text_of * num_bins + bin_ids, minlength=num_texts * num_bins
        ).reshape(-1, num_bins)

    first_class = _BYTE_TO_CHAR_CLASS[tokens.data[tokens.starts[:-1]]]
    last_class = _BYTE_TO_CHAR_CLASS[tokens.data[tokens.starts[1:] - 2]]
    bigrams = tokens.windows(2)
    repeat_text_idx = tokens.text_of[
        bigrams[tokens.hashes[bigrams] == tokens.hashes[bigrams + 1]]
    ]
    trigrams = tokens.windows(3)
    trigram_text_idx, _ = distinct_pairs(
        tokens.text_of[trigrams], _slots(tokens.phrase_hashes(trigrams, 3))
    )
    return np.column_stack(
        [
            histogram(
                first_class * num_classes + last_class, num_classes * num_classes
            ),
            histogram(
                np.minimum(tokens.sizes, _TOKEN_LENGTH_CAP) - 1, _TOKEN_LENGTH_CAP
            ),
            np.bincount(repeat_text_idx, minlength=num_texts),
            np.maximum(tokens.counts - 2, 0)
            - np.bincount(trigram_text_idx, minlength=num_texts),
        ]
    )


def _token_stat_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = TokenizedTexts(texts, VERBATIM_TABLE)
    # Smooth the denominator to avoid extreme ratios for very short texts.
    ratios = _count_token_stats(tokens) / (tokens.counts[:, None] + 4)
    levels = np.searchsorted(_RATIO_THRESHOLDS, ratios, "right")
    text_idx, stat_idx = np.nonzero(levels)
    pair_idx, feature_ids = spread(
        stat_idx * len(_RATIO_THRESHOLDS), levels[text_idx, stat_idx]
    )
    return text_idx[pair_idx], _slots(
        mixed((feature_ids + 1).astype(np.uint64) * GOLDEN_RATIO_64)
    )


def _word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    yield words.text_of, _slots(words.hashes)
    prefixes = words.bytes_at(words.starts[:-1], words.sizes)
    for stem_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(words.sizes >= stem_bytes)
        yield words.text_of[word_idx], _slots(
            mixed(prefixes[word_idx] << np.uint64(64 - 8 * stem_bytes))
        )


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, 32-bit feature) pairs of the full texts."""
    return distinct_pairs(
        *concat_blocks([*_word_features(texts), _token_stat_features(texts)])
    )
