"""Tokenize batches of texts into words, and hash words and n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewright.functions.ragged import offsets, spread
from tilewright.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    unpack_binary_array,
    gather_byte_ranges,
    mixed,
)

SPACE = 0x20

# A translation table maps each UTF-8 byte to itself, its lower case, or a separating space.
# VERBATIM_TABLE splits on ASCII whitespace, LOWER_CASE_TABLE also lowercases A-Z, and
# ALPHANUMERIC_TABLE additionally splits on every non-alphanumeric ASCII character.
VERBATIM_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in LOWER_CASE_TABLE
)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def pad_texts(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Add a constant prefix and suffix to each text, treating nulls as empty."""
    before, after, empty = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    texts = texts.cast(pa.large_binary()).fill_null(empty)
    return pc.binary_join_element_wise(before, texts, after, empty)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Null texts have no words.

    ``data`` holds each word followed by one space, word ``i`` begins at ``starts[i]``, and text
    ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self._source, self._source_bounds = unpack_binary_array(
            pad_texts(texts, after=b" ")
        )
        translated = np.frombuffer(
            self._source.tobytes().translate(translation_table), np.uint8
        )
        in_word = translated != SPACE
        is_boundary = np.diff(in_word, prepend=False)
        self._begins, self._ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        self.data = translated[in_word | is_boundary]
        self.sizes = self._ends - self._begins
        self.starts = offsets(self.sizes + 1)
        self.bounds = np.searchsorted(self._begins, self._source_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def bytes_at(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read byte ranges of ``data`` as integers, using at most the first eight bytes of each."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        hashes = mixed(self.bytes_at(self.starts[:-1], self.sizes))
        hashes += self.sizes.astype(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(self.sizes > 8)
        word_idx, chunk_idx = spread(
            np.ones(len(long_words), np.int64), (self.sizes[long_words] - 1) >> 3
        )
        word_idx = long_words[word_idx]
        chunks = self.bytes_at(
            self.starts[word_idx] + 8 * chunk_idx, self.sizes[word_idx] - 8 * chunk_idx
        )
        np.add.at(hashes, word_idx, mixed(mixed(chunks) + chunk_idx.astype(np.uint64)))
        return hashes

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial rolling hash prefix sums, and the inverse powers that cancel each offset."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(len(self), GOLDEN_RATIO_64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(len(self), _GOLDEN_INVERSE).cumprod()

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return spread(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))[1]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each shingle.

        A text that has words, but fewer than ``length``, forms a single shingle.
        """
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        text_idx, first = spread(self.bounds[:-1], counts)
        return text_idx, first, np.minimum(self.counts, length)[text_idx]

    def phrase_hashes(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram, at a cost independent of its length."""
        prefix_sums, inverse_powers = self._rolling
        return mixed(
            (prefix_sums[first + length] - prefix_sums[first]) * inverse_powers[first]
        )

    def phrases(self, first: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return n-grams as strings that are equal if and only if their word sequences are."""
        start = self.starts[first]
        return gather_byte_ranges(self.data, start, self.starts[first + length] - start)

    def character_spans(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of word spans in their original texts."""
        continuations = np.flatnonzero(self._source & 0xC0 == 0x80)
        byte_offsets = (
            self._source_bounds[self.text_of[first]],
            self._begins[first],
            self._ends[stop - 1],
        )
        text_start, begin, end = (
            pos - np.searchsorted(continuations, pos) for pos in byte_offsets
        )
        return begin - text_start, end - text_start

    def without(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the original texts with word spans and their trailing separators removed.

        The spans must be sorted and must not overlap.
        """
        text_idx = np.searchsorted(self.bounds, first, "right") - 1
        text_ends = self._source_bounds[1:] - 1
        begin = self._begins[first]
        end = np.minimum(
            np.append(self._begins, len(self._source))[stop], text_ends[text_idx]
        )
        keep_mask = np.ones(len(self._source), bool)
        keep_mask[spread(begin, end - begin)[1]] = keep_mask[text_ends] = False
        removed_bytes = (
            np.bincount(text_idx, end - begin, len(self.counts)).astype(np.int64) + 1
        )
        return binary_array(
            self._source[keep_mask],
            offsets(np.diff(self._source_bounds) - removed_bytes),
        )
