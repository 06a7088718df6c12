"""Batch text encoding with a Hugging Face ``tokenizers`` file and a word-level cache."""

import os
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tilewright.functions.ragged import offsets
from tilewright.llm.arrays import binary_array, unpack_binary_array
from tilewright.llm.words import VERBATIM_TABLE, TokenizedTexts, pad_texts

# Per-worker cache limits: number of words, and total bytes of words and their token ids.
MAX_CACHED_WORDS = 1 << 21
MAX_CACHED_BYTES = 64 << 20

_ID_DTYPE = np.dtype("<u4")
# A tokenizer is assumed to ignore whitespace if this text encodes the same whole and word by word.
_PROBE_TEXT = " It's  3.14,\tnaïve\r\n(ΟΔΟΣ)\vword\fword \u0301 12 34 !! ?? 中 文\n\n"
# Delimits uncached words so that many can be encoded in one call.
_SEPARATOR = "~"


class WordCache:
    """Fixed-size cache of packed token ids by word. Inserts are ignored once it is full.

    The cache is direct-mapped with no eviction: each slot keeps the first word hashed to it. This
    favours frequent words, which tend to appear early. A hit requires an exact match on the word.
    """

    def __init__(self, max_words: int = MAX_CACHED_WORDS, size: int = MAX_CACHED_BYTES):
        # Entry e is stored as strings 2e (the word) and 2e + 1 (its ids). Entry 0 marks a free slot.
        self._entry_of_slot = np.zeros(4 * max_words, np.int32)
        self._entries = 1
        self._data = np.empty(size, np.uint8)
        self._bounds = np.zeros(2 * max_words + 1, np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._entry_of_slot))).view(np.int64)

    def recalled(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the ids in each word's slot, and the indices of misses, whose ids are invalid."""
        strings = binary_array(self._data, self._bounds[: 2 * self._entries + 1])
        key_idx = 2 * self._entry_of_slot[self._slots(hashes)]
        is_miss = pc.not_equal(strings.take(key_idx), words).to_numpy(
            zero_copy_only=False
        )
        return strings.take(key_idx + 1), np.flatnonzero(is_miss)

    def learn(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Insert the words whose slots are free, up to the remaining capacity."""
        slots = self._slots(hashes)
        end = 2 * self._entries
        insertable = np.flatnonzero(self._entry_of_slot[slots] == 0)
        interleaved = np.column_stack([insertable, insertable + len(words)]).ravel()
        data, bounds = unpack_binary_array(
            pa.concat_arrays([words, ids]).take(interleaved)
        )
        free_data = self._data[self._bounds[end] :]
        free_bounds = self._bounds[end:]
        bounds = bounds[bounds <= len(free_data)][: len(free_bounds)]
        free_data[: bounds[-1]] = data[: bounds[-1]]
        free_bounds[: len(bounds)] = bounds + free_bounds[0]
        # On a slot collision the last write wins, so assign in reverse to keep the first word.
        inserted = np.arange((len(bounds) - 1) // 2)[::-1]
        self._entry_of_slot[slots[insertable[inserted]]] = self._entries + inserted
        self._entries += len(inserted)


class TokenEncoder:
    """Produces the same token ids as the ``tokenizers`` library, without adding special tokens.

    If the tokenizer ignores whitespace, a text is encoded by concatenating the ids of its words,
    and the library is called only for words missing from this worker's cache.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task gets one core, so the library's threads would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # An Encoding object is much larger than its ids, so use small batches to limit memory.
        batches = batched((text.decode(errors="replace") for text in texts), 8)
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids = [encoding.ids for batch in batches for encoding in encode_batch(batch)]
        return np.fromiter(chain.from_iterable(ids), _ID_DTYPE), offsets(
            np.fromiter(map(len, ids), int)
        )

    @cached_property
    def _ignores_white_space(self) -> bool:
        probe = _PROBE_TEXT.encode()
        return np.array_equal(self._each([probe])[0], self._each(probe.split())[0])

    def _of_new_words(self, words: list[bytes]) -> pa.Array:
        """Encode words into packed token ids. Each word must end in a space."""
        separator = f"{_SEPARATOR} ".encode()
        ids, _ = self._each(
            [separator.join(chunk) + separator for chunk in batched(words, 64)]
        )
        separator_idx = np.flatnonzero(np.isin(ids, self._each([separator])[0]))
        if len(separator_idx) == len(words):
            ids = np.delete(ids, separator_idx)
            bounds = np.append(0, separator_idx - np.arange(len(words)))
        else:
            ids, bounds = self._each(words)
        return binary_array(ids, bounds * _ID_DTYPE.itemsize)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, VERBATIM_TABLE)
        dict_encoded = binary_array(words.data, words.starts).dictionary_encode()
        vocab = dict_encoded.dictionary
        hashes = TokenizedTexts(dict_encoded.dictionary, VERBATIM_TABLE).hashes
        cached_ids, misses = self._memory.recalled(vocab, hashes)
        new_words = vocab.take(misses)
        new_ids = self._of_new_words(new_words.to_numpy(zero_copy_only=False).tolist())
        self._memory.learn(new_words, hashes[misses], new_ids)
        lookup_idx = np.arange(len(vocab))
        lookup_idx[misses] = len(vocab) + np.arange(len(misses))
        packed_ids = pa.concat_arrays([cached_ids, new_ids]).take(
            lookup_idx[dict_encoded.indices.to_numpy()]
        )
        data, bounds = unpack_binary_array(packed_ids)
        return data.view(_ID_DTYPE), bounds[words.bounds] // _ID_DTYPE.itemsize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        if self._ignores_white_space:
            return self._word_by_word(texts)
        return self._each(pad_texts(texts).to_pylist())
