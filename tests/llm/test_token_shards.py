"""Test that stored token IDs match the tokenizer output and grammar compression is lossless."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_words import PROPERTY_SETTINGS
from tilewright.llm import token_shards
from tilewright.llm.corpus import Corpus, get_tokenizer_path
from tilewright.llm.pair_grammar import MIN_PAIR_COUNT, PairGrammar
from tilewright.llm.queries import END_ID, WORD_TOKENIZER, stored_token_ids
from tilewright.llm.token_encoder import TokenEncoder, WordCache
from tilewright.llm.token_shards import read_token_shards, write_token_shards

WORD_TOKENIZER_PATH = get_tokenizer_path(WORD_TOKENIZER)


def encode_documents(rows, tokenizer_path: str):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize(
    "path",
    [WORD_TOKENIZER_PATH, get_tokenizer_path("byte_bpe_50k.json")],
    ids=["word", "byte"],
)
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, monkeypatch, as_if_large, path
):
    monkeypatch.setattr(token_shards, "SHARD_TEXT_BYTES", 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(i, 100)) for i in range(40)),
        " ".join(random_words(0, 30_000)),
    ]
    rows = [*enumerate(texts, -4), (99, "a"), (99, "a"), (99, "b")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows[::-1], (None, "no id")]), "part"
    )
    write_token_shards(docs_df, str(tmp_path), path, END_ID)

    def read_rows(id_range=None):
        return sorted(
            map(tuple, read_token_shards(spark, str(tmp_path), id_range).collect())
        )

    expected = list(encode_documents(rows, path))
    assert read_rows() == expected
    assert read_rows((20, 27)) == [row for row in expected if 20 <= row[0] <= 27]
    assert read_rows((60, 70)) == []


def test_handles_empty_input(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, END_ID)
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_query_matches_tokenizer(spark, corpus):
    rows = sorted(map(tuple, Corpus(spark, corpus).texts().collect()))
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in encode_documents(rows, WORD_TOKENIZER_PATH)
    ]
    assert sorted(map(tuple, stored_token_ids(spark, corpus).collect())) == expected


@pytest.fixture(scope="module")
def encoders():
    return TokenEncoder(WORD_TOKENIZER_PATH), Tokenizer.from_file(WORD_TOKENIZER_PATH)


TEXT_FRAGMENTS = [
    *"aZ9'.,!?~Σé́ \x1c \n",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@PROPERTY_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join), max_size=8
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    "words, size, kept", [(64, 999, 8), (4, 999, 3), (64, 23, 4), (64, 0, 0)]
)
def test_full_cache_or_hash_collision_never_returns_wrong_ids(words, size, kept):
    word_bytes = pa.array([b"w%d" % i for i in range(10)], pa.large_binary())
    ids = pa.array([b"id%d" % i for i in range(10)], pa.large_binary())
    cache = WordCache(words, size)
    hashes = np.arange(10, dtype=np.uint64) % 8
    for chunk in slice(0, 2), slice(2, 2), slice(2, 10):
        cache.learn(word_bytes[chunk], hashes[chunk], ids[chunk])
    cached_ids, misses = cache.recalled(word_bytes, hashes)
    assert cached_ids[:kept] == ids[:kept] and misses.tolist() == list(range(kept, 10))


@PROPERTY_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 30), st.data())
def test_any_token_range_round_trips(pattern, repeats, data):
    ids = np.array([70_000, *pattern * repeats], np.uint32)
    shard = token_shards.serialize_shard(
        np.array([1]), np.array([len(ids)]), PairGrammar.of(ids)
    )
    _, _, grammar = token_shards.deserialize_shard(shard)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(grammar)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_compress_to_nested_rules():
    passage = np.random.default_rng(1).integers(0, 1000, 200)
    grammar = PairGrammar.of(
        np.concatenate([np.tile(passage, 100), np.zeros(5000, int)])
    )
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 600
    assert grammar.lengths.max() >= 200


def max_pair_count(sequence: np.ndarray) -> int:
    """Return the highest count of non-overlapping occurrences of any adjacent pair."""
    counts, last_pos = Counter(), {}
    for pos, pair in enumerate(pairwise(sequence.tolist())):
        if last_pos.get(pair) != pos - 1:
            counts[pair], last_pos[pair] = counts[pair] + 1, pos
    return max(counts.values(), default=0)


def test_sparsely_repeated_passage_compresses_to_one_rule():
    noise = np.random.default_rng(2).integers(1000, 50_000, (4, 25_000))
    ids = np.hstack([noise, np.tile(np.arange(500), (4, 1))]).ravel()
    grammar = PairGrammar.of(ids)
    assert (
        grammar.lengths.max() == 500
        and max_pair_count(grammar.sequence) < MIN_PAIR_COUNT
    )
    assert (grammar.extract(0, len(ids)) == ids).all()


@PROPERTY_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 6)), min_size=1, max_size=80)
)
def test_compressing_runs_leaves_no_frequent_pairs(runs):
    ids = np.repeat(*np.array(runs).T)
    grammar = PairGrammar.of(ids)
    assert max_pair_count(grammar.sequence) < MIN_PAIR_COUNT
    assert (grammar.extract(0, len(ids)) == ids).all()
