"""Detects and removes benchmark contamination in training documents.

Hashes of the benchmark's normalised word n-grams are broadcast, and corpus n-grams are looked up
map-side, so the corpus is never shuffled. Every match is verified against the item's words to rule
out hash collisions.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tilewright.functions.ragged import members, concat_blocks
from tilewright.llm.arrays import (
    HashIndex,
    distinct,
    distinct_pairs,
    gather_byte_ranges,
    run_start_mask,
)
from tilewright.llm.batches import (
    Columns,
    to_list_array,
    shared,
    pack_row_with_text,
    unique_column_name,
    with_text_columns,
)
from tilewright.llm.spans import (
    SPANS_TYPE,
    count_covered_words,
    remove_spans,
    merge_spans,
    build_span_lists,
)
from tilewright.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tilewright.workspace import materialize_as_table

# Bytes of benchmark text per broadcast; its index is about ten times as large. A larger benchmark
# is split into shards, and the corpus is scanned once per shard.
INDEXED_BYTES = 8 << 20


def _equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)


class _NgramIndex:
    """Inverted index from distinct n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        item_idx, starts, length = words.shingles(window)
        hashes = words.phrase_hashes(starts, length)
        order = np.argsort(hashes)
        hashes, self._items, starts, length = (
            hashes[order],
            item_idx[order],
            starts[order],
            length[order],
        )

        is_new = run_start_mask(hashes)
        duplicate_idx = np.flatnonzero(~is_new)
        is_new[duplicate_idx] = ~_equal(
            *(
                words.phrases(starts[idx], length[idx])
                for idx in (duplicate_idx, duplicate_idx - 1)
            )
        )
        self._index = HashIndex(hashes[is_new])
        self._length = length[is_new]
        self._data = words.data
        self._start = words.starts[starts[is_new]]
        self._size = words.starts[starts[is_new] + self._length] - self._start
        self._item_bounds = np.append(np.flatnonzero(is_new), len(is_new))
        self._lengths = distinct(np.append(length, window))

    def _occurrences(
        self, words: TokenizedTexts, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and n-gram index of each verified match of this length."""
        starts = words.windows(length)
        probe_idx, ngram_idx = self._index.matches(words.phrase_hashes(starts, length))
        expected = gather_byte_ranges(
            self._data, self._start[ngram_idx], self._size[ngram_idx]
        )
        is_match = _equal(words.phrases(starts[probe_idx], length), expected)
        return starts[probe_idx[is_match]], ngram_idx[is_match]

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count, matched spans and matching item IDs of each text."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        starts, ngram_idx = concat_blocks(
            self._occurrences(words, length) for length in self._lengths
        )
        spans = build_span_lists(words, starts, starts + self._length[ngram_idx])
        text_idx, ngram_idx = distinct_pairs(
            np.searchsorted(words.bounds, starts, "right") - 1, ngram_idx
        )
        match_idx, entry_idx = members(self._item_bounds, ngram_idx)
        text_idx, item_idx = distinct_pairs(text_idx[match_idx], self._items[entry_idx])
        return (
            words.counts,
            spans,
            to_list_array(text_idx, self._item_ids.take(item_idx), len(texts)),
        )


def _add_benchmark_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Merge matches against ``items`` into ``hit_spans`` and ``item_ids``."""
    index_broadcast = shared(docs.sparkSession, _NgramIndex(items.toArrow(), window))
    spans_col = unique_column_name(docs, "new_spans")
    ids_col = unique_column_name(docs, "new_ids")
    schema = f"n_words long, {spans_col} {SPANS_TYPE}, {ids_col} array<string>"
    scanned = with_text_columns(
        docs, lambda batch: index_broadcast.value.scan(batch["text"]), schema
    )
    merged_columns = {
        "hit_spans": merge_spans(concat("hit_spans", spans_col)),
        "item_ids": sort_array(array_compact(array_union("item_ids", ids_col))),
    }
    return scanned.withColumns(merged_columns).drop(spans_col, ids_col)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Flag overlaps between document ``text`` and a benchmark of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of an item, or the whole item if shorter. Adds ``n_words``,
    ``hit_spans`` and ``n_hit`` for the words covered by any matching n-gram, ``item_ids`` as sorted
    strings, and ``contaminated``, which is true if matches exist and cover at least ``min_percent``
    percent of the words. Columns with these names are replaced and all others pass through.

    Rows are evaluated independently, regardless of ID or length; null and empty texts have no
    words. Items without words never match. Items with a null ID match but are not listed, and IDs
    are deduplicated. An empty benchmark flags nothing, and empty ``docs`` produces empty output.
    """
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    items = items.filter("text IS NOT NULL").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / INDEXED_BYTES)

    empty_matches = {
        "hit_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    annotated = docs.withColumns(empty_matches)
    for shard in range(num_shards):
        annotated = materialize_as_table(annotated) if shard else annotated
        in_shard = pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        annotated = _add_benchmark_hits(annotated, items.filter(in_shard), window)
    num_matched = col("n_hit")
    is_contaminated = (num_matched > 0) & (
        100 * num_matched >= min_percent * col("n_words")
    )
    with_counts = annotated.withColumn("n_hit", count_covered_words(col("hit_spans")))
    return with_counts.withColumn("contaminated", is_contaminated)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop contaminated ``"documents"``, or remove the matched ``"spans"`` from every text.

    The result has the same columns as ``docs``. See ``find_contamination`` for the matching rules.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated = find_contamination(
        pack_row_with_text(docs), benchmark, window, min_percent
    )
    if remove == "documents":
        return annotated.filter("NOT contaminated").select("row.*")
    cleaned = remove_spans(
        annotated.select("text", "row", "hit_spans"),
        col("hit_spans"),
        ALPHANUMERIC_TABLE,
    )
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
