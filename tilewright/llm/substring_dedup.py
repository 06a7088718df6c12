"""Exact substring deduplication across documents, using super-k-mer partitioning.

The minimiser of a word window is the smallest hash among its n-grams. Identical windows have the
same minimiser, so they are assigned to the same bucket. Consecutive windows usually share a
minimiser and are shuffled as one string, a super-k-mer: with 13-word windows, each word is shuffled
about three times instead of 13. Sorting the windows in each bucket then finds all exact duplicates.

Two measures prevent skewed buckets: super-k-mers are deduplicated before the shuffle, and the
windows of a hot minimiser (one that occurs in many distinct contexts) are partitioned individually.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, crc32, lit, struct

from tilewright.functions.ragged import offsets, stable_argsort
from tilewright.llm.arrays import mixed, find_in_sorted, run_start_mask
from tilewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    get_shuffle_partitions,
    rebatch_by_text_size,
    unique_column_name,
)
from tilewright.llm.spans import remove_spans, merge_overlapping_runs, merge_spans
from tilewright.llm.words import VERBATIM_TABLE, TokenizedTexts
from tilewright.workspace import prepare_lookup, materialize_and_observe

# Target sizes: super-k-mer bytes per task, and input text bytes per packed batch.
BUCKET_BYTES = 32 << 20
PACKED_TEXT_BYTES = 2 << 20
# A minimiser is a hot key candidate only if it has at least this many distinct contexts in a batch.
NOTABLE_CONTEXTS = 4

# Number of sub-partitions per bucket, sorted sequentially.
_NUM_PARTS = 64
# ``variant`` distinguishes texts that share an id. A run with null ``text`` is a known duplicate.
_RUNS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.uint32(),
        "start": pa.int32(),
        "length": pa.int32(),
        "part": pa.uint8(),
        "text": pa.binary(),
    }
)
_REPEATS_SCHEMA = "doc_id long, variant long, start int, stop int"


def _text_checksum(text: Column) -> Column:
    return crc32(text.cast("string"))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _seen_in_earlier_doc(group_id: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Flag items whose ``group_id``, a small integer, also occurs with a smaller ``doc_id``."""
    min_doc_id = np.full(len(group_id) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, group_id, doc_id)
    return doc_id > min_doc_id[group_id]


def _dictionary_encode(texts: pa.Array) -> np.ndarray:
    return texts.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _deduplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Null out the text of super-k-mers that duplicate one from an earlier document in ``runs``."""
    is_duplicate = _seen_in_earlier_doc(
        _dictionary_encode(runs["text"]), runs["doc_id"].to_numpy()
    )
    text = pc.if_else(is_duplicate, None, runs["text"])
    return runs.set_column(_RUNS_SCHEMA.get_field_index("text"), "text", text)


def _known_repeats(runs: pa.RecordBatch) -> Columns:
    duplicates = runs.filter(runs["text"].is_null())
    stops = pc.add(duplicates["start"], duplicates["length"])
    return duplicates["doc_id"], duplicates["variant"], duplicates["start"], stops


def _partition_by_key(
    runs: pa.RecordBatch, key: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    order = stable_argsort(key)
    bounds = offsets(np.bincount(key))
    for value in np.flatnonzero(np.diff(bounds)):
        yield value, runs.take(order[bounds[value] : bounds[value + 1]])


@dataclass(frozen=True)
class _Partitioning:
    """Assigns each window to a bucket based only on its words."""

    window: int
    minimiser: int
    buckets: int = 1
    hot: tuple[int, ...] = ()

    def _super_kmers(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start word, length, key) for each run of consecutive windows with the same key."""
        starts = words.windows(self.window)
        ngram_hashes = words.phrase_hashes(
            np.arange(len(words) - self.minimiser + 1), self.minimiser
        )
        keys = _sliding_minimum(ngram_hashes, self.window - self.minimiser + 1)[starts]
        is_hot = find_in_sorted(np.array(self.hot, np.int64), keys.view(np.int64)) >= 0
        keys[is_hot] = words.phrase_hashes(starts[is_hot], self.window)
        run_starts = np.flatnonzero(
            run_start_mask(keys) | run_start_mask(words.text_of[starts])
        )
        return (
            starts[run_starts],
            np.diff(run_starts, append=len(starts)) + self.window - 1,
            keys[run_starts],
        )

    def _loads(self, batch: pa.RecordBatch) -> Columns:
        """Estimate shuffle bytes per hot key candidate, with the batch total under a null key."""
        words = TokenizedTexts(batch["text"], VERBATIM_TABLE)
        starts, lengths, keys = self._super_kmers(words)
        _, unique_idx = np.unique(
            words.phrase_hashes(starts, lengths), return_index=True
        )
        run_bytes = (words.starts[starts + lengths] - words.starts[starts])[unique_idx]
        unique_keys, key_idx, n_contexts = np.unique(
            keys[unique_idx], return_inverse=True, return_counts=True
        )
        is_candidate = n_contexts >= NOTABLE_CONTEXTS
        key_bytes = np.bincount(key_idx, run_bytes)[is_candidate].astype(np.int64)
        return [*unique_keys[is_candidate].view(np.int64), None], np.append(
            key_bytes, run_bytes.sum()
        )

    def fitted_to(self, texts: DataFrame) -> "_Partitioning":
        """Choose the bucket count and detect hot minimisers, those exceeding a quarter of a bucket.

        This threshold limits the number of hot minimisers to four times the bucket count.
        """
        key_sizes = map_texts(
            texts, self._loads, "minimiser long, bytes long", PACKED_TEXT_BYTES
        )
        key_sizes = key_sizes.groupBy("minimiser").agg(F.sum("bytes").alias("bytes"))
        key_sizes, totals = materialize_and_observe(
            key_sizes, bytes=coalesce(F.max("bytes"), lit(0))
        )
        num_buckets = math.ceil(totals["bytes"] / BUCKET_BYTES)
        num_buckets = max(num_buckets, get_shuffle_partitions(texts.sparkSession))
        hot_rows = (
            key_sizes.dropna()
            .filter(col("bytes") > totals["bytes"] / num_buckets / 4)
            .collect()
        )
        return replace(
            self,
            buckets=num_buckets,
            hot=tuple(sorted(row.minimiser for row in hot_rows)),
        )

    def _runs(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return a batch's super-k-mers and their bucket ids.

        Super-k-mers that match one from an earlier document in the batch are known duplicates. They
        are merged, so a common passage is shuffled as one span per document, without its text.
        """
        words = TokenizedTexts(batch["text"], VERBATIM_TABLE)
        doc_id = batch["doc_id"].to_numpy()
        starts, lengths, keys = self._super_kmers(words)
        phrases = words.phrases(starts, lengths)
        is_dup = _seen_in_earlier_doc(
            _dictionary_encode(phrases), doc_id[words.text_of[starts]]
        )
        text_idx, dup_starts, dup_stops = merge_overlapping_runs(
            words, starts[is_dup], (starts + lengths)[is_dup]
        )

        starts = np.append(starts[~is_dup], words.bounds[text_idx] + dup_starts)
        lengths = np.append(lengths[~is_dup], dup_stops - dup_starts)
        keys = np.append(keys[~is_dup], doc_id[text_idx].view(np.uint64))
        phrases = pa.concat_arrays(
            [phrases.filter(~is_dup), pa.nulls(len(text_idx), phrases.type)]
        )
        bucket, part = np.divmod(
            mixed(keys) % np.uint64(self.buckets * _NUM_PARTS), _NUM_PARTS
        )
        text_idx = words.text_of[starts]
        source_columns = (
            doc_id[text_idx],
            batch["variant"].take(text_idx),
            starts - words.bounds[text_idx],
        )
        runs = pa.RecordBatch.from_arrays(
            [*source_columns, lengths, part, phrases], schema=_RUNS_SCHEMA
        )
        return runs, bucket.astype(np.int64)

    def pack(self, batches: Batches) -> Iterator[Columns]:
        """Serialize super-k-mers into one compressed payload per text batch and bucket."""
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in rebatch_by_text_size(batches, PACKED_TEXT_BYTES):
            payloads = {
                bucket: compressor.compress(runs.serialize())
                for bucket, runs in _partition_by_key(*self._runs(batch))
            }
            yield list(payloads), list(payloads.values())

    def _repeated_windows(self, runs: pa.RecordBatch) -> Columns:
        """Find duplicate spans by sorting windows by hash, then comparing words where hashes match."""
        words = TokenizedTexts(runs["text"], VERBATIM_TABLE)
        starts = words.windows(self.window)
        hashes = words.phrase_hashes(starts, self.window)
        order = np.argsort(hashes)
        is_group_start = run_start_mask(hashes[order])
        starts = starts[order[~(is_group_start & np.roll(is_group_start, -1))]]
        group_id = pc.rank(
            words.phrases(starts, self.window), tiebreaker="dense"
        ).to_numpy()
        starts = starts[
            _seen_in_earlier_doc(
                group_id, runs["doc_id"].to_numpy()[words.text_of[starts]]
            )
        ]
        run_idx, dup_starts, dup_stops = merge_overlapping_runs(
            words, starts, starts + self.window
        )
        offset = runs["start"].to_numpy()[run_idx]
        return (
            runs["doc_id"].take(run_idx),
            runs["variant"].take(run_idx),
            dup_starts + offset,
            dup_stops + offset,
        )

    def count(self, batches: Batches) -> Iterator[Columns]:
        """Yield the spans of the duplicate windows in one bucket."""
        decompressor = zstandard.ZstdDecompressor()
        buffer = []
        buffer_bytes = 0
        max_bytes = 2 * BUCKET_BYTES
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            buffer.append(
                pa.ipc.read_record_batch(
                    decompressor.decompress(payload.as_py()), _RUNS_SCHEMA
                )
            )
            buffer_bytes += buffer[-1].get_total_buffer_size()
            if buffer_bytes > max_bytes:
                # Deduplicate the buffer, since every input batch may send a copy of a common passage.
                runs = _deduplicate_runs(pa.concat_batches(buffer))
                yield _known_repeats(runs)
                buffer = [runs.drop_null()]
                buffer_bytes = buffer[0].nbytes
                max_bytes = max(max_bytes, 2 * buffer[0].nbytes)
        if buffer:
            runs, buffer = pa.concat_batches(buffer), None
            yield _known_repeats(runs)
            for _, part in _partition_by_key(runs, runs["part"].to_numpy()):
                yield self._repeated_windows(part)


def find_repeated_spans(
    docs: DataFrame, window: int = 13, minimiser: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``variant`` (the text's CRC-32) and ``spans`` for documents with repeats.

    The spans cover every window whose word sequence also occurs in a document with a smaller
    ``doc_id``. ``minimiser`` is the minimiser length in words; it does not affect the result.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("window and minimiser must be at least one word")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        _text_checksum(col("text")).alias("variant"),
        col("text").cast("string").alias("text"),
    ).dropna(subset=["doc_id", "text"])
    partitioning = _Partitioning(window, min(minimiser, window)).fitted_to(
        texts.select("text")
    )
    payloads = map_batches(texts, partitioning.pack, "bucket int, parcel binary")
    partitioned = payloads.repartitionById(partitioning.buckets, "bucket")
    duplicates = map_batches(partitioned, partitioning.count, _REPEATS_SCHEMA)
    spans = merge_spans(collect_set(struct("start", "stop")))
    return duplicates.groupBy("doc_id", "variant").agg(spans.alias("spans"))


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, minimiser: int = 3
) -> DataFrame:
    """Remove word windows from ``text`` that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared bytewise, and windows are matched against the
    original input. Every row is returned, with ``n_words`` (the input word count) and ``n_removed``.
    Existing columns with these names are replaced and all others pass through. Line breaks in the
    remaining text are preserved.

    A null text stays null and has zero words. Texts shorter than a window are unchanged, and there
    is no maximum length. Duplicates within a document, or between rows with the same id, are kept.
    Rows with a null id are unchanged and never matched against. Empty input gives empty output.
    """
    temp_col = unique_column_name(docs, "repeats")
    spans = prepare_lookup(find_repeated_spans(docs, window, minimiser)).select(
        struct("*").alias(temp_col)
    )
    repeats = col(temp_col)
    same_id = col("doc_id") == repeats["doc_id"]
    joined = docs.join(
        spans, same_id & (_text_checksum(col("text")) == repeats["variant"]), "left"
    )
    return remove_spans(joined, repeats["spans"], VERBATIM_TABLE).drop(temp_col)
