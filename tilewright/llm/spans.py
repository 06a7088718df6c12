"""Utilities for word spans: arrays of zero-based, half-open (``start``, ``stop``) intervals."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from tilewright.llm.batches import Columns, to_list_array, with_text_columns
from tilewright.llm.words import TokenizedTexts

SPANS_TYPE = "array<struct<start:int,stop:int>>"


def merge_overlapping_runs(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping batch-level word ranges into per-text (text index, start, stop) spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= stops[:-1]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    return text_idx, starts - words.bounds[text_idx], stops - words.bounds[text_idx]


def build_span_lists(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Convert batch-level word ranges to one list of merged spans per text."""
    text_idx, span_starts, stops = merge_overlapping_runs(words, starts, stops)
    spans = pa.StructArray.from_arrays([span_starts, stops], ["start", "stop"])
    return to_list_array(text_idx, spans, len(words.counts))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order."""

    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts, lambda pos, i: pos > coalesce(get(stops, i - 1), pos - 1)
        )
        merged_stops = F.filter(
            stops, lambda pos, i: pos < coalesce(get(starts, i + 1), pos + 1)
        )
        return arrays_zip(merged_starts, merged_stops).cast(SPANS_TYPE)

    # Bind the endpoints to a lambda argument so they are sorted once rather than per element.
    endpoints = (
        sort_array(spans[field]).alias(f"{field}s") for field in ("start", "stop")
    )
    return transform(array(struct(*endpoints)), merge_endpoints)[0]


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["stop"] - span["start"]
    )


def remove_spans(docs: DataFrame, spans: Column, translation_table: bytes) -> DataFrame:
    """Remove already merged spans from ``text``, and add ``n_words`` and ``n_removed`` counts.

    Each span is removed with its trailing separators; all other characters are preserved. Null
    spans remove nothing, and a null text stays null.
    """

    def remove_from_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], translation_table)
        flat_spans = batch["spans"].flatten()
        text_idx = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        starts, stops = (
            words.bounds[text_idx] + flat_spans.field(field).to_numpy()
            for field in ("start", "stop")
        )
        remaining_text = words.without(starts, stops).view(pa.large_string())
        n_removed = np.bincount(text_idx, stops - starts, len(batch)).astype(np.int64)
        return (
            pc.if_else(batch["text"].is_valid(), remaining_text, None),
            words.counts,
            n_removed,
        )

    return with_text_columns(
        docs,
        remove_from_batch,
        "text string, n_words long, n_removed long",
        spans=spans,
    )
