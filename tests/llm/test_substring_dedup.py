"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    sorted_rows,
    random_words,
    run_duckdb_query,
    table,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from tilewright.llm import substring_dedup
from tilewright.llm.queries import repeated_passages
from tilewright.llm.query_sql import REPEATED_PASSAGES_SQL
from tilewright.llm.substring_dedup import remove_repeated_spans


def brute_force_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in (
            enumerate_ngrams(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for pos, ngram in enumerate_ngrams(words) if doc_id is not None else ():
            removed_positions.update(
                range(pos, pos + window) if min_doc_ids[ngram] < doc_id else ()
            )
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, text is None, remaining_words, len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, window, **options):
    deduplicated = remove_repeated_spans(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.text is None, split_words(r.text), r.n_words, r.n_removed)
        for r in deduplicated
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(rows, window))


def make_edge_case_rows():
    long_doc = random_words(1, 60_000)
    passage = random_words(2, 30)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        " ".join(long_doc),
        "\n".join(long_doc[-13:] + random_words(3, 5) + long_doc[100:112]),
        " ".join(passage * 2),
        " ".join(random_words(4, 20) + passage + random_words(5, 20)),
        " ".join(passage).upper(),
    ]
    return list(enumerate(texts, -3))


def test_handles_edge_case_rows_and_null_or_duplicate_ids(spark):
    shared_text = " ".join(random_words(6, 40))
    other_text = " ".join(random_words(2, 30) + random_words(7, 40))
    rows = make_edge_case_rows() + [
        (None, shared_text),
        (50, shared_text),
        (50, shared_text),
        (50, other_text),
        (None, other_text),
    ]
    assert_matches_brute_force(spark, rows, 13)


@pytest.mark.parametrize("window, minimiser", [(13, 3), (4, 1), (1, 3)])
def test_small_buckets_and_hot_minimisers_do_not_affect_results(
    spark, monkeypatch, window, minimiser
):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 40_000)
    monkeypatch.setattr(substring_dedup, "PACKED_TEXT_BYTES", 4000)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(300)]
    texts += [" ".join(random_words(8, 50))] * 150
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    assert_matches_brute_force(spark, rows, window, minimiser=minimiser)


def test_boilerplate_line_does_not_skew_buckets(spark):
    rows = [
        (
            i,
            " ".join(
                random_words(i, 9) + random_words(-1, 6) + random_words(-i - 2, 9)
            ),
        )
        for i in range(3000)
    ]
    unfitted = substring_dedup._Partitioning(13, 1, buckets=4)
    fitted = unfitted.fitted_to(documents(spark, rows).select("text"))
    (batch,) = (
        table(rows).append_column("variant", pa.array([0] * len(rows))).to_batches()
    )
    ((_, payloads),) = fitted.pack([batch])
    assert fitted.hot
    assert max(map(len, payloads)) < 1.2 * min(map(len, payloads))


def test_bucket_deduplicates_across_many_slices(monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "PACKED_TEXT_BYTES", 1)
    ids = [*range(20, 40), *range(20)]
    partitioning = substring_dedup._Partitioning(13, 3)
    docs = {
        "doc_id": ids,
        "variant": [0] * 40,
        "text": [" ".join(random_words(9, 13))] * 40,
    }
    payloads = [payload for _, (payload,) in partitioning.pack([pa.record_batch(docs)])]
    duplicate_batches = list(
        partitioning.count([pa.record_batch({"parcel": payloads})])
    )
    assert sorted(
        i for columns in duplicate_batches for i in columns[0].to_pylist()
    ) == list(range(1, 40))
    assert max(len(columns[0]) for columns in duplicate_batches) < 20


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()[-3:]), "spans", "variant", "N_Words"
    )
    assert_extra_columns_preserved(remove_repeated_spans(docs_df), docs_df, "N_Words")
    assert remove_repeated_spans(docs_df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, corpus, tmp_path):
    short_rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if len(text or "") < 5000
    ]
    for data_dir in corpus, write_tables(tmp_path, documents=table(short_rows)):
        expected = run_duckdb_query(REPEATED_PASSAGES_SQL, data_dir, "documents")
        assert sorted_rows(repeated_passages(spark, data_dir).collect()) == expected
