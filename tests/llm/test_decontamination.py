"""Tests for benchmark overlap against reference SQL that joins all n-grams."""

import numpy as np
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
    write_tables,
)
from tests.support.frames import get_physical_plan
from tilewright.llm import decontamination
from tilewright.llm.decontamination import decontaminate, find_contamination
from tilewright.llm.queries import benchmark_overlap
from tilewright.llm.query_sql import BENCHMARK_OVERLAP_SQL
from tilewright.llm.words import TokenizedTexts

BENCHMARK_WORDS = random_words(1, 30)
BENCHMARK = table(
    [
        (10, " ".join(BENCHMARK_WORDS)),
        (9, " ".join(BENCHMARK_WORDS[10:] + random_words(2, 5))),
        (9, "Two, words!"),
        (3, "école İ"),
        (None, "again again"),
        (4, "?!"),
        (5, None),
    ],
    pa.schema({"item_id": pa.int64(), "text": pa.string()}),
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    ", ".join(BENCHMARK_WORDS).upper(),
    " ".join(BENCHMARK_WORDS[:12]),
    " ".join(BENCHMARK_WORDS[:13] + random_words(3, 247)),
    " ".join(BENCHMARK_WORDS[:13] + random_words(3, 248)),
    " ".join(
        BENCHMARK_WORDS[:14] + ["gap"] + BENCHMARK_WORDS[15:] + BENCHMARK_WORDS[:13]
    ),
]


@pytest.mark.parametrize("indexed_bytes", [1 << 20, 250])
def test_edge_cases_match_reference_sql_with_single_or_multiple_scans(
    spark, tmp_path, monkeypatch, indexed_bytes
):
    monkeypatch.setattr(decontamination, "INDEXED_BYTES", indexed_bytes)
    data_dir = write_tables(
        tmp_path, documents=table(enumerate(TEXTS)), benchmark=BENCHMARK
    )
    expected = run_duckdb_query(
        BENCHMARK_OVERLAP_SQL, data_dir, "documents", "benchmark"
    )
    assert sorted_rows(benchmark_overlap(spark, data_dir).collect()) == expected


def test_query_matches_reference_sql(spark, corpus):
    expected = run_duckdb_query(BENCHMARK_OVERLAP_SQL, corpus, "documents", "benchmark")
    assert any(row[-1] for row in expected)
    assert sorted_rows(benchmark_overlap(spark, corpus).collect()) == expected


def test_removes_documents_or_spans_with_null_and_duplicate_ids(spark):
    long_text = " ".join(random_words(4, 100_000))
    rows = [
        (None, "Keep: two words. And this"),
        (1, None),
        (2, f"{long_text} two words"),
    ] * 2
    docs_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame(BENCHMARK)
    assert sorted_rows(decontaminate(docs_df, benchmark_df).collect()) == sorted_rows(
        rows[1:3] * 2
    )
    cleaned_rows = [(None, "Keep: And this"), (1, None), (2, f"{long_text} ")] * 2
    assert sorted_rows(
        decontaminate(docs_df, benchmark_df, "spans").collect()
    ) == sorted_rows(cleaned_rows)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "phrase_hashes",
        lambda _, starts, n: np.zeros(len(starts), np.uint64),
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    _, spans, ids = decontamination._NgramIndex(items, 2).scan(pa.array(["b a c d"]))
    assert (spans.to_pylist(), ids.to_pylist()) == (
        [[{"start": 2, "stop": 4}]],
        [["2"]],
    )


def test_handles_extra_columns_and_empty_input(spark):
    docs_df = spark.createDataFrame(table(enumerate(TEXTS)))
    docs_df = with_conflicting_columns(docs_df, "item_ids")
    benchmark_df = spark.createDataFrame(BENCHMARK)
    annotated_df = find_contamination(docs_df, benchmark_df)
    assert "Exchange" not in get_physical_plan(annotated_df)
    assert_extra_columns_preserved(annotated_df, docs_df, "item_ids")
    assert_extra_columns_preserved(
        decontaminate(docs_df, benchmark_df, "spans"), docs_df
    )
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == len(TEXTS)
    assert decontaminate(docs_df.limit(0), benchmark_df).collect() == []
