"""Tests for near-duplicate grouping against all-pairs reference SQL, and for set sketches."""

import random

import numpy as np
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
from tilewright.llm import near_dedup, set_sketch
from tilewright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tilewright.llm.queries import near_duplicates
from tilewright.llm.query_sql import NEAR_DUPLICATES_SQL


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{rng.random()}" if i in positions else w for i, w in enumerate(words)
    )


def make_edge_case_texts() -> list:
    rng = random.Random(1)
    chain_words = random_words(1, 400)
    boundary_words = random_words(2, 104)
    cluster_words = random_words(3, 100)
    texts = [*EDGE_CASE_TEXTS * 2, "two words", "again again again again again"]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    texts += [
        apply_random_edits(cluster_words, rng.randint(1, 5), rng) for _ in range(120)
    ]
    # Shared boilerplate puts each near-duplicate pair in buckets with many non-matching documents.
    boilerplate = random_words(4, 100)
    for pair_idx in range(30):
        words = boilerplate + random_words(100 + pair_idx, 25)
        texts += [
            " ".join(words),
            " ".join(words[:110] + random_words(200 + pair_idx, 15)),
        ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("seats", [256, 6])
def test_finds_all_near_duplicates_regardless_of_block_size(
    spark, tmp_path, monkeypatch, seats
):
    monkeypatch.setattr(near_dedup, "BLOCK_SEATS", seats)
    data_dir = write_tables(
        tmp_path, documents=table(enumerate(make_edge_case_texts(), -5))
    )
    expected = run_duckdb_query(NEAR_DUPLICATES_SQL, data_dir, "documents")
    assert sorted_rows(near_duplicates(spark, data_dir).collect()) == expected


def test_query_matches_reference_sql(spark, corpus):
    expected = run_duckdb_query(NEAR_DUPLICATES_SQL, corpus, "documents")
    assert sorted_rows(near_duplicates(spark, corpus).collect()) == expected


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_may_link = SimilarityConfig._may_link

    def may_link_spy(*args):
        comparison_count.add(len(args[-1]))
        return original_may_link(*args)

    monkeypatch.setattr(SimilarityConfig, "_may_link", may_link_spy)
    rng = random.Random(2)
    words = random_words(5, 150)
    docs_df = documents(
        spark, [(i, apply_random_edits(words, 1, rng)) for i in range(3000)]
    )
    assert (
        find_near_duplicate_groups(docs_df).filter("component_id = 0").count() == 3000
    )
    assert comparison_count.value < 20 * 3000


def test_handles_null_and_duplicate_ids_long_texts_and_extra_columns(spark):
    long_doc_words = random_words(6, 100_000)
    text_a = " ".join(random_words(7, 50))
    text_b = " ".join(random_words(8, 50))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
    ]
    rows += [
        (4, " ".join(long_doc_words)),
        (5, " ".join(long_doc_words[9000:])),
        (6, " ".join(long_doc_words[:60_000])),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == [
        (1,),
        (4,),
        (6,),
        (None,),
    ]
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def sketch(elements: np.ndarray) -> np.ndarray:
    return set_sketch.compute_sketches(elements, np.array([0, len(elements)]), 240)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    merged = set_sketch.merged(sketch(elements[:700]), sketch(elements[400:]))
    assert (merged == sketch(elements)).all()
    assert (set_sketch.merged(merged, sketch(elements[:0])) == merged).all()


@pytest.mark.parametrize(
    "left, right, common", [(70, 70, 60), (4000, 3000, 3000), (50, 900, 10)]
)
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_match_counting(
    left, right, common
):
    rng = np.random.default_rng(2)
    union_size = left + right - common
    sets = [rng.integers(0, 2**64, union_size, np.uint64) for _ in range(150)]
    subsets = slice(left), slice(-right, None)
    sketches = (
        np.vstack([sketch(elements[subset]) for elements in sets]) for subset in subsets
    )
    estimates = set_sketch.estimate_jaccard(
        *sketches, np.full(150, left), np.full(150, right)
    )
    true_jaccard = common / union_size
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.std() < 1.2 * (true_jaccard * (1 - true_jaccard) / 240) ** 0.5
