"""Tests for approximate nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.frames import frame
from tilewright.llm import permutation_index
from tilewright.llm.corpus import Corpus
from tilewright.llm.permutation_index import PermutationIndex
from tilewright.llm.permutations import InvertedIndex
from tilewright.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors: np.ndarray, query_ids) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(row[:2] for row in results) == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in results],
        abs=1e-12,
    )
    ground_truth = {
        (q, vec_id)
        for q in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[q])[1:6]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_nearest_embeddings_recall(spark, corpus):
    larger_corpus = corpus.replace("sf0.01", "sf0.1")
    rows = Corpus(spark, larger_corpus).read("embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    results_df = nearest_embeddings(spark, larger_corpus)
    assert (
        compute_recall(results_df.collect(), vectors, range(0, len(rows), 50)) >= 0.95
    )


def test_recall_across_multiple_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_COMPONENTS", 2000 * 32)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 40)
    vectors = np.random.default_rng(1).normal(size=(6000, 32))
    vectors_df = frame(spark, vec_id=range(6000), embedding=list(vectors))
    index = PermutationIndex.build(vectors_df, 512, 48)
    queries_df = vectors_df.filter("vec_id < 100")
    recall = compute_recall(index.search(queries_df).collect(), vectors, range(100))
    assert 0.9 <= recall == pytest.approx(index.recall(queries_df))


def test_queries_on_clustered_data_are_routed_to_few_shards(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_COMPONENTS", 100 * 16)
    rng = np.random.default_rng(4)
    vectors = np.tile(rng.normal(size=(60, 16)), (100, 1)) + rng.normal(
        0, 0.1, (6000, 16)
    )
    vectors_df = frame(spark, vec_id=range(6000), embedding=list(vectors))
    index = PermutationIndex.build(vectors_df, 128, 16)
    queries_df = vectors_df.filter("vec_id < 100")
    assert index.routed(queries_df).count() < 100 * 60 / 5
    assert (
        compute_recall(index.search(queries_df).collect(), vectors, range(100)) >= 0.95
    )


def test_duplicate_vectors_are_split_across_shards_and_ties_break_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(permutation_index, "SHARD_COMPONENTS", 200 * 8)
    vectors = np.random.default_rng(2).normal(size=(1500, 8))
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, vec_id=range(1500), embedding=list(vectors))
    index = PermutationIndex.build(vectors_df)
    assert (
        index.sharded_entries().groupBy("shard").count().filter("count > 250").isEmpty()
    )
    results_df = index.search(vectors_df.filter("vec_id = 6")).orderBy("rank")
    assert [row.vec_id for row in results_df.collect()] == [0, 3, 9, 12, 15]


def test_recall_with_many_near_duplicate_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 32))
    vectors[::3] = vectors[0] + 1e-2 * vectors[::3]
    vectors_df = frame(spark, vec_id=range(3000), embedding=list(vectors))
    results_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id < 60")
    )
    assert compute_recall(results_df.collect(), vectors, range(60)) >= 0.97


def test_handles_edge_case_vectors_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [3.0]),
        (3, [1e-300, 1e-300]),
        (3, [0.0, 1.0]),
        (2, [3.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "nearest", "shard", "rank"
    )
    index = PermutationIndex.build(vectors_df)
    results = (
        index.search(vectors_df.filter("vec_id = 1 OR vec_id >= 10"))
        .orderBy("rank")
        .collect()
    )
    assert [tuple(row) for row in results] == [
        (1, 1, 2, 1.0),
        (1, 2, 3, pytest.approx(0.5**0.5)),
    ]
    assert index.search(vectors_df.limit(0)).collect() == []
    assert (
        PermutationIndex.build(vectors_df.limit(0)).search(vectors_df).collect() == []
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(3)
    permutations = np.array([rng.permutation(20)[:6] for _ in range(50)])
    positions = np.full((50, 20), 6)
    np.put_along_axis(positions, permutations, np.arange(6), axis=1)
    expected = np.abs(positions - positions[7]).sum(axis=1)
    assert (
        InvertedIndex(permutations, 20).footrule(permutations[7]).tolist()
        == expected.tolist()
    )
