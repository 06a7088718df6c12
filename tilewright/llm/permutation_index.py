"""Approximate nearest neighbour search by cosine with a permutation index (Amato and Savino, 2008).

Each vector is represented by the ranking of its nearest pivots and is added to the posting list of
each of them, along with that pivot's rank. A query reads only the posting lists of its own nearest
pivots to compute Spearman footrule distances, and the top candidates are reranked by exact cosine.

The index is range-partitioned by nearest pivot into shards of bounded size. A hot pivot spans
several shards, and a query probes only the shards of the pivots within its search depth. The depth
is calibrated against brute-force search: it is small for clustered data and large for uniform data.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tilewright.frames import array_literal
from tilewright.functions.ragged import offsets, spread
from tilewright.llm.arrays import distinct_pairs
from tilewright.llm.batches import Batches, Columns, to_list_array, map_batches, shared
from tilewright.llm.permutations import (
    as_matrix,
    cosine_similarities,
    top_k_indices,
    search_shard,
)
from tilewright.workspace import prepare_lookup, materialize_as_table

# Target size of one search task: vector components per shard and queries per block.
SHARD_COMPONENTS = 1 << 19
BLOCK_QUERIES = 2048
# Search depth calibration: target recall, number of sample queries and neighbours per query.
_REACHED = 0.99
_TRIALS = 256
_TRIAL_NEIGHBOURS = 10
_ROWS_PER_SLICE = 1024
_ENTRIES_SCHEMA = "vec_id long, embedding array<double>, nearest array<short>"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    df = vectors.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) embedding"
    )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter("vec_id IS NOT NULL").filter(
        is_finite & exists("embedding", lambda x: x != 0)
    )


def _map_slices(
    df: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    def process_slices(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                yield work(batch.slice(start, _ROWS_PER_SLICE))

    return map_batches(df, process_slices, schema)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _top(results: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return results.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _estimate_search_depth(
    entries: DataFrame, pivots: np.ndarray, queries: np.ndarray
) -> int:
    """Estimate how many of its nearest pivots a query must probe to meet the target recall."""
    if len(queries) < _TRIALS:
        return len(pivots)
    queries_bc = shared(entries.sparkSession, queries)

    def find_nearest(batch: pa.RecordBatch) -> Columns:
        scores = cosine_similarities(batch["embedding"], queries_bc.value).T
        top_indices = top_k_indices(scores, 1 + _TRIAL_NEIGHBOURS)
        query = np.arange(top_indices.size) // top_indices.shape[1]
        row = top_indices.ravel()
        return (
            query,
            batch["vec_id"].take(row),
            scores[query, row],
            batch["first"].take(row),
        )

    df = entries.selectExpr("vec_id", "embedding", "nearest[0] AS first")
    results = _top(
        _map_slices(df, find_nearest, f"{_RESULTS_SCHEMA}, first short"),
        1 + _TRIAL_NEIGHBOURS,
    )
    query, first_pivot = np.array(
        results.filter("rank > 1").select("query_id", "first").collect()
    ).T
    similarities = queries @ pivots.T
    pivot_ranks = (similarities[query] >= similarities[query, first_pivot, None]).sum(
        axis=1
    )
    return int(np.quantile(pivot_ranks, _REACHED, method="higher"))


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-norm ``pivots`` and ``entries`` (``vec_id``, ``embedding``, ``nearest``).

    ``bounds[p]`` is the number of entries whose nearest pivot has an index below p. ``reach`` is
    the search depth: the number of nearest pivots each query probes.
    """

    pivots: np.ndarray
    prefix: int
    entries: DataFrame
    bounds: np.ndarray
    reach: int

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 2048, prefix: int = 128
    ) -> "PermutationIndex":
        """Index every valid row of ``vec_id`` and ``embedding`` by its ``prefix`` nearest pivots.

        A hash-based sample of distinct vectors provides up to ``pivots`` pivots and 256 calibration
        queries. Rows with a null id are dropped, as are vectors that are null, zero or contain a
        null or non-finite value. Shorter vectors are treated as zero-padded, rows are deduplicated,
        and other columns are ignored.
        """
        if not 0 < prefix <= pivots <= np.iinfo(np.int16).max:
            raise ValueError("need 0 < prefix <= pivots <= 32767")
        vectors = filter_valid_vectors(vectors)
        dimension = vectors.agg(F.max(size("embedding"))).first()[0] or 1
        sample = vectors.select("embedding").distinct().orderBy(xxhash64("embedding"))
        matrix, norms = as_matrix(
            sample.limit(pivots + _TRIALS).toArrow()["embedding"], dimension
        )
        unit_vectors = matrix / norms[:, None] if len(matrix) else np.ones((1, 1))
        pivot_vectors, calibration_queries = np.split(unit_vectors, [pivots])
        pivots_bc = shared(vectors.sparkSession, pivot_vectors)

        def rank_pivots(batch: pa.RecordBatch) -> Columns:
            nearest = top_k_indices(
                cosine_similarities(batch["embedding"], pivots_bc.value), prefix
            )
            return *batch.columns, _matrix_to_list_array(nearest)

        entries = materialize_as_table(
            _map_slices(vectors.distinct(), rank_pivots, _ENTRIES_SCHEMA)
        )
        counts = dict(entries.groupBy(col("nearest")[0]).count().collect())
        bounds = offsets(
            np.array([counts.get(pivot, 0) for pivot in range(len(pivot_vectors))])
        )
        depth = _estimate_search_depth(entries, pivot_vectors, calibration_queries)
        return cls(pivot_vectors, prefix, entries, bounds, depth)

    @property
    def _shard_rows(self) -> int:
        return math.ceil(SHARD_COMPONENTS / self.pivots.shape[1])

    def sharded_entries(self) -> DataFrame:
        """Add a ``shard`` column, distributing entries with the same nearest pivot by id hash."""
        bounds = array_literal(self.bounds, "long")
        pivot = col("nearest")[0].cast("int")
        position = bounds[pivot] + pmod(
            xxhash64("vec_id"), bounds[pivot + 1] - bounds[pivot]
        )
        return self.entries.withColumn("shard", floor(position / self._shard_rows))

    def routed(self, queries: DataFrame) -> DataFrame:
        """Return each valid query with its ``nearest`` pivots, one row per ``shard`` to probe."""
        index_bc = shared(queries.sparkSession, (self.pivots, self.bounds))
        prefix = self.prefix
        depth = self.reach
        shard_rows = self._shard_rows

        def assign_shards(batch: pa.RecordBatch) -> Columns:
            pivots, bounds = index_bc.value
            order = top_k_indices(
                cosine_similarities(batch["embedding"], pivots), max(prefix, depth)
            )
            first_shard = bounds[:-1] // shard_rows
            last_shard = (bounds[1:] - 1) // shard_rows
            probed = order[:, :depth].ravel()
            probe_idx, shard = spread(
                first_shard[probed], (last_shard - first_shard + 1)[probed]
            )
            shards = to_list_array(
                *distinct_pairs(probe_idx // depth, shard), len(batch)
            )
            return *batch.columns, _matrix_to_list_array(order[:, :prefix]), shards

        queries = filter_valid_vectors(queries).distinct()
        routed_queries = _map_slices(
            queries, assign_shards, f"{_ENTRIES_SCHEMA}, shard array<long>"
        )
        return materialize_as_table(routed_queries).withColumn(
            "shard", explode("shard")
        )

    def search(
        self, queries: DataFrame, k: int = 5, reranked: float = 0.1
    ) -> DataFrame:
        """Return the approximate top k as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``score`` is the exact cosine similarity. It is computed for the fraction ``reranked`` of
        each shard, with a minimum of 32 * k vectors, plus any that footrule distance cannot
        distinguish. Self-matches are excluded by id, ties go to the smaller id, and duplicate ids
        keep their highest score. Queries are validated as in ``build``. The result is empty if
        there are no queries or the index is empty.
        """
        queries = self.routed(queries)
        shape = self.pivots.shape

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard) or not len(query_block):
                return pa.table({})
            n_candidates = max(math.ceil(reranked * len(shard)), 32 * k)
            return search_shard(shard, query_block, shape, k, n_candidates)

        n_blocks = ceil(count("*") / BLOCK_QUERIES).alias("blocks")
        blocks_per_shard = prepare_lookup(queries.groupBy("shard").agg(n_blocks))

        def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
            with_block = df.join(blocks_per_shard, "shard").withColumn(
                "block", expr(block_expr)
            )
            return with_block.drop("blocks").groupBy("shard", "block")

        shards = group_by_block(
            self.sharded_entries(), "explode(sequence(0L, blocks - 1))"
        )
        cogrouped = shards.cogroup(
            group_by_block(queries, "pmod(xxhash64(vec_id), blocks)")
        )
        results = cogrouped.applyInArrow(search_block, _RESULTS_SCHEMA).repartition(
            "query_id"
        )
        deduplicated = results.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return _top(deduplicated, k).select("query_id", "rank", "vec_id", "score")

    def exact_search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Run a brute-force ``search`` that scores every vector in every shard."""
        return replace(self, reach=len(self.pivots)).search(queries, k, reranked=1.0)

    def recall(self, queries: DataFrame, k: int = 5, reranked: float = 0.1) -> float:
        """Return the recall@k of ``search``, or 1 if there are no true neighbours."""
        hits = self.search(queries, k, reranked).selectExpr(
            "query_id", "vec_id", "1.0D AS hit"
        )
        joined = self.exact_search(queries, k).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr("ifnull(avg(ifnull(hit, 0)), 1)").first()[0]
