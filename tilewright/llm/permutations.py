"""Pivot permutation utilities and nearest neighbour search within a single shard."""

import numpy as np
import pyarrow as pa

from tilewright.functions.ragged import offsets, spread, stable_argsort, concat_blocks

# Below this fraction of the maximum footrule distance, permutations cannot rank near duplicates.
_NEAR_TIE_THRESHOLD = 0.1


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as rows padded or truncated to ``dimension``, and their untruncated norms.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow on squaring.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, sizes.max(initial=0))))
    matrix[spread(np.zeros(len(sizes), np.int64), sizes)] = vectors.flatten()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix[:, :dimension], np.sqrt((matrix * matrix).sum(axis=1))


def cosine_similarities(vectors: pa.Array, unit_vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between ``vectors`` and ``unit_vectors``."""
    matrix, norms = as_matrix(vectors, unit_vectors.shape[1])
    return matrix @ unit_vectors.T / norms[:, None]


def top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the k largest values in each row, largest first."""
    k = min(k, values.shape[1])
    indices = np.sort(np.argpartition(-values, k - 1, axis=1)[:, :k], axis=1)
    order = np.argsort(
        -np.take_along_axis(values, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1)


class InvertedIndex:
    """Maps each pivot to the vectors whose prefix contains it, with its reverse rank in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._size, self._prefix = permutations.shape
        vector_idx, position = np.divmod(
            stable_argsort(permutations.ravel()), self._prefix
        )
        split_points = offsets(np.bincount(permutations.ravel(), minlength=n_pivots))[
            1:-1
        ]
        self._vectors = np.split(vector_idx, split_points)
        self._leads = np.split((self._prefix - position).astype(np.int16), split_points)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance (sum of absolute rank differences) to each vector.

        Pivots outside a prefix are ranked immediately after it. Vectors with no pivot in common
        are therefore at the maximum distance, and each shared pivot reduces that distance.
        """
        postings = [self._vectors[pivot] for pivot in permutation]
        weights = np.concatenate([self._leads[pivot] for pivot in permutation])
        query_weights = np.repeat(
            np.arange(self._prefix, 0, -1, dtype=np.int16), list(map(len, postings))
        )
        overlap = np.bincount(
            np.concatenate(postings), np.minimum(weights, query_weights), self._size
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap


def _permutation_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["nearest"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _select_candidates(distances: np.ndarray, count: int, prefix: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest distances, plus ties and near duplicates."""
    if count >= len(distances):
        return np.arange(len(distances))
    min_cutoff = _NEAR_TIE_THRESHOLD * prefix * (prefix + 1)
    return np.flatnonzero(
        distances <= max(np.partition(distances, count - 1)[count - 1], min_cutoff)
    )


def search_shard(
    shard: pa.Table,
    queries: pa.Table,
    shape: tuple[int, int],
    k: int,
    n_candidates: int,
) -> pa.Table:
    """Return each query's top k in one shard, reranking the footrule candidates by exact cosine.

    Both tables have ``vec_id``, ``embedding`` and ``nearest``; ``shape`` is the pivot matrix shape.
    """
    n_pivots, dimension = shape
    ids = shard["vec_id"].to_numpy()
    index = InvertedIndex(_permutation_matrix(shard), n_pivots)
    vectors, norms = as_matrix(shard["embedding"], dimension)

    def find_top_k(
        query_id: int, permutation: np.ndarray, query: np.ndarray, norm: float
    ) -> tuple:
        non_self = np.flatnonzero(ids != query_id)
        candidates = non_self[
            _select_candidates(
                index.footrule(permutation)[non_self], n_candidates, len(permutation)
            )
        ]
        scores = (vectors[candidates] * query).sum(axis=1) / (norms[candidates] * norm)
        order = np.lexsort((ids[candidates], -scores))
        top = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        return np.full(len(top), query_id), ids[candidates[top]], scores[top]

    query_columns = queries["vec_id"].to_numpy(), _permutation_matrix(queries)
    results = concat_blocks(
        map(find_top_k, *query_columns, *as_matrix(queries["embedding"], dimension))
    )
    return pa.table(results, ["query_id", "vec_id", "score"])
