"""Indexing helpers that let Arrow functions process variable-length rows as flat arrays."""

from collections.abc import Iterator

import numpy as np

# Elements processed per block: bounds task memory and keeps the arrays in the CPU cache.
BLOCK_SIZE = 1 << 15

IndexPairs = tuple[np.ndarray, np.ndarray]
Intervals = tuple[np.ndarray, np.ndarray, np.ndarray]


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    run_offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=run_offsets[1:])
    return run_offsets


def spread(starts: np.ndarray, counts: np.ndarray) -> IndexPairs:
    """Expand runs of consecutive indices into (run number, index) pairs."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) + (starts - offsets(counts)[:-1])[run]


def members(row_offsets: np.ndarray, rows: np.ndarray) -> IndexPairs:
    """Expand the selected rows of an offset array into (position in ``rows``, element index)."""
    return spread(row_offsets[rows], row_offsets[rows + 1] - row_offsets[rows])


def blocks(costs: np.ndarray) -> list[slice]:
    """Split rows into one or more contiguous slices that each cost about ``BLOCK_SIZE``."""
    cum_cost = offsets(costs)[:-1]
    splits = np.unique(
        np.searchsorted(
            cum_cost, np.arange(BLOCK_SIZE, cum_cost.max(initial=0), BLOCK_SIZE)
        )
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip([0, *splits], [*splits, len(costs)])
    ]


def spread_in_blocks(starts: np.ndarray, counts: np.ndarray) -> Iterator[IndexPairs]:
    """Yield the result of ``spread`` one block at a time."""
    for block in blocks(counts):
        run, index = spread(starts[block], counts[block])
        yield run + block.start, index


def concat_blocks(results) -> list[np.ndarray]:
    """Concatenate per-block tuples of arrays into one array per tuple position."""
    return [np.concatenate(column) for column in zip(*results)]


def indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask that is true at the given indices."""
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, downcast so NumPy can use radix sort."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def argsort_within_groups(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Return a stable argsort by group, then value. NaN is treated as infinity.

    Uses complex keys, which sort lexicographically and are fast once small groups are contiguous.
    """
    order = stable_argsort(group)
    keys = np.empty(len(group), complex)
    keys.real, keys.imag = group[order], np.fmin(value[order], np.inf)
    return order[np.argsort(keys, kind="stable")]


def _composite_sort_keys(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Pack (group, value) into an order-preserving integer key; very close values may tie."""
    bits = (value + 0.0).view(np.int64)
    return (group << 40) + ((bits ^ ((bits >> 63) & np.iinfo(np.int64).max)) >> 24)


def _sort_by_start(intervals: Intervals) -> Intervals:
    group, low, high = intervals
    start = _composite_sort_keys(group, low)
    order = np.argsort(start)
    return order, start[order], _composite_sort_keys(group, high)[order]


def find_overlaps(intervals: Intervals) -> Iterator[IndexPairs]:
    """Yield index pairs of intersecting (group, low, high) intervals within each group.

    May include false positives for intervals that nearly touch.
    """
    order, start, stop = _sort_by_start(intervals)
    next_index = np.arange(1, len(order) + 1)
    for i, j in spread_in_blocks(
        next_index, np.searchsorted(start, stop, "right") - next_index
    ):
        yield order[i], order[j]


def find_overlaps_between(a: Intervals, b: Intervals) -> Iterator[IndexPairs]:
    """Yield index pairs as in ``find_overlaps``, with one interval from each of two sets."""
    (order_a, start_a, stop_a), (order_b, start_b, stop_b) = _sort_by_start(
        a
    ), _sort_by_start(b)
    begin = np.searchsorted(start_b, start_a, "left")
    for i, j in spread_in_blocks(
        begin, np.searchsorted(start_b, stop_a, "right") - begin
    ):
        yield order_a[i], order_b[j]
    begin = np.searchsorted(start_a, start_b, "right")
    for j, i in spread_in_blocks(
        begin, np.searchsorted(start_a, stop_b, "right") - begin
    ):
        yield order_a[i], order_b[j]


def label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component, given undirected edges."""
    label = np.arange(node_count)
    while len(src):
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := label[label], label):
            label = compressed
        unmerged = label[src] != label[dst]
        src = label[src[unmerged]]
        dst = label[dst[unmerged]]
    return label
