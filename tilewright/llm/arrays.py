"""Hashing, sorting and slicing of flat arrays."""

import numpy as np
import pyarrow as pa

from tilewright.functions.ragged import offsets, spread

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer with full avalanche, to uint64 values."""
    bits = values ^ (values >> np.uint64(30))
    bits *= _MIX_MULTIPLIERS[0]
    bits ^= bits >> np.uint64(27)
    bits *= _MIX_MULTIPLIERS[1]
    bits ^= bits >> np.uint64(31)
    return bits


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit integers and return them with their original indices.

    When a value and its index fit in one integer, sorting the packed pairs is four times faster.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(values, kind="stable")
        return values[order], order
    packed = np.sort(values << index_bits | np.arange(len(values)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, this is far faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct integer pairs. Requires ``first < 2**31`` and ``second < 2**32``."""
    pairs = distinct(first.astype(np.int64) << 32 | second.astype(np.int64))
    return pairs >> 32, pairs & 0xFFFFFFFF


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in a sorted array, or -1 if absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


class HashIndex:
    """Lookup index over sorted 64-bit hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, sorted_hashes: np.ndarray):
        prefix_bits = len(sorted_hashes).bit_length() + 3
        self.hashes = sorted_hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe index, entry index) pairs with equal hashes, sorted by probe index."""
        candidate_idx = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self.hashes, probes[candidate_idx])
        match_idx, entry_idx = spread(
            starts,
            np.searchsorted(self.hashes, probes[candidate_idx], "right") - starts,
        )
        return candidate_idx[match_idx], entry_idx


def binary_array(data: np.ndarray | pa.Buffer, byte_offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(byte_offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of ``texts``. Inverse of ``binary_array``."""
    texts = texts.cast(pa.large_binary())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Gather possibly overlapping byte ranges into an Arrow binary array."""
    flat = pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(data)).flatten()
    return binary_array(flat.to_numpy(), offsets(sizes))
