"""SetSketch (Ertl, 2021): a compact, mergeable and locality-sensitive summary of a set.

Each element generates one exponential variate per register. A register stores the minimum,
quantized to levels spaced by a factor of ``BASE`` and clipped to 16 bits.
"""

import math

import numpy as np

from tilewright.llm.arrays import GOLDEN_RATIO_64, mixed

# With these values, 16 bits cover any cardinality, and disjoint sets collide in 1 of 4,000 registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_BISECTIONS = 12


def compute_sketches(
    elements: np.ndarray, bounds: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets get all-zero registers."""
    non_empty = np.flatnonzero(np.diff(bounds))
    seeds = (
        mixed(
            np.arange(1, num_registers + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    odd_hashes = elements.astype(np.uint32) | 1
    starts = bounds[non_empty]
    permuted = np.empty_like(odd_hashes)
    min_hashes = np.empty((num_registers, len(non_empty)), np.uint32)
    for seed, row in zip(seeds, min_hashes):
        np.minimum.reduceat(
            np.multiply(odd_hashes, seed, out=permuted), starts, out=row
        )
    # The uniform-to-exponential transform is increasing, so only the minima need converting.
    minima = -np.log1p(min_hashes.T * -(2.0**-32)) / RATE
    sketches = np.zeros((len(bounds) - 1, num_registers), REGISTER_DTYPE)
    sketches[non_empty] = np.floor(1 - np.log(minima) / math.log(BASE)).clip(
        0, np.iinfo(REGISTER_DTYPE).max
    )
    return sketches


def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each sketch pair, given the set sizes.

    The estimate uses the number of registers that are greater on the left, greater on the right,
    and equal. The log-likelihood is concave, so bisection on its derivative finds the maximum.
    """
    n_greater = np.stack([(left > right).sum(axis=1), (right > left).sum(axis=1)])
    n_equal = left.shape[1] - n_greater.sum(axis=0)
    rel_size = np.stack([left_size, right_size]) / (left_size + right_size)
    other_rel_size = rel_size[::-1]
    scale = 1 - 1 / BASE
    low = np.zeros(len(n_equal))
    high = (rel_size / other_rel_size).min(axis=0)
    for _ in range(_BISECTIONS):
        jaccard = (low + high) / 2
        log_arg = 1 - scale * (rel_size - other_rel_size * jaccard)
        p_greater = -np.log(log_arg) / math.log(BASE)
        neg_slope = scale * other_rel_size / log_arg
        increasing = n_equal * neg_slope.sum(0) / (1 - p_greater.sum(0)) > (
            n_greater * neg_slope / p_greater
        ).sum(0)
        low = np.where(increasing, jaccard, low)
        high = np.where(increasing, high, jaccard)
    return (low + high) / 2
