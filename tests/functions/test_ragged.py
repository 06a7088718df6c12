"""Tests for index arithmetic on flattened ragged arrays."""

import numpy as np
import pytest

from tilewright.functions.ragged import argsort_within_groups


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("spacing", [1, 2**46])
def test_argsort_within_groups_is_exact_and_stable(size, spacing):
    rng = np.random.default_rng(3)
    edge_values = [
        -np.inf,
        -1e300,
        -0.0,
        0.0,
        5e-324,
        1.0,
        np.nextafter(1, 2),
        1e300,
        np.nan,
    ]
    group_ids = rng.integers(50, size=size) * spacing
    values = rng.choice(edge_values, size)
    assert np.array_equal(
        argsort_within_groups(group_ids, values), np.lexsort((values, group_ids))
    )
