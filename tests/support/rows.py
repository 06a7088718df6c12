"""Helpers for comparing query results with expected rows."""

import math
from collections import defaultdict


def collect_rows(df) -> list[tuple]:
    """Collect all rows of a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mean(values, default=None):
    values = list(values)
    return math.fsum(values) / len(values) if values else default


def close(got, wanted) -> bool:
    """Check equality within floating-point tolerance. An expected 0 must match exactly."""
    if isinstance(got, float) and wanted:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted


def _row_sort_key(row):
    return [
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def assert_same_rows(got, wanted) -> None:
    """Assert that the actual and expected rows match, ignoring order."""
    got = sorted(got, key=_row_sort_key)
    wanted = sorted(wanted, key=_row_sort_key)
    for actual, expected in zip(got, wanted):
        assert len(actual) == len(expected) and all(
            map(close, actual, expected)
        ), f"{actual} != {expected}"
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"


def assert_query_result(
    expectations, query_name: str, study, rows: list[tuple]
) -> None:
    """Validate a query's rows against its check function or expected rows in ``expectations``."""
    if hasattr(expectations, f"check_{query_name}"):
        getattr(expectations, f"check_{query_name}")(study, rows)
    else:
        assert_same_rows(rows, getattr(expectations, query_name)(study))
