"""Bounding box intersection join, implemented as an equi-join on grid cells.

Every spatial join builds on this one. These strategies keep it from degrading at scale:

* Unusually large boxes are joined on a coarser grid to limit replication.
* Dense clusters of unusually small boxes are joined on a finer grid.
* A side is broadcast only if its measured size after replication is small and no cell is hot.
* Otherwise both sides are shuffled, and hot cells (very many pairs) are split across tasks.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tilewright.frames import add_column_suffix, union_all
from tilewright.functions.boxes import Box
from tilewright.operators.cells import (
    CELL_COLUMNS,
    CELL_EXPONENT_OFFSET,
    SizeClass,
    point_to_cell,
    explode_to_cells,
    extent_exponent,
    fits_cells,
    median_extent,
    compute_size_classes,
)
from tilewright.operators.hot_cells import (
    could_fill_hot_cell,
    find_hot_cells,
    sample_for_hot_cells,
    shuffle_join,
)
from tilewright.workspace import fits_broadcast, prepare_lookup

# log2 of the ratio between cell widths at consecutive grid levels.
_LEVEL_EXPONENT_STEP = 4
# A box is tiny if log2(cell width / box extent) is at least this value.
_TINY_EXPONENT_OFFSET = 6
# Non-overlapping boxes share their cell with fewer than this many others.
_DENSITY_THRESHOLD = 32


class _Side(NamedTuple):
    """One join input and its histogram of box sizes."""

    rows: DataFrame
    box: Box
    classes: list[SizeClass]

    def _split(
        self, classes: list[SizeClass], predicate: Column
    ) -> tuple["_Side", "_Side"]:
        other_classes = [
            size_class for size_class in self.classes if size_class not in classes
        ]
        matching_rows = self.rows.filter(predicate) if other_classes else self.rows
        other_rows = (
            self.rows.filter(~predicate) if classes and other_classes else self.rows
        )
        return _Side(matching_rows, self.box, classes), _Side(
            other_rows, self.box, other_classes
        )

    def split_fitting(self, exponent: int) -> tuple["_Side", "_Side"]:
        """Split into boxes within the replication limit at this cell size, and larger ones."""
        fitting = [
            size_class for size_class in self.classes if size_class.finest <= exponent
        ]
        return self._split(fitting, fits_cells(self.box, exponent))

    def split_tiny(self, exponent: int) -> tuple["_Side", "_Side"]:
        """Split into boxes that are tiny relative to this cell size, and larger ones."""
        tiny = [
            size_class
            for size_class in self.classes
            if size_class.extent <= exponent - _TINY_EXPONENT_OFFSET
        ]
        return self._split(
            tiny, extent_exponent(self.box) <= exponent - _TINY_EXPONENT_OFFSET
        )

    def placed_bytes(self, exponent: int) -> int:
        return sum(size_class.placed_bytes(exponent) for size_class in self.classes)

    def may_be_piled(self) -> bool:
        """Return whether these boxes may overlap heavily.

        If not, no row on the other side matches many of them, and no cell can be hot.
        """
        excess_pairs = sum(
            c.crowding - _DENSITY_THRESHOLD * c.rows for c in self.classes
        )
        return could_fill_hot_cell(2 * math.sqrt(max(excess_pairs, 0)))

    def placed(self, exponent: int) -> DataFrame:
        return explode_to_cells(self.rows, self.box, 2.0**exponent)

    def placed_sample(self, exponent: int) -> DataFrame:
        return explode_to_cells(
            sample_for_hot_cells(self.rows), self.box, 2.0**exponent
        )


def _default_cell_exponent(a: _Side, b: _Side) -> int:
    return median_extent(a.classes + b.classes) + CELL_EXPONENT_OFFSET


def _split_by_scale(a: _Side, b: _Side) -> Iterator[tuple[_Side, _Side, int]]:
    """Split the join so that each pair is compared once, at the grid level of its larger box."""
    base_exponent = _default_cell_exponent(a, b)
    levels = {
        math.ceil((c.finest - base_exponent) / _LEVEL_EXPONENT_STEP)
        for c in a.classes + b.classes
    }
    for level in sorted((level for level in levels if level > 0), reverse=True):
        exponent = base_exponent + level * _LEVEL_EXPONENT_STEP
        smaller_a, largest_a = a.split_fitting(exponent - _LEVEL_EXPONENT_STEP)
        smaller_b, largest_b = b.split_fitting(exponent - _LEVEL_EXPONENT_STEP)
        yield largest_a, b, exponent
        yield smaller_a, largest_b, exponent
        a, b = smaller_a, smaller_b
    yield a, b, base_exponent


def _split_tiny_boxes(
    a: _Side, b: _Side, exponent: int
) -> list[tuple[_Side, _Side, int]]:
    """Split the join so that pairs of tiny boxes are compared on a finer grid.

    Return an empty list if there are too few tiny boxes or their grid would be no finer.
    """
    tiny_a, other_a = a.split_tiny(exponent)
    tiny_b, other_b = b.split_tiny(exponent)
    min_tiny_rows = min(
        sum(size_class.rows for size_class in tiny.classes) for tiny in (tiny_a, tiny_b)
    )
    if (
        not could_fill_hot_cell(min_tiny_rows)
        or _default_cell_exponent(tiny_a, tiny_b) >= exponent
    ):
        return []
    return [
        (other_a, b, exponent),
        (tiny_a, other_b, exponent),
        *_split_by_scale(tiny_a, tiny_b),
    ]


def _expand_to_greater_keys(
    a: _Side, b: _Side, on: Sequence[str], ascending: str
) -> _Side:
    """Replicate left rows for each greater value on the right, so it can serve as a join key."""
    right_values = prepare_lookup(b.rows.select(*on, f"{ascending}_b").distinct())
    return a._replace(
        rows=a.rows.join(right_values, list(on)).filter(
            f"{ascending}_a < {ascending}_b"
        )
    )


def _deduplicate_by_reference_point(
    pairs: DataFrame, a: Box, b: Box, exponent: int
) -> DataFrame:
    """Keep each intersecting pair once, even if its boxes share many cells.

    Only the cell containing the minimum corner of the intersection emits the pair.
    """
    intersection = a.common(b)
    x, y = point_to_cell(intersection.minx, intersection.miny, 2.0**exponent)
    return pairs.filter(a.meets(b) & (col("cell_x") == x) & (col("cell_y") == y))


def _join_on_cells(
    a: _Side, b: _Side, exponent: int, on: Sequence[str], ascending: str | None
) -> Iterator[DataFrame]:
    if not (a.classes and b.classes):
        return
    join_keys = [*CELL_COLUMNS, *on]
    small, large = sorted((b, a), key=lambda side: side.placed_bytes(exponent))
    hot_cells = None
    can_broadcast = fits_broadcast(small.placed_bytes(exponent))
    if not can_broadcast or small.may_be_piled():
        hot_cells = find_hot_cells(
            a.placed_sample(exponent), b.placed_sample(exponent), join_keys
        )
        hot_cells = None if can_broadcast and not hot_cells.rows else hot_cells

    # An extra broadcast join is cheap, but an extra shuffle is only worthwhile for hot cells.
    if (hot_cells is None or hot_cells.rows) and (
        subjoins := _split_tiny_boxes(a, b, exponent)
    ):
        for subjoin in subjoins:
            yield from _join_on_cells(*subjoin, on, ascending)
    elif hot_cells is None:
        pairs = large.placed(exponent).join(
            broadcast(small.placed(exponent)), join_keys
        )
        yield _deduplicate_by_reference_point(pairs, a.box, b.box, exponent)
    elif hot_cells.rows and ascending and on:
        expanded_a = _expand_to_greater_keys(a, b, on, ascending)
        yield from _join_on_cells(
            expanded_a, b, exponent, [*on, f"{ascending}_b"], None
        )
    else:
        pairs = shuffle_join(
            a.placed(exponent), b.placed(exponent), join_keys, hot_cells
        )
        yield _deduplicate_by_reference_point(pairs, a.box, b.box, exponent)


def box_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    margin: Column | float | None = None,
    ascending: str | None = None,
) -> DataFrame:
    """Join rows with equal ``on`` values whose boxes overlap or touch, returning each pair once.

    Other columns get the suffixes ``_a`` and ``_b``. A ``margin``, which may be an expression over
    the ``_a`` columns, expands the left boxes first.

    ``ascending`` names a low-cardinality column, such as ``algo``, whose value must be smaller on
    the left. In hot cells, rows with equal values are then never compared.
    """
    rows_a = add_column_suffix(left, "_a", on)
    rows_b = add_column_suffix(right, "_b", on)
    box_a = Box.of("_a") if margin is None else Box.of("_a").grown(margin)
    box_b = Box.of("_b")
    if left is right and margin is None:
        classes_a = classes_b = compute_size_classes((rows_a, box_a), on=on)[0]
    else:
        classes_a, classes_b = compute_size_classes(
            (rows_a, box_a), (rows_b, box_b), on=on
        )

    fields = rows_a.schema.fields + [
        field for field in rows_b.schema if field.name not in on
    ]
    joins = [
        pairs.select(*(field.name for field in fields))
        for subjoin in _split_by_scale(
            _Side(rows_a, box_a, classes_a), _Side(rows_b, box_b, classes_b)
        )
        for pairs in _join_on_cells(*subjoin, on, ascending)
    ]
    if not joins:
        return left.limit(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
        )
    pairs = union_all(joins)
    return pairs.filter(f"{ascending}_a < {ascending}_b") if ascending else pairs
