"""Exchange clustering (Kneser and Ney, 1993) of integer-encoded units by their bigrams.

Each unit is moved to the class that maximizes the corpus likelihood under a class bigram model.
Units are partitioned round-robin into groups (the ``team`` column), whose number grows with the
corpus. Each group's bigram counts are stored in one row, and one task reassigns its units in turn,
using a local copy of the class assignments and class counts (Uszkoreit and Brants, 2008). With up
to 256 classes, that copy takes one byte per unit.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, lit, pmod

from tilewright.llm.arrays import run_start_mask, sort_with_indices
from tilewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    shared,
    get_shuffle_partitions,
)
from tilewright.workspace import materialize_as_table

# Unit 0 separates texts and is the only member of class 0.
BOUNDARY = 0

_MIN_UNIT_GROUPS = 32
_TEAM_TOKENS = 1 << 20
# Each step reassigns units covering about 1/N of all tokens, so their moves barely interact.
_STEP_SIZE_DIVISOR = 1 << 12
_STEP_UNITS = 256
_CONTEXTS_SCHEMA = "team int, cells binary, counts binary"


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with a byte shuffle followed by Zstandard."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(data: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of ``compress_ints`` into an int64 array."""
    data = data.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{data[0]}").ravel().astype(np.int64)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def _likelihood_gains(
    current: np.ndarray,
    context_counts: np.ndarray,
    self_counts: np.ndarray,
    bigrams: np.ndarray,
) -> np.ndarray:
    """Return each unit's log likelihood gain per class, after removal from its ``current`` class.

    ``context_counts`` counts the other units that follow and precede it, by class.
    ``self_counts`` counts the bigrams of the unit with itself.
    """
    size = len(bigrams)
    indices = np.arange(len(current))
    diagonal = bigrams.diagonal()
    after = context_counts[:, 0]
    before = context_counts[:, 1]
    unit, context = np.nonzero(flat := context_counts.reshape(len(current), -1))
    # Rare units share the same few small counts, so compute each distinct term only once.
    terms, term_idx = np.unique(
        flat[unit, context].astype(int) * 2 * size + context, return_inverse=True
    )
    added, context = np.divmod(terms, 2 * size)
    terms = _x_log_x_delta(np.vstack([bigrams.T, bigrams])[context], added[:, None])
    bounds = np.searchsorted(unit, np.arange(len(current) + 1)).tolist()
    gain = np.stack(
        [terms.take(term_idx[a:b], axis=0).sum(axis=0) for a, b in pairwise(bounds)]
    )

    # Correct the terms on the diagonal and those involving the unit's current class.
    row = bigrams[current] - after
    column = bigrams.T[current] - before
    for side_counts, full, remaining in (after, bigrams.T, column), (
        before,
        bigrams,
        row,
    ):
        affected = np.flatnonzero(side_counts[indices, current])
        added = side_counts[affected, current[affected], None]
        gain[affected] += _x_log_x_delta(remaining[affected], added) - _x_log_x_delta(
            full[current[affected]], added
        )
    within = after + before + self_counts[:, None]
    gain += (
        _x_log_x_delta(diagonal, within)
        - _x_log_x_delta(diagonal, after)
        - _x_log_x_delta(diagonal, before)
    )
    current_terms = _x_log_x_delta(row, after) + _x_log_x_delta(column, before)
    current_terms[indices, current] = _x_log_x_delta(
        diagonal[current] - within[indices, current], within[indices, current]
    )

    class_totals = bigrams.sum(axis=1)
    unit_totals = after.sum(axis=1) + self_counts
    gain -= 2 * _x_log_x_delta(class_totals, unit_totals[:, None])
    gain[indices, current] = current_terms.sum(axis=1) - 2 * _x_log_x_delta(
        class_totals[current] - unit_totals, unit_totals
    )
    return gain


def _run_exchange_step(
    neighbours: Columns, classes: np.ndarray, bigrams: np.ndarray
) -> None:
    """Move a batch of units to their best classes, updating ``classes`` and ``bigrams`` in place.

    ``neighbours`` holds all their (unit, direction, neighbour, count) entries, sorted by unit.
    The direction is 0 if the neighbour follows the unit and 1 if it precedes it.
    """
    (unit, direction, neighbour, counts), size = neighbours, len(bigrams)
    if not len(unit):
        return
    is_start = run_start_mask(unit)
    units = unit[is_start]
    unit_idx = np.cumsum(is_start) - 1
    neighbour_classes = classes[neighbour].astype(int)
    current = classes[units].astype(int)
    indices = np.arange(len(units))
    is_self = unit == neighbour
    context_counts = np.bincount(
        (unit_idx * 2 + direction) * size + neighbour_classes,
        counts * ~is_self,
        len(current) * 2 * size,
    )
    self_counts = np.bincount(unit_idx[is_self], counts[is_self], len(current)) / 2
    gain = _likelihood_gains(
        current, context_counts.reshape(-1, 2, size), self_counts, bigrams
    )
    best = 1 + gain[:, 1:].argmax(axis=1)
    should_move = (gain[indices, best] > gain[indices, current] + 1e-6) & (
        units != BOUNDARY
    )
    classes[units[should_move]] = best[should_move]

    changed = np.flatnonzero(should_move[unit_idx])
    # A bigram whose units both moved is listed twice; count it only for its first unit.
    changed = changed[
        (direction[changed] == 0)
        | (classes[neighbour[changed]] == neighbour_classes[changed])
    ]
    unit_idx = unit_idx[changed]
    direction = direction[changed]
    counts = counts[changed]
    new_neighbour_classes = classes[neighbour[changed]].astype(int)
    for sign, unit_class, other_class in (
        -1,
        current[unit_idx],
        neighbour_classes[changed],
    ), (1, best[unit_idx], new_neighbour_classes):
        pair = np.where(
            direction, other_class * size + unit_class, unit_class * size + other_class
        )
        bigrams += sign * np.bincount(pair, counts, size * size).reshape(size, size)


def _merge_sparse_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sparse (indices, counts) pairs into sorted distinct indices and summed counts."""
    cells, counts = map(np.concatenate, zip(*parts))
    cells, order = sort_with_indices(cells)
    run_starts = np.flatnonzero(run_start_mask(cells))
    return cells[run_starts], np.add.reduceat(counts[order], run_starts)


@dataclass(frozen=True)
class _ContextLayout:
    """Row layout for a unit group: sparse counts keyed by (local index, direction, neighbour)."""

    units: int
    teams: int

    def _split(
        self, cells: np.ndarray, team: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits = self.units.bit_length()
        return (
            (cells >> bits + 1) * self.teams + team,
            cells >> bits & 1,
            cells & (1 << bits) - 1,
        )

    def counted(self, sequence: np.ndarray) -> Columns:
        """Count the bigrams of a boundary-terminated unit sequence, returning one row per group."""
        bits = self.units.bit_length()
        stride = -(-self.units // self.teams) << bits + 1
        local_idx, group = np.divmod(sequence, self.teams)
        first_cell = group * stride + (local_idx << bits + 1)
        after = np.roll(first_cell, 1) + sequence
        before = first_cell + np.roll(sequence, 1)
        cells, counts = np.unique(
            np.append(after, before + (1 << bits)), return_counts=True
        )
        bounds = np.searchsorted(cells, np.arange(self.teams + 1) * stride)
        groups = np.flatnonzero(np.diff(bounds))
        deltas = np.diff(cells, prepend=0)
        starts = bounds[groups]
        deltas[starts] = cells[starts] % stride
        return groups, *(
            [compress_ints(part) for part in np.split(c, starts[1:])]
            for c in (deltas, counts)
        )

    @staticmethod
    def _rows(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for group, cells, counts in zip(
                batch["team"], batch["cells"], batch["counts"]
            ):
                yield group.as_py(), np.cumsum(decompress_ints(cells)), decompress_ints(
                    counts
                )

    def summed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the partial counts of one group into a single row."""
        parts, num_buffered = [], 0
        for group, cells, counts in self._rows(batches):
            parts.append((cells, counts))
            num_buffered += len(cells)
            if num_buffered > max(_TEAM_TOKENS, len(parts[0][0])) // 2:
                parts = [_merge_sparse_counts(parts)]
                num_buffered = 0
        cells, counts = _merge_sparse_counts(parts)
        row = {
            "cells": [compress_ints(np.diff(cells, prepend=0))],
            "counts": [compress_ints(counts)],
        }
        yield pa.record_batch({"team": pa.array([group], pa.int32()), **row})

    def class_bigrams(
        self, batches: Batches, classes: np.ndarray, size: int
    ) -> Iterator[Columns]:
        """Yield partial class bigram counts for the groups in ``batches``."""
        total = np.zeros(size * size)
        for group, cells, counts in self._rows(batches):
            is_after = cells & 1 << self.units.bit_length() == 0
            unit, _, neighbour = self._split(cells[is_after], group)
            pair = classes[unit].astype(int) * size + classes[neighbour]
            total += np.bincount(pair, counts[is_after], size * size)
        yield np.flatnonzero(total), total[total > 0]

    def exchanged(
        self, batches: Batches, classes: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[Columns]:
        """Run an exchange pass on each group and yield its id and new class assignments."""
        step_size = 2 * bigrams.sum() / _STEP_SIZE_DIVISOR
        for group, cells, counts in self._rows(batches):
            local_classes = classes.copy()
            local_bigrams = bigrams.copy()
            starts = np.flatnonzero(
                run_start_mask(cells >> self.units.bit_length() + 1)
            )
            unit_totals = np.add.reduceat(counts, starts)
            is_step_start = run_start_mask(
                (np.cumsum(unit_totals) - unit_totals) // step_size
            ) | (unit_totals >= step_size)
            is_step_start[::_STEP_UNITS] = True
            for start, stop in pairwise([*starts[is_step_start], len(cells)]):
                neighbours = *self._split(cells[start:stop], group), counts[start:stop]
                _run_exchange_step(neighbours, local_classes, local_bigrams)
            yield [group], [compress_ints(local_classes[group :: self.teams])]


def _build_context_table(
    rows: DataFrame, sequences: Callable, layout: _ContextLayout
) -> DataFrame:
    """Count all bigrams. With few groups, use a salted two-stage aggregation to use all cores."""
    partial_counts = map_batches(
        rows, lambda batches: map(layout.counted, sequences(batches)), _CONTEXTS_SCHEMA
    )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return layout.summed(batches)

    num_salts = -(-get_shuffle_partitions(rows.sparkSession) // layout.teams)
    if num_salts > 1:
        partial_counts = partial_counts.withColumn(
            "share", pmod(crc32("cells"), lit(num_salts))
        )
        partial_counts = partial_counts.groupBy("team", "share").applyInArrow(
            merge_counts, _CONTEXTS_SCHEMA
        )
    return materialize_as_table(
        partial_counts.groupBy("team").applyInArrow(merge_counts, _CONTEXTS_SCHEMA)
    )


def exchange_classes(
    rows: DataFrame,
    sequences: Callable[[Batches], Iterator[np.ndarray]],
    num_units: int,
    num_tokens: int,
    size: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units into ``size`` classes and return the assignments and class bigram counts.

    ``sequences`` converts rows into unit sequences, ``num_tokens`` long in total, with a boundary
    after each text. Half of the groups are updated per iteration. They do not see each other's
    updates, so the state with the highest likelihood is kept.
    """
    layout = _ContextLayout(
        num_units, max(_MIN_UNIT_GROUPS, num_tokens // _TEAM_TOKENS)
    )
    contexts = _build_context_table(rows, sequences, layout)

    def build_state(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        broadcast = shared(rows.sparkSession, classes)
        schema = "pair int, count double"
        partial_counts = map_batches(
            contexts, lambda b: layout.class_bigrams(b, broadcast.value, size), schema
        )
        pair, counts = partial_counts.groupBy("pair").sum("count").toArrow().columns
        broadcast.unpersist()
        bigrams = np.bincount(pair.to_numpy(), counts.to_numpy(), size * size)
        return classes, bigrams.reshape(size, size)

    def reassign_classes(
        parity: int, state: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        groups = contexts.filter(col("team") % 2 == parity)
        broadcast = shared(rows.sparkSession, state)
        schema = "team int, classes binary"
        result = state[0].copy()
        updates = map_batches(
            groups, lambda b: layout.exchanged(b, *broadcast.value), schema
        )
        for group, classes in zip(*updates.toArrow().columns):
            result[group.as_py() :: layout.teams] = decompress_ints(classes)
        broadcast.unpersist()
        return result

    initial_classes = np.zeros(num_units, np.min_scalar_type(size - 1))
    initial_classes[1:] = np.resize(
        np.arange(1, size).astype(initial_classes.dtype), num_units - 1
    )
    best = state = build_state(initial_classes)
    for iteration in range(2 * passes):
        state = build_state(reassign_classes(iteration % 2, state))
        best = max(best, state, key=lambda state: log_likelihood(state[1]))
    return best
