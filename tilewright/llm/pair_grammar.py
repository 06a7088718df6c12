"""Re-Pair grammar compression (Larsson and Moffat, 1999) for sequences of ids.

Frequent adjacent pairs are repeatedly replaced with new symbols. Each pass replaces many distinct
pairs at once, resolving overlaps in favor of the more frequent pair. Every rule stores its expanded
length, so any range can be decoded without decompressing the whole sequence.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tilewright.functions.ragged import offsets
from tilewright.llm.arrays import mixed, run_start_mask, sort_with_indices

# Storing a rule costs about three symbols, so it only saves space with four or more uses.
MIN_PAIR_COUNT = 4
# The first pass defers pairs below this count to later passes, where better rules may form.
_INITIAL_MIN_PAIR_COUNT = 16
# Sentinel priorities for pairs too rare for this pass (_LATER) or for any pass (_NEVER).
_LATER, _NEVER = -1, -2


def _alternating_mask(positions: np.ndarray) -> np.ndarray:
    """Return a mask of every other position in each consecutive run, starting with the first."""
    run_starts = np.where(
        run_start_mask(positions - np.arange(len(positions))), positions, 0
    )
    return (positions - np.maximum.accumulate(run_starts)) & 1 == 0


def _find_replaceable_pairs(
    sequence: np.ndarray, active: np.ndarray, n_symbols: int, min_count: int
) -> tuple[np.ndarray, ...]:
    """Find frequent, non-overlapping pairs to replace in this pass.

    Return their positions, the rule id for each, the new rules and the next active positions.

    Only pairs at ``active`` positions are counted. A pair below ``MIN_PAIR_COUNT`` cannot become
    frequent through later replacements, so its position is dropped. The remaining positions are
    reindexed for the next pass.
    """
    left = sequence[active].astype(np.int64)
    right = sequence[1:][active]
    pairs, order = sort_with_indices(left * n_symbols + right)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    pairs = pairs[run_starts]
    counts = np.diff(run_starts, append=len(active))
    usable_counts = counts.copy()
    same_symbol_idx = np.flatnonzero(left == right)
    overlapping = left[same_symbol_idx[~_alternating_mask(active[same_symbol_idx])]]
    np.subtract.at(
        usable_counts, np.searchsorted(pairs, overlapping * (n_symbols + 1)), 1
    )
    frequent = np.flatnonzero(usable_counts >= min_count)
    # Break ties by hash. Symbol order could limit a repeated passage to one replacement per pass.
    tiebreakers = (mixed(pairs[frequent].view(np.uint64)) >> np.uint64(32)).view(
        np.int64
    )
    frequent = frequent[
        np.argsort(usable_counts[frequent] << 32 | tiebreakers, kind="stable")
    ]
    rank = np.where(usable_counts < MIN_PAIR_COUNT, np.int32(_NEVER), np.int32(_LATER))
    rank[frequent], priority = np.arange(len(frequent)), np.empty(len(active), np.int32)
    priority[order] = np.repeat(rank, counts)

    is_selected = priority >= 0
    is_disjoint = np.diff(active) > 1
    is_selected[1:] &= is_disjoint | (priority[1:] >= priority[:-1])
    is_selected[:-1] &= is_disjoint | (priority[:-1] >= priority[1:])
    selected = np.flatnonzero(is_selected)
    # Adjacent pairs can both be selected only in a run of one symbol. Keep every other pair there.
    selected = selected[_alternating_mask(active[selected])]
    is_used = np.bincount(priority[selected], minlength=len(frequent)) >= MIN_PAIR_COUNT
    selected = selected[is_used[priority[selected]]]
    rules = np.column_stack(np.divmod(pairs[frequent[is_used]], n_symbols))
    is_replaced = np.zeros(len(active), bool)
    is_replaced[selected] = True
    remaining = np.flatnonzero((priority != _NEVER) & ~is_replaced)
    next_active = active[remaining] - np.cumsum(is_replaced, dtype=np.int32)[remaining]
    return (
        active[selected],
        (np.cumsum(is_used) - 1)[priority[selected]],
        rules,
        next_active,
    )


@dataclass(frozen=True)
class PairGrammar:
    """A compressed id sequence and the grammar needed to decode it.

    A symbol s below ``len(alphabet)`` is a terminal for the id ``alphabet[s]``. Higher symbols are
    nonterminals defined by ``rules``, with their expanded lengths in ``lengths``.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "PairGrammar":
        """Compress vocabulary ids until no pair can be replaced ``MIN_PAIR_COUNT`` times."""
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
        lengths = np.ones(len(alphabet), np.int64)
        rules = [np.zeros((0, 2), np.int64)]
        min_count = _INITIAL_MIN_PAIR_COUNT
        active = np.arange(len(sequence) - 1)
        while len(active):
            positions, rule_ids, new_rules, active = _find_replaceable_pairs(
                sequence, active, len(lengths), min_count
            )
            sequence[positions] = len(lengths) + rule_ids
            sequence = np.delete(sequence, positions + 1)
            rules.append(new_rules)
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            min_count = MIN_PAIR_COUNT
        return cls(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.append(
            np.ones(len(self.alphabet), np.int64), self.lengths.astype(np.int64)
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return offsets(self._symbol_lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is not within {len(self)} ids")
        start_idx = np.searchsorted(self._starts, start, "right") - 1
        stop_idx = np.searchsorted(self._starts, stop)
        base_offset = self._starts[start_idx]
        symbols = self.sequence[start_idx:stop_idx]
        positions = self._starts[start_idx:stop_idx] - base_offset
        result = np.empty(self._starts[stop_idx] - base_offset, np.int64)
        while len(symbols):
            result[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.alphabet))
            rule_ids = symbols[nonterminal_idx].astype(np.int64) - len(self.alphabet)
            positions = positions[nonterminal_idx]
            left, right = self.rules.take(rule_ids, axis=0).T
            symbols = np.append(left, right)
            positions = np.append(positions, positions + self._symbol_lengths[left])
        return self.alphabet.astype("<u4")[
            result[start - base_offset : stop - base_offset]
        ]
