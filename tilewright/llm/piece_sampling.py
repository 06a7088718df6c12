"""Encodes each text as several distinct sampled SentencePiece segmentations, and decodes them.

Uses the Gumbel-top-k trick: if each segmentation's key is its log probability plus Gumbel noise,
the k largest keys give a sample without replacement (Kool et al., 2019). A* search finds them
without enumerating the rest. Its agenda holds lattice branches, each prioritized by the maximum key
of its paths, which is itself a Gumbel variate and can be sampled up front. The best branch is
expanded to the end of the text, and the alternative branches along that path are pushed onto the
agenda with their keys truncated at the path's key.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from tilewright.functions.ragged import members, offsets, spread, concat_blocks
from tilewright.llm.arrays import GOLDEN_RATIO_64, mixed, run_start_mask
from tilewright.llm.batches import (
    Columns,
    to_list_array,
    quote_identifier,
    shared,
    with_text_columns,
)
from tilewright.llm.piece_lattice import END, Lattice, PieceVocabulary
from tilewright.llm.words import pad_texts

SEGMENTATION_SCHEMA = (
    "ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
)
_FIELDS = [field.split()[0] for field in SEGMENTATION_SCHEMA.split(", ")]
# Once a path's log probability has dropped by this much, later branches are pruned: together they
# hold less than 1e-12 of the probability mass of the earlier ones.
_PRUNING_MARGIN = 28.0
_NO_EDGE = -1


class _Branches(NamedTuple):
    """Sets of paths that follow an earlier ``sample`` up to ``position``, then take ``edge``."""

    text: np.ndarray
    key: np.ndarray
    log_prob: np.ndarray
    sample: np.ndarray
    position: np.ndarray
    edge: np.ndarray

    @property
    def first_free(self) -> np.ndarray:
        """The first position at which a branch's paths may diverge. Root branches have no edge."""
        return self.position + (self.edge != _NO_EDGE)

    def take(self, rows: np.ndarray) -> "_Branches":
        return _Branches(*(column[rows] for column in self))


class _BatchedAStarSearch:
    """Vectorized A* search over all texts in a lattice, randomized by hashing seed and position."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray):
        self._lattice, self._seeds = lattice, seeds
        self._begins = lattice.text_bounds[:-1]
        self._ends = lattice.text_bounds[1:]
        # For each sample, the edge that starts at each byte offset of the texts.
        self._paths: list[np.ndarray] = []
        text = np.arange(len(seeds))
        unset = np.full(len(seeds), _NO_EDGE)
        key = self._gumbel(text, self._begins, np.zeros_like(text))
        self._agenda = _Branches(
            text, key, np.zeros(len(text)), unset, self._begins, unset
        )

    def _streams(self, stream_id: int) -> np.ndarray:
        """Return each text's base RNG counter, to which byte positions are added before hashing."""
        stream = mixed(self._seeds + np.uint64(2 * len(self._paths) + stream_id))
        return stream - self._begins.view(np.uint64)

    @staticmethod
    def _uniform(counter: np.ndarray) -> np.ndarray:
        return (
            (mixed(counter * GOLDEN_RATIO_64) >> np.uint64(12)).view(np.int64) + 0.5
        ) * 2.0**-52

    def _gumbel(
        self, text: np.ndarray, position: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        offset = position + (length.astype(np.int64) << 40)
        return -np.log(
            -np.log(self._uniform(self._streams(0)[text] + offset.view(np.uint64)))
        )

    def _pop(self) -> _Branches:
        """Pop the branch with the largest key for each text from the agenda."""
        max_keys = np.full(len(self._seeds), -np.inf)
        np.maximum.at(max_keys, self._agenda.text, self._agenda.key)
        top = np.flatnonzero(self._agenda.key == max_keys[self._agenda.text])
        top = top[np.argsort(self._agenda.text[top], kind="stable")]
        top = top[run_start_mask(self._agenda.text[top])]
        remaining = np.delete(np.arange(len(self._agenda.text)), top)
        popped, self._agenda = self._agenda.take(top), self._agenda.take(remaining)
        return popped

    def _follow(self, branches: _Branches) -> np.ndarray:
        """Build each branch's maximum-key path by copying its prefix and sampling the rest."""
        lattice = self._lattice
        path = np.full(lattice.text_bounds[-1], _NO_EDGE, np.int32)
        for sample_idx, parent_path in enumerate(self._paths):
            child = branches.take(branches.sample == sample_idx)
            _, prefix = spread(
                self._begins[child.text], child.position - self._begins[child.text]
            )
            path[prefix] = parent_path[prefix]
        forks = branches.take(branches.edge != _NO_EDGE)
        path[forks.position] = forks.edge

        # Words are independent, so sample the rest of the current word and all later ones together.
        start = np.searchsorted(lattice.word_starts, branches.first_free)
        stop = np.searchsorted(lattice.word_starts, self._ends[branches.text])
        branch, word = spread(start, stop - start)
        stream = self._streams(1)[np.append(forks.text, branches.text[branch])]
        position = np.append(
            forks.position + lattice.length[forks.edge], lattice.word_starts[word]
        )
        node = np.append(lattice.target[forks.edge], lattice.word_nodes[word])
        while len(active := np.flatnonzero(node != END)):
            stream = stream[active]
            position = position[active]
            uniform = self._uniform(stream + position.view(np.uint64))
            path[position] = edge = lattice.drawn_edges(node[active], uniform)
            node = lattice.target[edge]
            position = position + lattice.length[edge]
        return path

    def _push_passed(
        self, branches: _Branches, steps: np.ndarray, cum_nll: np.ndarray
    ) -> None:
        """Push the edges the latest path did not take after its branch point onto the agenda."""
        lattice, path = self._lattice, self._paths[-1]
        start = np.searchsorted(steps, branches.first_free)
        stop = np.searchsorted(steps, self._ends[branches.text])
        stop = np.minimum(
            stop, np.searchsorted(cum_nll, cum_nll[start] + _PRUNING_MARGIN)
        )
        branch, step = spread(start, stop - start)
        source_idx, edge = members(
            lattice.edge_bounds, lattice.source[path[steps[step]]]
        )
        not_taken = edge != path[steps[step]][source_idx]
        branch = branch[source_idx[not_taken]]
        step = step[source_idx[not_taken]]
        edge = edge[not_taken]

        text = branches.text[branch]
        position = steps[step]
        log_prob_delta = cum_nll[start[branch]] - cum_nll[step]
        log_prob = branches.log_prob[branch] + log_prob_delta + lattice.log_chance[edge]
        untruncated_key = log_prob + self._gumbel(text, position, lattice.length[edge])
        key = -np.logaddexp(-branches.key[branch], -untruncated_key)
        new_branches = (
            text,
            key,
            log_prob,
            np.full_like(text, len(self._paths) - 1),
            position,
            edge,
        )
        self._agenda = _Branches(*concat_blocks([self._agenda, new_branches]))

    def samples(
        self, count: int
    ) -> Iterator[tuple[np.ndarray, pa.ListArray, np.ndarray]]:
        """Yield ``count`` rounds of (text index, ids, log probability) for texts with paths left."""
        for _ in range(count):
            branches = self._pop()
            self._paths.append(self._follow(branches))
            steps = np.flatnonzero(self._paths[-1] != _NO_EDGE)
            edges = self._paths[-1][steps]
            cum_nll = np.append(0, -np.cumsum(self._lattice.log_chance[edges]))
            self._push_passed(branches, steps, cum_nll)
            start, stop = np.searchsorted(steps, [self._begins, self._ends])[
                :, branches.text
            ]
            ids = pa.ListArray.from_arrays(
                offsets(stop - start), self._lattice.piece[edges]
            )
            yield branches.text, ids, cum_nll[start] - cum_nll[stop]

    def next_keys(self) -> np.ndarray:
        """Pop the largest remaining key for each text, or return -inf where there is none."""
        keys = np.full(len(self._seeds), -np.inf)
        branches = self._pop()
        keys[branches.text] = branches.key
        return keys


def _log_inclusion_prob(margin: np.ndarray) -> np.ndarray:
    """Return log P(log_prob + Gumbel noise > threshold), given margin = log_prob - threshold."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )


def _sample_batch(
    vocabulary: PieceVocabulary,
    texts: pa.Array,
    seeds: np.ndarray,
    samples: int,
    power: float,
) -> pa.ListArray:
    search = _BatchedAStarSearch(Lattice(vocabulary, texts, power), seeds)
    text, ids, log_prob = zip(*search.samples(samples))
    order = np.argsort(np.concatenate(text), kind="stable")
    text = np.concatenate(text)[order]
    log_prob = np.concatenate(log_prob)[order]
    ids = pa.concat_arrays(ids).take(order)
    log_inclusion = _log_inclusion_prob(log_prob - search.next_keys()[text])
    round_trip = pc.equal(vocabulary.decode(ids), pad_texts(texts).take(text))
    segmentations = pa.StructArray.from_arrays(
        [ids, log_prob, log_inclusion, round_trip], _FIELDS
    )
    return to_list_array(text, segmentations, len(texts))


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 2,
    power: float = 1.0,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``segmentations``: distinct sampled tokenizations of the full ``text``, in sample order.

    Each has its piece ``ids``, its ``log_prob`` among all segmentations, its ``log_inclusion``, and
    ``round_trip``: whether the ids decode to the text. Weighting samples by
    exp(log_prob - log_inclusion) gives unbiased estimates over all segmentations. A ``power`` below
    1 flattens the distribution. ``model_file`` is read only on the driver.

    A row's samples depend only on its text, its nullable ``key`` column and ``seed``, so duplicate
    rows and task retries give identical results. A text with fewer than ``samples`` segmentations
    returns all of them, and a null or empty text returns one with no ids. An existing
    ``segmentations`` column is replaced and all others pass through. Empty input gives empty output.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    vocabulary_bc = shared(docs.sparkSession, PieceVocabulary(model_file))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        return [
            _sample_batch(vocabulary_bc.value, batch["text"], seeds, samples, power)
        ]

    schema = f"segmentations array<struct<{SEGMENTATION_SCHEMA}>>"
    return with_text_columns(
        docs, encode_batch, schema, seed=xxhash64(lit(seed), quote_identifier(key))
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode the piece id arrays in ``ids_col`` into ``text_col``, replacing it if it exists.

    Null arrays decode to null. Null, control and unknown ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    vocabulary_bc = shared(df.sparkSession, PieceVocabulary(model_file))

    @arrow_udf("binary")
    def decode(pieces: pa.Array) -> pa.Array:
        return vocabulary_bc.value.decode(pieces).cast(pa.binary())

    return df.withColumn(
        text_col, make_valid_utf8(decode(quote_identifier(ids_col)).cast("string"))
    )
