"""SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tilewright.functions.ragged import indices_to_mask, offsets, stable_argsort
from tilewright.llm.arrays import binary_array, unpack_binary_array
from tilewright.llm.words import SPACE, pad_texts

# The symbol SentencePiece uses for a space inside a piece.
_SPACE_MARK = "▁"
# A model is assumed to be lossless if normalizing this text only adds a leading space.
_PROBE_TEXT = "  A\tﬁ ① e\u0301\n "
# Log probabilities are rounded to multiples of this step so that sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-26

END = 0


class PieceVocabulary:
    """The pieces of a lossless SentencePiece model with byte fallback, and their log weights.

    Unigram model scores are log probabilities. BPE model scores are merge ranks, which are
    converted to probabilities using Zipf's law.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.get_piece_size()))
        self.byte_pieces = np.flatnonzero(model.is_byte(ids))
        predicates = model.is_byte, model.is_control, model.is_unknown, model.is_unused
        is_special = np.any([predicate(ids) for predicate in predicates], axis=0)
        piece_bytes = [
            piece.replace(_SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
        ]
        piece_to_id = {piece_bytes[i]: i for i in np.flatnonzero(~is_special)}
        is_lossless = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARK
        )
        splits_on_spaces = all(b" " not in piece.lstrip(b" ") for piece in piece_to_id)
        if not (is_lossless and splits_on_spaces and len(self.byte_pieces) == 256):
            raise ValueError(
                "the model must be lossless, split at spaces and have byte fallback"
            )

        id_to_bytes = {i: piece for piece, i in piece_to_id.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self.byte_pieces)}
        self._texts = pa.array(
            [id_to_bytes.get(i, b"") for i in ids], pa.large_binary()
        )
        self.weights = self._log_weights(
            np.array(model.get_score(ids)), list(piece_to_id.values())
        )

        # Build a trie: transition i, encoded as 256 * state + byte, leads to state i + 1.
        prefixes = sorted(
            {piece[: i + 1] for piece in piece_to_id for i in range(len(piece))}
        )
        state = {prefix: i for i, prefix in enumerate([b"", *prefixes])}
        self.transitions = pd.Index(
            [256 * state[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self.piece_of_state = np.array(
            [piece_to_id.get(prefix, -1) for prefix in state]
        )

    @staticmethod
    def _log_weights(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(zipf / zipf.sum())
        weights = np.full(len(scores), scores[normal_ids].min())
        weights[normal_ids] = scores[normal_ids]
        return weights

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping control, unknown and null ids."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        pieces = self._texts.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._texts)))
        )
        data, piece_bounds = unpack_binary_array(pieces)
        texts = binary_array(
            data, piece_bounds[offsets(ids.value_lengths().fill_null(0))]
        )
        unprefixed = pc.binary_replace_slice(texts, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)
        return pc.if_else(ids.is_valid(), texts, None)


def _match_pieces(
    vocabulary: PieceVocabulary, data: np.ndarray, remaining: np.ndarray
) -> list[tuple]:
    """Return (byte length, positions, piece ids) matches; ``remaining`` is bytes left in a word."""
    is_char_start = data & 0xC0 != 0x80
    pos = np.flatnonzero(is_char_start)
    char_idx = np.cumsum(is_char_start) - 1
    widths = np.diff(pos, append=len(data))
    needs_byte_fallback = np.ones(len(pos), bool)
    matches = []
    state = np.zeros(len(pos), np.int64)
    length = 0
    while len(pos):
        state = vocabulary.transitions.get_indexer(256 * state + data[pos + length]) + 1
        length += 1
        piece = vocabulary.piece_of_state[state]
        matched = np.flatnonzero(piece >= 0)
        matches.append((length, pos[matched], piece[matched]))
        start_chars = char_idx[pos[matched]]
        needs_byte_fallback[start_chars[widths[start_chars] == length]] = False
        active = np.flatnonzero((state > 0) & (remaining[pos] > length))
        pos, state = pos[active], state[active]
    pos = np.flatnonzero(needs_byte_fallback[char_idx])
    return [*matches, (1, pos, vocabulary.byte_pieces[data[pos]])]


class Lattice:
    """All segmentations of a batch of texts, weighted by piece probabilities raised to ``power``.

    Pieces never cross word boundaries, so each distinct word has one small lattice shared by all
    its occurrences. A node is a byte position in such a word, or ``END``. Its outgoing edges start
    at ``edge_bounds[node]``, and ``log_chance`` is an edge's log probability conditional on its
    source node. ``word_starts``, ``word_nodes`` and ``text_bounds`` map the words to their byte
    offsets in the texts.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, power: float):
        prefixed = pad_texts(texts, before=b" ")
        prefixed = pc.if_else(pc.equal(pc.binary_length(prefixed), 1), b"", prefixed)
        data, self.text_bounds = unpack_binary_array(prefixed)
        is_space = data == SPACE
        is_word_start = is_space & np.diff(is_space, prepend=False)
        is_word_start[self.text_bounds[self.text_bounds < len(data)]] = True
        self.word_starts = np.flatnonzero(is_word_start)
        words = binary_array(
            data, np.append(self.word_starts, len(data))
        ).dictionary_encode()

        # Number nodes by distance from the end of the word, so edges always point to lower ids.
        data, bounds = unpack_binary_array(words.dictionary)
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        matches = _match_pieces(vocabulary, data, remaining)
        starts = np.flatnonzero(
            indices_to_mask(np.concatenate([pos for _, pos, _ in matches]), len(data))
        )
        node = np.zeros(len(data) + 1, np.int64)
        node[starts[stable_argsort(remaining[starts])]] = np.arange(1, len(starts) + 1)
        self.word_nodes = node[bounds[:-1]][words.indices.to_numpy()]
        self._add_edges(matches, node, remaining)
        layer_bounds = 1 + np.cumsum(np.bincount(remaining[starts]))
        self._add_chances(power * vocabulary.weights[self.piece], layer_bounds)

    def _add_edges(
        self, matches: list[tuple], node: np.ndarray, remaining: np.ndarray
    ) -> None:
        sources = [node[pos] for _, pos, _ in matches]
        degrees = np.bincount(np.concatenate(sources), minlength=1)
        self.edge_bounds = offsets(degrees)
        self.source = np.repeat(np.arange(len(degrees)), degrees)
        self.piece, self.length, self.target = np.empty((3, len(self.source)), np.int32)
        next_slot = self.edge_bounds.copy()
        for source, (length, pos, piece) in zip(sources, matches):
            edge = next_slot[source]
            next_slot[source] = edge + 1
            self.piece[edge], self.length[edge] = piece, length
            self.target[edge] = np.where(
                remaining[pos] > length, node[pos + length], END
            )

    def _add_chances(self, weights: np.ndarray, layer_bounds: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, one layer of nodes at a time."""
        log_beta = np.zeros(len(self.edge_bounds) - 1)
        for start, stop in zip(layer_bounds, layer_bounds[1:]):
            edges = slice(self.edge_bounds[start], self.edge_bounds[stop])
            scores = weights[edges] + log_beta[self.target[edges]]
            source = self.source[edges] - start
            maxima = np.full(stop - start, -np.inf)
            np.maximum.at(maxima, source, scores)
            log_beta[start:stop] = maxima + np.log(
                np.bincount(source, np.exp(scores - maxima[source]))
            )
        log_prob = weights + log_beta[self.target] - log_beta[self.source]
        self.log_chance = np.round(log_prob / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

        # Cumulative probability over each node's edges. The last edge absorbs any rounding error.
        self._cumulative = np.exp(log_prob)
        self._cumulative[self.edge_bounds[2:] - 1] = np.inf
        edge = self.edge_bounds[1:-1]
        while len(edge := edge[self._cumulative[edge] < np.inf] + 1):
            self._cumulative[edge] += self._cumulative[edge - 1]

    def drawn_edges(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by applying the inverse CDF to a uniform variate."""
        edge = self.edge_bounds[nodes]
        active = np.flatnonzero(uniform > self._cumulative[edge])
        while len(active):
            edge[active] = next_edge = edge[active] + 1
            active = active[uniform[active] > self._cumulative[next_edge]]
        return edge
