"""Detect license texts and notices in documents, including reflowed or lightly edited copies.

Templates are fingerprinted with winnowing (Schleimer et al., 2003) and stored in a broadcast
inverted index. Fingerprint hits on nearby diagonals form a candidate match, and a banded local
alignment around those diagonals measures template coverage.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tilewright.functions.ragged import concat_blocks
from tilewright.llm.arrays import HashIndex, distinct, run_start_mask
from tilewright.llm.batches import Columns, to_list_array, shared, with_text_columns
from tilewright.llm.license_templates import STANDARD_TEMPLATES
from tilewright.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: int, stop: int>>"
)
# The templates are broadcast, so their size is limited.
TEMPLATE_BYTES = 16 << 20

# Any _GRAM + _WINNOWED - 1 consecutive template words contain at least one fingerprint.
_GRAM, _WINNOWED = 3, 4
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Each alignment cell is a packed integer: the score and matched word count in these units, and the
# start index in the low bits. The fields fit any span aligned to a maximum-length template.
_SCORE, _MATCHED = 1 << 40, 1 << 20
_MAX_WORDS = _MATCHED // 4


class _Alignment(NamedTuple):
    """A local alignment with ``matched`` template words in the word range ``[first, stop)``."""

    score: int
    matched: int
    first: int
    stop: int


def winnow(hashes: np.ndarray, window: int = _WINNOWED) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window.

    Inputs too short to guarantee two fingerprints keep every position, so that a single edit
    cannot prevent a match.
    """
    if len(hashes) < 2 * (window + _GRAM):
        return np.arange(len(hashes))
    offset_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
    return distinct(np.arange(window - 1, len(hashes)) - offset_from_right)


def banded_alignment(
    template: Sequence, text: Sequence, low: int, high: int
) -> _Alignment:
    """Return the best local alignment, restricting template word i to text words i+low to i+high.

    Each row of the band is vectorized, with horizontal gaps computed as a running maximum.
    """
    text, positions = np.asarray(text), np.arange(len(text))
    row = np.zeros(len(text) + 1, np.int64)
    gap_scores = positions * _GAP * _SCORE
    best = stop = 0
    for i in range(max(-high, 0), min(len(text) - low, len(template))):
        band = slice(max(i + low, 0), min(i + high + 1, len(text)))
        diagonal, above = row[band], row[1:][band]
        match_cells = np.maximum(diagonal, positions[band]) + (
            _MATCH * _SCORE + _MATCHED
        )
        cells = np.where(
            text[band] == template[i], match_cells, diagonal + _MISMATCH * _SCORE
        )
        cells = np.maximum(cells, above + _GAP * _SCORE)
        cells = np.maximum.accumulate(cells - gap_scores[band]) + gap_scores[band]
        above[:] = np.where(cells >= _SCORE, cells, 0)
        if above[max_idx := above.argmax()] > best:
            best = int(above[max_idx])
            stop = band.start + int(max_idx) + 1
    return _Alignment(best // _SCORE, *divmod(best % _SCORE, _MATCHED), stop)


class _TemplateIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[tuple[str, str]], coverage: float):
        self._licenses = pa.array([name for name, _ in templates], pa.string())
        self._coverage = coverage
        words = TokenizedTexts(
            pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC_TABLE
        )
        if (
            not templates
            or not _GRAM <= words.counts.min() <= words.counts.max() <= _MAX_WORDS
        ):
            raise ValueError(f"templates need {_GRAM} to {_MAX_WORDS} words each")
        if len(words.data) > TEMPLATE_BYTES:
            raise ValueError(f"templates must fit in {TEMPLATE_BYTES} bytes")
        self._words = np.split(words.hashes, words.bounds[1:-1])
        self._lengths = words.counts

        def build_postings(template_id: int) -> tuple[np.ndarray, ...]:
            starts = np.arange(
                words.bounds[template_id], words.bounds[template_id + 1] - _GRAM + 1
            )
            hashes = words.phrase_hashes(starts, _GRAM)
            positions = winnow(hashes)
            return hashes[positions], np.full(len(positions), template_id), positions

        hashes, template_ids, positions = concat_blocks(
            map(build_postings, range(len(templates)))
        )
        order = np.argsort(hashes)
        self._index = HashIndex(hashes[order])
        self._template = template_ids[order]
        self._place = positions[order]
        # The allowed number of missing words also bounds how far a match drifts from its diagonal.
        self._slack = np.ceil((1 - coverage) * words.counts).astype(np.int64) + 1
        self._least_hits = np.bincount(template_ids) * coverage**_GRAM / 4

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Return (text id, template id, diagonal) for each cluster of diagonals with enough hits.

        The diagonal is the word offset at which the template would start.
        """
        starts = words.windows(_GRAM)
        probe, entry = self._index.matches(words.phrase_hashes(starts, _GRAM))
        hits = (
            words.text_of[starts[probe]],
            self._template[entry],
            starts[probe] - self._place[entry],
        )
        text_ids, template_ids, diagonals = np.stack(hits)[:, np.lexsort(hits[::-1])]
        exceeds_slack = (
            np.diff(diagonals, prepend=diagonals[:1]) > self._slack[template_ids]
        )
        cluster_starts = np.flatnonzero(
            run_start_mask(text_ids) | run_start_mask(template_ids) | exceeds_slack
        )
        sizes = np.diff(cluster_starts, append=len(text_ids))
        median_idx = (cluster_starts + sizes // 2)[
            sizes >= self._least_hits[template_ids[cluster_starts]]
        ]
        return zip(
            text_ids[median_idx].tolist(),
            template_ids[median_idx].tolist(),
            diagonals[median_idx].tolist(),
        )

    def _aligned(
        self, words: TokenizedTexts, text_id: int, template_id: int, diagonal: int
    ) -> _Alignment:
        template = self._words[template_id]
        slack = int(self._slack[template_id])
        window_start = max(diagonal - slack, int(words.bounds[text_id]))
        window_stop = min(
            diagonal + len(template) + slack, int(words.bounds[text_id + 1])
        )
        start = max(diagonal, window_start)
        stop = min(diagonal + len(template), window_stop)
        if np.array_equal(words.hashes[start:stop], template):
            return _Alignment(_MATCH * len(template), len(template), start, stop)
        band = diagonal - slack - window_start, diagonal + slack - window_start
        match = banded_alignment(
            template, words.hashes[window_start:window_stop], *band
        )
        return match._replace(
            first=match.first + window_start, stop=match.stop + window_start
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return the license matches in each text, keeping the best of any that mostly overlap."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        candidates = []
        for text_id, template_id, diagonal in self._candidates(words):
            match = self._aligned(words, text_id, template_id, diagonal)
            length = self._lengths[template_id]
            if match.matched >= self._coverage * length:
                score = match.score + _GAP * (length - match.matched)
                candidates.append(
                    (-score, match.first, match.stop, match.matched, template_id)
                )
        is_covered = np.zeros(len(words), bool)
        selected = []
        for _, start, stop, matched, template_id in sorted(candidates):
            if is_covered[start:stop].mean() < 0.5:
                is_covered[start:stop] = True
                selected.append((start, stop, matched, template_id))
        start, stop, matched, template_id = (
            np.array(sorted(selected), np.int64).reshape(-1, 4).T
        )
        coverage = matched / self._lengths[template_id]
        span = words.character_spans(start, stop)
        fields = self._licenses.take(template_id), coverage, *span
        matches = pa.StructArray.from_arrays(
            fields, ["license", "coverage", "start", "stop"]
        )
        return [to_list_array(words.text_of[start], matches, len(texts))]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    coverage: float = 0.85,
) -> DataFrame:
    """Add a ``licenses`` column listing every template match in the full ``text``.

    Templates are (license name, template text) pairs. Each match has a ``license``, a ``coverage``
    and a ``[start, stop)`` span in code points. Coverage is the fraction of template words found in
    order and is at least the ``coverage`` argument. Matching ignores case, punctuation and line
    breaks. If several templates match a span equally well, the first is reported.

    Rows are scanned independently, without a shuffle. Null and empty texts produce an empty list.
    An existing ``licenses`` column is replaced and all other columns pass through. Empty input
    produces empty output.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    index = shared(docs.sparkSession, _TemplateIndex(templates, coverage))
    return with_text_columns(
        docs, lambda batch: index.value.scan(batch["text"]), _MATCHES_SCHEMA
    )
