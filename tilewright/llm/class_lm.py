"""Scores texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Both factors add ``SMOOTHING`` to every count, and each class reserves one pseudocount for unknown
words. Every word that meets a minimum count is its own clustering unit, with no cap on vocabulary
size. All other words, including unknown ones, are pooled by suffix and each pool is clustered as
one unit, but emission probabilities still use each word's own corpus count.

Words are identified by 64-bit hashes. The counts and units of frequent words are broadcast. Those
of rare words, whose number grows with the corpus, stay in a table and are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
)

from tilewright.functions.ragged import offsets
from tilewright.llm.arrays import mixed
from tilewright.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    shared,
)
from tilewright.llm.word_classes import (
    BOUNDARY,
    exchange_classes,
    compress_ints,
    decompress_ints,
)
from tilewright.llm.words import LOWER_CASE_TABLE, TokenizedTexts
from tilewright.workspace import materialize_as_table

SMOOTHING = 0.5
# A word is frequent if it occurs at least once per this many tokens. This also caps their number.
FREQUENT_ONE_IN = 1 << 21

_END_TOKEN = 0
_NUM_POOLS = 512
_SUFFIX_BYTES = 3
_COUNT_SLICE_BYTES = 6 << 20
_SEQUENCE_SLICE_BYTES = 2 << 20
# Rare words are numbered within this many hash buckets to avoid sorting them all in one task.
_NUM_GROUPS = 1024


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, suffix pools and per-text token counts, adding an end token per text."""
    words = TokenizedTexts(texts, LOWER_CASE_TABLE)
    suffix_sizes = np.minimum(words.sizes, _SUFFIX_BYTES)
    pools = mixed(
        words.bytes_at(words.starts[1:] - 1 - suffix_sizes, suffix_sizes)
    ) % np.uint64(_NUM_POOLS)
    columns = words.hashes.view(np.int64), pools.view(np.int64)
    return (
        *(np.insert(column, words.bounds[1:], _END_TOKEN) for column in columns),
        words.counts + 1,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return ``word``, ``pool`` and ``count`` for every distinct token."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens, pools, _ = _tokenize(batch["text"])
        codes, words = pd.factorize(tokens)
        word_pools = np.empty(len(words), np.int32)
        word_pools[codes] = pools
        return words, word_pools, np.bincount(codes)

    counts = map_texts(
        texts, count_batch, "word long, pool int, count long", _COUNT_SLICE_BYTES
    )
    return counts.groupBy("word").agg(
        F.min("pool").alias("pool"), F.sum("count").alias("count")
    )


class _Lexicon:
    """Vocabulary of the end token followed by the frequent words in descending count order.

    Unit IDs cover the individually clustered frequent words, then the pools, then rare words.
    """

    def __init__(self, frequent_words: pa.Table, num_texts: int, min_count: int):
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self._words = pd.Index(np.append(_END_TOKEN, frequent_words["word"].to_numpy()))
        self.counts = np.append(num_texts, frequent_words["count"].to_numpy())
        self.own_units = 1 + int((self.counts[1:] >= min_count).sum())

    def look_up(
        self, tokens: np.ndarray, pools: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank and unit, or -1 and its pool's unit if it is not frequent."""
        rank = self._words.get_indexer(tokens)
        return rank, np.where(
            (rank >= 0) & (rank < self.own_units), rank, self.own_units + pools
        )


def _assign_rare_units(
    rare_words: DataFrame, first: int, min_count: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign unit IDs, starting at ``first``, to rare words seen at least ``min_count`` times.

    Returns a table of ``word``, ``count`` and ``unit`` (null if pooled), and a mask of which IDs
    from ``first`` onward are in use.
    """
    rare_words = rare_words.select("word", "count")
    is_unpooled = col("count") >= min_count
    bucket = pmod("word", lit(_NUM_GROUPS))
    rank = (
        row_number().over(Window.partitionBy(bucket).orderBy(desc("count"), "word")) - 1
    )
    unpooled = rare_words.where(is_unpooled).withColumn(
        "unit", first + rank.cast("long") * _NUM_GROUPS + bucket
    )
    table = materialize_as_table(
        unpooled.unionByName(rare_words.where(~is_unpooled), allowMissingColumns=True)
    )
    buckets, sizes = table.where(is_unpooled).groupBy(bucket).count().toArrow().columns
    sizes = np.bincount(buckets.to_numpy(), sizes.to_numpy(), _NUM_GROUPS)
    return table, (np.arange(sizes.max())[:, None] < sizes).ravel()


def _collect_unpooled_units() -> Column:
    """Collect the position (``place``) and ``unit`` of a row's unpooled rare words."""
    return collect_list(when(col("unit").isNotNull(), struct("place", "unit"))).alias(
        "own"
    )


def _encode_unit_slices(
    texts: DataFrame, lexicon: _Lexicon, rare_words: DataFrame
) -> DataFrame:
    """Encode each slice of texts as one row of unit IDs, to be read by ``_decode_unit_sequences``.

    ``units`` is one-based, with 0 marking a rare word. A rare word takes its unit from ``own`` if
    listed there, and otherwise from its pool.
    """
    lexicon_broadcast = shared(texts.sparkSession, lexicon)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokens, pools, _ = _tokenize(batch["text"])
        rank, unit = lexicon_broadcast.value.look_up(tokens, pools)
        is_rare = rank < 0
        return (
            [compress_ints(np.where(is_rare, 0, unit + 1))],
            [compress_ints(unit[is_rare])],
            [tokens[is_rare]],
        )

    schema = "units binary, pools binary, rare array<long>"
    slices = map_texts(texts, encode_batch, schema, _SEQUENCE_SLICE_BYTES)
    slices = materialize_as_table(
        slices.withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = slices.select("row", posexplode("rare").alias("place", "word"))
    unpooled = (
        rare_tokens.join(rare_words.where("unit IS NOT NULL"), "word")
        .groupBy("row")
        .agg(_collect_unpooled_units())
    )
    return slices.drop("rare").join(unpooled, "row", "left")


def _decode_unit_sequences(slices: Batches) -> Iterator[np.ndarray]:
    for batch in slices:
        for units, pools, unpooled in zip(batch["units"], batch["pools"], batch["own"]):
            units = decompress_ints(units) - 1
            rare_units = decompress_ints(pools)
            if unpooled.is_valid:
                positions, unpooled_units = unpooled.values.flatten()
                rare_units[positions.to_numpy()] = unpooled_units.to_numpy()
            units[units < 0] = rare_units
            yield units


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model with log10 probabilities.

    ``rare_words`` is a table; all other fields are held in memory.
    """

    rare_words: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    class_of_unit: np.ndarray
    log_transitions: np.ndarray
    log_class_totals: np.ndarray

    def classes_of(self, text: str) -> np.ndarray:
        """Return the class of each word in ``text``."""
        tokens, pools, _ = _tokenize(pa.array([text]))
        rank, units = self.lexicon.look_up(tokens, pools)
        if rare_tokens := np.unique(tokens[rank < 0]).tolist():
            predicate = (
                f"unit IS NOT NULL AND word IN ({', '.join(map(str, rare_tokens))})"
            )
            unit_by_word = dict(
                self.rare_words.where(predicate).select("word", "unit").collect()
            )
            units = np.array(
                [
                    unit_by_word.get(*pair)
                    for pair in zip(tokens.tolist(), units.tolist())
                ]
            )
        return self.class_of_unit[units[:-1]].astype(int)


def fit_class_model(
    docs: DataFrame, classes: int = 64, min_count: int = 3, passes: int = 3
) -> ClassModel:
    """Fit word classes and counts on the full ``text`` of every row in ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended; null text
    is treated as empty. Duplicate rows are all counted. Words seen at least ``min_count`` times
    are clustered individually. One of the ``classes`` is reserved for the end token. With empty
    input, all classes are equally likely and every word is unknown.
    """
    if classes < 2:
        raise ValueError("classes must be at least 2")
    texts = docs.selectExpr("string(text) AS text")
    words = materialize_as_table(_count_words(texts)).where(col("word") != _END_TOKEN)
    pool_stats = words.groupBy("pool").agg(
        count("*").alias("words"),
        count_if(col("count") < min_count).alias("pooled"),
        F.sum("count").alias("tokens"),
    )
    pool_stats = pool_stats.toArrow()
    num_texts = texts.count()
    num_tokens = int(pool_stats["tokens"].to_numpy().sum()) + num_texts
    is_frequent = col("count") >= num_tokens / FREQUENT_ONE_IN
    lexicon = _Lexicon(
        words.where(is_frequent).drop("pool").toArrow(), num_texts, min_count
    )
    rare_words, used_mask = _assign_rare_units(
        words.where(~is_frequent), lexicon.own_units + _NUM_POOLS, min_count
    )

    slices = _encode_unit_slices(texts, lexicon, rare_words)
    num_units = lexicon.own_units + _NUM_POOLS + len(used_mask)
    class_of_unit, bigrams = exchange_classes(
        slices, _decode_unit_sequences, num_units, num_tokens, classes, passes
    )
    frequent_classes, pool_classes, rare_classes = np.split(
        class_of_unit, np.cumsum([lexicon.own_units, _NUM_POOLS])
    )
    vocab_sizes = np.bincount(
        pool_classes[pool_stats["pool"].to_numpy()],
        pool_stats["pooled"].to_numpy(),
        classes,
    )
    vocab_sizes += np.bincount(
        np.append(frequent_classes, rare_classes[used_mask]), minlength=classes
    )
    vocab_sizes[np.arange(classes) != BOUNDARY] += 1
    smoothed = bigrams + SMOOTHING
    return ClassModel(
        rare_words=rare_words,
        train_tokens=num_tokens,
        distinct_tokens=int(pool_stats["words"].to_numpy().sum()) + (num_texts > 0),
        lexicon=lexicon,
        class_of_unit=class_of_unit,
        log_transitions=np.log10(smoothed / smoothed.sum(axis=1, keepdims=True)),
        log_class_totals=np.log10(bigrams.sum(axis=1) + SMOOTHING * vocab_sizes),
    )


def _compute_partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute partial scores per text, treating rare words as unknown and listing them in ``rare``.

    ``by_class`` excludes transitions to and from rare words. ``around`` holds three classes per
    rare word: the previous token's, its pool's and the next token's, with -1 for a rare neighbour.
    """
    frequent_and_pool_classes = model.class_of_unit[
        : model.lexicon.own_units + _NUM_POOLS
    ]
    lookup_broadcast = shared(
        docs.sparkSession, (model.lexicon, frequent_and_pool_classes)
    )
    transition_scores = model.log_transitions - model.log_class_totals

    def score_batch(batch: pa.RecordBatch) -> Columns:
        lexicon, class_of_unit = lookup_broadcast.value
        tokens, pools, token_counts = _tokenize(batch["text"])
        rank, unit = lexicon.look_up(tokens, pools)
        text_idx = np.repeat(np.arange(len(batch)), token_counts)
        classes = class_of_unit[unit].astype(np.int32)
        rare_idx = np.flatnonzero(rank < 0)
        resolved_classes = np.where(rank < 0, -1, classes)
        counts = lexicon.counts[rank]
        scores = transition_scores[np.roll(classes, 1), classes]
        counts[rare_idx] = scores[rare_idx] = scores[rare_idx + 1] = 0
        context = np.column_stack(
            [
                resolved_classes[rare_idx - 1],
                classes[rare_idx],
                resolved_classes[rare_idx + 1],
            ]
        )
        return (
            batch["doc_id"],
            token_counts,
            np.bincount(text_idx, scores),
            np.bincount(text_idx[counts > 0], minlength=len(batch)),
            np.bincount(text_idx, np.log10(counts + SMOOTHING)),
            to_list_array(text_idx[rare_idx], tokens[rare_idx], len(batch)),
            to_list_array(
                np.repeat(text_idx[rare_idx], 3), context.ravel(), len(batch)
            ),
        )

    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    totals_schema = "n_tokens long, by_class double, n_known long, by_count double"
    return map_texts(
        rows,
        score_batch,
        f"doc_id long, {totals_schema}, rare array<long>, around array<int>",
    )


def _add_rare_transitions(rows: DataFrame, model: ClassModel) -> DataFrame:
    """Replace ``around`` and ``own`` with ``by_rare``, the transition scores ``by_class`` omits."""
    classes_broadcast = shared(rows.sparkSession, model.class_of_unit)
    transition_scores = model.log_transitions - model.log_class_totals
    schema = rows.drop("around", "own").withColumn("by_rare", lit(0.0)).schema
    passthrough_names = schema.names[:-1]

    def score_batch(batch: pa.RecordBatch) -> Columns:
        rare_counts = batch["around"].value_lengths().to_numpy() // 3
        prev_classes, classes, next_classes = (
            batch["around"].flatten().to_numpy().reshape(-1, 3).T.copy()
        )
        row_starts = np.repeat(
            offsets(rare_counts)[:-1], batch["own"].value_lengths().fill_null(0)
        )
        positions, units = batch["own"].flatten().flatten()
        classes[row_starts + positions.to_numpy()] = classes_broadcast.value[
            units.to_numpy()
        ]
        scores = transition_scores[
            np.where(prev_classes < 0, np.roll(classes, 1), prev_classes), classes
        ]
        scores += np.where(
            next_classes < 0, 0, transition_scores[classes, next_classes]
        )
        totals = np.bincount(
            np.repeat(np.arange(len(batch)), rare_counts), scores, len(batch)
        )
        return *batch.select(passthrough_names), totals.astype(float)

    return map_batches(rows, lambda batches: map(score_batch, batches), schema)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability ``score`` of its full ``text``.

    Also returns ``perplexity``, ``n_tokens``, ``n_known`` (seen in training), and ``base_score``,
    a unigram baseline with the same smoothing that shows the gain from classes. A null or empty
    text contains only the end token. Rows are scored independently, even with null or duplicate
    IDs. Other columns are ignored, and empty input produces empty output.
    """
    partial_scores = _compute_partial_scores(docs, model).withColumn(
        "row", monotonically_increasing_id()
    )
    rows = materialize_as_table(partial_scores)
    rare_tokens = rows.select("row", posexplode("rare").alias("place", "word"))
    matched = rare_tokens.join(model.rare_words, "word")
    count_correction = F.sum(log10(1 + col("count") / SMOOTHING)).alias("lift")
    matched = matched.groupBy("row").agg(
        count("*").alias("found"), count_correction, _collect_unpooled_units()
    )
    rows = _add_rare_transitions(rows.drop("rare").join(matched, "row", "left"), model)

    log_count_sum = expr("by_count + coalesce(lift, 0)")
    unigram_total = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    score = log_count_sum + col("by_class") + col("by_rare")
    return rows.select(
        "doc_id",
        "n_tokens",
        expr("n_known + coalesce(found, 0)").alias("n_known"),
        (log_count_sum - col("n_tokens") * log10(lit(unigram_total))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
