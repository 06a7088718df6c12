"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Each distinct shingle set gets a SetSketch, and sets that match in a band of registers share an LSH
bucket. Candidates are compared in bounded-size comparison groups (the ``meeting`` column). They are
filtered by the likelihood estimate from their sketches, then verified against their full sets.

A bucket's pairs are never all materialized as rows. The first pass compares members only with the
bucket leader, which merges a large cluster of near duplicates in linear time. The second pass
compares members outside the bucket's largest component with all others, block by block, so that no
edge is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    md5,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tilewright.functions.ragged import (
    indices_to_mask,
    members,
    offsets,
    spread,
    spread_in_blocks,
    concat_blocks,
)
from tilewright.llm import set_sketch
from tilewright.llm.arrays import (
    binary_array,
    unpack_binary_array,
    mixed,
    find_in_sorted,
    run_start_mask,
)
from tilewright.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    quote_identifier,
    rebatch_by_text_size,
    rebatch_by_key,
)
from tilewright.llm.words import LOWER_CASE_TABLE, TokenizedTexts
from tilewright.operators.graphs import connected_components
from tilewright.operators.group_join import with_group_values
from tilewright.workspace import prepare_lookup, materialize_as_table, sized

# Approximate number of slots on each side of a comparison group. A document uses one slot, plus one
# for every ``_SHINGLES_PER_SLOT`` shingles, which also bounds the group's size in bytes.
BLOCK_SEATS = 256
_SHINGLES_PER_SLOT = 2048
# A pair is pruned only if its estimate is this many standard errors below the threshold.
_MARGIN = 5
# Within a comparison group, _HOST rows are compared with _GUEST rows, and _PEER rows pairwise.
_HOST, _PEER, _GUEST = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity of ``percent``% or more.

    A pair with similarity s shares no bucket with probability (1 - s^band_registers)^bands. With
    the defaults, that is two in a million at the threshold and five in a billion at 0.8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        text_ids, starts, lengths = words.shingles(self.shingle_words)
        hashes = words.phrase_hashes(starts, lengths)
        for text_hashes in np.split(hashes, np.flatnonzero(run_start_mask(text_ids))):
            text_hashes.sort()
        is_first = run_start_mask(hashes) | run_start_mask(text_ids)
        return hashes[is_first], offsets(
            np.bincount(text_ids[is_first], minlength=len(texts))
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Return each document's id and the size, 128-bit digest and sketch of its shingle set."""
        shingles, bounds = self.shingle_sets(batch["text"])
        prefix_sums = (
            np.append(np.uint64(0), hashes.cumsum())
            for hashes in (shingles, mixed(shingles))
        )
        digests = np.stack(
            [np.diff(prefix_sum[bounds]) for prefix_sum in prefix_sums], axis=1
        )
        sketches = set_sketch.compute_sketches(shingles, bounds, self.registers)
        rows = np.arange(len(batch) + 1)
        packed = (
            binary_array(matrix.ravel(), rows * matrix[0].nbytes)
            for matrix in (digests, sketches)
        )
        return batch["node"], np.diff(bounds), *packed

    def _may_link(
        self, sketches, sizes, band, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs with a high enough estimate and no earlier band collision."""
        left = sketches[a]
        right = sketches[b]
        threshold = self.percent / 100
        band_matches = (
            (left == right).reshape(len(a), self.bands, self.band_registers).all(axis=2)
        )
        already_compared = (band_matches & (np.arange(self.bands) < band[a, None])).any(
            axis=1
        )
        std_error = math.sqrt(max(threshold * (1 - threshold), 0.01) / self.registers)
        estimate = set_sketch.estimate_jaccard(left, right, sizes[a], sizes[b])
        return ~already_compared & (estimate >= threshold - _MARGIN * std_error)

    def screen(self, batches: Batches) -> Iterator[Columns]:
        """Filter candidate pairs by sketch and yield the remaining rows with their ``partners``."""
        for batch in rebatch_by_key(batches, "meeting"):
            names = "meeting", "role", "band", "component", "n_shingles"
            group_id, role, band, component, sizes = (
                batch[name].to_numpy() for name in names
            )
            sketches = unpack_binary_array(batch["sketch"])[0].view(
                set_sketch.REGISTER_DTYPE
            )
            sketches = sketches.reshape(len(batch), self.registers)
            end = np.searchsorted(group_id, group_id, "right")
            guest_offsets = offsets(role == _GUEST)
            next_row = np.arange(1, len(batch) + 1)
            pair_counts = np.choose(
                role, [guest_offsets[end] - guest_offsets[next_row], end - next_row, 0]
            )

            def filter_pairs(
                a: np.ndarray, b: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
                min_size = np.minimum(sizes[a], sizes[b])
                max_size = np.maximum(sizes[a], sizes[b])
                is_eligible = (component[a] != component[b]) & (
                    100 * min_size >= self.percent * max_size
                )
                a, b = a[is_eligible], b[is_eligible]
                is_candidate = self._may_link(sketches, sizes, band, a, b)
                return a[is_candidate], b[is_candidate]

            a, b = concat_blocks(
                filter_pairs(*pairs)
                for pairs in spread_in_blocks(end - pair_counts, pair_counts)
            )
            partners = to_list_array(a, batch["node"].take(b), len(batch))
            is_paired = indices_to_mask(np.append(a, b), len(batch))
            columns = *batch.select(["meeting", "node", "component"]), partners
            yield [column.filter(is_paired) for column in columns]

    def confirm(self, batches: Batches) -> Iterator[Columns]:
        """Check exact Jaccard similarity and yield only the edges needed to merge components."""
        for batch in rebatch_by_key(rebatch_by_text_size(batches), "meeting"):
            shingles, bounds = self.shingle_sets(batch["text"])
            group_id, node = batch["meeting"].to_numpy(), batch["node"].to_numpy()
            start, end = (
                np.searchsorted(group_id, group_id, side) for side in ("left", "right")
            )
            sizes = np.diff(bounds)
            initial_labels = batch["component"].to_numpy()
            labels = initial_labels.copy()
            for i in np.flatnonzero(batch["partners"].value_lengths()):
                group_nodes = node[start[i] : end[i]]
                partners = batch["partners"][i].values
                first_idx = np.searchsorted(group_nodes, partners)
                rows = spread(
                    start[i] + first_idx,
                    np.searchsorted(group_nodes, partners, "right") - first_idx,
                )
                candidates = rows[1][labels[rows[1]] != labels[i]]
                candidate_idx, shingle_idx = members(bounds, candidates)
                is_shared = (
                    find_in_sorted(
                        shingles[bounds[i] : bounds[i + 1]], shingles[shingle_idx]
                    )
                    >= 0
                )
                intersection = np.bincount(
                    candidate_idx[is_shared], minlength=len(candidates)
                )
                is_match = 100 * intersection >= self.percent * (
                    sizes[i] + sizes[candidates] - intersection
                )
                labels[np.isin(labels, labels[candidates[is_match]], kind="sort")] = (
                    labels[i]
                )
            components, first_idx = np.unique(initial_labels, return_index=True)
            is_relabeled = labels[first_idx] != components
            yield labels[first_idx][is_relabeled], components[is_relabeled]


def _num_blocks(slots: Column) -> Column:
    return ceil(slots / BLOCK_SEATS)


def _assign_block(block_count: Column) -> Column:
    return pmod(xxhash64("node"), block_count)


def _build_lsh_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and bucket with the bucket's ``leader``, omitting singletons."""
    band_bytes = similarity.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    buckets = (
        xxhash64(lit(band), substring("sketch", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    )
    slots = expr(f"1 + n_shingles DIV {_SHINGLES_PER_SLOT}").alias("seats")
    rows = sketches.select(
        "node", slots, posexplode(array(*buckets)).alias("band", "bucket")
    )
    bucket_stats = rows.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        F.sum("seats").alias("crowd"),
    )
    bucket_stats = bucket_stats.filter("leader < last").drop("last")
    return with_group_values(rows, bucket_stats, ["bucket"], "crowd").filter(
        "leader IS NOT NULL"
    )


def _build_leader_candidates(bucket_members: DataFrame) -> DataFrame:
    """Group each member with each of its leaders once, however many buckets they share."""
    pairs = bucket_members.filter("node != leader").groupBy("leader", "node")
    pairs = pairs.agg(_num_blocks(F.max("crowd")).alias("blocks"))
    group_id = xxhash64("leader", _assign_block(col("blocks"))).alias("meeting")
    node_roles = stack(lit(2), "leader", lit(_HOST), "node", lit(_GUEST)).alias(
        "node", "role"
    )
    candidates = pairs.select(group_id, node_roles).distinct()
    return candidates.withColumns({"band": lit(0), "component": col("node")})


def _build_unmatched_candidates(non_leaders: DataFrame) -> DataFrame:
    """Group members outside their bucket's largest component with all other members, by block.

    Unmatched members fill a bucket's first blocks, and the largest component fills the rest.
    """
    component_sizes = non_leaders.groupBy("bucket", "component").agg(
        F.sum("seats").alias("seats")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("seats", "component"))["component"].alias("core"),
        F.sum("seats").alias("all_seats"),
        _num_blocks(F.max("seats")).alias("core_blocks"),
        _num_blocks(F.sum("seats") - F.max("seats")).alias("stray_blocks"),
    )
    rows = with_group_values(
        non_leaders, bucket_stats.filter("stray_blocks > 0"), ["bucket"], "all_seats"
    )
    unmatched_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    rows = rows.filter("core IS NOT NULL")
    is_unmatched = col("component") != col("core")
    block = when(is_unmatched, _assign_block(unmatched_blocks)).otherwise(
        unmatched_blocks + _assign_block(core_blocks)
    )
    target_blocks = sequence(
        lit(0),
        when(is_unmatched, unmatched_blocks + core_blocks).otherwise(unmatched_blocks)
        - 1,
    )
    candidates = rows.select(
        "*", block.alias("own"), explode(target_blocks).alias("met")
    )
    group_id = xxhash64("bucket", least("own", "met"), greatest("own", "met"))
    role = expr(
        f"CASE WHEN own < met THEN {_HOST} WHEN own = met THEN {_PEER} ELSE {_GUEST} END"
    )
    return candidates.select(
        group_id.alias("meeting"), "node", role.alias("role"), "band", "component"
    )


def _verify_candidates(
    candidates: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified edges, joining texts only to candidates that pass the sketch filter."""
    candidates = (
        candidates.join(sketches, "node")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "role")
    )
    schema = "meeting long, node long, component long, partners array<long>"
    screened = map_batches(candidates, similarity.screen, schema)
    with_text = screened.join(texts, "node").repartition("meeting")
    with_text = with_text.sortWithinPartitions("meeting", "node")
    return map_batches(with_text, similarity.confirm, "node_a long, node_b long")


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    joined = rows.join(components.toDF("component", "joined"), "component", "left")
    return joined.withColumn("component", coalesce("joined", "component")).drop(
        "joined"
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``text`` is split on ASCII whitespace, with A-Z lowercased. Each connected component is labeled
    with its smallest document id, and that document is marked ``kept``. Other columns are ignored.

    A text shorter than the shingle length is a single shingle, and long texts are not truncated.
    Null and blank texts have no shingles or matches. The threshold is inclusive. Rows with the same
    id are treated as one document, which can match on any of its texts. A row with a null id has no
    component and is kept. Empty input produces empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS node", "string(text) AS text")
    schema = "node long, n_shingles long, digest binary, sketch binary"
    doc_sketches = materialize_as_table(map_texts(texts, similarity.sketch, schema))

    eligible = doc_sketches.filter("node IS NOT NULL AND n_shingles > 0")
    digest_stats = eligible.groupBy("digest").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    eligible = with_group_values(
        eligible, digest_stats.filter("n > 1"), ["digest"], "n"
    )
    exact_match_edges = eligible.filter("node != first").selectExpr(
        "first AS node_a", "node AS node_b"
    )
    sketches = eligible.filter("node = coalesce(first, node)").select(
        "node", "n_shingles", "sketch"
    )

    bucket_members = materialize_as_table(_build_lsh_buckets(sketches, similarity))
    candidate_nodes = prepare_lookup(bucket_members.select("node").distinct())
    sketches, texts = (
        materialize_as_table(
            table.join(candidate_nodes, "node", "left_semi").distinct()
        )
        for table in (sketches, texts)
    )

    def compute_components(
        candidates: DataFrame, known_edges: DataFrame | None = None
    ) -> DataFrame:
        edges = _verify_candidates(candidates, sketches, texts, similarity)
        edges = edges if known_edges is None else edges.union(known_edges)
        return prepare_lookup(connected_components(edges, place=[]))

    leader_components = compute_components(
        _build_leader_candidates(bucket_members), exact_match_edges
    )
    non_leaders = bucket_members.filter("node != leader").withColumn(
        "component", col("node")
    )
    final_components = compute_components(
        _build_unmatched_candidates(_relabel_components(non_leaders, leader_components))
    )

    rows = doc_sketches.selectExpr("node", "n_shingles", "node AS component")
    return _relabel_components(
        _relabel_components(rows, leader_components), final_components
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving the input columns.

    If several rows share the retained id, the one with the largest hash is kept.
    """
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    duplicates = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicates = sized(duplicates)
    columns = [quote_identifier(name) for name in docs.columns]
    unique_docs = docs.join(
        duplicates.for_join.select("doc_id"), "doc_id", "left_anti"
    ).select(*columns)
    repeated_ids = duplicates.frame.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    row = struct(*columns)
    rows_by_id = docs.join(prepare_lookup(repeated_ids), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    return unique_docs.union(
        rows_by_id.agg(max_by(row, md5(to_json(row))).alias("row")).select("row.*")
    )
