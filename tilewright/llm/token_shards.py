"""Write and read a corpus as grammar-compressed token ids, ordered by ``doc_id``.

    folder/shards/   Parquet files with one binary shard per row
    folder/parts/    the global token offset of each partition that wrote shards

A shard is six concatenated arrays in NumPy's .npy format: the ids and token counts of its
documents, then the alphabet, rules, expansion lengths and sequence of a ``PairGrammar``. Spark
commits the files, so a lost executor leaves no partial shard, and ``parts`` is written last.
"""

import io
from collections.abc import Iterator
from dataclasses import astuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tilewright.functions.ragged import offsets
from tilewright.llm.arrays import binary_array
from tilewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    shared,
    rebatch_by_text_size,
)
from tilewright.llm.pair_grammar import PairGrammar
from tilewright.llm.token_encoder import TokenEncoder
from tilewright.storage import literal
from tilewright.workspace import prepare_lookup

# Target input text size per shard. Each shard has its own grammar.
SHARD_TEXT_BYTES = 3 << 20

_SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, first_id long, last_id long, shard binary"
)
_PARTS_SCHEMA = "part int, part_start long"
# Shard rows are large, so the Parquet writer must check sizes after every row.
_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}


def serialize_shard(
    doc_ids: np.ndarray, sizes: np.ndarray, grammar: PairGrammar
) -> bytes:
    """Serialize a shard, downcasting each count or symbol array to the smallest dtype that fits."""
    buffer = io.BytesIO()
    np.save(buffer, doc_ids.astype("<i8"))
    for array in sizes, *astuple(grammar):
        np.save(buffer, array.astype(np.min_scalar_type(array.max(initial=0))))
    return buffer.getvalue()


def deserialize_shard(shard: bytes) -> tuple[np.ndarray, np.ndarray, PairGrammar]:
    """Deserialize a shard into its document ids, per-document token offsets and grammar."""
    buffer = io.BytesIO(shard)
    doc_ids, sizes, *grammar_arrays = (np.load(buffer) for _ in range(6))
    return doc_ids, offsets(sizes.astype(np.int64)), PairGrammar(*grammar_arrays)


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the shards to a new folder.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file and is read only on the driver.
    A null or empty text encodes to just ``eos_id``. Rows with the same ``doc_id`` are all written,
    ordered by text; rows with a null ``doc_id`` cannot be ordered and are dropped. Other columns
    are ignored, and empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    encoder = shared(spark, TokenEncoder(tokenizer_path))

    def encode_shards(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for batch in rebatch_by_text_size(batches, SHARD_TEXT_BYTES):
            token_ids, bounds = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, bounds[1:], eos_id)
            doc_ids = batch["doc_id"].to_numpy()
            shard = serialize_shard(
                doc_ids, np.diff(bounds) + 1, PairGrammar.of(token_ids)
            )
            yield batch["part"][:1], [offset], [len(token_ids)], doc_ids[:1], doc_ids[
                -1:
            ], [shard]
            offset += len(token_ids)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sorted_texts = texts.filter("doc_id IS NOT NULL").repartitionByRange("doc_id")
    sorted_texts = sorted_texts.sortWithinPartitions("doc_id", "text")
    shards = map_batches(
        sorted_texts.withColumn("part", spark_partition_id()),
        encode_shards,
        _SHARDS_SCHEMA,
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/shards")

    # The aggregate has one row per partition, so an unpartitioned window is safe.
    written_shards = _table(spark, folder, "shards", _SHARDS_SCHEMA)
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    part_start = F.sum("n").over(Window.orderBy("part")) - col("n")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(literal(f"{folder}/{name}"))


def read_token_shards(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``between`` is given, only documents in
    that inclusive ``doc_id`` range are decoded, and only the shards that overlap it are read.
    """
    min_id, max_id = between or (np.iinfo(np.int64).min, np.iinfo(np.int64).max)

    def decode_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard_offset, shard in zip(batch["start"].to_pylist(), batch["shard"]):
                doc_ids, bounds, grammar = deserialize_shard(shard.as_py())
                start = np.searchsorted(doc_ids, min_id)
                stop = np.searchsorted(doc_ids, max_id, "right")
                bounds = bounds[start : stop + 1]
                token_ids = grammar.extract(bounds[0], bounds[-1])
                packed_ids = binary_array(
                    token_ids, (bounds - bounds[0]) * token_ids.itemsize
                )
                yield doc_ids[start:stop], shard_offset + bounds[:-1], np.diff(
                    bounds
                ), packed_ids

    shards = _table(spark, folder, "shards", _SHARDS_SCHEMA)
    shards = shards.filter((col("last_id") >= min_id) & (col("first_id") <= max_id))
    shards_with_offsets = shards.join(
        prepare_lookup(_table(spark, folder, "parts", _PARTS_SCHEMA)), "part"
    )
    shards_with_offsets = shards_with_offsets.selectExpr(
        "part_start + offset AS start", "shard"
    )
    return map_batches(
        shards_with_offsets,
        decode_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )
