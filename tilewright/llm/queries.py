"""Queries that run each operator over the full tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tilewright.llm.class_lm import fit_class_model, score_documents
from tilewright.llm.corpus import CLEAN, Corpus, get_tokenizer_path
from tilewright.llm.decontamination import find_contamination
from tilewright.llm.licenses import scan_licenses
from tilewright.llm.near_dedup import find_near_duplicate_groups
from tilewright.llm.permutation_index import PermutationIndex
from tilewright.llm.piece_sampling import sample_segmentations
from tilewright.llm.quality import fit_quality_model, grade_documents
from tilewright.llm.substring_dedup import remove_repeated_spans
from tilewright.llm.token_shards import read_token_shards, write_token_shards
from tilewright.workspace import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate spans and return each document's word counts and a hash of its remaining text."""
    deduplicated = remove_repeated_spans(Corpus(spark, folder).texts())
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, matched item summary and contamination flag."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.texts(), corpus.read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and whether it is likelier clean than junk or toxic."""
    corpus = Corpus(spark, folder)
    model = fit_quality_model(corpus.texts(), corpus.ratings())
    graded = grade_documents(corpus.texts(), model, CLEAN).drop("text")
    return graded.withColumn(
        "kept", coalesce(col("tail_probability") >= 0.5, lit(True))
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license texts and notices in each document, with their coverage and spans."""
    scanned = scan_licenses(Corpus(spark, folder).texts())
    return scanned.select("doc_id", size("licenses").alias("n_matches"), "licenses")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sampled segmentation of each document, with its ids and scores."""
    encoded = sample_segmentations(
        Corpus(spark, folder).texts(), get_tokenizer_path(PIECE_MODEL)
    )
    samples = encoded.select(
        "doc_id", posexplode("segmentations").alias("sample", "drawn")
    )
    return samples.select("doc_id", "sample", "drawn.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top five cosine neighbours of each vector with an id divisible by 50."""
    vectors = Corpus(spark, folder).read("embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's canonical copy."""
    return find_near_duplicate_groups(Corpus(spark, folder).texts())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a class-based model trained on an 80% split."""
    texts = Corpus(spark, folder).texts()
    held_out = expr("crc32(string(doc_id)) % 5 <=> 1")
    model = fit_class_model(texts.filter(~held_out))
    return score_documents(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, and read back each one's offset and checksum."""
    texts = Corpus(spark, folder).read("documents")
    shard_dir = scratch_folder(spark, "token-shards")
    write_token_shards(texts, shard_dir, get_tokenizer_path(WORD_TOKENIZER), END_ID)
    stored = read_token_shards(spark, shard_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
