"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate and tokenize.

Every stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tilewright.llm.batches import pack_row_with_text
from tilewright.llm.corpus import CLEAN, Corpus, get_tokenizer_path
from tilewright.llm.decontamination import decontaminate
from tilewright.llm.near_dedup import drop_near_duplicates
from tilewright.llm.piece_sampling import sample_segmentations
from tilewright.llm.quality import fit_quality_model, select_documents
from tilewright.llm.queries import PIECE_MODEL
from tilewright.llm.substring_dedup import remove_repeated_spans
from tilewright.workspace import materialize_as_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop documents more likely to be junk or toxic than clean.

    Null text is scored as an empty string. If no document has a training label, all are kept.
    """
    model = fit_quality_model(docs, Corpus(spark, sf_dir).ratings())
    return select_documents(docs, model, CLEAN)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping the row with the smallest ID per group.

    Rows with a null ID or no words are excluded from near-duplicate matching.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents that become empty.

    ``n_chars`` is recomputed for modified text. Rows with a null ID or no words are unchanged.
    """
    deduped_df = remove_repeated_spans(
        pack_row_with_text(docs).withColumn("doc_id", col("row.doc_id"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that consist of at least 5% benchmark text. Rows with no words are kept."""
    return decontaminate(docs, Corpus(spark, sf_dir).read("benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled ``segmentations``; null text yields one with no token IDs."""
    return sample_segmentations(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_classifier", keep_clean),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
