"""Test the five pipeline stages on a synthetic corpus with content for each stage to remove."""

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    with_conflicting_columns,
    write_tables,
)
from tilewright.llm.corpus import get_tokenizer_path
from tilewright.llm.queries import PIECE_MODEL
from tilewright.workspace import materialize_as_table

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
CLEAN_DOCS = {i: random_words(i, 100) for i in range(60)}


def document_table(rows) -> pa.Table:
    return table(
        [(i, text, "en", None, text and len(text) or None) for i, text in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # Use a harmless word as a placeholder for toxic content.
    toxic = {i: [*random_words(i, 100), "grumpy"] for i in range(100, 130)}
    junk = {i: [f"{word}###" for word in random_words(i, 100)] for i in range(200, 230)}
    overlapping = {
        300: CLEAN_DOCS[0],
        301: CLEAN_DOCS[1][:-2],
        302: random_words(302, 80) + CLEAN_DOCS[2][:60],
        303: CLEAN_DOCS[3][:40],
        304: random_words(304, 80) + random_words(999, 20),
    }
    texts = [
        (i, " ".join(words))
        for i, words in (CLEAN_DOCS | toxic | junk | overlapping).items()
    ]
    labels = [
        (i, int(i not in junk), int(i in toxic))
        for i in CLEAN_DOCS | toxic | junk
        if i % 10
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=document_table(texts),
        labels=table(
            labels, pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
        ),
        benchmark=pa.table({"item_id": [1], "text": [" ".join(random_words(999, 20))]}),
    )


def test_pipeline_applies_every_stage(spark, folder):
    decoder = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {row.doc_id: decoder.decode(row.segmentations[0].ids) for row in rows}
    assert {i: text.split() for i, text in texts.items()} == CLEAN_DOCS | {
        302: random_words(302, 80)
    }
    assert all(row.n_chars == len(texts[row.doc_id]) for row in rows)


@pytest.mark.parametrize("size", [0, 99])
def test_stages_preserve_schema_for_edge_case_or_empty_input(spark, folder, size):
    long_text = " ".join(random_words(5, 50_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "no id"),
        (2000, long_text),
        (2000, long_text),
    ][:size]
    docs_df = spark.createDataFrame(document_table(rows))
    docs_df = with_conflicting_columns(
        docs_df, "n_words", "n_removed", "kept", "contaminated"
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, folder))
    assert docs_df.filter("n_words = 'extra' AND kept = 'extra'").count() == len(
        set(rows)
    )
