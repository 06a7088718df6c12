"""Small synthetic corpora and shared assertions for the corpus operator tests."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Synthetic texts covering common text-processing edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\tWORDS\n",
    "ÉCOLE école İ ß nbsp em\u0085 中文 🙂 é",
    "nul\x00inside \x1c\x1f \x00",
    "x" * 3000,
    "again " * 400,
    "▁literal ▁ marks <s> </s> <0x41> <|endoftext|> ~ a~b",
]


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words, some longer than eight bytes."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(length))
    return [f"{'wordiness'[: 1 + word_id % 9]}{word_id}" for word_id in word_ids]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def table(rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame with multiple partitions."""
    return spark.createDataFrame(table(rows)).repartition(3)


def write_tables(data_dir, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_duckdb_query(sql: str, data_dir: str, *table_names: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in table_names:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted_rows(conn.sql(sql).fetchall())


def with_conflicting_columns(df, *column_names: str):
    """Add the named string columns, plus some that collide with internal operator columns."""
    internal_names = (
        "row",
        "repeats",
        "new_spans",
        "carried_0",
        "node",
        "count",
        "seed",
        "a.b`c",
    )
    escaped_names = (
        name.replace("`", "``") for name in (*internal_names, *column_names)
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in escaped_names))


def assert_extra_columns_preserved(result_df, input_df, *replaced_columns: str) -> None:
    extra_columns = set(input_df.columns) - {"doc_id", "text", *replaced_columns}
    rows = result_df.collect()
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    assert rows and all(row[name] == "extra" for row in rows for name in extra_columns)
