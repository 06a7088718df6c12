"""Tests for functions implemented as native Spark expressions."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.expected.tiles import hilbert_index
from tests.support.frames import frame
from tests.support.rows import collect_rows
from tilewright.functions.hilbert import hilbert_position
from tilewright.functions.text import (
    parse_finite_double,
    split_fields,
    format_tsv_record,
)
from tilewright.sinks.records import projected_fields


def test_hilbert_position_matches_recursive_definition(spark):
    rng = random.Random(8)
    cells = [(0, 0), (65535, 0)] + [
        (rng.getrandbits(16), rng.getrandbits(16)) for _ in range(500)
    ]
    xs, ys = zip(*cells)
    actual = collect_rows(
        frame(spark, x=xs, y=ys).select(hilbert_position(col("x"), col("y")))
    )
    assert actual == [(hilbert_index(x, y, 65536),) for x, y in cells]
    assert actual[:2] == [(0,), (2**32 - 1,)]


def test_parse_finite_double_accepts_only_finite_decimals(spark):
    expected = {"1": 1.0, "-.5e1": -5.0, "+2.": 2.0}
    expected |= dict.fromkeys(
        ["", "NaN", "inf", "1e999", "1d", "0x1p3", "1,5", "1\n", None]
    )
    df = frame(spark, text=list(expected))
    assert (
        dict(collect_rows(df.select("text", parse_finite_double(col("text")))))
        == expected
    )


@pytest.mark.parametrize("delimiter", ["\t", "|", ".", "\\", "||"])
def test_split_fields_treats_delimiters_and_quotes_literally(spark, delimiter):
    parts = ['"a', 'b"', "", "c", ""]
    df = frame(spark, line=[delimiter.join(parts)])
    assert collect_rows(df.select(split_fields("line", delimiter))) == [(parts,)]


def test_format_tsv_record_writes_null_as_empty_field(spark):
    assert collect_rows(
        spark.range(1).select(format_tsv_record("id", lit(None), "id"))
    ) == [("0\t\t0",)]


@pytest.mark.parametrize(
    "projection, wanted",
    [("3,1,9:2", ("\ta", "y")), ("", ("a\tb\t", "x\ty")), (":1", ("a\tb\t", "x"))],
)
def test_projection_selects_fields_from_each_side(spark, projection, wanted):
    pair_df = frame(spark, line_a=["a|b|"], line_b=["x\ty"])
    assert collect_rows(pair_df.select(*projected_fields(projection, ("|", "\t")))) == [
        wanted
    ]


@pytest.mark.parametrize("projection", ["0", "1,,2", "a", "1:2:3"])
def test_rejects_malformed_projection(projection):
    with pytest.raises(ValueError, match="not a projection"):
        projected_fields(projection)
