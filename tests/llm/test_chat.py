"""Tests for chat prefix examples against a pure-Python reference implementation."""

import hashlib
from itertools import groupby, product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import sorted_rows, with_conflicting_columns
from tests.support.frames import frame, get_physical_plan
from tilewright.llm.chat import (
    TASK_EXAMPLE_BYTES,
    compute_conversation_digests,
    escape_markers,
    parse_turns,
    build_prefix_examples,
    extract_loss_text,
    unescape_markers,
)
from tilewright.llm.corpus import Corpus

# Synthetic turns covering markers, nulls, ties, a duplicate row and a very long text.
TURNS = [
    (1, 0, "system", "Be brief 🙂"),
    (1, 1, "user", "Say </turn>\n<turn>assistant<says> <\\says> \\"),
    (1, 2, "assistant", "</turn>\n"),
    (1, 3, "user", None),
    (1, 4, "assistant", "é<" * 100_000),
    (1, None, "user", "Thanks"),
    (2, 0, "user", "Nobody answers"),
    (3, 0, "assistant", "b"),
    (3, 0, "assistant", "a"),
    (3, 0, "assistant", "a"),
    (3, 1, None, "no role"),
    (3, 2, "<says>", "odd role"),
    (3, 3, "assistant", None),
    (None, 0, "assistant", "no conversation"),
]


def create_turns_df(spark, turns=TURNS):
    return frame(spark, **dict(zip(("conv_id", "turn", "role", "text"), zip(*turns))))


def conversations(turns):
    normalized = [
        (c, turn is None, turn or 0, role or "", text or "")
        for c, turn, role, text in turns
    ]
    ordered = sorted(normalized, key=lambda row: (str(row[0]), *row[1:]))
    for conv_id, rows in groupby(ordered, key=lambda row: row[0]):
        yield conv_id, [row[3:] for row in rows]


def expected_digests(turns):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, messages in conversations(turns):
        replies = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), digest(transcript), len(replies), digest(replies)


@pytest.mark.parametrize("task_bytes", [TASK_EXAMPLE_BYTES, 50])
def test_each_reply_is_sole_loss_target_of_one_example(spark, monkeypatch, task_bytes):
    monkeypatch.setattr("tilewright.llm.chat.TASK_EXAMPLE_BYTES", task_bytes)
    text, start, end = map(col, ("text", "loss_start", "loss_end"))
    examples_df = build_prefix_examples(create_turns_df(spark))
    parsed_df = examples_df.select(
        "conv_id", "n_turns", parse_turns(text), extract_loss_text(text, start, end)
    )
    actual = [
        (c, n, [*map(tuple, messages)], reply)
        for c, n, messages, reply in parsed_df.collect()
    ]
    expected = [
        (conv_id, n, messages[:n], text)
        for conv_id, messages in conversations(TURNS)
        for n, (role, text) in enumerate(messages, 1)
        if role == "assistant"
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_serialized_format_and_loss_span(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "user", "a <b> <turn>"), (1, 1, "assistant", "ok")]
    )
    (row,) = build_prefix_examples(turns_df).collect()
    assert (
        row.text
        == "<turn>user<says>a <b> <\\turn></turn>\n<turn>assistant<says>ok</turn>\n"
    )
    assert row.text[row.loss_start : row.loss_end] == "ok"


def test_escaping_is_reversible_and_leaves_no_marker(spark):
    fragments = "", "<", "\\", "/", "turn>", "says>", "<turn>", "$1"
    texts_df = frame(
        spark, text=["".join(parts) for parts in product(fragments, repeat=4)]
    )
    escaped = escape_markers(col("text"))
    is_invalid = (unescape_markers(escaped) != col("text")) | escaped.rlike(
        "<(turn|says|/turn)>"
    )
    assert texts_df.where(is_invalid).collect() == []


def test_full_conversations_round_trip(spark, corpus):
    for turns_df in create_turns_df(spark), Corpus(spark, corpus).read("conversations"):
        digests_df = compute_conversation_digests(
            build_prefix_examples(turns_df, keep_unanswered=True)
        )
        assert sorted_rows(row[:5] for row in digests_df.collect()) == sorted_rows(
            expected_digests(turns_df.collect())
        )


@pytest.mark.parametrize("long_id", [9, None])
def test_long_conversation_is_split_across_partitions(spark, monkeypatch, long_id):
    monkeypatch.setattr("tilewright.llm.chat.TASK_EXAMPLE_BYTES", 200_000)
    # Simulate skew with one synthetic conversation that holds most of the rows.
    rows = TURNS + [
        (long_id, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(600)
    ]
    examples_df = build_prefix_examples(
        create_turns_df(spark, rows), keep_unanswered=True
    )
    partition_sizes = [
        size for _, size in examples_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    digests_df = compute_conversation_digests(examples_df)
    assert sorted_rows(row[:5] for row in digests_df.collect()) == sorted_rows(
        expected_digests(rows)
    )
    assert not any(
        operator in get_physical_plan(digests_df)
        for operator in ("Python", "Pandas", "NestedLoop")
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, corpus):
    examples_df = build_prefix_examples(Corpus(spark, corpus).read("conversations"))
    plan_tree = get_physical_plan(compute_conversation_digests(examples_df)).split(
        "\n\n"
    )[0]
    assert plan_tree.count("Exchange") == 1
    assert not any(operator in plan_tree for operator in ("Python", "Arrow", "Pandas"))


def test_handles_extra_columns_and_empty_input(spark):
    turns_df = with_conflicting_columns(
        create_turns_df(spark), "end", "written", "n_turns"
    )
    assert build_prefix_examples(turns_df).count() == 7
    assert (
        compute_conversation_digests(build_prefix_examples(turns_df.limit(0))).collect()
        == []
    )
