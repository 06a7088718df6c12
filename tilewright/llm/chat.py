"""Converts conversations to training examples, one per assistant turn, using only Spark SQL.

An example is a prefix of the conversation's transcript that ends with a reply. Earlier turns are
context, and only that reply contributes to the loss. A turn is formatted as

    <turn>ROLE<says>TEXT</turn> followed by a newline.

Markers inside a role or text are escaped by inserting a backslash after the ``<``. Markers that
already have backslashes there get one more, which makes the escaping reversible. The text is
otherwise unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    least,
    left,
    length,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tilewright.session import core_count
from tilewright.workspace import materialize_as_table

# A conversation whose examples total more bytes than this is split across multiple tasks.
TASK_EXAMPLE_BYTES = 256 << 20

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|says|/turn)>)"


def escape_markers(text: Column) -> Column:
    """Escape all turn markers in ``text``."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape_markers(text: Column) -> Column:
    """Reverse ``escape_markers``."""
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into its original (``role``, ``text``) turns."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, SAYS, 1), lit(len(OPEN) + 1))
        text = substring_index(turn, SAYS, -1)
        return struct(
            unescape_markers(role).alias("role"), unescape_markers(text).alias("text")
        )

    return transform(array_remove(split(example, CLOSE), ""), parse_turn)


def extract_loss_text(example: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape_markers(substr(example, loss_start + 1, loss_end - loss_start))


def _build_transcripts(turns: DataFrame, trained_role: str) -> DataFrame:
    """Build each conversation's ``transcript`` and its candidate example end points, ``cuts``."""
    formatted = turns.withColumn("said", escape_markers(col("text"))).withColumn(
        "written",
        concat(lit(OPEN), escape_markers(col("role")), lit(SAYS), "said", lit(CLOSE)),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    end_offset = F.sum(length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = formatted.select(
        "conv_id",
        "written",
        row_number().over(turn_window).alias("n_turns"),
        end_offset.cast("int").alias("end"),
        when(col("role") == trained_role, length("said")).alias("reply_length"),
    )
    sorted_turns = sort_array(collect_list(struct("n_turns", "written")))["written"]
    return with_offsets.groupBy("conv_id").agg(
        array_join(sorted_turns, "").alias("transcript"),
        collect_list(struct("n_turns", "end", "reply_length")).alias("cuts"),
        count("*").alias("all_turns"),
    )


def _find_long_conversations(turns: DataFrame, trained_role: str) -> DataFrame:
    """Find conversations (``long_id``) that need multiple ``tasks``, capped at one per reply."""
    transcript_bytes = F.sum(
        octet_length("role") + octet_length("text") + len(OPEN + SAYS + CLOSE)
    )
    num_replies = count_if(col("role") == trained_role)
    num_tasks = least(
        ceil(transcript_bytes / 2 * num_replies / TASK_EXAMPLE_BYTES), num_replies
    ).alias("tasks")
    return (
        turns.groupBy(col("conv_id").alias("long_id"))
        .agg(num_tasks)
        .filter("tasks > 1")
    )


def _build_balanced_transcripts(turns: DataFrame, trained_role: str) -> DataFrame:
    """Like ``_build_transcripts``, but salt long transcripts to spread their cuts across tasks."""
    long_conversations = materialize_as_table(
        _find_long_conversations(turns, trained_role)
    )
    num_tasks = long_conversations.agg(F.sum("tasks")).first()[0]
    if not num_tasks:
        return _build_transcripts(turns, trained_role)
    join_condition = expr("conv_id <=> long_id")
    salted = (
        _build_transcripts(
            turns.join(long_conversations, join_condition, "left_semi"), trained_role
        )
        .join(long_conversations, join_condition)
        .withColumn("task", expr("explode(sequence(0L, tasks - 1))"))
        .withColumn(
            "cuts", expr("filter(cuts, cut -> pmod(hash(cut.n_turns), tasks) = task)")
        )
        .repartition(max(num_tasks, core_count(turns.sparkSession)), "conv_id", "task")
    )
    unsalted = _build_transcripts(
        turns.join(long_conversations, join_condition, "left_anti"), trained_role
    )
    return unsalted.union(salted.select(unsalted.columns))


def build_prefix_examples(
    turns: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask given as the
    zero-based code point range [``loss_start``, ``loss_end``). With ``keep_unanswered``, a
    conversation that does not end in a reply also produces an example of all its turns with an
    empty mask, so that no turn is dropped.

    Turns are shuffled once, and each transcript is built once and then sliced. A task holds no
    more of a conversation than its last example contains. Output size is quadratic in the number
    of turns, so the examples of a very long conversation are distributed across many tasks.

    A null role or text is treated as empty. Ties on ``turn`` are broken by role and text, null
    turns sort last, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """

    def is_example_end(boundary: Column) -> Column:
        is_last = boundary["n_turns"] == col("all_turns")
        return boundary["reply_length"].isNotNull() | (lit(keep_unanswered) & is_last)

    turns = turns.selectExpr(
        "conv_id",
        "turn",
        "ifnull(string(role), '') AS role",
        "ifnull(string(text), '') AS text",
    )
    boundaries = inline(F.filter("cuts", is_example_end))
    loss_end = col("end") - len(CLOSE)
    return (
        _build_balanced_transcripts(turns, trained_role)
        .select("conv_id", "transcript", boundaries)
        .select(
            "conv_id",
            "n_turns",
            left("transcript", "end").alias("text"),
            (loss_end - coalesce("reply_length", lit(0))).alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from its examples, for auditing.

    ``n_turns`` and ``turns_sha256`` come from parsing the longest example, with a newline after
    each role and each text. ``loss_chars`` and ``loss_sha256`` cover the text of all loss masks,
    in order, and ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    loss_text = extract_loss_text(
        col("text"), col("loss_start"), col("loss_end")
    ).alias("trained")
    replies = sort_array(collect_list(struct("loss_end", loss_text)))["trained"]
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(max_by("text", "loss_end")).alias("turns"),
        array_join(replies, "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
