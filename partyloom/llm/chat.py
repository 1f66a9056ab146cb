"""Convert conversations to training examples: one per assistant turn, with all earlier turns as context.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped to
prevent special token injection: wherever ``<`` is followed by zero or more backslashes and ``|``, one backslash
is added. Escaping is lossless and leaves all other text unchanged. Roles are URL-encoded.

Uses only built-in Spark functions and shuffles the turns once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape anything in ``text`` that looks like the start of a special token."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, the formatted ``text`` of the first ``n_turns`` turns, and ``is_whole``, which is
    true if it covers the entire conversation. Only the final reply is trainable: the ``loss_length`` code points at
    zero-based offset ``loss_start``. With ``keep_unanswered``, a conversation that does not end in a reply yields
    an extra, full-length example with an empty loss mask, so that no turn is dropped.

    Duplicate rows count as separate turns. Turns are ordered by ``turn`` with nulls last, then by role and text.
    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns
    are ignored. Nothing is truncated, so each conversation, like its last example, must fit in a single value.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_turn = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END)
    )
    turns_with_offsets = (
        turns.select(col("conv_id").cast("bigint").alias("conv_id"), "turn", role, text)
        .withColumn("body", escape(col("text")))
        .withColumn("written", formatted_turn)
        .withColumns(
            {
                "n_turns": count("*").over(running_window),
                "end": F.sum(length("written")).over(running_window),
            }
        )
    )
    reply = struct("n_turns", "end", length("body").alias("loss_length"))
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("whole"),
        collect_list(when(col("role") == target_role, reply)).alias("targets"),
        count("*").alias("all_turns"),
        F.max("end").alias("all_chars"),
    )
    targets = col("targets")
    if keep_unanswered:
        unanswered_target = expr(
            "named_struct('n_turns', all_turns, 'end', all_chars, 'loss_length', 0)"
        )
        is_answered = array_contains(targets["n_turns"], col("all_turns"))
        targets = when(is_answered, targets).otherwise(
            array_append(targets, unanswered_target)
        )
    return conversations.select(
        "conv_id", "whole", "all_turns", inline(targets)
    ).select(
        "conv_id",
        "n_turns",
        left("whole", col("end").cast("int")).alias("text"),
        (col("end") - len(TURN_END) - col("loss_length"))
        .cast("int")
        .alias("loss_start"),
        "loss_length",
        (col("n_turns") == col("all_turns")).alias("is_whole"),
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substr("text", col("loss_start") + 1, col("loss_length")))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substr(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(
        split(substr(formatted, lit(len(TURN_START) + 1)), rf"\Q{TURN_START}\E"),
        parse_turn,
    )
