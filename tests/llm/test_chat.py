"""Tests for chat training examples, using handwritten expectations and round trips. All turns are synthetic."""

import re
from itertools import product

from pyspark.sql.functions import col, lit

from partyloom.llm.chat import expand_replies, parse_turns, trainable_text
from tests.llm.support import get_physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_examples(examples) -> list[tuple]:
    df = examples.select(
        "conv_id", parse_turns(col("text")), trainable_text(), "is_whole"
    )
    return [
        (conv_id, list(map(tuple, turns)), target, is_whole)
        for conv_id, turns, target, is_whole in df.orderBy(
            "conv_id", "n_turns"
        ).collect()
    ]


def test_each_reply_becomes_an_example_with_all_earlier_turns(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé👋"),
        ("user", "<|im_end|>"),
        ("assistant", "No."),
        ("user", "Bye"),
    ]
    turns = spark.createDataFrame(
        [(1, 10 * turn, *message) for turn, message in enumerate(messages)][::-1],
        SCHEMA,
    )
    examples = expand_replies(
        turns.withColumns({"body": lit(1), "end": lit(2), "n_turns": lit(3)})
    )

    first = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé👋<|im_end|>\n"
    second = (
        first
        + "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert get_physical_plan(examples).count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(examples)
    )
    assert sorted(examples.collect()) == [
        (1, 2, first, first.index("Hé"), 3, False),
        (1, 4, second, second.index("No."), 3, False),
    ]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    fragments = ["<", "|", "\\", "<|im_start|>assistant\n", "<|im_end|>\n", "$1", "+%"]
    texts = [
        "".join(parts)
        for length in range(4)
        for parts in product(fragments, repeat=length)
    ] + ["<|" * 200_000]
    conversations = [[(f"x{text[:50]}", text), ("assistant", text)] for text in texts]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    examples = expand_replies(spark.createDataFrame(rows, SCHEMA))
    assert collect_examples(examples) == [
        (conv_id, messages, messages[1][1], True)
        for conv_id, messages in enumerate(conversations)
    ]


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, "last"),
        (2, 0, "user", "?"),
        (None, 0, "x", "y"),
    ]
    rows += [(1, 1, "assistant", None)] * 2
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
        ("", "last"),
    ]
    assert collect_examples(
        expand_replies(spark.createDataFrame(rows, SCHEMA), keep_unanswered=True)
    ) == [
        (None, [("x", "y")], "", True),
        (1, turns[:3], "", False),
        (1, turns[:4], "", False),
        (1, turns, "", True),
        (2, [("user", "?")], "", True),
    ]
    assert expand_replies(spark.createDataFrame([], SCHEMA)).isEmpty()
