"""Tests for PII redaction against reference regexes and hand-written cases. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from partyloom.llm.pii import redaction
from partyloom.llm.pii.boosting import BoostedTrees
from partyloom.llm.pii.examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_ROWS, make_documents, get_physical_plan
from tests.support import collect_multiset

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text: str) -> set[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return {
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    }


def reference_redaction(text: str, spans: list) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join(parts) + text[max_end:]


@pytest.fixture(scope="module")
def model(spark) -> redaction.SpanModel:
    return redaction.fit(generate_synthetic_examples(spark))


def run_redaction(spark, model, texts: list[str]) -> list:
    return sorted(
        redaction.redact(make_documents(spark, enumerate(texts)), model).collect()
    )


def test_spans_marked_certain_match_reference_patterns(spark, model):
    rng = random.Random(12)
    fragments = [
        "a",
        "@",
        "b.c",
        "x@y.z",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "0255.",
        "256.",
        "10.",
        "7.7",
    ]
    fragments += ["👍", "\n", "4111 1111 1111 1111", "+49 30 1234", "٣"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts.append("é".join(texts))
    for row, text in zip(run_redaction(spark, model, texts), texts, strict=True):
        assert {span[:3] for span in row.spans if span.is_certain} == reference_spans(
            text
        ), text
        assert row.text == reference_redaction(text, row.spans)


def test_model_redacts_pii_missed_by_strict_patterns_without_false_positives(
    spark, model
):
    pii_cases = {
        "Reach her on (415) 555-0132 after six.": "Reach her on [PHONE] after six.",
        "You can call 4155550132 today": "You can call [PHONE] today",
        "both +1 (843) 555-7672 170.106.47.218 at once": "both [PHONE] [IP] at once",
        "ask jane.doe [at] example [dot] org about it": "ask [EMAIL] about it",
        "von jürgen@example.de gestern": "von [EMAIL] gestern",
        "SSN: 123-45-6789.": "SSN: [SSN].",
        "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [IBAN] soon",
        "seen from 2001:db8::8a2e:7334 twice": "seen from [IP] twice",
        "my card 4111 1111 1111 1112 was refused": "my card [CARD] was refused",
    }
    non_pii_texts = [
        "Order 4155550132 has shipped",
        "It ran from 1998-2004, then on 2021-03-04 at 12:30:45.",
        "ISBN 978-3-16-148410-0 costs $1234567.89",
        "pi is 3.14159265 and the town has 1 234 567 people",
        "install left-pad@latest and meet me @ noon",
        "commit 9f3a4155550132be77 fixed std::cafe",
    ]
    assert [
        row.text for row in run_redaction(spark, model, [*pii_cases, *non_pii_texts])
    ] == [*pii_cases.values(), *non_pii_texts]


def test_long_repetitive_texts_do_not_hang_or_overflow_the_stack(spark, model):
    texts = [
        "7" * 300_000,
        "1 " * 20_000,
        "a" * 300_000 + " @",
        "x@" + "b." * 100_000 + "c",
    ]
    texts.append("me@example.org, " * 10_000)
    results = run_redaction(spark, model, texts)
    assert [sum(span.is_certain for span in row.spans) for row in results] == [
        0,
        0,
        0,
        1,
        10_000,
    ]
    assert results[-1].text == "[EMAIL], " * 10_000


def test_edge_case_rows_pass_through_without_python_udfs_or_shuffle(spark, model):
    docs_df = make_documents(spark, EDGE_CASE_ROWS).withColumn("candidates", lit(1))
    redacted_df = redaction.redact(docs_df, model)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted_df))
    assert get_physical_plan(redacted_df).count("Exchange") == get_physical_plan(
        docs_df
    ).count("Exchange")
    assert collect_multiset(redacted_df) == collect_multiset(
        docs_df.withColumn("spans", array().cast("array<int>"))
    )
    assert redaction.redact(make_documents(spark, []), model).isEmpty()


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(4).integers(10, size=(3000, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    holdout = features[2000:]
    holdout_df = spark.createDataFrame(
        [(row,) for row in holdout.tolist()], "features array<int>"
    )

    assert np.array_equal(trees.margins(holdout) > 0, labels[2000:])
    assert np.allclose(
        [row[0] for row in holdout_df.selectExpr(trees.sql("features")).collect()],
        trees.margins(holdout),
    )
