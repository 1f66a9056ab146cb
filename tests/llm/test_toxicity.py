"""Test maximal segments against a reference implementation, and scoring on synthetic texts with invented insults."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partyloom.llm import toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    make_vocabulary,
)
from tests.support import collect_multiset

INSULTS = ["grumblewort", "snarkfiend", "blatherbeast", "müffelkopf"]
WORDS = make_vocabulary(random.Random(0), 500)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = rng.choices(WORDS, k=rng.randint(30, 200))
        if i % 5 == 0:
            words += rng.choices(INSULTS, k=2 + len(words) // 50)
        rows.append((" ".join(rng.sample(words, len(words))), int(i % 5 == 0)))
    return rows


def reference_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment by brute force, preferring the shortest, then recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    best, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *reference_segments(scores, start, a),
            (a, b, best),
            *reference_segments(scores, b, end),
        ]
        if best > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = make_labelled_texts(1, 500)
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (9001, 0),
        (9004, 0),
        (9004, 0),
        (777_777, 1),
    ]
    docs = make_documents(
        spark,
        [*((doc_id, text) for doc_id, (text, _) in enumerate(rows)), *EDGE_CASE_ROWS],
    )
    return toxicity.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(-6, 5), max_size=30))
def test_maximal_segments_match_reference(scores):
    assert toxicity.maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_extreme_value_fit_predicts_false_positive_rate():
    rng = np.random.default_rng(1)
    segment_scores = [
        [total for *_, total in toxicity.maximal_segments(rng.normal(-1, 2, 300))]
        for _ in range(1500)
    ]
    distribution = toxicity.ExtremeValues.fit(
        np.concatenate(segment_scores), 300 * 1500
    )
    assert (
        0.02
        < np.mean(
            [
                distribution.surprise(max(scores), 300) > -np.log(0.05)
                for scores in segment_scores
            ]
        )
        < 0.1
    )


def test_classifies_unseen_texts(spark, model):
    rows = make_labelled_texts(2, 300)
    scored = sorted(
        toxicity.score(
            make_documents(spark, enumerate(text for text, _ in rows)), model
        ).collect()
    )
    assert [int(row.score >= 0.7) for row in scored] == [toxic for _, toxic in rows]


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    filler = make_random_text(random.Random(3), WORDS, 60_000)
    first = "Snarkfiend, you GRUMBLEWORT blatherbeast"
    last = "Müffelkopf snarkfiend and müffelkopf"
    text = f"İ👍 {filler} {first} {filler} {last}"
    toxic, clean = sorted(
        toxicity.score(make_documents(spark, [(1, text), (2, filler)]), model).collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        first,
        last,
    ]
    assert toxic.score > 0.7 > clean.score and not clean.passages


def test_detects_unseen_insult_variants_by_stem_unless_shared_with_clean_words(spark):
    rng = random.Random(4)
    suffixes = sorted(set(make_vocabulary(rng, 400)))
    rng.shuffle(suffixes)

    def make_text(*stems: str) -> str:
        return " ".join(
            [
                make_random_text(rng, WORDS, 60),
                *(stem + suffixes.pop() for stem in stems),
            ]
        )

    toxic = [
        make_text("grumble", "grumble", "grumble") + " snarkfiend" for _ in range(40)
    ]
    clean = [make_text("snarkf") for _ in range(160)]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 40)) for doc_id in range(200)], LABEL_SCHEMA
    )
    model = toxicity.fit(make_documents(spark, enumerate(toxic + clean)), labels)
    unseen = [
        make_text("grumble", "grumble", "grumble"),
        make_text() + " snarkfiend" * 3,
        make_text("snarkf", "snarkf", "snarkf"),
    ]
    scored = sorted(
        toxicity.score(make_documents(spark, enumerate(unseen)), model).collect()
    )
    assert [row.score >= 0.7 for row in scored] == [True, True, False]


def test_edge_case_rows_score_as_clean_and_are_preserved(spark, model):
    scored = toxicity.score(make_documents(spark, EDGE_CASE_ROWS), model).collect()
    assert Counter(row.doc_id for row in scored if 0 <= row.score < 0.1) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (9004, " ".join(INSULTS))])
    assert collect_multiset(
        toxicity.drop_toxic_documents(docs, model, 0.7)
    ) == collect_multiset(make_documents(spark, EDGE_CASE_ROWS))


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_model_trained_without_both_classes_flags_nothing(spark, labels):
    docs = make_documents(spark, [(1, "snarkfiend"), (2, "snarkfiend")])
    model = toxicity.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert all(row.score <= 0.5 for row in toxicity.score(docs, model).collect())
    assert toxicity.score(make_documents(spark, []), model).isEmpty()
