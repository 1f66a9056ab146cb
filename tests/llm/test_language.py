"""Tests for language identification on synthetic languages, evaluated on unseen texts."""

import random
from collections import Counter

import numpy as np
import pytest

from partyloom.llm import language
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_random_text

# The first three languages share an alphabet and differ only in character order.
SYLLABLES = {
    "aa": "ta ne ri so lu ka",
    "bb": "at en ir os ul ak",
    "cc": "tra nes kli sto run lak",
    "dd": "да не то ми лу ка",
}


def make_language_samples(
    seed: int, samples_per_lang: int, n_words: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)

    def make_text(lang: str) -> str:
        vocab = [
            "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
            for _ in range(50)
        ]
        return make_random_text(rng, vocab, n_words)

    return [
        (make_text(lang), lang) for lang in SYLLABLES for _ in range(samples_per_lang)
    ]


def add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def training(spark):
    rows = (
        make_language_samples(1, 60, 40)
        + make_language_samples(1, 60, 40)[:1] * 200
        + [("tane riso", None), (None, "ee"), ("123", "ff")]
    )
    return make_documents(spark, add_row_ids(rows), "lang")


@pytest.fixture(scope="module")
def model(training) -> language.LanguageModel:
    return language.fit(training, max_examples=240, steps=4000)


def test_identifies_unseen_texts_with_calibrated_scores(spark, model):
    rows = make_language_samples(2, 50, 6)
    predictions = sorted(
        language.identify_languages(
            make_documents(spark, add_row_ids(rows), "lang"), model
        ).collect()
    )
    accuracy = np.mean(
        [
            row.lang_pred == lang
            for row, (_, lang) in zip(predictions, rows, strict=True)
        ]
    )
    assert model.languages == sorted(SYLLABLES)
    assert accuracy >= 0.98
    assert abs(np.mean([row.score for row in predictions]) - accuracy) < 0.05


def test_uses_full_text_and_rejects_unknown_scripts(spark, model):
    (prefix, _), (body, _), *_ = make_language_samples(3, 1, 20_000)
    rows = [(1, f"{prefix} {body} {body} {body}"), (2, "日本語のテキスト")]
    long_doc, unknown_script_doc = sorted(
        language.identify_languages(make_documents(spark, rows), model).collect()
    )
    assert long_doc.lang_pred == "bb"
    assert unknown_script_doc.rejected and unknown_script_doc.lang_pred in SYLLABLES


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 ́")]
    predictions = language.identify_languages(
        make_documents(spark, rows), model
    ).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        language.fit(training.repartition(2), max_examples=240, steps=4000).weights,
        model.weights,
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = language.fit(make_documents(spark, [], "lang"))
    assert language.identify_languages(
        make_documents(spark, [(1, "text")]), model
    ).collect() == [(1, "und", 0, True)]
    assert language.identify_languages(make_documents(spark, []), model).isEmpty()
