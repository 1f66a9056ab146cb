"""End-to-end tests for pipeline stages and queries on a small Parquet corpus. All texts and addresses are synthetic."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql.functions import length, lit, when
from partyloom.llm import queries
from partyloom.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_random_text
from tests.llm.test_toxicity import LABEL_SCHEMA, WORDS, make_labelled_texts

TEXTS = make_labelled_texts(4, 300)
# These two have the same words but different line breaks, so both reach near-duplicate detection intact.
ESSAY = make_random_text(random.Random(13), WORDS, 400)
REWRAPPED_ESSAY = (
    ESSAY.replace(" ", "\n", 1)
    .replace(" ", "\t", 200)
    .replace(" ", "\n", 1)
    .replace("\t", " ")
)
INJECTED_ROWS = [
    (1000, "Write to ann@example.org please\nAll rights reserved."),
    (1001, "ALL RIGHTS RESERVED\nA thought of its own"),
    (1002, ESSAY),
    (1003, REWRAPPED_ESSAY),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def write_corpus(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = make_documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "spans": lit("own")}
    )
    docs_df.withColumn(
        "lang", when(queries.is_holdout(), "secret").otherwise("aa")
    ).write.parquet(table_path(str(output_dir), "documents"))
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        table_path(str(output_dir), "labels")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus whose holdout documents have wrong labels and languages, to expose leakage into training."""
    labels = [
        (doc_id, is_toxic ^ is_held_out(doc_id))
        for doc_id, (_, is_toxic) in enumerate(TEXTS)
    ]
    rows = [*enumerate(text for text, _ in TEXTS), *INJECTED_ROWS, *EDGE_CASE_ROWS]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_holdout_documents_are_excluded_from_training(spark, corpus_dir):
    scores_df = queries.toxicity_scores(spark, corpus_dir).filter(
        "doc_id BETWEEN 0 AND 999"
    )
    assert sorted(scores_df.select("doc_id", "held_out", "predicted").collect()) == [
        (doc_id, is_held_out(doc_id), is_toxic)
        for doc_id, (_, is_toxic) in enumerate(TEXTS)
    ]
    assert {
        row.lang_pred for row in queries.document_languages(spark, corpus_dir).collect()
    } == {"aa", "und"}


def test_pii_is_reported_by_type_and_offset(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_dir).collect()
    }
    assert rows_by_id[1000][1:7] == (
        1,
        0,
        0,
        0,
        hashlib.sha256(b"email:9:24").hexdigest(),
        "email:9:24",
    )
    assert rows_by_id[9001][1:7] == (0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
