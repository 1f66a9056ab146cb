"""Queries that run each operator with production settings over a full stored table and return per-row results.

Large outputs, such as token ids and redacted texts, are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from partyloom.llm import (
    byte_bpe,
    embeddings,
    language,
    lines,
    packing,
    simhash,
    toxicity,
)
from partyloom.llm.corpus import is_holdout
from partyloom.llm.pii import redaction
from partyloom.llm.pii.examples import generate_synthetic_examples
from partyloom.llm.pii.patterns import KINDS, STRICT_PATTERNS
from partyloom.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
PACKING_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 1
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, table_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the stored documents, excluding holdout labels."""
    labels = read_table(spark, table_dir, "labels").filter(~is_holdout())
    return toxicity.fit(read_table(spark, table_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's toxicity probability, ``predicted`` label and toxic passages."""
    scored_df = toxicity.score(
        read_table(spark, table_dir, "documents"), toxicity_model(spark, table_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        predicted,
        "evidence",
        "passages",
    )


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return all PII spans for each document, with per-kind counts and a digest of the certain spans."""
    redacted_df = redaction.redact(
        read_table(spark, table_dir, "documents"),
        redaction.fit(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    counts = [
        expr(f"size(filter(spans, span -> span.is_certain AND span.kind = '{kind}'))")
        for kind, *_ in STRICT_PATTERNS
    ]
    return redacted_df.select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{pattern.kind}")
            for count, pattern in zip(counts, STRICT_PATTERNS)
        ),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        (size("spans") - size(certain_spans)).alias("n_added"),
        sha2(concat_ws("", "text"), 256).alias("redacted_sha256"),
    )


def deduplicated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return lines.deduplicate_lines(
        read_table(spark, table_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the minimum id in its component (Hamming radius 4)."""
    components_df = simhash.near_duplicates(read_table(spark, table_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_table(spark, table_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.fit(docs.filter(~is_holdout()))
    )
    return predictions_df.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_documents(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token sequences."""
    return packed_pieces(read_table(spark, table_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed chunks of ``docs`` with their token ids and a checksum of those ids."""
    chunks_df = packing.pack_sequences(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), DOCUMENT_END_ID
    )
    placement_columns = ["doc_tokens", "sequence_id", "offset"]
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *placement_columns,
        "relevance",
        "ids",
    )


def near_duplicate_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine similarity >= 0.95), its connected component, and whether to keep it."""
    return embeddings.find_near_duplicates(read_table(spark, table_dir, "embeddings"))


def token_digests(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    vocab = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_bpe.decode(
        byte_bpe.encode(read_table(spark, table_dir, "documents"), vocab), vocab
    ).select(
        "doc_id",
        expr("length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by offset."""

    def with_sort_keys(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "written"
        )
        return struct(
            array_position(lit(list(KINDS)), span["kind"]),
            span["start"],
            span["end"],
            formatted,
        )

    return array_join(sort_array(transform(spans, with_sort_keys))["written"], ",")
