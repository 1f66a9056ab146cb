"""Document schema conventions and column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

# Sentinel for a null id. Sorts after all other ids.
NO_ID = 2**63 - 1


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(document_id(), sanitize_text().alias("text"))


def document_key_columns(text: Column) -> dict[str, Column]:
    """Return the composite key (``id``, ``version``) that identifies and orders documents despite duplicate or null ids."""
    return {"id": coalesce(document_id(), lit(NO_ID)), "version": xxhash64(text)}


def is_holdout() -> Column:
    """Return whether a document is in the one-third holdout split excluded from training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def select_texts_with_row(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but also nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        struct("*").alias("row"), document_id(), sanitize_text().alias("text")
    )


def restore_rows(nested: DataFrame, text: Column, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, using the new ``text`` where it is not null. ``extra_columns`` are added or overwritten."""
    row = col("row").withField("text", coalesce(text, col("row.text").cast("string")))
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return nested.select(row.alias("row")).select("row.*")


def transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the texts of ``docs``, dropping any columns it adds. Update ``n_chars`` if present."""
    transformed = transform(docs.select(struct("*").alias("row"), "doc_id", "text"))
    if "n_chars" not in docs.columns:
        return restore_rows(transformed, col("text"))
    new_length = when(
        col("text") != col("row.text"),
        length("text").cast(docs.schema["n_chars"].dataType),
    )
    return restore_rows(
        transformed, col("text"), n_chars=coalesce(new_length, "row.n_chars")
    )
