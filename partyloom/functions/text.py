"""Cleaning and comparing exported text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

# The source system's placeholder for a missing value. Treated as a regular string unless a rule says otherwise.
NULL_TEXT = "NULL"


def is_missing(value: Column) -> Column:
    """Check whether a value is null or the literal string ``NULL``."""
    return value.isNull() | (value == NULL_TEXT)


def empty_as_null(value: Column) -> Column:
    """Convert empty strings to null, matching CSV reader behavior."""
    return nullif(value, lit(""))


def ascii_upper(value: Column) -> Column:
    """Uppercase ASCII letters only, so that no other character changes or expands."""
    return when(_is_ascii(value), upper(value)).otherwise(
        translate(value, ascii_lowercase, ascii_uppercase)
    )


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters only."""
    return when(_is_ascii(value), lower(value)).otherwise(
        translate(value, ascii_uppercase, ascii_lowercase)
    )


def normalize_name(name: Column) -> Column:
    """Normalize a name's ASCII case and whitespace; null if the result is empty or ``NULL``."""
    is_placeholder = name.rlike(rf"(?i)\A[ \t]*+(?:{NULL_TEXT}[ \t]*+)?\z")
    return when(
        ~is_placeholder, trim(regexp_replace(ascii_upper(name), r"[ \t]{2,}|\t", " "))
    )


def tokenize_name(name: Column) -> Column:
    """Split a name into alphanumeric tokens, lowercasing ASCII letters."""
    return regexp_extract_all(ascii_lower(name), lit(r"[\p{L}\p{N}]+"), 0)


def normalize_tax_id(tax_id: Column) -> Column:
    """Strip non-digits from a tax ID; null for placeholders, which have no nonzero digit."""
    return when(tax_id.rlike("[1-9]"), regexp_replace(tax_id, "[^0-9]+", ""))


def normalize_lookup_key(key: Column) -> Column:
    """Uppercase ASCII letters in a group or account number and remove spaces, tabs and leading zeros."""
    return ltrim(translate(ascii_upper(key), " \t", ""), lit("0"))


def parse_head_count(value: Column) -> Column:
    """Parse a headcount of one to nine digits; null for anything else, such as ``n/a`` or ``-1``."""
    return when(value.rlike(r"\A[0-9]{1,9}\z"), value.try_cast("bigint"))


def _is_ascii(value: Column) -> Column:
    return octet_length(value) == length(value)
