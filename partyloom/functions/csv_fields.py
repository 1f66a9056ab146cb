"""Parse CSV lines whose field count and order are not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)

# Matches a comma and the following field. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r'(?s),("(?:[^"\\]++|\\.)*+"(?=,|\z)|[^,]*+)'
_ESCAPED_CHARACTER = r'\\(["\\])'


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes and empty fields, including trailing ones."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def parse_field(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unquoted = regexp_replace(
        substr(field, lit(2), length(field) - 2), _ESCAPED_CHARACTER, "$1"
    )
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
