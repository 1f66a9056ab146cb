"""Extract certain PII spans from text, along with candidate spans and the features used to classify them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from partyloom.llm.pii.patterns import (
    CUES,
    NON_PII_CUES,
    KINDS,
    LOOSE_PATTERNS,
    PREFILTER_PATTERNS,
    STRICT_PATTERNS,
    Pattern,
    is_valid,
)
from partyloom.llm.pii.spans import find_all, locate_matches
from partyloom.operators.once import with_columns_computed_once


def _trailing_cue_pattern(cues: Sequence[str], max_gap: int) -> str:
    """Build a regex that matches any word in ``cues`` within ``max_gap`` characters of the end of the input."""
    return rf"(?iU)\b(?:{'|'.join(cues)})\b.{{0,{max_gap}}}\z"


# Features that count regex matches in a candidate's value or in the context before or after it.
_COUNT_FEATURES = {
    "characters": ("value", "."),
    "digits": ("value", r"\d"),
    "letters": ("value", r"\p{L}"),
    "digit_groups": ("value", r"\d++"),
    "leading_digits": ("value", r"\G\d"),
    "spaces": ("value", " "),
    "dashes": ("value", "-"),
    "dots": ("value", r"\."),
    "slashes": ("value", "/"),
    "colons": ("value", ":"),
    "brackets": ("value", r"[\[({]"),
    "dialling_prefix": ("value", r"^(?:\+|\(?0)"),
    "ends_in_four_digits": ("value", r"\D\d{4}$"),
    "ends_in_domain": ("value", r"(?i)(?:\.|dot\W++)\p{L}{2,6}$"),
    "spelled_dot": ("value", r"(?i)\bdot\b"),
    "like_long_address": ("value", r"::|\p{XDigit}{4}:"),
    "like_date": (
        "value",
        r"^(?:(?:19|20)\d\d([./-])(?:\d\d\1\d\d|(?:19|20)\d\d)|\d\d?([./-])\d\d?\2\d{4})(?!\d)",
    ),
    "impersonal_cue": ("before", _trailing_cue_pattern(NON_PII_CUES, 16)),
    "joined_before": ("before", r"(?:[\p{L}\d$€£#]|\w[./_-]|\d[,:])\z"),
    "joined_after": ("after", r"^(?:[\p{L}\d%]|[.,:/_-]\d)"),
    "number_before": ("before", r"\d\)? \z"),
    "number_after": ("after", r"^ \d"),
}
FEATURES = ("generator", "is_valid", "cue", *_COUNT_FEATURES)


def with_candidates(texts: DataFrame) -> DataFrame:
    """Add the ``certain`` and ``candidates`` span arrays for ``text``. Each candidate includes its ``features``.

    A span has a ``kind`` plus ``start`` and exclusive ``end`` offsets in code points.
    """
    texts = with_columns_computed_once(
        texts,
        {
            f"has_{name}": col("text").rlike(regex)
            for name, regex in PREFILTER_PATTERNS.items()
        },
    )
    certain_spans = F.filter(
        _find_spans(STRICT_PATTERNS, _validate_match), lambda span: span["is_valid"]
    )
    return with_columns_computed_once(
        texts,
        {
            "certain": certain_spans,
            "candidates": _find_spans(LOOSE_PATTERNS, _extract_features),
        },
    )


def _find_spans(
    patterns: Sequence[Pattern], annotate: Callable[[Column, Column, Column], Column]
) -> Column:
    def build_spans(matches: Column, generator: Column) -> Column:
        kind = lit([pattern.kind for pattern in patterns])[generator].alias("kind")

        def to_span(match: Column) -> Column:
            start = match["start"]
            end = match["start"] + length(match["value"])
            return struct(
                kind,
                start.alias("start"),
                end.alias("end"),
                annotate(generator, kind, match),
            )

        return when(
            size(matches["values"]) > 0, transform(locate_matches(matches), to_span)
        ).otherwise(array())

    pattern_matches = [
        when(col(f"has_{pattern.sign}"), find_all(col("text"), pattern.regex))
        for pattern in patterns
    ]
    return flatten(transform(array(*pattern_matches), build_spans))


def _validate_match(generator: Column, kind: Column, match: Column) -> Column:
    return is_valid(kind, match["value"]).alias("is_valid")


def _extract_features(generator: Column, kind: Column, match: Column) -> Column:
    cue_matches = [
        (kind == name) & match["before"].rlike(_trailing_cue_pattern(CUES[name], 20))
        for name in KINDS
    ]
    flags = [is_valid(kind, match["value"]), greatest(*cue_matches)]
    counts = [
        size(regexp_extract_all(match[field], lit(regex), 0))
        for field, regex in _COUNT_FEATURES.values()
    ]
    return array(generator, *(flag.cast("int") for flag in flags), *counts).alias(
        "features"
    )
