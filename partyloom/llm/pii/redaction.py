"""Train a classifier for PII candidates, and redact accepted candidates together with the certain spans."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from partyloom.llm.calibration import Logistic, threshold_for_precision
from partyloom.llm.corpus import select_texts_with_row, restore_rows, sanitize_text
from partyloom.llm.pii.boosting import BoostedTrees
from partyloom.llm.pii.candidates import FEATURES, with_candidates
from partyloom.llm.pii.patterns import KINDS
from partyloom.llm.pii.spans import let, preceding_max_ends, replace_spans
from partyloom.operators.once import with_columns_computed_once


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, a calibration curve from margin to probability, and a probability threshold for each kind."""

    trees: BoostedTrees
    curve: Logistic
    thresholds: dict[str, float]


def fit(
    examples: DataFrame, max_candidates: int = 100_000, precision: float = 0.95
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, a ``start`` and an ``end``.

    Features for at most ``max_candidates`` candidates, sampled by hash, are collected to the driver. Two thirds of
    the texts train the trees. The rest are held out to calibrate them and to select, for each kind, the lowest
    threshold of at least 0.5 that achieves the target ``precision``.
    """
    candidates_df = with_candidates(
        examples.select(sanitize_text().alias("text"), "spans")
    )
    label = expr(
        "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = end) <=> true"
    )
    candidates_df = candidates_df.select(
        xxhash64("text").alias("draw"), "spans", inline("candidates")
    )
    candidates_df = candidates_df.select(
        "draw", "kind", "features", label.alias("is_true")
    )
    sample = candidates_df.orderBy(*candidates_df.columns).take(max_candidates)

    features = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    labels, kinds = np.array([row.is_true for row in sample], bool), np.array(
        [row.kind for row in sample], str
    )
    holdout_mask = np.array([row.draw % 3 == 0 for row in sample], bool)
    if not labels[~holdout_mask].any() or not labels[holdout_mask].any():
        raise ValueError("the examples hold too few spans to learn from")
    trees = BoostedTrees.fit(features[~holdout_mask], labels[~holdout_mask])
    margins, labels, kinds = (
        trees.margins(features[holdout_mask]),
        labels[holdout_mask],
        kinds[holdout_mask],
    )
    curve = Logistic.fit(margins, labels)
    thresholds = {
        kind: threshold_for_precision(
            curve(margins[kinds == kind]), labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, curve, thresholds)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII throughout each ``text`` with markers such as ``[EMAIL]`` and add a ``spans`` column.

    Spans are sorted by ``start`` and have an exclusive ``end`` (in code points of the original text), a ``kind``, a
    ``probability``, and an ``is_certain`` flag for strict pattern matches. Certain spans are always kept, even if
    they overlap. An accepted candidate is kept unless another span contains it; for identical ranges, the one with
    the higher probability is kept.

    Returns one row per input row, including duplicates and rows without an id. Null or empty text is unchanged and
    has no spans. Other columns pass through, except that an existing ``spans`` column is overwritten.
    """
    margin_sql = model.trees.sql("candidate.features")
    probability_sql = f"1 / (1 + exp(-({model.curve.slope!r}D * {margin_sql} + {model.curve.intercept!r}D)))"
    probabilities = expr(f"transform(candidates, candidate -> {probability_sql})")
    thresholds = map_from_arrays(
        lit(list(model.thresholds)), lit(list(model.thresholds.values()))
    )
    scored = zip_with(
        "candidates",
        probabilities,
        lambda span, prob: _with_sort_keys(span, prob, is_certain=False),
    )
    accepted = F.filter(
        scored,
        lambda entry: entry["span"]["probability"] >= thresholds[entry["span"]["kind"]],
    )
    certain_spans = transform(
        "certain", lambda span: _with_sort_keys(span, lit(1.0), is_certain=True)
    )
    spans = let(sort_array(concat(certain_spans, accepted))["span"], _drop_nested_spans)

    spans_df = with_columns_computed_once(
        with_candidates(select_texts_with_row(docs)), {"spans": spans}
    )
    redacted = when(
        size("spans") > 0, replace_spans(col("text"), col("spans"), _redaction_marker)
    )
    return restore_rows(spans_df, redacted, spans=col("spans"))


def _with_sort_keys(span: Column, probability: Column, is_certain: bool) -> Column:
    """Wrap a span in a struct whose leading keys sort it before any spans it contains."""
    fields = [span[name].alias(name) for name in ("kind", "start", "end")]
    return struct(
        span["start"].alias("earliest"),
        (-span["end"]).alias("longest"),
        (-probability - int(is_certain)).alias("surest"),
        struct(
            *fields,
            probability.alias("probability"),
            lit(is_certain).alias("is_certain"),
        ).alias("span"),
    )


def _drop_nested_spans(spans: Column) -> Column:
    def null_if_nested(span: Column, prev_max_end: Column) -> Column:
        return when(span["is_certain"] | (span["end"] > prev_max_end), span)

    return F.filter(
        zip_with(spans, preceding_max_ends(spans), null_if_nested),
        lambda span: span.isNotNull(),
    )


def _redaction_marker(span: Column) -> Column:
    return concat(lit("["), upper(span["kind"]), lit("]"))
