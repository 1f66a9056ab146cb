"""Evaluate expensive column expressions exactly once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new ``columns`` whose expressions are not re-evaluated by downstream filters.

    Predicate pushdown moves a filter below ``withColumns`` by inlining the column's expression at every
    reference. For parsing expressions, that multiplies the cost of a scan. Spark does not inline
    generator output, so the values are generated from a single-element array.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
