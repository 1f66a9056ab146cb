"""Counts and sums that default to 0 instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def zero_if_null(name: str) -> Column:
    """Coalesce the count column ``name`` to 0 for rows left unmatched by an outer join."""
    return coalesce(name, lit(0)).alias(name)


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching the optional ``condition``, defaulting to 0."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )
