"""Faster sort-based aggregation, such as the maximum string or struct per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)``, about twice as fast for sort-based aggregates.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on a tie.
    Most classes and group numbers share a prefix, so a hash of the keys is prepended to the grouping keys.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )
