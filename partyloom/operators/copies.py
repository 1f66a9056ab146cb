"""Collapse duplicate rows into one row with a count before joins, and expand them afterwards."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

COPIES_COLUMN = "copies"
# Maximum copies exploded at once, so that a count in the billions never becomes a single in-memory array.
BLOCK_SIZE = 16_384


def collapse_duplicates(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Group by the ``columns`` present in ``df`` and count rows as ``copies``, summing any existing counts."""
    copies = F.sum(COPIES_COLUMN) if COPIES_COLUMN in df.columns else count("*")
    return df.groupBy(*(name for name in df.columns if name in columns)).agg(
        copies.alias(COPIES_COLUMN)
    )


def repartition_copies(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Split large counts into blocks and repartition them, so that no single task explodes all copies of a row.

    The partition count is explicit because AQE would otherwise coalesce partitions by their pre-explode size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _split_into_blocks(df)
        .repartition(num_partitions, "_block_start", *partition_columns)
        .drop("_block_start")
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    exploded_copies = explode(array_repeat(lit(True), col(COPIES_COLUMN).cast("int")))
    return (
        _split_into_blocks(df)
        .withColumn("_copy", exploded_copies)
        .drop(COPIES_COLUMN, "_block_start", "_copy")
    )


def _split_into_blocks(df: DataFrame) -> DataFrame:
    copies = col(COPIES_COLUMN)
    return (
        df.filter(copies > 0)
        .withColumn(
            "_block_start", explode(sequence(lit(0), copies - 1, lit(BLOCK_SIZE)))
        )
        .withColumn(COPIES_COLUMN, least(copies - col("_block_start"), lit(BLOCK_SIZE)))
    )
