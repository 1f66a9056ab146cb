"""Column profiling and duplicate key checks for the exported tables. Inputs keep their source headers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit, posexplode, trim

from partyloom.functions.records import FIELD_SEPARATOR
from partyloom.functions.text import NULL_TEXT
from partyloom.functions.totals import total
from partyloom.plans.lookup import ACTIVE
from partyloom.schema import INPUT_NAMES
from partyloom.sources.tables import read_table

KEYED_INPUTS = (
    "organizations",
    "contract_stubs",
    "domain_codes",
    "group_lookup",
    "master_orgs",
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the data quality issues that affect the master, per table and column. Scans each table once."""
    value, row_count = col("value"), col("rows")
    value_counts = reduce(
        DataFrame.union, (_count_column_values(name, df) for name, df in tables.items())
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        total(row_count).alias("row_count"),
        total(row_count, value.isNull()).alias("null_values"),
        total(row_count, value == NULL_TEXT).alias("null_texts"),
        total(row_count, value != trim(value, lit(" \t"))).alias("padded_values"),
        total(row_count, value.contains(FIELD_SEPARATOR)).alias("piped_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def find_repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys in ``KEYED_INPUTS``; ``versions`` is the number of distinct rows per key."""
    empty_key = lit("")
    active_units = tables["master_orgs"].filter(col("org_stusabc") == ACTIVE)
    duplicates = [
        _find_duplicate_keys(
            "organizations", tables["organizations"], col("cabc"), col("iabc")
        ),
        _find_duplicate_keys(
            "contract_stubs", tables["contract_stubs"], col("cabc"), col("iabc")
        ),
        _find_duplicate_keys(
            "domain_codes", tables["domain_codes"], col("iabc"), empty_key
        ),
        _find_duplicate_keys(
            "group_lookup",
            tables["group_lookup"],
            trim("group_noabc"),
            trim("acct_noabc"),
        ),
        _find_duplicate_keys("master_orgs", active_units, trim("org_nmabc"), empty_key),
    ]
    return reduce(DataFrame.union, duplicates)


def column_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile each stored input column for nulls, ``NULL`` strings, padding, pipes and distinct values."""
    return profile_columns(
        {name: read_table(spark, table_dir, name) for name in INPUT_NAMES}
    )


def repeated_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return keys in the stored inputs that violate uniqueness and cause join fan-out."""
    return find_repeated_keys(
        {name: read_table(spark, table_dir, name) for name in KEYED_INPUTS}
    )


def _count_column_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and value, adding a zero-count null per column so empty tables still appear."""
    cells = df.select(posexplode(array(*df.columns)).alias("position", "value"))
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    counts = (
        cells.groupBy("position", "value")
        .agg(count("*").alias("rows"))
        .union(zero_counts)
    )
    column_name = lit([column.lower() for column in df.columns])[col("position")]
    return counts.select(
        lit(table_name).alias("table_name"),
        column_name.alias("column_name"),
        "value",
        "rows",
    )


def _find_duplicate_keys(
    table_name: str, df: DataFrame, key_1: Column, key_2: Column
) -> DataFrame:
    versions = (
        df.filter(key_1.isNotNull() & key_2.isNotNull()).groupBy(*df.columns).count()
    )
    return (
        versions.groupBy(
            lit(table_name).alias("table_name"),
            key_1.alias("key_1"),
            key_2.alias("key_2"),
        )
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
    )
