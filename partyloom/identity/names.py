"""Fuzzy matching of organization names by edit distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from partyloom.functions.text import normalize_name
from partyloom.operators.once import with_columns_computed_once
from partyloom.operators.typos import typo_pairs
from partyloom.sources.tables import read_stored_export


def pair_similar_names(organizations: DataFrame) -> DataFrame:
    """Return all name pairs with an edit distance of 1 or 2 after normalizing ASCII case and whitespace."""
    names = with_columns_computed_once(
        organizations, {"text": normalize_name(col("org_name"))}
    )
    return typo_pairs(names).toDF("name_a", "name_b", "distance")


def similar_organization_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return pairs of stored organization names to review as possible duplicates."""
    return pair_similar_names(read_stored_export(spark, table_dir).organizations)
