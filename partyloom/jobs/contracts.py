"""Validate contracts and parse their raw strings into dates, group and account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from partyloom.functions.keys import split_reference
from partyloom.functions.text import NULL_TEXT, is_missing
from partyloom.functions.times import parse_date
from partyloom.operators.once import with_columns_computed_once
from partyloom.schema import ACCOUNT_KEY, CONTRACT_KEY
from partyloom.sources.tables import read_stored_export
from partyloom.storage.folders import join_path
from partyloom.storage.scratch import new_scratch_path
from partyloom.storage.sinks import replace_table

TERM_COLUMNS = (*CONTRACT_KEY, *ACCOUNT_KEY, "start_day", "end_day")


def validate_contracts(contracts: DataFrame) -> DataFrame:
    """Add the typed columns and ``problem``, each row's first failed check or null. A missing end date is valid."""
    typed_columns = {
        **split_reference(nullif(col("reference_no"), lit(NULL_TEXT))),
        "start_day": parse_date(col("start_date")),
        "end_day": parse_date(col("end_date")),
    }
    validation_error = (
        when(col("contract_class").isNull() | col("contract_id").isNull(), "null_key")
        .when(col("group_no").isNull(), "no_reference")
        .when(col("start_day").isNull(), "bad_start")
        .when(col("end_day").isNull() & ~is_missing(col("end_date")), "bad_end")
        .when(col("end_day") < col("start_day"), "ends_before_start")
    )
    return with_columns_computed_once(contracts, typed_columns).withColumn(
        "problem", validation_error
    )


def select_valid_terms(contracts: DataFrame) -> DataFrame:
    """Return the typed columns of the contracts that pass validation."""
    return (
        validate_contracts(contracts)
        .filter(col("problem").isNull())
        .select(*TERM_COLUMNS)
    )


def write_typed_contracts(contracts: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows to ``contracts`` and invalid rows, with their raw values, to ``quarantine``.

    Returns the typed columns and ``problem`` for all written rows.
    """
    valid_df = replace_table(
        select_valid_terms(contracts), join_path(output_dir, "contracts")
    )
    invalid_df = validate_contracts(contracts).filter(col("problem").isNotNull())
    invalid_df = replace_table(invalid_df, join_path(output_dir, "quarantine"))
    return valid_df.unionByName(
        invalid_df.select(*TERM_COLUMNS, "problem"), allowMissingColumns=True
    )


def typed_contracts(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the contracts of a stored export, quarantining invalid rows."""
    return write_typed_contracts(
        read_stored_export(spark, table_dir).contracts,
        output_dir or new_scratch_path(spark, "contracts"),
    )
