"""Column-level transformations of the extract, shown alongside the source values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from partyloom.functions.keys import (
    parse_int_id,
    owner_class,
    party_key,
    reference_account,
    reference_group,
)
from partyloom.functions.times import as_utc, timestamp_literal
from partyloom.plans.contacts import parse_validity_bounds, is_in_effect
from partyloom.plans.lookup import with_trimmed_keys
from partyloom.plans.parties import with_reserved_columns
from partyloom.schema import ACCOUNT_KEY, CONTRACT_KEY, ORG_KEY
from partyloom.sources.export import select_required_columns
from partyloom.sources.tables import EXPORT_TIME, read_table, read_stored_export


def required_organization_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Select the organization columns that the extract requires, in the standard order."""
    return select_required_columns(
        read_table(spark, table_dir, "organizations"), "organizations"
    )


def renamed_contracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return contracts with this library's column names, which do not collide with organization columns."""
    return read_stored_export(spark, table_dir).contracts


def organizations_without_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drop the organizations' audit timestamps, which are optional and never appear in output records."""
    return read_table(spark, table_dir, "organizations").drop(
        "startdateabc", "lastupdatedateabc"
    )


def organizations_with_reserved_fields(
    spark: SparkSession, table_dir: str
) -> DataFrame:
    """Return each organization's key and name with the two reserved fields, which are always null."""
    return with_reserved_columns(
        read_stored_export(spark, table_dir).organizations.select(*ORG_KEY, "org_name")
    )


def trimmed_lookup_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each lookup row's group and account as both raw values and trimmed join keys."""
    raw_keys = {f"exported_{key}": col(key) for key in ACCOUNT_KEY}
    return with_trimmed_keys(
        read_stored_export(spark, table_dir).lookup.withColumns(raw_keys)
    ).select(*raw_keys, *ACCOUNT_KEY)


def organization_id_numbers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse each organization id into the integer used to derive its party key."""
    parsed_id = parse_int_id(col("org_id")).alias("id_number")
    return read_stored_export(spark, table_dir).organizations.select(
        *ORG_KEY, parsed_id
    )


def organization_party_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Derive the party key for each organization row."""
    key = party_key(col("org_class"), col("org_id"))
    return read_stored_export(spark, table_dir).organizations.select(
        *ORG_KEY, key.alias("party_key")
    )


def reference_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the group number from each contract's reference."""
    group = reference_group(col("reference_no")).alias("group_no")
    return read_stored_export(spark, table_dir).contracts.select(
        *CONTRACT_KEY, "reference_no", group
    )


def reference_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the account number from each contract's reference."""
    account = reference_account(col("reference_no")).alias("account_no")
    return read_stored_export(spark, table_dir).contracts.select(
        *CONTRACT_KEY, "reference_no", account
    )


def contact_owners(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each contact with its owner, treating a missing class as no owner."""
    org_class = owner_class(col("org_class")).alias("org_class")
    return read_stored_export(spark, table_dir).contacts.select(
        org_class, "org_id", "contact_name"
    )


def contact_bounds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each contact with its validity bounds parsed as timestamps."""
    return read_stored_export(spark, table_dir).contacts.withColumns(
        parse_validity_bounds()
    )


def contacts_checked_at(
    spark: SparkSession, table_dir: str, as_of: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Return each contact with the ``as_of`` timestamp and a flag for whether its validity window includes it."""
    as_of = as_utc(as_of)
    validity_columns = {
        "as_of": timestamp_literal(as_of),
        "in_window": coalesce(is_in_effect(as_of), lit(False)),
    }
    return read_stored_export(spark, table_dir).contacts.withColumns(validity_columns)
