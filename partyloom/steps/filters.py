"""The rows that pass each filter of the extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from partyloom.plans.contacts import filter_in_effect, filter_owned
from partyloom.plans.lookup import is_active, is_reject, unit_key
from partyloom.plans.master import enrich_parties
from partyloom.plans.parties import with_account_keys
from partyloom.schema import ACCOUNT_KEY
from partyloom.sources.tables import EXPORT_TIME, read_stored_export


def owned_contacts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the contacts that belong to an organization."""
    return filter_owned(read_stored_export(spark, table_dir).contacts)


def contacts_in_effect(
    spark: SparkSession, table_dir: str, as_of: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Return the organization contacts whose validity interval includes ``as_of``."""
    return filter_in_effect(read_stored_export(spark, table_dir).contacts, as_of)


def entries_of_active_units(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the lookup rows whose business unit is active."""
    export = read_stored_export(spark, table_dir)
    active_units = export.units.filter(is_active()).select(unit_key())
    entries = export.lookup.select(*ACCOUNT_KEY, "unit_name", unit_key())
    return entries.join(active_units, "unit_key", "left_semi").drop("unit_key")


def referenced_contracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the contracts that have a reference. Contracts without one produce no party record."""
    return with_account_keys(read_stored_export(spark, table_dir).contracts)


def matched_parties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the parties that have a group name after the exact-match lookup."""
    return enrich_parties(read_stored_export(spark, table_dir)).filter(~is_reject())


def rejected_parties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the parties that have no group name after the exact-match lookup."""
    return enrich_parties(read_stored_export(spark, table_dir)).filter(is_reject())
