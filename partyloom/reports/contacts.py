"""Point-in-time contact lookups and gaps in contact coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from partyloom.functions.times import parse_timestamp
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.joins import inner_join
from partyloom.operators.once import with_columns_computed_once
from partyloom.operators.timeline import with_covering_max, with_preceding_max
from partyloom.plans.contacts import parse_validity_bounds, filter_owned
from partyloom.schema import CONTRACT_KEY, ORG_KEY
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export


def find_contacts_at_start(export: Export) -> DataFrame:
    """For each organization and contract with a valid start time, return the maximum contact name in effect then."""
    contract_starts = with_columns_computed_once(
        export.contracts, {"start_at": parse_timestamp(col("start_date"))}
    )
    contract_starts = (
        contract_starts.select(*CONTRACT_KEY, "start_at").dropna().distinct()
    )
    parties = export.roles.select(*ORG_KEY, *CONTRACT_KEY).dropna().distinct()
    party_starts = inner_join(
        parties, contract_starts, CONTRACT_KEY, export.role_sample
    )
    intervals = _get_valid_windows(export.contacts)
    with_contacts = with_covering_max(
        party_starts, intervals, ORG_KEY, "start_at", "contact_name", export.role_sample
    )
    return with_contacts.select(*ORG_KEY, *CONTRACT_KEY, "start_at", "contact_name")


def find_gaps(contacts: DataFrame) -> DataFrame:
    """Find the uncovered periods between each organization's contact validity intervals."""
    intervals = aggregate_by(
        _get_valid_windows(contacts),
        [*ORG_KEY, "valid_from"],
        F.max("valid_to").alias("valid_to"),
    )
    return (
        with_preceding_max(
            intervals, ORG_KEY, unix_millis("valid_from"), col("valid_to"), "gap_start"
        )
        .filter(col("gap_start") < col("valid_from"))
        .select(*ORG_KEY, "gap_start", col("valid_from").alias("gap_end"))
    )


def contact_at_contract_start(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each party's contact as of its contract start, from a stored export."""
    return find_contacts_at_start(read_stored_export(spark, table_dir))


def contact_coverage_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the periods in which an organization had no contact in effect, from a stored export."""
    return find_gaps(read_stored_export(spark, table_dir).contacts)


def _get_valid_windows(contacts: DataFrame) -> DataFrame:
    intervals = with_columns_computed_once(
        filter_owned(contacts.dropna(subset=ORG_KEY)), parse_validity_bounds()
    )
    return intervals.filter(col("valid_from") <= col("valid_to"))
