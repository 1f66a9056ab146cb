"""Audit the group lookup for internal conflicts and consistency with contracts, organizations and business units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, trim, when

from partyloom.functions.text import normalize_lookup_key, normalize_tax_id
from partyloom.functions.totals import zero_if_null
from partyloom.operators.joins import anti_join, inner_join, mark_matches, semi_join
from partyloom.operators.once import with_columns_computed_once
from partyloom.plans.lookup import is_active, with_trimmed_keys
from partyloom.plans.parties import label_roles, with_account_keys
from partyloom.schema import (
    ACCOUNT_KEY,
    CONTRACT_KEY,
    INPUT_COLUMNS,
    LOOKUP_ATTRIBUTES,
    ORG_KEY,
    POLICYHOLDER,
)
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export


def propose_repairs(export: Export) -> DataFrame:
    """Suggest lookup entries for unmatched references, ignoring whitespace, case and leading zeros."""
    normalized_keys = {
        f"loose_{key}": normalize_lookup_key(col(key)) for key in ACCOUNT_KEY
    }
    lookup = with_trimmed_keys(export.lookup)
    entries = with_columns_computed_once(
        lookup.select(*ACCOUNT_KEY).distinct(), normalized_keys
    )
    candidates = entries.groupBy(*normalized_keys).agg(count("*").alias("candidates"))
    references = with_account_keys(
        export.contracts.groupBy("reference_no").agg(count("*").alias("stub_rows"))
    )
    unmatched = with_columns_computed_once(
        anti_join(references, lookup, ACCOUNT_KEY), normalized_keys
    ).drop(*ACCOUNT_KEY)
    repairs = inner_join(
        inner_join(unmatched, candidates, list(normalized_keys)),
        entries,
        list(normalized_keys),
    )
    return repairs.select("reference_no", *ACCOUNT_KEY, "candidates", "stub_rows")


def find_unused_entries(export: Export) -> DataFrame:
    """Return lookup keys no contract references; ``group_in_use`` flags those the group fallback can still match."""
    references = with_account_keys(export.contracts)
    entries = (
        with_trimmed_keys(export.lookup)
        .groupBy(*ACCOUNT_KEY)
        .agg(count("*").alias("lookup_rows"))
    )
    unused = anti_join(entries, references, ACCOUNT_KEY)
    return mark_matches(
        unused, references, ["group_no"], "group_in_use", export.lookup_sample
    )


def find_conflicts(export: Export) -> DataFrame:
    """Return lookup keys and attributes with conflicting values. Attributes are named by their source header."""
    lookup = with_trimmed_keys(export.lookup)
    duplicate_keys = lookup.groupBy(*ACCOUNT_KEY).count().filter(col("count") > 1)
    headers = INPUT_COLUMNS["group_lookup"].items()
    attributes = [
        col(name).alias(header) for header, name in headers if name in LOOKUP_ATTRIBUTES
    ]
    return (
        semi_join(lookup, duplicate_keys, ACCOUNT_KEY, export.lookup_sample)
        .unpivot(list(ACCOUNT_KEY), attributes, "attribute", "value")
        .dropna()
        .distinct()
        .groupBy(*ACCOUNT_KEY, "attribute")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(col("value_count") > 1)
    )


def audit_unit_links(export: Export) -> DataFrame:
    """Report the master list status and join fan-out of each business unit in the lookup."""
    unit_name = trim("unit_name").alias("unit_name")
    active_count = col("active_rows")
    lookup_counts = export.lookup.groupBy(unit_name).agg(
        count("*").alias("lookup_rows")
    )
    master_counts = export.units.groupBy(unit_name).agg(
        count("*").alias("master_rows"), count_if(is_active()).alias("active_rows")
    )
    state = (
        when(col("master_rows") == 0, "unknown")
        .when(active_count == 0, "inactive")
        .when(active_count == 1, "ok")
        .otherwise("ambiguous")
    )
    return (
        lookup_counts.join(master_counts, "unit_name", "left")
        .select(
            "unit_name",
            "lookup_rows",
            zero_if_null("master_rows"),
            zero_if_null("active_rows"),
        )
        .withColumns(
            {
                "link_state": state,
                "added_rows": col("lookup_rows") * greatest(active_count - 1, lit(0)),
            }
        )
    )


def find_tax_mismatches(export: Export) -> DataFrame:
    """Return policyholder-account pairs whose organization and lookup tax IDs differ, ignoring placeholders."""
    organizations = export.organizations.select(
        *ORG_KEY, normalize_tax_id(col("tax_id")).alias("org_tax")
    )
    contracts = (
        with_account_keys(export.contracts)
        .select(*CONTRACT_KEY, *ACCOUNT_KEY)
        .distinct()
    )
    sponsors = with_trimmed_keys(export.lookup).select(
        *ACCOUNT_KEY, normalize_tax_id(col("sponsor_tax_id")).alias("lookup_tax")
    )
    policyholders = label_roles(export).filter(col("party_role") == POLICYHOLDER)
    policyholders = inner_join(
        policyholders, organizations.dropna().distinct(), ORG_KEY, export.role_sample
    )
    contracts = inner_join(
        contracts, sponsors.dropna().distinct(), ACCOUNT_KEY, export.contract_sample
    )
    return (
        inner_join(policyholders, contracts, CONTRACT_KEY, export.role_sample)
        .filter(col("org_tax") != col("lookup_tax"))
        .select(*ORG_KEY, *ACCOUNT_KEY, "org_tax", "lookup_tax")
        .distinct()
    )


def reference_repairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Suggest lookup entries for stored references that are unmatched only due to spacing, case or leading zeros."""
    return propose_repairs(read_stored_export(spark, table_dir))


def unused_lookup_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return stored lookup entries that no contract references."""
    return find_unused_entries(read_stored_export(spark, table_dir))


def lookup_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return stored lookup keys with conflicting values for an attribute used in the party record."""
    return find_conflicts(read_stored_export(spark, table_dir))


def master_link_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report which business units in the stored lookup are unknown, inactive or have multiple active rows."""
    return audit_unit_links(read_stored_export(spark, table_dir))


def tax_id_mismatches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return stored policyholders whose tax ID differs from their account's, a sign of incorrect enrichment."""
    return find_tax_mismatches(read_stored_export(spark, table_dir))
