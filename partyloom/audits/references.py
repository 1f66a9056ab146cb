"""Referential integrity checks for the IDs and codes in an export."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from partyloom.functions.keys import parse_int_id, integer_part, party_key
from partyloom.functions.totals import zero_if_null
from partyloom.operators.joins import anti_join, lookup_join, mark_matches, semi_join
from partyloom.plans.parties import label_roles
from partyloom.schema import CONTRACT_KEY, ORG_KEY, POLICYHOLDER
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export

_REFERENCE = ("ref_class", "ref_id")


def audit_party_keys(export: Export) -> DataFrame:
    """Return organizations whose ID yields a null or non-canonical party key, with their role counts."""
    org_id = col("org_id")
    problem = (
        when(integer_part(org_id) == "", "not_numeric")
        .when(~integer_part(org_id).rlike(r"\A\+?0*[1-9]"), "not_positive")
        .when(parse_int_id(org_id).isNull(), "too_large")
        .when(parse_int_id(org_id).cast("string") != org_id, "odd_spelling")
    )
    flagged_orgs = (
        export.organizations.select(*ORG_KEY, problem.alias("problem"))
        .dropna()
        .distinct()
    )
    role_counts = export.roles.groupBy(*ORG_KEY).agg(count("*").alias("role_rows"))
    return lookup_join(flagged_orgs, role_counts, ORG_KEY).select(
        *ORG_KEY,
        "problem",
        party_key(col("org_class"), org_id).alias("party_key"),
        zero_if_null("role_rows")
    )


def find_orphans(export: Export) -> DataFrame:
    """Return orphaned foreign keys in roles and contacts; ``id_elsewhere`` suggests only the class is wrong."""
    orphans = [
        _find_unmatched_references(
            "role_org", export.roles, export.organizations, ORG_KEY
        ),
        _find_unmatched_references(
            "role_contract", export.roles, export.contracts, CONTRACT_KEY
        ),
        _find_unmatched_references(
            "contact_org", export.contacts, export.organizations, ORG_KEY
        ),
    ]
    return reduce(DataFrame.union, orphans)


def count_code_usage(export: Export) -> DataFrame:
    """Count the rows and code list definitions for each party type, role and status code."""
    codes_by_usage = {
        "party_type": export.organizations.select("type_code"),
        "party_role": export.roles.select("role_code"),
        "status": export.contracts.select("status_code"),
    }
    usage_dfs = (
        df.toDF("code").withColumn("code_use", lit(usage))
        for usage, df in codes_by_usage.items()
    )
    counts = (
        reduce(DataFrame.union, usage_dfs)
        .groupBy("code_use", "code")
        .agg(count("*").alias("row_count"))
    )
    definitions = export.codes.groupBy("code").agg(
        count("*").alias("definitions"), F.min("label").alias("label")
    )
    return counts.join(definitions, "code", "left").select(
        "code_use", "code", "row_count", zero_if_null("definitions"), "label"
    )


def check_policyholders(export: Export) -> DataFrame:
    """Return contracts that do not have exactly one exported organization as their policyholder."""
    roles = semi_join(
        label_roles(export), export.organizations, ORG_KEY, export.role_sample
    )
    is_policyholder = bool_or(col("party_role") == POLICYHOLDER)
    parties = roles.groupBy(*CONTRACT_KEY, *ORG_KEY).agg(is_policyholder.alias("holds"))
    counts = parties.groupBy(*CONTRACT_KEY).agg(
        count_if("holds").alias("holders"), count("*").alias("parties")
    )
    contracts = export.contracts.select(*CONTRACT_KEY).dropna().distinct()
    return (
        lookup_join(contracts, counts, CONTRACT_KEY)
        .select(*CONTRACT_KEY, zero_if_null("holders"), zero_if_null("parties"))
        .filter(col("holders") != 1)
    )


def party_key_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return stored organizations whose ID yields a null or non-canonical party key."""
    return audit_party_keys(read_stored_export(spark, table_dir))


def orphan_references(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return references from stored roles and contacts to organizations or contracts missing from the export."""
    return find_orphans(read_stored_export(spark, table_dir))


def code_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report the stored code list's coverage of party types, roles and statuses."""
    return count_code_usage(read_stored_export(spark, table_dir))


def policyholder_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return stored contracts that have no known policyholder, or more than one."""
    return check_policyholders(read_stored_export(spark, table_dir))


def _find_unmatched_references(
    relationship: str, child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    references = child.groupBy(*keys).count().toDF(*_REFERENCE, "row_count")
    parent_keys = parent.select(*keys).toDF(*_REFERENCE)
    orphans = mark_matches(
        anti_join(references, parent_keys, _REFERENCE),
        parent_keys,
        ["ref_id"],
        "id_elsewhere",
    )
    return orphans.select(
        lit(relationship).alias("link"), *_REFERENCE, "row_count", "id_elsewhere"
    )
