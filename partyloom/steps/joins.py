"""Individual joins of the extract. Null keys never match, and duplicate keys fan out rows."""

from pyspark.sql import DataFrame, SparkSession

from partyloom.operators.copies import COPIES_COLUMN, explode_copies
from partyloom.operators.joins import lookup_join, outer_join
from partyloom.plans.contacts import choose_contact, filter_owned, filter_undated
from partyloom.plans.lookup import GroupLookup, prepare_lookup
from partyloom.plans.parties import (
    label_contracts,
    label_organizations,
    label_roles,
    outer_link_by_roles,
    with_account_keys,
)
from partyloom.schema import ACCOUNT_KEY, CONTRACT_KEY, LOOKUP_ATTRIBUTES, ORG_KEY
from partyloom.sources.tables import read_stored_export


def organization_roles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join organizations to roles on class and id. An organization with no roles appears once."""
    export = read_stored_export(spark, table_dir)
    org_names = export.organizations.select(*ORG_KEY, "org_name")
    return outer_join(
        org_names, export.roles, ORG_KEY, export.org_sample, export.role_sample
    )


def organization_references(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join organizations to contract references through their roles."""
    export = read_stored_export(spark, table_dir)
    references = export.contracts.select(*CONTRACT_KEY, "reference_no")
    return outer_link_by_roles(
        export,
        export.organizations.select(*ORG_KEY, "org_name"),
        export.roles,
        references,
    )


def contract_statuses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each contract with the label for its status code."""
    return label_contracts(read_stored_export(spark, table_dir)).select(
        *CONTRACT_KEY, "status_code", "status"
    )


def types_and_roles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join organizations to roles, with type and role labels from the shared code list."""
    export = read_stored_export(spark, table_dir)
    organizations = label_organizations(export)
    roles = label_roles(export)
    joined = outer_join(
        organizations, roles, ORG_KEY, export.org_sample, export.role_sample
    )
    return joined.select(*ORG_KEY, "type_code", "party_type", "role_code", "party_role")


def greatest_contact_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Select each organization's contact, ignoring validity dates."""
    return choose_contact(filter_owned(read_stored_export(spark, table_dir).contacts))


def organization_contacts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each organization row exactly once, with the contact selected by the classic rule."""
    export = read_stored_export(spark, table_dir)
    organizations = export.organizations.select(*ORG_KEY, "org_name")
    return lookup_join(
        organizations,
        choose_contact(filter_undated(export.contacts)),
        ORG_KEY,
        export.org_sample,
    )


def lookup_units(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join lookup rows to the sequence numbers of active business units on unit name."""
    return prepare_lookup(read_stored_export(spark, table_dir)).select(
        *ACCOUNT_KEY, "unit_name", "unit_sequence"
    )


def contract_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join contracts that have a reference to the attributes of every lookup row matching on group and account."""
    export = read_stored_export(spark, table_dir)
    matched = GroupLookup(export).match(with_account_keys(export.contracts))
    return explode_copies(
        matched.select(*CONTRACT_KEY, *ACCOUNT_KEY, *LOOKUP_ATTRIBUTES, COPIES_COLUMN)
    )
