"""Joins between organizations, roles and contracts.

Roles are by far the largest input. Columns that depend only on the organization or only on the
contract are therefore added to that side before the join, so the roles are shuffled only twice.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from partyloom.functions.keys import party_key, split_reference
from partyloom.operators.copies import COPIES_COLUMN, collapse_duplicates
from partyloom.operators.hot_keys import KeySample, is_large
from partyloom.operators.joins import (
    inner_join,
    is_broadcastable,
    lookup_join,
    outer_join,
    semi_join,
)
from partyloom.operators.parcels import unpack_columns, pack_columns
from partyloom.operators.sieve import sift
from partyloom.plans.contacts import choose_contact, filter_undated
from partyloom.schema import (
    ACCOUNT_KEY,
    CONTRACT_KEY,
    ORG_KEY,
    PARTY_COLUMNS,
    RESERVED_COLUMNS,
)
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export
from partyloom.storage.scratch import temporary_tables


def decode(
    df: DataFrame, export: Export, code_column: str, label_column: str
) -> DataFrame:
    """Left join the label for a code. Unknown codes get null, and duplicate codes yield one row per match."""
    labels = export.codes.withColumnsRenamed(
        {"code": code_column, "label": label_column}
    )
    return df.join(labels, [*export.scope, code_column], "left")


def label_organizations(export: Export) -> DataFrame:
    """Add ``party_type`` to the organizations and rename ``org_name`` to its output name, ``account_name``."""
    organizations = export.organizations.withColumnRenamed("org_name", "account_name")
    return decode(organizations, export, "type_code", "party_type")


def label_roles(export: Export) -> DataFrame:
    """Add the ``party_role`` label to the roles."""
    return decode(export.roles, export, "role_code", "party_role")


def label_contracts(export: Export) -> DataFrame:
    """Add the ``status`` label to the contracts."""
    return decode(export.contracts, export, "status_code", "status")


def get_known_roles(export: Export, *labels: str) -> DataFrame:
    """Return the roles of exported organizations that match ``labels``, or all labeled roles if none are given.

    Unlike in the party master, multiple versions of an organization do not duplicate its roles.
    """
    role_filter = (
        col("party_role").isin(*labels) if labels else col("party_role").isNotNull()
    )
    roles = (
        label_roles(export)
        .filter(role_filter)
        .select(*ORG_KEY, *CONTRACT_KEY, "party_role")
    )
    return semi_join(roles, export.organizations, ORG_KEY, export.role_sample)


def with_account_keys(contracts: DataFrame) -> DataFrame:
    """Split the contract reference into ``group_no`` and ``account_no``, dropping rows with a null reference."""
    reference = col("reference_no")
    return contracts.filter(reference.isNotNull()).withColumns(
        split_reference(reference)
    )


def with_reserved_columns(df: DataFrame) -> DataFrame:
    """Add the reserved columns of the party record, which are always null."""
    return df.withColumns({name: lit(None).cast("string") for name in RESERVED_COLUMNS})


def build_keyed_organizations(
    export: Export, eligible_contacts: DataFrame
) -> DataFrame:
    """Build the organization columns of the party record: key, name, type, tax ID and contact."""
    contacts = choose_contact(eligible_contacts, export.scope)
    organizations = lookup_join(
        label_organizations(export),
        contacts,
        [*export.scope, *ORG_KEY],
        export.org_sample,
    )
    return organizations.withColumn(
        "party_key", party_key(col("org_class"), col("org_id"))
    )


def build_keyed_contracts(export: Export) -> DataFrame:
    """Build the party record's group, account, date and status columns for contracts that have a reference."""
    return with_account_keys(label_contracts(export))


def link_by_roles(
    export: Export, organizations: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Inner join the export's roles to ``organizations`` and ``contracts``, with one row per matching combination."""
    samples = export.org_sample, export.contract_sample
    if is_broadcastable(export.contracts):
        return _join_through_roles(export, organizations, contracts, *samples)
    # Leave group_name unpacked so that a filter on rejects can still be pushed down to the contracts.
    payload_columns = [name for name in PARTY_COLUMNS if name != "group_name"]
    org_columns, contract_columns = (
        [name for name in payload_columns if name in df.columns]
        for df in (organizations, contracts)
    )
    organizations, contracts = pack_columns(
        organizations, org_columns, "_org"
    ), pack_columns(contracts, contract_columns, "_contract")
    parties = _join_through_roles(export, organizations, contracts, *samples)
    return unpack_columns(
        unpack_columns(parties, org_columns, "_org"), contract_columns, "_contract"
    )


def link_by_roles_with_counts(
    export: Export,
    organizations: DataFrame,
    contracts: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from ``link_by_roles``, with duplicate counts in ``copies``, as input for summaries.

    Each side is deduplicated before the join, so duplicates multiply the counts without causing join fan-out.
    """
    organizations = collapse_duplicates(
        organizations, {*ORG_KEY, *columns}
    ).withColumnRenamed(COPIES_COLUMN, "_org_copies")
    parties = _join_through_roles(
        export, organizations, collapse_duplicates(contracts, {*CONTRACT_KEY, *columns})
    )
    return parties.select(
        *columns, (col(COPIES_COLUMN) * col("_org_copies")).alias(COPIES_COLUMN)
    )


@contextmanager
def restrict_export(export: Export, organizations: DataFrame) -> Iterator[Export]:
    """Yield the export filtered to ``organizations`` and their roles and contracts, valid within the ``with`` block.

    Each subset is materialized so its size is known. If they are small, the large inputs are scanned but never shuffled.
    """
    with temporary_tables(organizations.sparkSession) as materialize:
        organizations = materialize(organizations)
        roles = (
            sift(export.roles, organizations, ORG_KEY)[0]
            if is_large(export.roles)
            else export.roles
        )
        roles = materialize(
            semi_join(roles, organizations, ORG_KEY, export.role_sample)
        )
        contracts = materialize(
            semi_join(export.contracts, roles, CONTRACT_KEY, export.contract_sample)
        )
        yield export.replacing(
            organizations=organizations, party_roles=roles, contract_stubs=contracts
        )


def outer_link_by_roles(
    export: Export, organizations: DataFrame, roles: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Join like ``link_by_roles``, but keep organizations without a role and roles without a contract."""
    role_contracts = outer_join(
        roles, contracts, CONTRACT_KEY, export.role_sample, export.contract_sample
    )
    return outer_join(
        organizations, role_contracts, ORG_KEY, export.org_sample, export.role_sample
    )


def list_contracts(export: Export) -> DataFrame:
    """Return every organization with its roles, contracts and labels, with nulls where there is no match."""
    contracts = label_contracts(export).withColumn("_found", lit(True))
    matched_contract_key = {
        name: when(col("_found"), col(name)) for name in CONTRACT_KEY
    }
    joined = outer_link_by_roles(
        export, label_organizations(export), label_roles(export), contracts
    )
    return joined.withColumns(matched_contract_key).select(
        *ORG_KEY,
        "account_name",
        "tax_id",
        "last_update",
        *CONTRACT_KEY,
        "reference_no",
        "start_date",
        "end_date",
        "party_type",
        "party_role",
        "status",
    )


def list_parties(export: Export) -> DataFrame:
    """Return the parties before lookup enrichment: organizations joined by role to contracts that have a reference."""
    return link_by_roles(
        export,
        build_keyed_organizations(export, filter_undated(export.contacts)),
        build_keyed_contracts(export),
    )


def party_contracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """List each organization's contracts in a stored export, with role and status."""
    return list_contracts(read_stored_export(spark, table_dir))


def contracted_parties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the stored parties that have a contract reference, with their contact and the unsplit reference."""
    return list_parties(read_stored_export(spark, table_dir)).select(
        *ORG_KEY,
        "reference_no",
        "account_name",
        "tax_id",
        "start_date",
        "end_date",
        "status",
        "party_type",
        "party_role",
        "last_update",
        "contact_name",
    )


def party_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the stored parties that have a contract reference, with party key, group, account and contact."""
    return list_parties(read_stored_export(spark, table_dir)).select(
        *ORG_KEY,
        "party_key",
        *ACCOUNT_KEY,
        "account_name",
        "tax_id",
        "start_date",
        "end_date",
        "status",
        "party_type",
        "party_role",
        "last_update",
        "contact_name",
        *RESERVED_COLUMNS,
    )


def _join_through_roles(
    export: Export,
    organizations: DataFrame,
    contracts: DataFrame,
    org_sample: KeySample | None = None,
    contract_sample: KeySample | None = None,
) -> DataFrame:
    roles = label_roles(export)
    role_sample = export.role_sample
    parties = inner_join(
        roles, organizations, [*export.scope, *ORG_KEY], role_sample, org_sample
    )
    parties = inner_join(
        parties, contracts, [*export.scope, *CONTRACT_KEY], role_sample, contract_sample
    )
    return with_reserved_columns(parties)
