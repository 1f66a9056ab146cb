"""Build the party master: one 18-column row per organization, role and contract, enriched from the lookup."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from partyloom.functions.records import compact_record
from partyloom.functions.times import as_utc
from partyloom.operators.copies import COPIES_COLUMN, explode_copies, repartition_copies
from partyloom.plans.contacts import filter_in_effect, filter_undated
from partyloom.plans.lookup import GroupLookup, is_reject
from partyloom.plans.parties import (
    build_keyed_contracts,
    build_keyed_organizations,
    link_by_roles,
)
from partyloom.schema import PARTY_COLUMNS
from partyloom.sources.export import Export
from partyloom.sources.tables import EXPORT_TIME, read_stored_export
from partyloom.storage.scratch import new_scratch_path
from partyloom.storage.sinks import overwrite_partitions


@dataclass(frozen=True)
class Rules:
    """Business rules for building the master. The defaults are the classic rules that existing consumers rely on.

    ``contacts_as_of``: select from the contacts in effect at this time instead of the undated contacts.
    ``fill_rejects``: fill each reject once from its group instead of repeating it per lookup row.
    """

    contacts_as_of: datetime | None = None
    fill_rejects: bool = False

    @classmethod
    def corrected(cls, as_of: datetime | None = None) -> "Rules":
        """Return rules with both corrections, evaluating contacts at ``as_of`` (default: the current time)."""
        return cls(contacts_as_of=as_utc(as_of), fill_rejects=True)


CLASSIC_RULES = Rules()


def prepare_organizations(export: Export, rules: Rules = CLASSIC_RULES) -> DataFrame:
    """Prepare the organizations for joining to their contracts."""
    if rules.contacts_as_of is None:
        return build_keyed_organizations(export, filter_undated(export.contacts))
    return build_keyed_organizations(
        export, filter_in_effect(export.contacts, rules.contacts_as_of)
    )


def prepare_contracts(export: Export, rules: Rules = CLASSIC_RULES) -> DataFrame:
    """Prepare the contracts for joining to their organizations by applying the exact-match and fallback lookups."""
    lookup = GroupLookup(export)
    enriched = lookup.match(build_keyed_contracts(export))
    return (
        lookup.fill_rejects(enriched)
        if rules.fill_rejects
        else lookup.repeat_rejects(enriched)
    )


def rebalance_if_skewed(export: Export, counted_parties: DataFrame) -> DataFrame:
    """Repartition counted parties if a lookup group is so large that exploding its copies would overload a task."""
    if export.lookup_sample.hot_keys([*export.scope, "group_no"]):
        return repartition_copies(counted_parties, ["org_id", "contract_id"])
    return counted_parties


def build_counted_master(export: Export, rules: Rules = CLASSIC_RULES) -> DataFrame:
    """Build the master with lookup duplicates collapsed into ``copies`` and intermediate columns retained."""
    return rebalance_if_skewed(
        export,
        link_by_roles(
            export,
            prepare_organizations(export, rules),
            prepare_contracts(export, rules),
        ),
    )


def expand_party_rows(counted_parties: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode counted parties into one row per copy, with the party columns and any ``extra_columns``."""
    return explode_copies(
        counted_parties.select(*PARTY_COLUMNS, *extra_columns, COPIES_COLUMN)
    )


def expand_party_records(counted_parties: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode counted parties into compact records, formatting each once before it is repeated."""
    return explode_copies(
        counted_parties.select(*extra_columns, compact_record(), COPIES_COLUMN)
    )


def build_master(export: Export, rules: Rules = CLASSIC_RULES) -> DataFrame:
    """Build the party master. With ``fill_rejects``, rows without a group name are unresolved rejects."""
    return expand_party_rows(build_counted_master(export, rules), *export.scope)


def enrich_parties(export: Export) -> DataFrame:
    """Enrich parties using only the exact-match lookup. No parties are dropped and no fallback is applied."""
    contracts = GroupLookup(export).match(build_keyed_contracts(export))
    return expand_party_rows(
        rebalance_if_skewed(
            export, link_by_roles(export, prepare_organizations(export), contracts)
        )
    )


def write_routed_parties(
    export: Export, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the enriched parties that have a group name, and the rejects with their ``reason``."""
    lookup = GroupLookup(export)
    contracts = lookup.with_reject_reason(lookup.match(build_keyed_contracts(export)))
    parties = expand_party_rows(
        rebalance_if_skewed(
            export, link_by_roles(export, prepare_organizations(export), contracts)
        ),
        "reason",
    )
    matched, rejected = write_partitioned_by_route(parties, output_dir)
    return matched.drop("reason"), rejected


def write_partitioned_by_route(
    parties: DataFrame, output_dir: str
) -> tuple[DataFrame, ...]:
    """Write parties with a group name to ``route=matched`` and the rest to ``route=rejected``, and return both."""
    route = when(is_reject(), "rejected").otherwise("matched")
    return overwrite_partitions(
        parties.withColumn("route", route), output_dir, "route", ["matched", "rejected"]
    )


def enriched_parties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the stored parties, enriched by an exact-match lookup on group and account."""
    return enrich_parties(read_stored_export(spark, table_dir))


def route_rejects(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write matched parties and rejects to separate partitions, and return the rejects with their reason."""
    _, rejected = write_routed_parties(
        read_stored_export(spark, table_dir),
        output_dir or new_scratch_path(spark, "routes"),
    )
    return rejected


def lookup_fallback(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the rejects recovered by the classic fallback, repeated once per lookup row in their group."""
    return party_master(spark, table_dir).filter(is_reject())


def party_master(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the party master from a stored export under the classic rules."""
    return build_master(read_stored_export(spark, table_dir))


def party_master_corrected(
    spark: SparkSession,
    table_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Write and return the master under the corrected rules. Unresolved rejects go to a separate partition."""
    parties = build_master(read_stored_export(spark, table_dir), Rules.corrected(as_of))
    resolved, _ = write_partitioned_by_route(
        parties, output_dir or new_scratch_path(spark, "master")
    )
    return resolved
