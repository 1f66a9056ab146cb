"""Row count reconciliation for the party master. All counts are computed without expanding duplicate rows."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    instr,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    replace,
    rtrim,
    unhex,
    when,
)

from partyloom.functions.keys import reference_group, split_reference
from partyloom.functions.records import FIELD_SEPARATOR
from partyloom.functions.totals import total
from partyloom.operators.copies import COPIES_COLUMN, collapse_duplicates
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.joins import lookup_join, mark_matches, outer_join
from partyloom.plans.contacts import (
    is_in_effect,
    is_undated,
    filter_owned,
    filter_undated,
)
from partyloom.plans.lookup import GroupLookup, is_reject, with_trimmed_keys
from partyloom.plans.master import prepare_contracts, prepare_organizations
from partyloom.plans.parties import (
    build_keyed_contracts,
    label_contracts,
    label_organizations,
    label_roles,
    link_by_roles_with_counts,
)
from partyloom.schema import ACCOUNT_KEY, CONTRACT_KEY, ORG_KEY, PARTY_COLUMNS
from partyloom.sources.export import Export
from partyloom.sources.tables import EXPORT_TIME, read_stored_export

# Reasons an organization can be dropped from the master, in pipeline order.
_DROP_REASONS = ["null_key", "no_role", "no_contract", "no_reference", "unknown_group"]


def count_stages(export: Export) -> DataFrame:
    """Return the ``row_count`` for each ``stage`` of the classic master pipeline."""
    lookup = GroupLookup(export)
    totals = [
        filter_undated(export.contacts)
        .select(*ORG_KEY)
        .distinct()
        .agg(count("*").alias("current_contacts")),
        lookup.rows.agg(count("*").alias("prepared_lookup")),
        _replace_with_hash(export, lookup),
    ]
    return reduce(
        DataFrame.union, (df.unpivot([], None, "stage", "row_count") for df in totals)
    )


def measure_fanout(export: Export) -> DataFrame:
    """Count parties, lookup rows and records produced or dropped by the exact and fallback lookups, per group."""
    lookup = GroupLookup(export)
    account_counts = lookup.rows.groupBy(*ACCOUNT_KEY).agg(
        count_if(~is_reject()).alias("named"), count_if(is_reject()).alias("unnamed")
    )
    joined = link_by_roles_with_counts(
        export, label_organizations(export), build_keyed_contracts(export), ACCOUNT_KEY
    )
    party_rows = col(COPIES_COLUMN)
    rejected_rows = col("rejected_rows")
    lookup_rows = col("lookup_rows")
    accounts = lookup_join(
        collapse_duplicates(joined, ACCOUNT_KEY), account_counts, ACCOUNT_KEY
    )
    groups = accounts.groupBy("group_no").agg(
        total(party_rows).alias("party_rows"),
        total(party_rows * col("named")).alias("matched_rows"),
        total(party_rows * coalesce("unnamed", lit(1))).alias("rejected_rows"),
    )
    groups = lookup_join(groups, lookup.group_sizes(), ["group_no"]).fillna(
        {"lookup_rows": 0}
    )
    return groups.select(
        "group_no",
        "party_rows",
        "lookup_rows",
        "matched_rows",
        "rejected_rows",
        (col("matched_rows") + rejected_rows * lookup_rows).alias("output_rows"),
        when(lookup_rows == 0, rejected_rows).otherwise(0).alias("lost_rows"),
    )


def find_dropped(export: Export) -> DataFrame:
    """Return organizations missing from the classic master, with the furthest stage any of their roles reached."""
    stage_index = _DROP_REASONS.index
    contracts = export.contracts.select(
        *CONTRACT_KEY, reference_group(col("reference_no")).alias("group_no")
    )
    lookup = with_trimmed_keys(export.lookup)
    contracts = mark_matches(
        contracts, lookup, ["group_no"], "has_group", export.contract_sample
    )
    contract_stage = (
        when(col("group_no").isNull(), stage_index("no_reference"))
        .when(~col("has_group"), stage_index("unknown_group"))
        .otherwise(len(_DROP_REASONS))
    )
    contracts = contracts.groupBy(*CONTRACT_KEY).agg(
        F.max(contract_stage).alias("reach")
    )
    role_stage = coalesce("reach", lit(stage_index("no_contract")))
    roles = lookup_join(export.roles, contracts, CONTRACT_KEY, export.role_sample)
    roles = roles.groupBy(*ORG_KEY).agg(F.max(role_stage).alias("reach"))
    has_null_key = col("org_class").isNull() | col("org_id").isNull()
    stage = when(has_null_key, stage_index("null_key")).otherwise(
        coalesce("reach", lit(stage_index("no_role")))
    )
    organizations = lookup_join(export.organizations, roles, ORG_KEY, export.org_sample)
    dropped = organizations.withColumn("reason", get(lit(_DROP_REASONS), stage)).dropna(
        subset="reason"
    )
    deduplicated = aggregate_by(
        dropped, [*ORG_KEY, "reason"], F.max("org_name").alias("account_name")
    )
    return deduplicated.select(*ORG_KEY, "account_name", "reason")


def compare_contact_rules(
    contacts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return organizations for which the classic and corrected rules select different contacts."""
    classic = col("as_written_name")
    corrected = col("effective_name")
    change_type = (
        when(classic.isNull(), "gained")
        .when(corrected.isNull(), "lost")
        .otherwise("replaced")
    )
    selected_contacts = aggregate_by(
        filter_owned(contacts.dropna(subset=ORG_KEY)),
        ORG_KEY,
        F.max(when(is_undated(), col("contact_name"))).alias("as_written_name"),
        F.max(when(is_in_effect(as_of), col("contact_name"))).alias("effective_name"),
    )
    return selected_contacts.filter(~classic.eqNullSafe(corrected)).withColumn(
        "change_type", change_type
    )


def measure_field_shifts(export: Export) -> DataFrame:
    """Count compact records by null pattern and number of embedded pipe delimiters."""
    organizations = _as_shape(prepare_organizations(export), "org_pipes")
    contracts = _as_shape(prepare_contracts(export), "contract_pipes")
    parties = link_by_roles_with_counts(
        export,
        organizations,
        contracts,
        [*PARTY_COLUMNS, "org_pipes", "contract_pipes"],
    )
    null_pattern = concat(
        *(when(col(name).isNull(), "0").otherwise("1") for name in PARTY_COLUMNS)
    )
    pipe_count = col("org_pipes") + col("contract_pipes") + _count_pipes("party_role")
    grouped = parties.groupBy(
        null_pattern.alias("null_pattern"), pipe_count.alias("inner_pipes")
    )
    return grouped.agg(F.sum(COPIES_COLUMN).alias("records")).withColumns(
        {
            "field_count": length(replace("null_pattern", lit("0")))
            + col("inner_pipes"),
            "first_gap": nullif(instr(rtrim("null_pattern", lit("0")), "0"), lit(0)),
        }
    )


def control_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return row counts per stage for reconciling an extract with its stored inputs."""
    return count_stages(read_stored_export(spark, table_dir))


def fanout_by_group(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report lookup fan-out and dropped party rows for each group in the stored export."""
    return measure_fanout(read_stored_export(spark, table_dir))


def dropped_organizations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return stored organizations that an extract drops, with the reason."""
    return find_dropped(read_stored_export(spark, table_dir))


def contact_rule_changes(
    spark: SparkSession, table_dir: str, as_of: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Return stored organizations whose contact changes when actual effective dates are applied."""
    return compare_contact_rules(read_stored_export(spark, table_dir).contacts, as_of)


def record_field_shifts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report how many records from the stored export would have misaligned fields."""
    return measure_field_shifts(read_stored_export(spark, table_dir))


def _replace_with_hash(export: Export, lookup: GroupLookup) -> DataFrame:
    """Compute all role-dependent stage counts in one pass, retaining unmatched organizations and roles.

    The lookup join fans out each row by its account's ``entries``, so dividing by it recovers the pre-join counts.
    String values are only needed to distinguish rows, so a 128-bit hash is shuffled instead.
    """
    entry_counts = lookup.rows.groupBy(*ACCOUNT_KEY).agg(count("*").alias("entries"))
    contracts = lookup.match(
        label_contracts(export).withColumns(split_reference(col("reference_no")))
    )
    contracts = lookup.with_group_size(
        lookup_join(contracts, entry_counts, ACCOUNT_KEY, export.contract_sample)
    )
    has_group = col("group_no").isNotNull()
    # For rejected rows, retries is the number of lookup rows in the group. It is null for all other rows.
    routing_exprs = {
        "is_keyed": has_group,
        "retries": when(has_group & is_reject(), col("lookup_rows")),
    }
    columns = {*routing_exprs, "entries"}
    contracts = _to_null_pattern(
        contracts.withColumns(routing_exprs), PARTY_COLUMNS, "contract"
    )
    contracts = collapse_duplicates(contracts, {*CONTRACT_KEY, "contract", *columns})
    organizations = _to_null_pattern(
        prepare_organizations(export), PARTY_COLUMNS, "organization"
    )
    organizations = collapse_duplicates(
        organizations, {*ORG_KEY, "organization"}
    ).withColumnRenamed(COPIES_COLUMN, "versions")
    role_contracts = lookup_join(
        label_roles(export), contracts, CONTRACT_KEY, export.role_sample
    )
    role_contracts = _to_null_pattern(
        role_contracts, ["contract", "party_role"], "holding"
    )
    joined = outer_join(
        organizations, role_contracts, ORG_KEY, None, export.role_sample
    ).fillna(1, [COPIES_COLUMN, "entries"])
    joined = _to_null_pattern(
        joined.fillna({"is_keyed": False}), ["organization", "holding"], "party"
    )
    parties = collapse_duplicates(
        joined.withColumn(COPIES_COLUMN, col(COPIES_COLUMN) * col("versions")),
        {"party", *columns},
    )

    is_keyed = col("is_keyed")
    retries = col("retries")
    is_rejected = retries.isNotNull()
    is_dropped = retries.eqNullSafe(0)
    counts = parties.groupBy("entries").agg(
        call_function("div", total(COPIES_COLUMN), "entries").alias("party_contracts"),
        call_function("div", total(COPIES_COLUMN, is_keyed), "entries").alias(
            "party_keys"
        ),
        total(COPIES_COLUMN, is_keyed).alias("enriched_parties"),
        total(COPIES_COLUMN, is_keyed & ~is_rejected).alias("matched"),
        total(COPIES_COLUMN, is_rejected).alias("rejected"),
        total(col(COPIES_COLUMN) * retries, is_rejected).alias("recovered"),
        total(COPIES_COLUMN, is_dropped).alias("lost"),
        count_if(is_keyed & ~is_dropped).alias("distinct_output"),
    )
    totals = counts.agg(*(total(name).alias(name) for name in counts.columns[1:]))
    return totals.withColumn("party_master", col("matched") + col("recovered"))


def _to_null_pattern(
    df: DataFrame, columns: Sequence[str], hash_column: str
) -> DataFrame:
    """Replace the ``columns`` present in ``df`` with one hash. Length prefixes disambiguate values and nulls."""
    names = [name for name in columns if name in df.columns]
    fields = [
        expr(
            f"coalesce(concat(octet_length({name}), ':', CAST({name} AS STRING)), '-')"
        )
        for name in names
    ]
    return df.withColumn(hash_column, unhex(md5(concat(*fields)))).drop(*names)


def _as_shape(df: DataFrame, pipe_count_column: str) -> DataFrame:
    """Replace non-null party values with empty strings and add a count of the pipes they contained."""
    names = [name for name in PARTY_COLUMNS if name in df.columns]
    masked_columns = {name: when(col(name).isNotNull(), "") for name in names}
    return df.withColumns({pipe_count_column: _count_pipes(*names), **masked_columns})


def _count_pipes(*columns: str) -> Column:
    text = concat_ws("", *columns)
    return octet_length(text) - octet_length(replace(text, lit(FIELD_SEPARATOR)))
