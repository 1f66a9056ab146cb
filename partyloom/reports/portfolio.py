"""Portfolio reports: party profiles, book of business, broker rankings and party relationships."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    row_number,
    sort_array,
    when,
)

from partyloom.functions.text import parse_head_count
from partyloom.functions.totals import total
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.joins import inner_join
from partyloom.plans.lookup import is_reject, with_trimmed_keys
from partyloom.plans.master import Rules, prepare_contracts, prepare_organizations
from partyloom.plans.parties import (
    build_keyed_contracts,
    get_known_roles,
    label_contracts,
    label_roles,
    link_by_roles_with_counts,
)
from partyloom.schema import (
    ACCOUNT_KEY,
    BROKER,
    CONTRACT_KEY,
    IN_FORCE,
    ORG_KEY,
    POLICYHOLDER,
)
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export

_HOLDER_COLUMNS = ("holder_class", "holder_id")
_PARTNER_COLUMNS = ("other_class", "other_id", "other_role")


def profile_parties(export: Export) -> DataFrame:
    """Return one row per party key of the classic master, with its roles and its group and account counts."""
    contracts = (
        prepare_contracts(export)
        .select(*CONTRACT_KEY, *ACCOUNT_KEY, is_reject().alias("is_unnamed"))
        .distinct()
    )
    role_contracts = inner_join(
        label_roles(export), contracts, CONTRACT_KEY, export.role_sample
    )
    # Each party gets one row per account and one per role. Aggregating in stages avoids collecting all rows
    # of a large party; only its roles are collected, and their number is bounded by the code list.
    accounts_and_roles = role_contracts.groupingSets(
        [[*ORG_KEY, *ACCOUNT_KEY], [*ORG_KEY, "party_role"]],
        *ORG_KEY,
        *ACCOUNT_KEY,
        "party_role"
    ).agg(bool_and("is_unnamed").alias("is_unnamed"))
    groups_and_roles = accounts_and_roles.groupBy(
        *ORG_KEY, "group_no", "party_role"
    ).agg(
        count("account_no").alias("accounts"),
        count(when(col("is_unnamed"), col("account_no"))).alias("unnamed"),
    )
    parties = aggregate_by(
        groups_and_roles,
        ORG_KEY,
        sort_array(collect_list("party_role")).alias("party_roles"),
        count("group_no").alias("group_count"),
        F.sum("accounts").alias("account_count"),
        F.sum("unnamed").alias("unnamed_accounts"),
    )
    names = aggregate_by(
        prepare_organizations(export).filter(col("party_key").isNotNull()),
        [*ORG_KEY, "party_key"],
        F.max("account_name").alias("account_name"),
        F.max("contact_name").alias("contact_name"),
    )
    return inner_join(names, parties, ORG_KEY).drop(*ORG_KEY)


def summarize_book(export: Export) -> DataFrame:
    """Roll up exact distinct counts of in-force parties, groups and accounts by office and segment, office, and overall."""
    contracts = prepare_contracts(export, Rules(fill_rejects=True)).filter(
        (col("status") == IN_FORCE) & ~is_reject()
    )
    columns = ["benefit_office", "market_segment", "party_key", *ACCOUNT_KEY]
    in_force = link_by_roles_with_counts(
        export, prepare_organizations(export), contracts, columns
    )
    rollup_level = (
        when(grouping_id() == 0, "segment")
        .when(grouping_id() == 1, "office")
        .otherwise("all")
    )
    return (
        in_force.rollup("benefit_office", "market_segment")
        .agg(
            rollup_level.alias("total_level"),
            count_distinct("party_key").alias("party_count"),
            count_distinct("group_no").alias("group_count"),
            count_distinct(*ACCOUNT_KEY).alias("account_count"),
        )
        .select(
            "total_level",
            "benefit_office",
            "market_segment",
            "party_count",
            "group_count",
            "account_count",
        )
    )


def rank_brokers(export: Export, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` brokers per rating state, ranked by the covered lives of their in-force accounts."""
    contracts = (
        build_keyed_contracts(export)
        .filter(col("status") == IN_FORCE)
        .select(*CONTRACT_KEY, *ACCOUNT_KEY)
        .distinct()
    )
    broker_contracts = inner_join(
        get_known_roles(export, BROKER), contracts, CONTRACT_KEY, export.role_sample
    )
    broker_accounts = broker_contracts.select(*ORG_KEY, *ACCOUNT_KEY).distinct()
    accounts = (
        with_trimmed_keys(export.lookup)
        .filter(col("rating_state").isNotNull())
        .groupBy(*ACCOUNT_KEY, "rating_state")
        .agg(F.max(parse_head_count(col("covered_lives"))).alias("lives"))
    )
    rank = row_number().over(
        Window.partitionBy("rating_state").orderBy(desc("lives"), *ORG_KEY)
    )
    return (
        inner_join(broker_accounts, accounts, ACCOUNT_KEY, export.contract_sample)
        .groupBy("rating_state", *ORG_KEY)
        .agg(count("*").alias("account_count"), total("lives").alias("lives"))
        .select("rating_state", rank.alias("place"), *ORG_KEY, "account_count", "lives")
        .filter(col("place") <= top_n)
    )


def find_party_relationships(export: Export) -> DataFrame:
    """Count the contracts that each policyholder shares with other organizations, by organization and role.

    Roles are deduplicated first and one side of the self-join is limited to policyholders, to avoid unneeded pairs.
    """
    parties = get_known_roles(export).distinct()
    contracts = (
        label_contracts(export)
        .groupBy(*CONTRACT_KEY)
        .agg(bool_or(col("status") == IN_FORCE).alias("in_force"))
    )
    holders = parties.filter(col("party_role") == POLICYHOLDER).drop("party_role")
    holders = inner_join(
        holders.withColumnsRenamed(dict(zip(ORG_KEY, _HOLDER_COLUMNS))),
        contracts,
        CONTRACT_KEY,
    )
    return (
        inner_join(parties, holders, CONTRACT_KEY, export.role_sample)
        .withColumnsRenamed(dict(zip([*ORG_KEY, "party_role"], _PARTNER_COLUMNS)))
        .filter(
            (col("holder_class") != col("other_class"))
            | (col("holder_id") != col("other_id"))
        )
        .groupBy(*_HOLDER_COLUMNS, *_PARTNER_COLUMNS)
        .agg(
            count("*").alias("contract_count"),
            count_if("in_force").alias("in_force_count"),
        )
    )


def party_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Aggregate the party master of a stored export to one row per party."""
    return profile_parties(read_stored_export(spark, table_dir))


def book_of_business(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize a stored export's in-force business by benefit office and market segment, with subtotals."""
    return summarize_book(read_stored_export(spark, table_dir))


def top_brokers_by_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top ten brokers per rating state by in-force covered lives, from a stored export."""
    return rank_brokers(read_stored_export(spark, table_dir))


def party_relationships(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the brokers, administrators, payers and affiliates of each policyholder in a stored export."""
    return find_party_relationships(read_stored_export(spark, table_dir))
