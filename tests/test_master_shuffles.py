"""Test that building the master does not shuffle unnecessary rows or columns."""

import pytest
from pyspark.sql.functions import least, lit

from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join
from partyloom.plans import lookup
from partyloom.plans.master import (
    CLASSIC_RULES,
    Rules,
    prepare_contracts,
    prepare_organizations,
)
from partyloom.sources.tables import EXPORT_TIME, read_stored_export
from tests.support import (
    collect_multiset,
    executed_plan,
    shuffled_columns,
    write_tables,
    values,
)


@pytest.fixture
def export(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table_dir = write_tables(
        tmp_path,
        organizations=[("1", "1")],
        contacts=[("1", "1", name, "NULL", "NULL") for name in ("Ann", "Zoe")],
        contract_stubs=[
            ("7", account, None, None, "1", f"G:{account}") for account in "AB"
        ],
        group_lookup=[("G", "A", "Group")],
    )
    return read_stored_export(spark, table_dir)


@pytest.mark.parametrize(
    ("rules", "second_name"),
    [(CLASSIC_RULES, None), (Rules.corrected(EXPORT_TIME), "Group")],
)
def test_fallback_join_receives_only_unmatched_rows(
    export, monkeypatch, rules, second_name
):
    original_join = lookup.lookup_join
    fallback_inputs = []
    monkeypatch.setattr(
        lookup,
        "lookup_join",
        lambda df, *args: fallback_inputs.append(df) or original_join(df, *args),
    )
    contracts = prepare_contracts(export, rules).select(
        "contract_id", "group_name", "copies"
    )

    assert collect_multiset(contracts) == {
        ("A", "Group", 1): 1,
        ("B", second_name, 1): 1,
    }
    assert [values(df.select("contract_id")) for df in fallback_inputs] == [{"B": 1}]
    shuffles = [
        line
        for line in executed_plan(contracts).splitlines()
        if "- Exchange hashpartitioning(" in line
    ]
    assert sum("account_no" in line for line in shuffles) == 2


def test_contacts_are_shuffled_once(export):
    organizations = prepare_organizations(export).select("org_id", "contact_name")
    assert (
        sum(
            bool(columns & {"max", "contact_name"})
            for columns in shuffled_columns(organizations)
        )
        == 1
    )
    assert collect_multiset(organizations) == {("1", "Zoe"): 1}


def test_salted_join_does_not_shuffle_key_hash(spark, as_if_large):
    skewed_df = spark.range(20).select("id", least("id", lit(5)).alias("key"))
    joined_df = inner_join(
        skewed_df, spark.range(6).toDF("key"), ["key"], KeySample(skewed_df, ["id"])
    )
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.select("key", "id")
    )
    assert set().union(*shuffled_columns(joined_df)) == {"id", "key", "_cell"}
