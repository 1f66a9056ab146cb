"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from partyloom.audits.reconciliation import control_totals
from partyloom.plans.contacts import current_contacts
from partyloom.plans.master import party_master
from partyloom.reports.portfolio import top_brokers_by_state
from tests.support import executed_plan, shuffled_columns


@pytest.fixture(autouse=True)
def full_plans_without_broadcasts(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_master_scans_roles_once_and_shuffles_them_twice(spark, sample_dir):
    plan = executed_plan(party_master(spark, sample_dir))
    lines = plan.splitlines()
    (scan_index,) = [
        index for index, line in enumerate(lines) if "party_roles.parquet" in line
    ]

    # Roles are the leftmost input, so every operator above their scan processes role rows.
    assert sum("Exchange hashpartitioning" in line for line in lines[:scan_index]) == 2
    assert plan.count("contract_stubs.parquet") == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 11
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert "lastupdatedateabc" not in plan and "acct_mgrabc" not in plan


def test_control_totals_scan_each_large_input_once(spark, sample_dir):
    plan = executed_plan(control_totals(spark, sample_dir))
    assert [
        plan.count(f"/{name}.parquet")
        for name in ("party_roles", "contract_stubs", "organizations")
    ] == [1, 1, 1]
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= 18


def test_contact_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = executed_plan(current_contacts(spark, small_dir))
    assert "EqualTo(effectivefromabc,NULL)" in plan
    assert "partial_max" in plan and "effectivetoabc" not in plan


def test_brokers_are_limited_to_ten_per_state_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        executed_plan(top_brokers_by_state(spark, small_dir)),
    )


def test_control_totals_prune_party_attributes_from_role_shuffles(
    spark, odd_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    role_shuffles = [
        columns
        for columns in shuffled_columns(control_totals(spark, odd_dir))
        if "party_role" in columns
    ]
    assert role_shuffles and not any(
        columns & {"account_name", "group_name", "start_date"}
        for columns in role_shuffles
    )
