"""Tests that the fact table matches the reference SQL and surrogate keys are stable across loads."""

from contextlib import nullcontext

from partyloom import cli
from partyloom.definitions import expand_sql
from partyloom.jobs import warehouse
from partyloom.jobs.warehouse import UNKNOWN_KEY, Warehouse, party_warehouse_load
from tests.support import assert_matches_sql, collect_multiset, write_tables

FACTS_SQL = """-- uses: typed_contracts
    SELECT DISTINCT c_ocprty_contractrolesabc AS org_class, i_ocprty_contractrolesabc AS org_id, roleabc AS role_code,
           t.* EXCLUDE (problem),
           EXISTS (FROM organizations WHERE cabc = c_ocprty_contractrolesabc AND iabc = i_ocprty_contractrolesabc)
               AS party_sk,
           EXISTS (FROM group_lookup WHERE trim(group_noabc, ' ') = group_no AND trim(acct_noabc, ' ') = account_no)
               AS account_sk
    FROM party_roles JOIN typed_contracts t
      ON contract_class = c_occtrstb_contractrolesabc AND contract_id = i_occtrstb_contractrolesabc
    WHERE problem IS NULL"""


def test_facts_are_not_dropped_or_duplicated_and_surrogate_keys_are_unique(
    spark, odd_dir, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(warehouse, "_LOT_ROWS", 5)
    facts = party_warehouse_load(spark, odd_dir, str(tmp_path))
    is_known = {key: facts[key] != UNKNOWN_KEY for key in ("party_sk", "account_sk")}
    assert_matches_sql(facts.withColumns(is_known), expand_sql(FACTS_SQL), odd_dir)

    parties = (
        Warehouse(spark, str(tmp_path))
        .parties.read()
        .select("party_sk", "org_class", "org_id")
    )
    assert sorted(row.party_sk for row in parties.collect()) == list(
        range(parties.count())
    )
    assert set(
        collect_multiset(facts.filter(is_known["party_sk"]).select(parties.columns))
    ) <= set(collect_multiset(parties))


def test_surrogate_keys_are_stable_across_subsequent_and_interrupted_loads(
    spark, tmp_path, stop_at
):
    def write_export(name: str, *org_ids: str) -> str:
        return write_tables(
            tmp_path / name,
            organizations=[("1", org_id, name) for org_id in org_ids],
            party_roles=[
                ("1", org_id, "R", "7", "1") for org_id in (*org_ids, "unknown")
            ],
            contract_stubs=[("7", "1", "2020-01-01", None, None, "G:A")],
            group_lookup=[(" G", "A")],
        )

    output = tmp_path / "out"
    later_export_dir = write_export("later", "a", "c")
    party_warehouse_load(spark, write_export("first", "b", "c"), str(output))
    with stop_at(warehouse, "replace_table"):
        party_warehouse_load(spark, later_export_dir, str(output))
    paths_before_retry = set(output.glob("*/0*"))
    facts = party_warehouse_load(spark, later_export_dir, str(output))

    assert set(output.glob("*/0*")) == paths_before_retry
    keys = facts.select("org_id", "party_sk", "account_sk")
    assert sorted(keys.collect()) == [("a", 3, 1), ("c", 2, 1), ("unknown", 0, 1)]
    parties = (
        Warehouse(spark, str(output))
        .parties.read()
        .select("party_sk", "org_id", "org_name")
    )
    assert sorted(parties.collect()) == [
        (0, None, None),
        (1, "b", "first"),
        (2, "c", "later"),
        (3, "a", "later"),
    ]


def test_empty_export_loads_only_unknown_members(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: nullcontext(spark))
    cli.main(["warehouse", empty_dir, str(tmp_path)])
    assert Warehouse(spark, str(tmp_path)).accounts.read().collect() == [
        (UNKNOWN_KEY, None, None)
    ]
