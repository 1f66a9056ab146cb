"""Tests for queries that write a side output in addition to the DataFrame they return."""

from partyloom.definitions import sql_definition
from partyloom.identity.clusters import golden_organizations
from partyloom.jobs.contracts import typed_contracts
from partyloom.jobs.landing import quarantine_bad_lines
from partyloom.plans.master import party_master_corrected, route_rejects
from partyloom.storage.sinks import overwrite_partitions
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    run_sql,
    write_tables,
    values,
)


def test_overwrite_clears_partitions_without_new_rows_and_keeps_unrelated_files(
    spark, tmp_path
):
    path = str(tmp_path)
    schema = "id int, route string"
    (tmp_path / "notes.txt").write_text("not ours")
    overwrite_partitions(
        spark.createDataFrame([(1, "a"), (2, "b")], schema), path, "route", ["a", "b"]
    )
    partition_a, partition_b = overwrite_partitions(
        spark.createDataFrame([(3, "a")], schema), path, "route", ["a", "b"]
    )

    assert (values(partition_a), values(partition_b)) == ({3: 1}, {})
    assert spark.read.parquet(f"{path}/route=b").columns == ["id"]
    assert (tmp_path / "notes.txt").exists()


def test_union_of_matched_and_rejected_equals_enriched_parties(
    spark, odd_dir, tmp_path
):
    rejected_df = route_rejects(spark, odd_dir, str(tmp_path / "out"))
    matched_df = spark.read.parquet(str(tmp_path / "out" / "route=matched"))
    assert_matches_sql(
        matched_df.union(rejected_df).drop("reason"),
        sql_definition("enriched_parties"),
        odd_dir,
    )


def test_corrected_master_does_not_drop_parties(spark, odd_dir, tmp_path):
    resolved_df = party_master_corrected(spark, odd_dir, str(tmp_path / "out"))
    unresolved_df = spark.read.parquet(str(tmp_path / "out" / "route=rejected"))
    assert set(values(unresolved_df.select("group_name"))) == {None}
    assert (
        resolved_df.count() + unresolved_df.count()
        == run_sql(sql_definition("enriched_parties"), odd_dir).num_rows
    )


def test_each_data_line_is_either_valid_or_quarantined(spark, tmp_path):
    # Synthetic lines, some deliberately malformed.
    lines = ["", "a,b", '1,"x,y"', "1", "1,2,", "  ", "a,b", ","]
    table_dir = write_tables(
        tmp_path,
        landing_lines=[
            ("f", "0.csv", line_no, line) for line_no, line in enumerate(lines, 1)
        ],
    )
    quarantined_df = quarantine_bad_lines(spark, table_dir, str(tmp_path / "out"))
    valid_df = spark.read.parquet(str(tmp_path / "out" / "route=sound"))
    assert sorted(
        collect_multiset(quarantined_df.select("line_no", "reason")).elements()
    ) == [
        (4, "too_few_fields"),
        (5, "too_many_fields"),
        (7, "repeated_header"),
    ]
    assert values(valid_df.select("line_no")) == {3: 1, 8: 1}


def test_invalid_contracts_are_quarantined_with_raw_values(spark, tmp_path):
    stubs = [
        ("7", "1", "2020-01-01", "NULL", "5", "G:A"),
        ("7", "2", "2020-02-30", None, "5", "G:A"),
    ]
    typed_contracts(
        spark, write_tables(tmp_path, contract_stubs=stubs), str(tmp_path / "out")
    )
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("contracts", "quarantine")
    )
    assert values(valid_df.select("contract_id")) == {"1": 1}
    assert dict(valid_df.dtypes)["start_day"] == "date"
    assert collect_multiset(
        quarantined_df.select("contract_id", "start_date", "problem")
    ) == {("2", "2020-02-30", "bad_start"): 1}


def test_golden_organizations_writes_cluster_mapping(spark, odd_dir, tmp_path):
    golden_organizations(spark, odd_dir, str(tmp_path / "out"))
    clusters = spark.read.parquet(str(tmp_path / "out" / "clusters"))
    assert_matches_sql(clusters, sql_definition("organization_clusters"), odd_dir)
