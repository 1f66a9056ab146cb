"""Tests for joining role batches to prepared organizations and contracts without reshuffling those tables."""

from partyloom.definitions import sql_definition
from partyloom.operators import hot_keys
from partyloom.sources.tables import read_stored_export
from partyloom.storage.sinks import overwrite_bucketed_table
from partyloom.streaming import extract
from partyloom.streaming.arrivals import read_input_stream
from tests.support import (
    assert_matches_sql,
    shuffled_columns,
    write_tables,
    values,
    write_parquet,
)

NUMBERS = list(map(str, range(30)))


def stream_roles(
    spark, tmp_path, monkeypatch, roles: list[tuple]
) -> list[tuple[int, set[str]]]:
    """Stream the roles, verify the output, and return each join's organization count and shuffled sides."""
    table_dir = write_tables(
        tmp_path / "tables",
        organizations=[("1", number, f"Firm {number}") for number in NUMBERS],
        party_roles=roles,
        contract_stubs=[("7", number, None, None, None, "G:A") for number in NUMBERS],
        group_lookup=[("G", "A", "Group")],
    )
    write_parquet(tmp_path / "in" / "roles.parquet", "party_roles", roles)
    original_join = extract.link_by_roles
    join_stats = []
    output = str(tmp_path / "out")

    def spy_on_join(export, organizations, contracts):
        parties = original_join(export, organizations, contracts)
        join_stats.append(
            (
                organizations.count(),
                set().union(*shuffled_columns(parties)) & {"_org", "_contract"},
            )
        )
        return parties

    monkeypatch.setattr(extract, "link_by_roles", spy_on_join)
    role_stream = read_input_stream(
        spark, str(tmp_path / "in"), "party_roles", "parquet"
    )
    extract.start_extract(
        role_stream, read_stored_export(spark, table_dir), output
    ).awaitTermination()
    assert_matches_sql(
        extract.read_committed_records(spark, output),
        sql_definition("extract_records"),
        table_dir,
    )
    return join_stats


def test_bucketed_overwrite_replaces_data_and_leaves_no_catalog_entry(spark, tmp_path):
    path = str(tmp_path / "my buckets")
    initial_tables = spark.catalog.listTables()
    overwrite_bucketed_table(spark.range(5, 9), path, ["id"], 2)
    table = overwrite_bucketed_table(spark.range(3), path, ["id"], 2)
    assert values(table) == values(spark.read.parquet(path)) == {0: 1, 1: 1, 2: 1}
    assert spark.catalog.listTables() == initial_tables
