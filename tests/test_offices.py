"""Tests that the per-office exports together produce the same extract as the full export."""

from partyloom.jobs import offices
from partyloom.jobs.offices import split_export_by_office
from partyloom.schema import INPUT_NAMES
from partyloom.sources.tables import read_table
from partyloom.storage.scratch import temporary_tables
from tests.support import collect_multiset, write_tables, values


def test_routing_does_not_duplicate_key_columns(spark, tmp_path, watch_stored):
    table_dir = write_tables(tmp_path, party_roles=[("1", "1", "R", "7", "1")])
    schemas = watch_stored(lambda _, df: df.dtypes)
    with temporary_tables(spark) as materialize:
        _, routed = offices._route_to_offices(
            {name: read_table(spark, table_dir, name) for name in INPUT_NAMES},
            materialize,
        )
        assert collect_multiset(routed["party_roles"].select("row.*", "office")) == {
            ("1", "1", "R", "7", "1", None): 1
        }
    assert not any(
        dtype.startswith("struct") for schema in schemas for _, dtype in schema
    )
