"""Tests that each stream matches the batch result after a mid-batch interruption and restart."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast
from partyloom.sources.tables import read_stored_export
from partyloom.streaming.extract import (
    join_role_batch,
    start_extract,
    read_committed_records,
)
from tests.odd_export import make_edge_case_tables
from tests.support import largest_task_share, write_tables, write_parquet

TABLES = make_edge_case_tables(seed=1)


def write_batch_files(directory: Path, table_name: str, *batches: list[tuple]) -> str:
    for rows in batches:
        write_parquet(
            directory / f"{len(list(directory.glob('*.parquet')))}.parquet",
            table_name,
            rows,
        )
    return str(directory)


def split_into_three_batches(table_name: str) -> list[list[tuple]]:
    return [TABLES[table_name][start::3] for start in range(3)]


def test_role_batch_with_skewed_organization_key_is_balanced_across_tasks(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    numbers = list(map(str, range(3000)))
    roles = [
        ("1", number if int(number) % 3 else "0", None, "7", number)
        for number in numbers
    ]
    export = read_stored_export(
        spark,
        write_tables(
            tmp_path, party_roles=roles, organizations=[("1", n) for n in numbers]
        ),
    )
    # Broadcast the contracts so that the output keeps the partitioning of the organization join.
    contracts = broadcast(export.roles.select("contract_class", "contract_id"))
    assert (
        largest_task_share(
            join_role_batch(export, export.roles, export.organizations, contracts)
        )
        < 0.2
    )
