"""Test the backfill from landed lines against a Python reference that reads each manifest's files individually."""

import csv
from collections import Counter
from itertools import groupby
from pathlib import Path

from partyloom.definitions import sql_definition
from partyloom.jobs import backfill
from partyloom.jobs.backfill import manifest_partition_value, party_extract_backfill
from partyloom.schema import INPUT_COLUMNS
from tests.support import collect_multiset, run_sql, write_tables, values
from tests.worked_example import CLASSIC_RECORDS, FILES


def read_folder(lines: list[tuple], folder: str, headers: list[str]) -> list[tuple]:
    rows = []
    for _, file_lines in groupby(
        sorted(line for line in lines if line[0] == folder), key=lambda line: line[1]
    ):
        csv_lines = [line[3] for line in file_lines if line[3].strip(" ")]
        header, *data = csv.reader(csv_lines, escapechar="\\", doublequote=False)
        positions = [[name.lower() for name in header].index(name) for name in headers]
        rows += [
            tuple(
                dict(enumerate(fields)).get(position) or None for position in positions
            )
            for fields in data
        ]
    return rows


def expected_records(
    lines: list[tuple], manifests: list[tuple], manifest_names: list[str], tmp_dir: Path
) -> Counter:
    expected = Counter()
    for i, name in enumerate(manifest_names):
        folders = [
            folder for manifest, _, folder in sorted(manifests) if manifest == name
        ]
        inputs = zip(INPUT_COLUMNS.items(), folders)
        tables = {
            table: read_folder(lines, folder, list(headers))
            for (table, headers), folder in inputs
        }
        records = run_sql(
            sql_definition("extract_records"), write_tables(tmp_dir / str(i), **tables)
        )
        expected.update(
            {
                (name, record): count
                for (record,), count in collect_multiset(records).items()
            }
        )
    return expected


def manifest_folder(manifest_name: str) -> str:
    return f"manifest={manifest_partition_value(manifest_name)}"


def write_landing_example(folder: Path, manifest_names: str, **overrides: str) -> str:
    files = {**FILES, **overrides}
    lines = [
        (name, "0.csv", n, line)
        for name, text in files.items()
        for n, line in enumerate(text.splitlines(), 1)
    ]
    manifests = [
        (manifest, n, name)
        for manifest in manifest_names
        for n, name in enumerate(files, 1)
    ]
    return write_tables(folder, landing_lines=lines, manifests=manifests)


def test_returns_no_records_without_manifests(spark, empty_dir):
    assert party_extract_backfill(spark, empty_dir).isEmpty()


def test_changed_input_overwrites_manifest_partition_even_with_empty_result(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    assert (
        party_extract_backfill(
            spark, write_landing_example(tmp_path / "first", "a"), output
        ).count()
        == 9
    )
    without_roles = write_landing_example(
        tmp_path / "second", "a", party_roles=FILES["party_roles"].splitlines()[0]
    )
    assert party_extract_backfill(spark, without_roles, output).isEmpty()


def test_manifest_partition_names_are_unique_and_path_safe():
    names = ["", "~", "/", "~2F", "%2F", ".", "..", "é", "x" * 300, "x" * 301]
    assert len({manifest_folder(name) for name in names}) == len(names)
    assert all(
        "/" not in folder and len(folder) < 255
        for folder in map(manifest_folder, names)
    )


def test_large_inputs_are_parsed_once(spark, tmp_path, as_if_large, count_rows):
    parsed_count = count_rows(backfill, "parse_lines")
    assert (
        values(
            party_extract_backfill(spark, write_landing_example(tmp_path, "a")).select(
                "record"
            )
        )
        == CLASSIC_RECORDS
    )
    assert parsed_count.value == sum(
        len(text.splitlines()) - 1 for text in FILES.values()
    )
