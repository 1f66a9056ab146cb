"""Tests for incremental extract runs and their watermark."""

from datetime import UTC, datetime

import pytest

from partyloom.jobs import incremental
from partyloom.jobs.incremental import IncrementalExtract
from partyloom.sources.tables import read_stored_export
from tests.support import write_tables, values

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3))
CHANGE_DATES = {
    "old": "2023-06-01",
    "at_mark": "2024-01-01",
    "at_end": "2024-02-01",
    "new": "2024-02-02",
    "unknown": "TBD",
}


@pytest.fixture
def export(spark, tmp_path):
    table_dir = write_tables(
        tmp_path / "tables",
        organizations=[
            ("1", name, name, None, changed_at)
            for name, changed_at in CHANGE_DATES.items()
        ],
        party_roles=[("1", name, None, "7", "1") for name in CHANGE_DATES],
        contract_stubs=[("7", "1", None, None, None, "G:A")],
        group_lookup=[("G", "A", "Group")],
    )
    return read_stored_export(spark, table_dir)


def names(records) -> list[str]:
    return sorted(record.rpartition("|")[2] for record in values(records).elements())


def test_each_run_extracts_changes_since_watermark(spark, export, tmp_path):
    job = IncrementalExtract(spark, str(tmp_path / "series"))
    assert names(job.run(export, JANUARY)) == ["at_mark", "old", "unknown"]
    assert names(job.run(export, FEBRUARY)) == ["at_end", "unknown"]
    assert job.mark() == FEBRUARY
    assert names(spark.read.parquet(job.records_folder(JANUARY))) == [
        "at_mark",
        "old",
        "unknown",
    ]

    assert names(job.run(export, FEBRUARY)) == ["at_end", "unknown"]
    with pytest.raises(ValueError, match="after the mark"):
        job.run(export, JANUARY)


@pytest.mark.parametrize("after_the_write", [False, True])
def test_interrupted_run_is_retried_for_same_period(
    spark, export, tmp_path, stop_at, after_the_write
):
    job = IncrementalExtract(spark, str(tmp_path / "series"))
    job.start_from(JANUARY)
    with stop_at(incremental, "replace_table", after=after_the_write):
        job.run(export, FEBRUARY)
    assert job.mark() == JANUARY

    assert names(job.run(export, MARCH)) == ["at_end", "unknown"]
    assert job.mark() == FEBRUARY


def test_interrupted_first_run_keeps_unbounded_start(spark, export, tmp_path, stop_at):
    job = IncrementalExtract(spark, str(tmp_path / "series"))
    with stop_at(incremental, "due_organizations"):
        job.run(export, JANUARY)
    job.start_from(FEBRUARY)
    assert job.mark() is None


def test_since_sets_initial_watermark_for_new_output(spark, tmp_path):
    table_dir = write_tables(tmp_path / "tables")
    output = tmp_path / "out"
    incremental.party_extract_incremental(
        spark, table_dir, str(output), since=datetime(2001, 2, 3, tzinfo=UTC)
    )
    assert min(path.name for path in (output / "finished").glob("2*")).startswith(
        "20010203T"
    )
