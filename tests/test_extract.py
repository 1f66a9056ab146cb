"""Tests for the jobs that read a manifest of CSV files."""

from collections import Counter
from contextlib import nullcontext
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from partyloom import cli
from partyloom.jobs.extract import run_corrected_extract, run_extract
from partyloom.jobs.load import load_export
from partyloom.plans.master import Rules
from partyloom.schema import INPUT_COLUMNS
from partyloom.sources import manifest as manifest_source
from partyloom.sources.export import ExportError
from partyloom.steps.output import master_records
from tests.support import collect_multiset, values, write_csv
from tests.worked_example import (
    CLASSIC_RECORDS,
    CORRECTED_RECORDS,
    FILES,
    write_example,
)

AS_OF = datetime(2024, 1, 15, 12)


@pytest.fixture
def example(tmp_path) -> tuple[str, str]:
    return write_example(tmp_path / "in put")


@pytest.fixture
def earlier_output(tmp_path) -> Path:
    """Create a stale output file, as left by a previous or interrupted run."""
    stale_file = tmp_path / "out" / "parties" / "part-00000.txt"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("an earlier record\n")
    return stale_file


def test_classic_extract_overwrites_output_and_shows_five_records(
    spark, example, earlier_output, tmp_path, capsys
):
    output_df = run_extract(spark, *example, str(tmp_path / "out"), "parties")

    assert (
        values(output_df)
        == values(spark.read.parquet(str(earlier_output.parent)))
        == CLASSIC_RECORDS
    )
    assert not earlier_output.exists()
    printed_lines = [
        line[1:-1].rstrip() for line in capsys.readouterr().out.splitlines()
    ]
    assert sum(line in CLASSIC_RECORDS for line in printed_lines) == 5


def test_corrected_extract_writes_fixed_layout_records_and_rejects(
    spark, example, earlier_output, tmp_path
):
    run_corrected_extract(
        spark, *example, str(tmp_path / "out"), "parties", datetime(1990, 1, 1)
    )
    output_df = run_corrected_extract(
        spark, *example, str(tmp_path / "out"), "parties", AS_OF
    )

    lines = Counter(
        line
        for part in earlier_output.parent.glob("part-*")
        for line in part.read_text().splitlines()
    )
    assert values(output_df) == lines == CORRECTED_RECORDS
    rejects = spark.read.parquet(str(tmp_path / "out" / "parties_rejects"))
    assert collect_multiset(rejects.select("group_no", "contact_name")) == {
        ("G4", "Gus"): 1,
        ("G9", "Gus"): 1,
    }


def test_contacts_as_of_defaults_to_run_start_time(spark, example, tmp_path):
    output_df = run_corrected_extract(spark, *example, str(tmp_path), "parties")
    assert values(output_df) == {
        record.replace("Hal", ""): count for record, count in CORRECTED_RECORDS.items()
    }


def test_corrections_can_be_enabled_individually(spark, example, tmp_path):
    record_counts = values(
        run_extract(
            spark, *example, str(tmp_path), "parties", rules=Rules(contacts_as_of=AS_OF)
        )
    )
    assert (
        record_counts["1~1|G1|A9|Acme|Employer|Holder|InForce|T1|2020-01-02|NULL|C|y"]
        == 2
    )
    assert record_counts.total() == CLASSIC_RECORDS.total()


def test_tolerates_bom_crlf_blank_lines_and_extra_columns(spark, tmp_path):
    header, *rows = FILES["domain_codes"].splitlines()
    codes = "\r\n".join([f"\ufeff{header},twice,TWICE,,a.b", "", *rows])
    base, manifest = write_example(tmp_path / "in", domain_codes=codes)
    Path(manifest).write_text("\r\n".join(FILES), newline="")
    assert (
        values(run_extract(spark, base, manifest, str(tmp_path), "parties"))
        == CLASSIC_RECORDS
    )


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (list(FILES)[:6], "has 6 lines"),
        ([*list(FILES)[:6], "absent"], "no file at .*absent"),
        ([*list(FILES)[:6], ""], "no path for master_orgs"),
        (
            [*list(FILES)[:6], "domain_codes"],
            "master_orgs lacks the columns org_nmabc, org_stusabc, org_seq_idabc",
        ),
    ],
)
def test_incomplete_export_fails_before_writing(
    spark, example, earlier_output, lines, message
):
    Path(example[1]).write_text("".join(f"{line}\n" for line in lines))
    output_base = earlier_output.parents[1]
    for job in (run_extract, run_corrected_extract):
        with pytest.raises(ExportError, match=message):
            job(spark, *example, str(output_base), "parties")
    with pytest.raises(ExportError, match=message):
        load_export(spark, *example, str(output_base))
    assert [path for path in output_base.rglob("*") if path.is_file()] == [
        earlier_output
    ]


@pytest.mark.parametrize(
    "output_name", ["", ".", "..", "../beside", "in put", "in put/contacts/out"]
)
def test_rejects_output_path_that_would_overwrite_other_data(
    spark, tmp_path, output_name
):
    example = write_example(tmp_path / "base" / "in put")
    with pytest.raises(ValueError, match="output"):
        run_extract(spark, *example, str(tmp_path / "base"), output_name)
    assert Path(example[1]).exists()


@pytest.mark.parametrize("multiline", [False, True])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, multiline):
    header, *rows = (line.split(",") for line in FILES["party_roles"].splitlines())
    example = write_example(tmp_path / "in put", party_roles="")
    folder = Path(example[0]) / "party_roles"
    write_csv(folder / "usual.csv", header, rows[:3])
    write_csv(
        folder / "turned [1] 100%.csv", header[::-1], [row[::-1] for row in rows[3:6]]
    )
    write_csv(
        folder / "wider*.csv",
        ["a, b", *header, "ROLEABC"],
        [["abc", *row, "99"] for row in rows[6:]],
    )
    assert (
        values(
            run_extract(spark, *example, str(tmp_path), "parties", multiline=multiline)
        )
        == CLASSIC_RECORDS
    )


@pytest.mark.parametrize(
    "first_line",
    [",".join(INPUT_COLUMNS["party_roles"]).replace(",roleabc", ""), "1,1,20,7,1"],
)
def test_missing_column_in_any_file_fails_and_preserves_existing_output(
    spark, example, earlier_output, first_line
):
    (Path(example[0]) / "party_roles" / "more.csv").write_text(
        f"{first_line}\n{FILES['party_roles']}"
    )
    output_base = earlier_output.parents[1]
    jobs = [
        partial(job, output_name="parties")
        for job in (run_extract, run_corrected_extract)
    ]
    for job in (*jobs, load_export):
        with pytest.raises(
            ExportError, match="party_roles lacks the columns .*roleabc.* in .*more.csv"
        ):
            job(spark, *example, str(output_base))
    assert [path for path in output_base.rglob("*") if path.is_file()] == [
        earlier_output
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [run_extract, run_corrected_extract])
def test_large_inputs_are_parsed_once(spark, example, tmp_path, count_rows, job):
    parsed_count = count_rows(manifest_source, "_read_layout")
    job(spark, *example, str(tmp_path), "parties")
    assert parsed_count.value == sum(
        len(text.splitlines()) - 1 for text in FILES.values()
    )


def test_loaded_tables_reconcile_and_produce_classic_records(spark, tmp_path):
    codes = FILES["domain_codes"] + ',"40"\n"",40\n'
    example = write_example(tmp_path / "in", domain_codes=codes)
    counts = collect_multiset(load_export(spark, *example, str(tmp_path / "tables")))

    assert len(counts) == 7
    assert ("domain_codes", 2, 5, 4, 2, 31) in counts
    assert values(master_records(spark, str(tmp_path / "tables"))) == CLASSIC_RECORDS


def test_command_line(spark, example, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: nullcontext(spark))
    cli.main(
        [
            "corrected-extract",
            *example,
            str(tmp_path),
            "parties",
            "--as-of",
            "2024-01-15 12:00:00",
        ]
    )
    assert values(spark.read.text(str(tmp_path / "parties"))) == CORRECTED_RECORDS

    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "extract",
                example[0],
                str(tmp_path / "absent.txt"),
                str(tmp_path),
                "parties",
            ]
        )
    assert "there is no file at" in capsys.readouterr().err
