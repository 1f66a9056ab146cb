"""Command-line interface for jobs that read a manifest of CSV files or a directory of stored tables."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from partyloom.jobs.extract import run_corrected_extract, run_extract
from partyloom.jobs.ingest import ingest_landed_files
from partyloom.jobs.load import load_export
from partyloom.jobs.offices import split_export_by_office
from partyloom.jobs.warehouse import party_warehouse_load
from partyloom.session import build_session

_TABLE_JOBS = {
    "ingest": (ingest_landed_files, "add newly landed files to one table per input"),
    "split": (split_export_by_office, "store one export per benefit office"),
    "warehouse": (
        party_warehouse_load,
        "load parties, accounts and roles into a star schema",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exit with an error message and status 1 if the export is incomplete or the output is unsafe."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    with build_session(f"partyloom {args.job}", dict(args.conf)) as spark:
        try:
            _run(spark, args)
        except ValueError as error:
            parser.exit(1, f"{parser.prog}: {error}\n")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job in _TABLE_JOBS:
        job, _ = _TABLE_JOBS[args.job]
        job(spark, args.table_dir, args.output_dir).show(truncate=False)
        return
    source_args = (spark, args.input_base, args.manifest)
    if args.job == "extract":
        run_extract(
            *source_args, args.output_base, args.output_name, multiline=args.multiline
        )
    elif args.job == "corrected-extract":
        run_corrected_extract(
            *source_args,
            args.output_base,
            args.output_name,
            args.as_of,
            multiline=args.multiline,
        )
    else:
        load_export(*source_args, args.table_dir, multiline=args.multiline).show(
            truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    conf_parser = argparse.ArgumentParser(add_help=False)
    conf_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[conf_parser])
    input_parser.add_argument(
        "input_base", help="the folder that the manifest's paths are relative to"
    )
    input_parser.add_argument(
        "manifest", help="a text file that lists the seven inputs"
    )
    input_parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted fields"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "output_base", help="the folder in which the extract is stored"
    )
    output_parser.add_argument(
        "output_name", help="the name of the extract's own folder, which is replaced"
    )

    parser = argparse.ArgumentParser(prog="partyloom")
    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser(
        "extract",
        parents=[input_parser, output_parser],
        help="store compact records under the classic rules",
    )
    corrected_parser = jobs.add_parser(
        "corrected-extract",
        parents=[input_parser, output_parser],
        help="store fixed records and rejects",
    )
    corrected_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="when contacts must be in effect (UTC)",
    )
    load_parser = jobs.add_parser(
        "load", parents=[input_parser], help="store the seven inputs as Parquet tables"
    )
    load_parser.add_argument("table_dir", help="the folder of the stored tables")
    for name, (_, help_text) in _TABLE_JOBS.items():
        job_parser = jobs.add_parser(name, parents=[conf_parser], help=help_text)
        job_parser.add_argument("table_dir", help="the folder of the stored tables")
        job_parser.add_argument(
            "output_dir", help="the job's own folder, the same on every run"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
