"""Run the party extract: read a manifest's seven CSV inputs and write pipe-delimited records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from partyloom.functions.records import compact_record, fixed_record
from partyloom.operators.copies import COPIES_COLUMN, explode_copies
from partyloom.plans.lookup import is_reject
from partyloom.plans.master import (
    CLASSIC_RULES,
    Rules,
    build_counted_master,
    expand_party_rows,
)
from partyloom.schema import PARTY_COLUMNS
from partyloom.sources.manifest import open_manifest
from partyloom.storage.scratch import temporary_tables
from partyloom.storage.sinks import (
    check_no_path_overlap,
    resolve_subfolder,
    overwrite_text,
    replace_table,
)

PREVIEW_ROWS = 5
REJECTS_SUFFIX = "_rejects"


def run_extract(
    spark: SparkSession,
    input_base: str,
    manifest_path: str,
    output_base: str,
    output_name: str,
    *,
    rules: Rules = CLASSIC_RULES,
    fixed_positions: bool = False,
    as_text: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite ``<output_base>/<output_name>`` with an export's records, preview five, and return all of them.

    By default, records follow the classic rules, omit null fields and are written as Parquet.
    ``fixed_positions`` keeps all 18 fields in place and escapes them; ``as_text`` writes text files.
    If ``rules.fill_rejects`` is set, unresolved rejects are written to ``<output_name>_rejects``.
    ``multiline`` allows line breaks in quoted input fields.

    An incomplete export raises ``ExportError`` before anything is written.
    """
    inputs = open_manifest(spark, input_base, manifest_path, multiline)
    output_path = resolve_subfolder(spark, output_base, output_name)
    rejects_path = output_path + REJECTS_SUFFIX
    check_no_path_overlap(spark, [output_path, rejects_path], inputs.paths)

    with temporary_tables(spark) as materialize_temp:
        parties = build_counted_master(
            inputs.export().parsed_once(materialize_temp), rules
        ).select(*PARTY_COLUMNS, COPIES_COLUMN)
        if rules.fill_rejects:
            parties = materialize_temp(parties)
            replace_table(expand_party_rows(parties.filter(is_reject())), rejects_path)
            parties = parties.filter(~is_reject())
        records = explode_copies(
            parties.select(
                fixed_record() if fixed_positions else compact_record(), COPIES_COLUMN
            )
        )
        output_df = (
            overwrite_text(records, output_path)
            if as_text
            else replace_table(records, output_path)
        )
    output_df.show(PREVIEW_ROWS, truncate=False)
    return output_df


def run_corrected_extract(
    spark: SparkSession,
    input_base: str,
    manifest_path: str,
    output_base: str,
    output_name: str,
    as_of: datetime | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Run the extract with all corrections enabled. Contacts are checked at ``as_of`` (default: the run's start time)."""
    return run_extract(
        spark,
        input_base,
        manifest_path,
        output_base,
        output_name,
        rules=Rules.corrected(as_of),
        fixed_positions=True,
        as_text=True,
        multiline=multiline,
    )
