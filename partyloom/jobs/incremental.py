"""Run the party extract incrementally for organizations that changed since the last run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from partyloom.functions.times import as_utc, timestamp_literal, parse_timestamp
from partyloom.plans.master import build_counted_master, expand_party_records
from partyloom.plans.parties import restrict_export
from partyloom.sources.export import Export
from partyloom.sources.tables import EXPORT_TIME, read_stored_export
from partyloom.storage.folders import join_path, create_marker, list_names
from partyloom.storage.scratch import new_scratch_path
from partyloom.storage.sinks import replace_table

# How far the first run over a stored export looks back: one quarter.
INITIAL_LOOKBACK = timedelta(days=92)

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"


class IncrementalExtract:
    """A watermark-based extract stored under one folder, where each run covers the period since the previous one.

    A run records its period end in ``started``, writes ``records/<end>``, and only then advances the
    watermark by recording the end in ``finished``. An interrupted run is retried for the same period.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def mark(self) -> datetime | None:
        """Return the watermark: the end of the last completed period, or ``None`` (no lower bound) if there is none."""
        return self._latest("finished")

    def start_from(self, since: datetime) -> None:
        """Initialize the watermark to ``since``, unless it is already set or a run has started."""
        if self.mark() is None and self._latest("started") is None:
            self._note("finished", as_utc(since))

    def run(self, export: Export, until: datetime | None = None) -> DataFrame:
        """Write and return the records due after the watermark and up to ``until`` (default: now).

        If the previous run was interrupted, its period is retried instead. If a completed run already
        advanced the watermark to exactly ``until``, its records are returned without recomputing them.
        """
        since = self.mark()
        last_attempt_end = self._latest("started")
        until = as_utc(until)
        if last_attempt_end is not None and last_attempt_end != since:
            until = last_attempt_end
        elif until == last_attempt_end:
            return self._spark.read.parquet(self.records_folder(until))
        elif since is not None and until <= since:
            raise ValueError(f"until must be after the mark, {since.isoformat()}")

        self._note("started", until)
        with restrict_export(
            export, due_organizations(export.organizations, since, until)
        ) as incremental_export:
            records = replace_table(
                expand_party_records(build_counted_master(incremental_export)),
                self.records_folder(until),
            )
        self._note("finished", until)
        return records

    def records_folder(self, until: datetime) -> str:
        """Return the output folder for the period ending at ``until``."""
        return join_path(
            self._path, "records", as_utc(until).strftime(_TIMESTAMP_FORMAT)
        )

    def _note(self, kind: str, timestamp: datetime) -> None:
        create_marker(
            self._spark,
            join_path(self._path, kind, timestamp.strftime(_TIMESTAMP_FORMAT)),
        )

    def _latest(self, kind: str) -> datetime | None:
        return max(
            map(
                datetime.fromisoformat,
                list_names(self._spark, join_path(self._path, kind)),
            ),
            default=None,
        )


def due_organizations(
    organizations: DataFrame, since: datetime | None, until: datetime
) -> DataFrame:
    """Return the rows last updated in ``(since, until]``. Rows without a valid timestamp are always included."""
    changed_at = parse_timestamp(col("last_update"))
    in_period = changed_at <= timestamp_literal(until)
    if since is not None:
        in_period &= changed_at > timestamp_literal(since)
    return organizations.filter(coalesce(in_period, lit(True)))


def party_extract_incremental(
    spark: SparkSession,
    table_dir: str,
    output_dir: str | None = None,
    until: datetime = EXPORT_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Write and return the records of the stored organizations that changed since the watermark in ``output_dir``.

    For a new folder, the watermark is initialized to ``since`` (default: ``INITIAL_LOOKBACK`` before ``until``).
    """
    extract = IncrementalExtract(
        spark, output_dir or new_scratch_path(spark, "increments")
    )
    extract.start_from(since or until - INITIAL_LOOKBACK)
    return extract.run(
        read_stored_export(spark, table_dir).without_empty_values(), until
    )
