"""Backfill the party extract for all landed exports.

In the output folder, ``records`` has one Parquet partition per manifest, ``refused`` holds the failed checks of
rejected manifests, and ``finished`` tracks which inputs each manifest was last built from.
"""

import logging
import re
from hashlib import sha256
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    xxhash64,
)

from partyloom.jobs.landing import check_manifests
from partyloom.operators.hot_keys import is_large
from partyloom.operators.joins import anti_join, inner_join, semi_join
from partyloom.plans.master import build_counted_master, expand_party_records
from partyloom.schema import INPUT_COLUMNS
from partyloom.sources.export import Export
from partyloom.sources.keyed_table import KeyedTable
from partyloom.sources.landing import extract_file_headers, parse_lines
from partyloom.sources.tables import read_table
from partyloom.storage.folders import join_path, exists
from partyloom.storage.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    temporary_tables,
)
from partyloom.storage.sinks import overwrite_partitions, replace_table

_MANIFEST_COLUMN = "manifest_name"
_RECORD_SCHEMA = "manifest_name string, record string"
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]{1,100}")
# Materialized after parsing so that Spark has accurate size estimates and broadcasts them.
_SMALL_INPUTS = ("domain_codes", "master_orgs")

_log = logging.getLogger(__name__)


def run_backfill(
    manifests: DataFrame,
    lines: DataFrame,
    output_dir: str,
    manifests_per_batch: int = 100,
) -> DataFrame:
    """Write and return the classic records of every valid manifest, tagged with ``manifest_name``.

    Each batch builds up to ``manifests_per_batch`` manifests in one Spark job. Later runs skip
    completed manifests unless their input lines have changed.
    """
    spark = manifests.sparkSession
    headers = extract_file_headers(lines)
    checks = materialize(check_manifests(manifests, headers), "checks")
    rejected = replace_table(
        checks.filter(col("status") != "ok"), join_path(output_dir, "refused")
    )
    if not rejected.isEmpty():
        _log.warning(
            "Some manifests were refused; the reasons are in %s",
            join_path(output_dir, "refused"),
        )
    accepted = anti_join(checks, rejected, [_MANIFEST_COLUMN])

    checkpoint_table = KeyedTable(
        spark, join_path(output_dir, "finished"), [_MANIFEST_COLUMN]
    )
    pending = _describe_inputs(accepted, headers)
    if checkpoint_table.exists():
        pending = anti_join(
            pending, checkpoint_table.read(), [_MANIFEST_COLUMN, "checksum"]
        )
    pending = materialize(pending, "pending")

    records_dir = join_path(output_dir, "records")
    for batch in batched(pending.toLocalIterator(), manifests_per_batch):
        names = [manifest[_MANIFEST_COLUMN] for manifest in batch]
        batch_df = pending.filter(col(_MANIFEST_COLUMN).isin(names))
        partition_values = [manifest_partition_value(name) for name in names]
        partition_col = map_from_arrays(lit(names), lit(partition_values))[
            col(_MANIFEST_COLUMN)
        ]
        with temporary_tables(spark) as materialize_temp:
            records = expand_party_records(
                build_counted_master(
                    _build_landed_export(
                        batch, batch_df, lines, headers, materialize_temp
                    )
                ),
                _MANIFEST_COLUMN,
            )
            overwrite_partitions(
                records.withColumn("manifest", partition_col),
                records_dir,
                "manifest",
                partition_values,
            )
        checkpoint_table.merge(batch_df)

    if not exists(spark, records_dir):
        return spark.createDataFrame([], _RECORD_SCHEMA)
    all_records = (
        spark.read.schema(_RECORD_SCHEMA)
        .parquet(records_dir)
        .select(_MANIFEST_COLUMN, "record")
    )
    return semi_join(all_records, accepted, [_MANIFEST_COLUMN])


def manifest_partition_value(manifest_name: str) -> str:
    """Return the value for ``records/manifest=<value>``: the manifest name if path-safe, otherwise its hash."""
    return (
        manifest_name
        if _SAFE_NAME_PATTERN.fullmatch(manifest_name)
        else "~" + sha256(manifest_name.encode()).hexdigest()
    )


def party_extract_backfill(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the extract for every stored manifest over the landed lines, skipping invalid manifests."""
    manifests = read_table(spark, table_dir, "manifests")
    lines = read_table(spark, table_dir, "landing_lines")
    return run_backfill(
        manifests, lines, output_dir or new_scratch_path(spark, "backfill")
    )


def _describe_inputs(checks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per manifest with the ``folders`` of its seven inputs and a ``checksum`` of their contents."""
    folder_checksums = headers.groupBy("folder").agg(
        bit_xor(xxhash64("file_name", "checksum")).alias("checksum")
    )
    return (
        inner_join(checks, folder_checksums, ["folder"])
        .groupBy(_MANIFEST_COLUMN)
        .agg(
            map_from_entries(collect_list(struct("input_name", "folder"))).alias(
                "folders"
            ),
            bit_xor(xxhash64("position", "checksum")).alias("checksum"),
        )
    )


def _build_landed_export(
    batch: tuple[Row, ...],
    batch_df: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    materialize_temp: Materializer,
) -> Export:
    """Combine a batch's inputs into one export, scoped by manifest. Large inputs are materialized to avoid reparsing."""

    def load_input(name: str) -> DataFrame:
        # Filter on literal folder names so that predicate pushdown can skip the lines of all other inputs.
        input_lines = lines.filter(
            col("folder").isin(
                sorted({manifest["folders"][name] for manifest in batch})
            )
        )
        df = parse_lines(
            input_lines, headers, list(INPUT_COLUMNS[name])
        ).withColumnsRenamed(INPUT_COLUMNS[name])
        manifest_folders = batch_df.select(
            _MANIFEST_COLUMN, col("folders")[name].alias("folder")
        )
        df = inner_join(df, manifest_folders, ["folder"]).select(
            _MANIFEST_COLUMN, *INPUT_COLUMNS[name].values()
        )
        return materialize_temp(df) if name in _SMALL_INPUTS or is_large(lines) else df

    return Export(load_input, scope=[_MANIFEST_COLUMN])
