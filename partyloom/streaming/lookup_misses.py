"""Streaming job that tracks contract references that the group lookup cannot resolve to a name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from partyloom.operators.grouping import aggregate_by
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import lookup_join, mark_matches, semi_join
from partyloom.plans.lookup import is_reject, reject_reason, with_trimmed_keys
from partyloom.plans.parties import with_account_keys
from partyloom.schema import ACCOUNT_KEY
from partyloom.sources.keyed_table import KeyedTable
from partyloom.storage.folders import join_path
from partyloom.storage.scratch import temporary_tables
from partyloom.storage.sinks import replace_table
from partyloom.streaming.arrivals import start


def lookup_misses_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the lookup misses table: one row per unresolved group and account, with ``reason`` and ``stub_rows``."""
    return KeyedTable(spark, join_path(output_dir, "lookup_misses"), ACCOUNT_KEY)


def start_lookup_misses(
    contracts: DataFrame,
    lookup: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the lookup misses table as contracts arrive; ``lookup`` is static.

    Contracts are aggregated before the join, so a reference is looked up once per micro-batch,
    however many contracts share it. Skewed groups with many accounts are distributed across tasks.
    Each micro-batch upserts running totals, so replaying it is idempotent.
    """
    spark = contracts.sparkSession
    table = lookup_misses_table(spark, output_dir)
    entries = aggregate_by(
        with_trimmed_keys(lookup), ACCOUNT_KEY, F.max("group_name").alias("group_name")
    )
    entries = replace_table(
        entries.withColumn("has_entry", lit(True)),
        join_path(output_dir, "prepared", "entries"),
    )
    entry_sample = KeySample(entries.select(*ACCOUNT_KEY), ACCOUNT_KEY)

    def upsert_misses(batch: DataFrame, _: int) -> None:
        # Adaptive query execution is disabled in the stream's session, so read the batch back in the caller's session.
        with temporary_tables(spark) as materialize:
            references = materialize(batch)
            group_entries = semi_join(entries, references, ["group_no"], entry_sample)
            misses = lookup_join(references, group_entries, ACCOUNT_KEY).filter(
                is_reject()
            )
            misses = mark_matches(
                misses,
                group_entries,
                ["group_no"],
                "has_group",
                KeySample(references, ACCOUNT_KEY),
            )
            table.merge(
                misses.select(
                    *ACCOUNT_KEY, reject_reason().alias("reason"), "stub_rows"
                )
            )

    counts = (
        with_account_keys(contracts)
        .groupBy(*ACCOUNT_KEY)
        .agg(count("*").alias("stub_rows"))
    )
    return start(
        counts.writeStream.outputMode("update").foreachBatch(upsert_misses),
        output_dir,
        interval,
    )
