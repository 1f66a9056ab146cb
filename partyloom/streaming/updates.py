"""Streaming jobs that apply and monitor the organization change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from partyloom.changes.store import OrganizationStore
from partyloom.changes.versions import DELETE, is_usable
from partyloom.functions.times import to_utc_date, parse_timestamp
from partyloom.sources.keyed_table import KeyedTable
from partyloom.storage.folders import join_path
from partyloom.streaming.arrivals import start

# A usable message is late if the delay between its event time and its receipt exceeds this threshold.
LATENESS_THRESHOLD = timedelta(hours=24)


def start_upsert(
    updates: DataFrame,
    organizations: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of ``updates`` into the ``OrganizationStore`` at ``output_dir``.

    A new store is initialized from the exported ``organizations``.
    """
    store = OrganizationStore(updates.sparkSession, output_dir)
    store.initialize(organizations)
    return start(
        updates.writeStream.foreachBatch(lambda batch, _: store.apply(batch)),
        output_dir,
        interval,
    )


def lateness_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of ``messages``, ``deletes``, ``unusable`` and ``late`` counts per ``received_day``."""
    return KeyedTable(spark, join_path(output_dir, "lateness"), ["received_day"])


def start_lateness(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update the lateness table, deduplicating messages however late they are redelivered.

    Deduplication keeps every ``update_id`` in state, so use the RocksDB state store for long-running feeds.
    """
    table = lateness_table(updates.sparkSession, output_dir)
    delay_micros = unix_micros("received_at") - unix_micros(
        parse_timestamp(col("last_update"))
    )
    flags = {
        "deletes": col("change_kind") == DELETE,
        "unusable": ~is_usable(),
        "late": is_usable()
        & (delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)),
    }
    daily_counts = (
        updates.withColumns(flags)
        .select(
            "update_id", to_utc_date(col("received_at")).alias("received_day"), *flags
        )
        .dropDuplicates(["update_id"])
        .groupBy("received_day")
        .agg(
            count("*").alias("messages"),
            *(count_if(flag).alias(flag) for flag in flags)
        )
    )
    writer = daily_counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.merge(batch)
    )
    return start(writer, output_dir, interval)
