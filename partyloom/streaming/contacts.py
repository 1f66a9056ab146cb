"""Streaming job that updates each organization's contact as contact files arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from partyloom.plans.contacts import filter_in_effect
from partyloom.schema import ORG_KEY
from partyloom.sources.keyed_table import KeyedTable
from partyloom.storage.folders import join_path
from partyloom.streaming.arrivals import start


def contact_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the contact table: one row per organization, with ``contact_name`` and ``eligible_rows``."""
    return KeyedTable(spark, join_path(output_dir, "contacts"), ORG_KEY)


def start_contacts(
    contacts: DataFrame, output_dir: str, as_of: datetime, interval: str | None = None
) -> StreamingQuery:
    """Update the contact table from the contacts in effect at ``as_of``, which must not change across restarts.

    Each micro-batch upserts the running totals of the affected organizations, so replaying it is idempotent.
    """
    table = contact_table(contacts.sparkSession, output_dir)
    selected_contacts = (
        filter_in_effect(contacts, as_of)
        .groupBy(*ORG_KEY)
        .agg(
            F.max("contact_name").alias("contact_name"),
            count("*").alias("eligible_rows"),
        )
    )
    writer = selected_contacts.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.merge(batch)
    )
    return start(writer, output_dir, interval)
