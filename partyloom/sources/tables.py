"""Read a stored export: a directory with one Parquet table, ``<name>.parquet``, per input and feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from partyloom.sources.export import Export, conform, conform_updates
from partyloom.storage.folders import join_path

# Export timestamp of the stored tables, and the default as-of time for queries over them.
EXPORT_TIME = datetime(2024, 1, 15, 12, tzinfo=UTC)


def table_path(table_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a stored export."""
    return join_path(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read all columns of a stored table, keeping their source names."""
    return spark.read.parquet(table_path(table_dir, name))


def read_stored_export(spark: SparkSession, table_dir: str) -> Export:
    """Read the seven inputs of a stored export."""
    return Export(lambda name: conform(read_table(spark, table_dir, name), name))


def read_stored_updates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the organization change feed stored alongside an export."""
    return conform_updates(read_table(spark, table_dir, "organization_updates"))
