"""Final steps of the extract: union the matched and recovered rows, then format and write them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from partyloom.jobs.extract import PREVIEW_ROWS
from partyloom.plans.lookup import is_reject
from partyloom.plans.master import (
    build_counted_master,
    party_master,
    expand_party_records,
)
from partyloom.sources.tables import read_stored_export
from partyloom.storage.folders import join_path
from partyloom.storage.scratch import new_scratch_path
from partyloom.storage.sinks import replace_table


def master_by_origin(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the union of matched and recovered parties with an ``origin`` column, keeping duplicates."""
    return party_master(spark, table_dir).withColumn(
        "origin", when(is_reject(), "recovered").otherwise("matched")
    )


def master_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Format each row of the classic master as a compact record."""
    return expand_party_records(
        build_counted_master(read_stored_export(spark, table_dir))
    )


def first_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return a deterministic preview: the first five records in binary sort order, untruncated."""
    return master_records(spark, table_dir).orderBy("record").limit(PREVIEW_ROWS)


def stored_master_records(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``records`` in ``output_dir`` with the master records as Parquet and return the written table."""
    output_dir = output_dir or new_scratch_path(spark, "extract")
    return replace_table(
        master_records(spark, table_dir), join_path(output_dir, "records")
    )
