"""Load a CSV export once into the stored tables that all other queries read."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, length, lit

from partyloom.functions.totals import total
from partyloom.sources.manifest import CsvInputs, open_manifest
from partyloom.sources.tables import table_path
from partyloom.storage.scratch import temporary_tables
from partyloom.storage.sinks import check_no_path_overlap, replace_table


def load_export(
    spark: SparkSession,
    input_base: str,
    manifest_path: str,
    table_dir: str,
    *,
    multiline: bool = False
) -> DataFrame:
    """Overwrite the seven tables in ``table_dir`` with the required columns of a manifest's inputs.

    Returns one row of counts per table for load reconciliation.
    An incomplete export raises ``ExportError``. All seven inputs are staged before any table is modified.
    """
    inputs = open_manifest(spark, input_base, manifest_path, multiline)
    check_no_path_overlap(
        spark, [table_path(table_dir, name) for name in inputs.tables], inputs.paths
    )
    with temporary_tables(spark) as materialize_temp:
        staged_tables = {
            name: materialize_temp(df) for name, df in inputs.tables.items()
        }
        loaded_tables = {
            name: replace_table(df, table_path(table_dir, name))
            for name, df in staged_tables.items()
        }
    return reduce(
        DataFrame.union,
        (describe_table(name, df) for name, df in loaded_tables.items()),
    )


def count_inputs(inputs: CsvInputs) -> DataFrame:
    """Return the ``position``, name and ``row_count`` of each input, to inspect a manifest before loading it."""
    counts = (
        df.agg(
            lit(position).alias("position"),
            lit(name).alias("input_name"),
            count("*").alias("row_count"),
        )
        for position, (name, df) in enumerate(inputs.tables.items(), start=1)
    )
    return reduce(DataFrame.union, counts)


def describe_table(name: str, df: DataFrame) -> DataFrame:
    """Return a one-row profile of a table of strings: column, row, distinct row, null and character counts."""
    occurrences = col("count")
    nulls_per_row = reduce(
        operator.add, (col(column).isNull().cast("int") for column in df.columns)
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .agg(
            lit(name).alias("input_name"),
            lit(len(df.columns)).alias("column_count"),
            total(occurrences).alias("row_count"),
            count("*").alias("distinct_rows"),
            total(occurrences * nulls_per_row).alias("null_values"),
            total(occurrences * length(concat_ws("", *df.columns))).alias(
                "total_chars"
            ),
        )
    )
