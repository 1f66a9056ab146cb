"""Sinks that fully overwrite their output, so a rerun leaves no stale rows. Each returns the written data."""

from collections.abc import Iterable, Sequence
from itertools import product
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from partyloom.storage.folders import join_path, create_marker, exists, qualify_path
from partyloom.storage.scratch import PARQUET_CODEC

_OUTDATED_MARKER = "_OUTDATED"


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet."""
    rows.write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_bucketed_table(
    rows: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Write ``rows`` as bucketed Parquet, so that joins on ``keys`` never shuffle the returned table.

    Each task writes one file per bucket it has rows for, so repartition ``rows`` to match the buckets first.
    """
    spark = rows.sparkSession
    table_name = f"partyloom_{uuid4().hex}"
    writer = rows.write.bucketBy(buckets, *keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        "overwrite",
        path=qualify_path(spark, path),
        compression=PARQUET_CODEC,
    )
    try:
        return spark.table(table_name)
    finally:
        # Drop only the catalog entry. The files remain, and the returned DataFrame keeps its bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def overwrite_text(lines: DataFrame, path: str) -> DataFrame:
    """Write a single string column as text files, one value per line."""
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).toDF(*lines.columns)


def overwrite_partitions(
    rows: DataFrame, path: str, column: str, values: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Write ``rows`` in one pass to the Parquet partitions ``<column>=<value>`` under ``path``.

    Every partition in ``values`` is overwritten, with an empty table if it receives no rows. Nothing else
    under ``path`` is modified. The values must be safe to use in a path without escaping.
    """
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    partition_dirs = [join_path(path, f"{column}={value}") for value in values]
    # Dynamic overwrite replaces only partitions that receive rows. A leftover marker identifies a stale partition.
    for partition_dir in partition_dirs:
        create_marker(spark, join_path(partition_dir, _OUTDATED_MARKER))
    writer = (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )
    writer.parquet(path, compression=PARQUET_CODEC)
    for partition_dir in partition_dirs:
        if exists(spark, join_path(partition_dir, _OUTDATED_MARKER)):
            replace_table(rows.drop(column).limit(0), partition_dir)
    return tuple(
        spark.read.schema(schema).parquet(partition_dir)
        for partition_dir in partition_dirs
    )


def resolve_subfolder(spark: SparkSession, base: str, name: str) -> str:
    """Resolve ``name`` under ``base``. Raise ``ValueError`` if it is not a subdirectory, e.g. ``..`` or empty."""
    path = join_path(base, name.strip("/"))
    child_uri = qualify_path(spark, path)
    base_uri = qualify_path(spark, base)
    if child_uri == base_uri or not child_uri.startswith(base_uri):
        raise ValueError(f"the output name {name!r} must name a folder below {base}")
    return path


def check_no_path_overlap(
    spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if overwriting ``outputs`` would delete or modify any of the ``inputs``."""
    outputs, inputs = (
        [qualify_path(spark, path) for path in paths] for paths in (outputs, inputs)
    )
    for output, source in product(outputs, inputs):
        if output.startswith(source) or source.startswith(output):
            raise ValueError(f"the output folder {output} overlaps the input {source}")
