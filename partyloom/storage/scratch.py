"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

A table materialized here survives executor loss, truncates the lineage of downstream DataFrames, and has
a known size. The helpers differ mainly in when the table is deleted.
"""

import tempfile
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from partyloom.storage.folders import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# This codec compresses text much better than Spark's default.
PARQUET_CODEC = "zstd"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

_released_tables: list[tuple[SparkSession, str]] = []


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Delete any released tables, then return a unique path accessible to all executors."""
    with suppress(IndexError):
        while True:
            _delete_folder(*_released_tables.pop())
    return join_path(_get_checkpoint_dir(spark), "partyloom", f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` to a table kept until the application exits, so returned results can depend on it."""
    return _materialize_until_exit(rows, new_scratch_path(rows.sparkSession, prefix))


def materialize_for(owner: object, rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` to a table private to ``owner``, deleted soon after ``owner`` is garbage collected."""
    path = new_scratch_path(rows.sparkSession, prefix)
    # A finalizer may run during another JVM call, so it only queues the path for deletion.
    weakref.finalize(owner, _released_tables.append, (rows.sparkSession, path))
    return _materialize_until_exit(rows, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a new directory, which is deleted when the context exits."""
    temp_dir = new_scratch_path(spark, "temporary")
    table_ids = count()
    try:
        yield lambda rows: _stored(
            spark, rows, join_path(temp_dir, str(next(table_ids)))
        )
    finally:
        _delete_folder(spark, temp_dir)


@contextmanager
def temporary_table(
    rows: DataFrame, write: Callable[[DataFrame, str], DataFrame]
) -> Iterator[DataFrame]:
    """Yield ``rows`` as materialized by ``write`` in a new directory, which is deleted when the context exits."""
    temp_dir = new_scratch_path(rows.sparkSession, "temporary")
    try:
        with _enable_shuffle_cleanup(rows.sparkSession):
            table = write(rows, temp_dir)
        yield table
    finally:
        _delete_folder(rows.sparkSession, temp_dir)


def _materialize_until_exit(rows: DataFrame, path: str) -> DataFrame:
    table = _stored(rows.sparkSession, rows, path)
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return table


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files without waiting for garbage collection, since a materialized table supersedes them."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="partyloom-"))
    return sc.getCheckpointDir()
