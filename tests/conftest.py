"""Shared test fixtures, including the Spark session and the stored exports."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark import Accumulator
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from partyloom.operators import hot_keys
from partyloom.session import build_session
from partyloom.storage import scratch
from tests.odd_export import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "partyloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Return a context manager that injects a failure on a function's nth ``call``, before or ``after`` it runs."""

    @contextmanager
    def inject_failure(
        target, name: str, call: int = 1, after: bool = False
    ) -> Iterator[None]:
        original = getattr(target, name)
        call_counter = count(1)

        def failing_wrapper(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("simulated stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(target, name, failing_wrapper)
            yield

    return inject_failure


@pytest.fixture
def count_rows(spark, monkeypatch) -> Callable[..., Accumulator]:
    """Count the rows that Spark computes for the DataFrames a function returns, including recomputations."""

    def attach_counter(target, name: str) -> Accumulator:
        original = getattr(target, name)
        row_count = spark.sparkContext.accumulator(0)
        count_udf = udf(
            lambda: row_count.add(1) or True, "boolean", useArrow=False
        ).asNondeterministic()
        monkeypatch.setattr(
            target, name, lambda *args: original(*args).filter(count_udf())
        )
        return row_count

    return attach_counter


@pytest.fixture
def watch_stored(monkeypatch) -> Callable[[Callable], list]:
    """Record a callback's result for each scratch table, passing it the input DataFrame and the materialized table."""

    def install_spy(callback: Callable) -> list:
        original, results = scratch._stored, []

        def spy(spark, rows, path):
            table = original(spark, rows, path)
            results.append(callback(rows, table))
            return table

        monkeypatch.setattr(scratch, "_stored", spy)
        return results

    return install_spy


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-table code paths on small data: disable broadcast joins and salt every key with a few rows."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(hot_keys, "MIN_BYTES", 1)
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 2)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample exports")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
