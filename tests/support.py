"""Test helpers for building small stored exports and comparing results as multisets of rows."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from partyloom.schema import INPUT_COLUMNS


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    **{
        name: pa.schema(_string_fields(*headers))
        for name, headers in INPUT_COLUMNS.items()
    },
    "organizations": pa.schema(
        _string_fields(*INPUT_COLUMNS["organizations"], "startdateabc")
    ),
    "organization_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("received_at", pa.timestamp("us", "UTC")),
            *_string_fields("change_kind", *INPUT_COLUMNS["organizations"]),
        ]
    ),
    "landing_lines": pa.schema(
        [
            *_string_fields("folder", "file_name"),
            ("line_no", pa.int64()),
            *_string_fields("line_text"),
        ]
    ),
    "manifests": pa.schema(
        [
            *_string_fields("manifest_name"),
            ("line_no", pa.int64()),
            *_string_fields("line_text"),
        ]
    ),
}


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write ``rows`` as one Parquet file, filling missing trailing values with nulls."""
    schema = SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a stored export. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_csv(path: Path, headers: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Write one CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{csv_line(row)}\n" for row in [headers, *rows]),
        encoding="utf-8",
        newline="",
    )


def csv_line(fields: Sequence[str | None], quote_all: bool = False) -> str:
    """Format one line in the source system's CSV dialect."""

    def format_field(value: str) -> str:
        if quote_all or any(character in value for character in ',"\\\r\n'):
            return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return value

    return ",".join(format_field(value or "") for value in fields)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", buffer.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_compression_codecs(df: DataFrame) -> set[str]:
    """Return the compression codecs used by a stored table's Parquet files."""
    footers = [pq.read_metadata(unquote(urlparse(uri).path)) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def collect_multiset(data: DataFrame | pa.Table) -> Counter:
    """Collect rows into a Counter of tuples, converting timestamps to naive UTC and arrays to tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def values(df: DataFrame) -> Counter:
    """Return the value counts of a single-column DataFrame."""
    return Counter({value: count for (value,), count in collect_multiset(df).items()})


def run_sql(statement: str, table_dir: str) -> pa.Table:
    """Run DuckDB SQL over a stored export."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{table_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    """Assert that two row multisets are equal, reporting only a few differing rows on failure."""
    surplus = actual - expected
    missing = expected - actual
    assert (
        not surplus and not missing
    ), f"surplus: {surplus.most_common(3)}, missing: {missing.most_common(3)}"


def assert_matches_sql(df: DataFrame, statement: str, table_dir: str) -> None:
    """Assert that ``df`` matches the SQL result in column names, column order and rows, including duplicates."""
    expected = run_sql(statement, table_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} differ from {expected.column_names}"
    assert_same_rows(collect_multiset(df), collect_multiset(expected))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
