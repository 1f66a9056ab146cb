"""Parse CSV files landed as raw rows of ``folder``, ``file_name``, ``line_no`` and ``line_text``.

Each file has its own header, so column positions are resolved per file. Headers are extracted by an aggregation
and joined back, which keeps the lines of even the largest file distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    count,
    element_at,
    get,
    lit,
    row_number,
    struct,
    transform,
    trim,
    xxhash64,
)

from partyloom.functions.csv_fields import parse_field, split_raw_fields
from partyloom.functions.text import ascii_lower
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, is_broadcastable
from partyloom.operators.once import with_columns_computed_once
from partyloom.schema import INPUT_NAMES
from partyloom.storage.scratch import materialize

FILE_KEY = ("folder", "file_name")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank file, with its header, ``data_lines`` count and ``checksum``.

    The result is materialized so that Spark knows its size and can join it back without shuffling the lines.
    """
    files = (
        _drop_blank_lines(lines)
        .groupBy(*FILE_KEY)
        .agg(
            F.min(struct("line_no", "line_text")).alias("header"),
            (count("*") - 1).alias("data_lines"),
            bit_xor(xxhash64("line_no", "line_text")).alias("checksum"),
        )
    )
    header = col("header")
    headers = files.withColumns(
        {
            "header_line_no": header["line_no"],
            "header_text": header["line_text"],
            "header_names": transform(
                split_raw_fields(ascii_lower(header["line_text"])), parse_field
            ),
        }
    )
    return materialize(headers.drop("header"), "headers")


def extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's header, joined to ``headers``."""
    sample = (
        None
        if is_broadcastable(headers)
        else KeySample(lines.select(*FILE_KEY, "line_no"), ["line_no"])
    )
    return inner_join(_drop_blank_lines(lines), headers, FILE_KEY, sample).filter(
        col("line_no") > col("header_line_no")
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from each data line, keeping its file key and line number.

    Duplicate header names resolve to the first occurrence. Missing columns and fields missing from
    short lines are null; extra fields are dropped.
    """
    positions = [
        array_position("header_names", column).cast("int").alias(f"_{column}_at")
        for column in columns
    ]
    data_lines = extract_data_lines(
        lines, headers.select(*FILE_KEY, "header_line_no", *positions)
    )
    return with_columns_computed_once(
        data_lines, {"_fields": split_raw_fields(col("line_text"))}
    ).select(
        *FILE_KEY,
        "line_no",
        *(
            parse_field(get("_fields", col(f"_{column}_at") - 1)).alias(column)
            for column in columns
        ),
    )


def get_manifest_positions(manifests: DataFrame) -> DataFrame:
    """Return the ``folder`` at each ``position`` of each manifest, ignoring lines beyond the last input."""
    position = row_number().over(Window.partitionBy("manifest_name").orderBy("line_no"))
    numbered = manifests.select(
        "manifest_name", position.alias("position"), col("line_text").alias("folder")
    )
    return numbered.filter(col("position") <= len(INPUT_NAMES))


def input_name_at(position: Column) -> Column:
    """Return the input name for a 1-based manifest ``position``."""
    return element_at(lit(list(INPUT_NAMES)), position)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("line_text") != "")
