"""Read a CSV export from a manifest whose first seven lines list the input paths in order.

Each file is read using its own header, so files of the same input may differ in column order and count.
"""

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    sort_array,
    trim,
    when,
)

from partyloom.schema import HEADER_SUFFIX, INPUT_COLUMNS, INPUT_NAMES
from partyloom.sources.export import Export, ExportError, conform
from partyloom.storage.folders import join_path

# CSV write options that round-trip every value, including whitespace.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvInputs:
    """A manifest's validated inputs: DataFrames of the required columns by input name, and all source paths."""

    tables: dict[str, DataFrame]
    paths: tuple[str, ...]

    def export(self) -> Export:
        """Return the inputs as an ``Export`` with canonical column names."""
        return Export(lambda name: conform(self.tables[name], name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line_text`` column, one row per line."""
    return _load(spark, path, "text").toDF("line_text")


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files with headers as string columns. Empty fields become null; ``NULL`` and whitespace are preserved."""
    return _load(spark, path, "csv", **csv_options(multiline))


def csv_options(multiline: bool = False) -> dict[str, bool]:
    """Return the reader options for exported CSV files.

    Each file's header is validated against the expected schema, so a different column order fails
    the run instead of populating the wrong columns. ``multiline`` allows line breaks in quoted
    fields, but prevents a file from being split across tasks.
    """
    return {"header": True, "enforceSchema": False, "multiLine": multiline}


def open_manifest(
    spark: SparkSession, input_base: str, manifest_path: str, multiline: bool = False
) -> CsvInputs:
    """Open the seven inputs listed in a manifest, relative to ``input_base``. Extra lines are ignored.

    Data is parsed lazily. Raises ``ExportError`` for too few manifest lines, a missing path, or a column missing from any file.
    """
    lines = [
        row.line_text for row in read_lines(spark, manifest_path).take(len(INPUT_NAMES))
    ]
    if len(lines) < len(INPUT_NAMES):
        raise ExportError(
            f"manifest {manifest_path} has {len(lines)} lines, but needs {len(INPUT_NAMES)}"
        )
    paths = {}
    for name, line in zip(INPUT_NAMES, lines):
        if not line.strip():
            raise ExportError(f"manifest {manifest_path} names no path for {name}")
        paths[name] = join_path(input_base, line)
    layouts = _group_files_by_header(spark, paths)
    tables = {}
    for name, path in paths.items():
        input_layouts = [layout for layout in layouts if layout.input_name == name]
        if not input_layouts:
            raise ExportError(f"there is no file at {path}, or none with a header")
        sources = (
            [_to_glob_patterns(layout.files) for layout in input_layouts]
            if len(input_layouts) > 1
            else [[path]]
        )
        dfs = [
            _read_layout(spark, layout, files, multiline)
            for layout, files in zip(input_layouts, sources)
        ]
        tables[name] = reduce(DataFrame.union, dfs)
    return CsvInputs(tables, (manifest_path, *paths.values()))


def _group_files_by_header(spark: SparkSession, paths: Mapping[str, str]) -> list[Row]:
    """Group each input's ``files`` by ``header``. The header is null if it does not contain ``HEADER_SUFFIX``."""

    def read_header_candidates(name: str) -> DataFrame:
        line = col("value")
        metadata = col("_metadata")
        # Nearly all data lines become null here, so map-side aggregation reduces each file to two rows.
        header = when(lower(line).contains(HEADER_SUFFIX), line).alias("header")
        lines = _load(spark, paths[name], "text").filter(
            (metadata["file_block_start"] == 0) & (trim(line) != "")
        )
        line_order = monotonically_increasing_id().alias("place")
        return lines.select(
            lit(name).alias("input_name"),
            metadata["file_path"].alias("file"),
            header,
            line_order,
        )

    lines = reduce(DataFrame.union, map(read_header_candidates, paths))
    lines = lines.groupBy("input_name", "file", "header").agg(
        F.min("place").alias("place")
    )
    files = lines.groupBy("input_name", "file").agg(
        min_by("header", "place").alias("header")
    )
    return (
        files.groupBy("input_name", "header")
        .agg(sort_array(collect_list("file")).alias("files"))
        .collect()
    )


def _read_layout(
    spark: SparkSession, layout: Row, paths: Sequence[str], multiline: bool
) -> DataFrame:
    """Read the required columns from files that share a header. Duplicate names resolve to the first occurrence."""
    names = next(csv.reader([(layout.header or "").lower()], escapechar="\\"))
    required = INPUT_COLUMNS[layout.input_name]
    if missing := ", ".join(header for header in required if header not in names):
        raise ExportError(
            f"input {layout.input_name} lacks the columns {missing} in {unquote(layout.files[0])}"
        )
    schema = ", ".join(f"field_{index} string" for index in range(len(names)))
    df = spark.read.csv(list(paths), schema, header=True, multiLine=multiline)
    return df.selectExpr(
        *(f"field_{names.index(header)} AS {header}" for header in required)
    )


def _to_glob_patterns(uris: Sequence[str]) -> list[str]:
    """Decode file URIs and escape glob metacharacters so that each path matches literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]


def _load(
    spark: SparkSession, path: str, file_format: str, **options: bool
) -> DataFrame:
    try:
        return spark.read.load(path, format=file_format, **options)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise ExportError(f"there is no file at {path}") from error
        raise
