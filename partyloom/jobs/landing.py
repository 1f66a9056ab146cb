"""Validate and read exports that were landed as raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_and,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    sequence,
    size,
    when,
)

from partyloom.functions.csv_fields import split_raw_fields
from partyloom.functions.totals import total
from partyloom.operators.joins import lookup_join, semi_join
from partyloom.schema import INPUT_COLUMNS, INPUT_NAMES
from partyloom.sources.landing import (
    FILE_KEY,
    extract_data_lines,
    extract_file_headers,
    input_name_at,
    get_manifest_positions,
    parse_lines,
)
from partyloom.sources.tables import read_table
from partyloom.storage.scratch import new_scratch_path
from partyloom.storage.sinks import overwrite_partitions

_REQUIRED_HEADERS = [sorted(headers) for headers in INPUT_COLUMNS.values()]


def check_manifests(manifests: DataFrame, headers: DataFrame) -> DataFrame:
    """Return seven rows per manifest: each input's folder, file and line counts, missing columns and ``status``.

    ``headers`` is the result of ``extract_file_headers`` on the landed lines.
    """
    positions = explode(sequence(lit(1), lit(len(INPUT_NAMES))))
    expected_inputs = (
        manifests.select("manifest_name").distinct().withColumn("position", positions)
    )
    expected_inputs = lookup_join(
        expected_inputs,
        get_manifest_positions(manifests),
        ["manifest_name", "position"],
    )

    known_headers = sorted(
        {header for required in _REQUIRED_HEADERS for header in required}
    )
    common_headers = [
        when(bool_and(array_position("header_names", name) > 0), name)
        for name in known_headers
    ]
    folder_stats = headers.groupBy("folder").agg(
        count("*").alias("files"),
        total("data_lines").alias("data_lines"),
        array(*common_headers).alias("columns"),
    )
    missing = concat_ws(
        ",",
        array_except(element_at(lit(_REQUIRED_HEADERS), col("position")), "columns"),
    )
    status = (
        when(col("folder").isNull(), "no_line")
        .when(col("files") == 0, "no_files")
        .when(missing != "", "missing_columns")
        .otherwise("ok")
    )
    return (
        lookup_join(expected_inputs, folder_stats, ["folder"])
        .fillna(0, ["files", "data_lines"])
        .select(
            "manifest_name",
            "position",
            input_name_at(col("position")).alias("input_name"),
            "folder",
            "files",
            "data_lines",
            missing.alias("missing_columns"),
            status.alias("status"),
        )
    )


def read_landed_input(
    manifests: DataFrame, lines: DataFrame, input_name: str
) -> DataFrame:
    """Read the required columns from each distinct folder that any manifest lists for ``input_name``."""
    folders = get_manifest_positions(manifests).filter(
        input_name_at(col("position")) == input_name
    )
    headers = extract_file_headers(semi_join(lines, folders, ["folder"]))
    return parse_lines(lines, headers, list(INPUT_COLUMNS[input_name]))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its field count, its header's field count, and a ``reason`` if it is invalid."""
    field_count = col("field_count")
    header_count = col("header_count")
    reason = (
        when(col("line_text") == col("header_text"), "repeated_header")
        .when(field_count < header_count, "too_few_fields")
        .when(field_count > header_count, "too_many_fields")
    )
    return (
        extract_data_lines(
            lines,
            extract_file_headers(lines).withColumn(
                "header_count", size("header_names")
            ),
        )
        .withColumn("field_count", size(split_raw_fields(col("line_text"))))
        .select(
            *FILE_KEY,
            "line_no",
            "line_text",
            field_count,
            header_count,
            reason.alias("reason")
        )
    )


def write_validated_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, ...]:
    """Write each data line to either ``route=sound`` or ``route=quarantine``, and return both partitions."""
    route = when(col("reason").isNull(), "sound").otherwise("quarantine")
    routed = validate_lines(lines).withColumn("route", route)
    return overwrite_partitions(routed, output_dir, "route", ["sound", "quarantine"])


def manifest_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check whether the files and columns required by each stored manifest have landed."""
    headers = extract_file_headers(read_table(spark, table_dir, "landing_lines"))
    return check_manifests(read_table(spark, table_dir, "manifests"), headers)


def read_organization_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the landed organization files as string columns, with each row's source file and line number."""
    manifests = read_table(spark, table_dir, "manifests")
    lines = read_table(spark, table_dir, "landing_lines")
    return read_landed_input(manifests, lines, "organizations")


def quarantine_bad_lines(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the landed lines that a CSV reader would silently pad, truncate or misread as data."""
    lines = read_table(spark, table_dir, "landing_lines")
    _, invalid_df = write_validated_lines(
        lines, output_dir or new_scratch_path(spark, "lines")
    )
    return invalid_df
