"""Ingest all landed exports into one table per input, handling schema drift between files."""

import logging
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    transform,
)

from partyloom.functions.csv_fields import parse_field, split_raw_fields
from partyloom.functions.totals import total
from partyloom.jobs.landing import check_manifests
from partyloom.operators.joins import anti_join, inner_join
from partyloom.operators.once import with_columns_computed_once
from partyloom.sources.landing import FILE_KEY, extract_data_lines, extract_file_headers
from partyloom.sources.tables import read_table
from partyloom.storage.folders import join_path, create_marker, list_names
from partyloom.storage.scratch import new_scratch_path, temporary_tables
from partyloom.storage.sinks import replace_table

LINEAGE_COLUMNS = {"folder": "string", "file_name": "string", "line_no": "bigint"}
_LEDGER_SCHEMA = (
    "input_name string, folder string, file_name string, header_names array<string>"
)
_COUNTS_SCHEMA = "input_name string, column_name string, row_count bigint, null_values bigint, distinct_values bigint"

_log = logging.getLogger(__name__)


class LandedTables:
    """One table per input under a folder, each with the merged schema of its files plus lineage columns.

    A load writes ``<input>/<load_id>`` for each input and lists its files in ``files/<load_id>``. It is committed
    by a marker in ``finished``; without one, the next load reuses the ID and overwrites the uncommitted output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def load(self, manifests: DataFrame, lines: DataFrame) -> None:
        """Load the new files of all valid manifests, and write failed manifest checks to ``refused``."""
        headers = extract_file_headers(lines)
        with temporary_tables(self._spark) as materialize_temp:
            checks = materialize_temp(check_manifests(manifests, headers))
            rejected = replace_table(
                checks.filter(col("status") != "ok"), join_path(self._path, "refused")
            )
            if not rejected.isEmpty():
                _log.warning(
                    "Some manifests were refused; the reasons are in %s",
                    join_path(self._path, "refused"),
                )
            folders = (
                anti_join(checks, rejected, ["manifest_name"])
                .select("input_name", "folder")
                .distinct()
            )
            new_files = materialize_temp(
                anti_join(
                    inner_join(headers, folders, ["folder"]),
                    self.files(),
                    ["input_name", *FILE_KEY],
                )
            )

            load_id = f"{len(self._loads()):09d}"
            input_columns = _columns_by_input(new_files)
            for name, columns in input_columns.items():
                df = _parse_lines(
                    lines, new_files.filter(col("input_name") == name), columns
                )
                replace_table(df, join_path(self._path, name, load_id))
            if input_columns:
                replace_table(
                    new_files.select("input_name", *FILE_KEY, "header_names"),
                    join_path(self._path, "files", load_id),
                )
                create_marker(
                    self._spark,
                    join_path(
                        self._path, "finished", "-".join([load_id, *input_columns])
                    ),
                )

    def files(self) -> DataFrame:
        """Return each loaded file with its input name and header."""
        return self._read("files", _LEDGER_SCHEMA, list(self._loads()))

    def table(self, input_name: str) -> DataFrame:
        """Return all loaded rows of an input, with nulls where a file lacks a column. See also ``encode_column_name``."""
        return self._table(
            input_name, _columns_by_input(self.files()).get(input_name, [])
        )

    def drift(self) -> DataFrame:
        """Report schema drift per input and column: file counts, header positions, and row, null and distinct counts."""
        files = self.files()
        counts = [self._spark.createDataFrame([], _COUNTS_SCHEMA)]
        for name, columns in _columns_by_input(files).items():
            values = array(
                *(col(f"`{encode_column_name(column)}`") for column in columns)
            )
            value_counts = (
                self._table(name, columns)
                .select(posexplode(values))
                .groupBy("pos", "col")
                .count()
            )
            totals = value_counts.groupBy("pos").agg(
                total("count"), total("count", isnull("col")), count("col")
            )
            counts.append(
                totals.select(
                    lit(name),
                    lit(columns)[col("pos")],
                    *(totals[index] for index in (1, 2, 3)),
                )
            )

        file_columns = files.withColumn(
            "column_name", explode(array_distinct("header_names"))
        )
        positions = sort_array(
            collect_set(array_position("header_names", col("column_name")).cast("int"))
        )
        layouts = file_columns.dropna().groupBy("input_name", "column_name")
        layouts = layouts.agg(
            count("*").alias("files_with"), positions.alias("positions")
        )
        layouts = layouts.join(
            files.groupBy("input_name").count(), "input_name"
        ).selectExpr(
            "input_name",
            "column_name",
            "files_with",
            "count - files_with AS files_without",
            "positions",
        )
        return layouts.join(
            reduce(DataFrame.union, counts), ["input_name", "column_name"], "left"
        ).fillna(0)

    def _table(self, input_name: str, columns: list[str]) -> DataFrame:
        column_types = LINEAGE_COLUMNS | dict.fromkeys(
            map(encode_column_name, columns), "string"
        )
        load_ids = [
            load_id for load_id, inputs in self._loads().items() if input_name in inputs
        ]
        return self._read(
            input_name,
            ", ".join(
                f"`{name}` {data_type}" for name, data_type in column_types.items()
            ),
            load_ids,
        )

    def _read(self, table: str, schema: str, load_ids: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(join_path(self._path, table, load_id) for load_id in load_ids)
        )

    def _loads(self) -> dict[str, list[str]]:
        """Map the ID of each committed load to the inputs it appended to."""
        markers = (
            marker.split("-")
            for marker in list_names(self._spark, join_path(self._path, "finished"))
        )
        return {load_id: inputs for load_id, *inputs in markers}


def encode_column_name(column: str) -> str:
    """Percent-encode a header name's unsafe characters, or its first character if it collides with a lineage column."""
    escape_pattern = "^." if column in LINEAGE_COLUMNS else "[^a-z0-9_]"
    return re.sub(
        escape_pattern,
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        column,
    )


def ingest_landed_files(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed files not yet loaded into ``output_dir``, and report schema drift across all loaded files."""
    tables = LandedTables(spark, output_dir or new_scratch_path(spark, "landed"))
    tables.load(
        read_table(spark, table_dir, "manifests"),
        read_table(spark, table_dir, "landing_lines"),
    )
    return tables.drift()


def _columns_by_input(files: DataFrame) -> dict[str, list[str]]:
    file_columns = files.select("input_name", explode("header_names").alias("name"))
    return dict(
        file_columns.groupBy("input_name")
        .agg(sort_array(collect_set("name")))
        .collect()
    )


def _parse_lines(lines: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    field_indices = transform(
        lit(columns), lambda name: array_position("header_names", name).cast("int") - 1
    )
    # Filter on literal folder names so that predicate pushdown can skip the lines of all other inputs.
    lines = lines.filter(
        col("folder").isin(
            [row.folder for row in files.select("folder").distinct().collect()]
        )
    )
    df = extract_data_lines(
        lines, files.select(*FILE_KEY, "header_line_no", field_indices.alias("places"))
    )
    df = with_columns_computed_once(df, {"fields": split_raw_fields(col("line_text"))})
    df = with_columns_computed_once(
        df,
        {
            "values": transform(
                "places", lambda index: parse_field(get("fields", index))
            )
        },
    )
    return df.select(
        *LINEAGE_COLUMNS,
        *(
            col("values")[index].alias(encode_column_name(name))
            for index, name in enumerate(columns)
        ),
    )
