"""File stream readers and a helper for starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from partyloom.schema import INPUT_COLUMNS
from partyloom.sources.export import conform, conform_updates
from partyloom.sources.manifest import csv_options
from partyloom.storage.folders import join_path

_MESSAGE_SCHEMA = "update_id bigint, received_at timestamp, change_kind string"


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    input_name: str,
    file_format: str = "csv",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the conformed rows of one input from files arriving in ``input_dir``.

    CSV files must have exactly the required columns in the standard order; any other header fails the query.
    """
    return conform(
        _read_stream(
            spark, input_dir, _text_schema(input_name), file_format, files_per_batch
        ),
        input_name,
    )


def read_update_stream(
    spark: SparkSession,
    input_dir: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the conformed organization change feed from files arriving in ``input_dir``."""
    schema = f"{_MESSAGE_SCHEMA}, {_text_schema('organizations')}"
    return conform_updates(
        _read_stream(spark, input_dir, schema, file_format, files_per_batch)
    )


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes the available files and stops if it is ``None``."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", join_path(output_dir, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


def _text_schema(input_name: str) -> str:
    return ", ".join(f"{column} string" for column in INPUT_COLUMNS[input_name])


def _read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str,
    files_per_batch: int,
) -> DataFrame:
    options = csv_options() if file_format == "csv" else {}
    return spark.readStream.load(
        input_dir, file_format, schema, maxFilesPerTrigger=files_per_batch, **options
    )
