"""Split one export into self-contained exports, one per benefit office.

An office gets the lookup rows of its groups, the contracts that reference them, the roles in those contracts,
the organizations and contacts for those roles, and a full copy of both small reference tables. The union of
all office extracts therefore equals the extract of the full export.

In the output folder, ``exports/office=<key>`` is an office's input base. It holds ``input=<name>`` for each
input, and ``input=manifest``, which is written last. ``untaken`` holds the rows not assigned to any office.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    map_from_arrays,
    sha2,
    size,
    struct,
    trim,
    when,
)

from partyloom.functions.keys import reference_group
from partyloom.functions.text import empty_as_null
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import lookup_join
from partyloom.schema import CONTRACT_KEY, INPUT_COLUMNS, INPUT_NAMES, ORG_KEY
from partyloom.sources.manifest import LOSSLESS_CSV_OPTIONS
from partyloom.sources.tables import read_table, table_path
from partyloom.storage.folders import join_path
from partyloom.storage.scratch import Materializer, new_scratch_path, temporary_tables
from partyloom.storage.sinks import check_no_path_overlap, replace_table

_OFFICE_COLUMNS = ("benefit_office", "office")
# Added to each input row: its assigned office (null if unassigned), and whether it is shared with another office.
_ROUTING_COLUMNS = ("office", "is_shared")


def split_export(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Split the seven ``tables``, which use their source column names, and overwrite the exports in ``output_dir``.

    Returns the ``row_count`` per office and input, and in ``shared_rows`` how many also go to another office.
    """
    tables = {name: _replace_empty_with_null(df) for name, df in tables.items()}
    exports_dir = join_path(output_dir, "exports")
    with temporary_tables(tables["group_lookup"].sparkSession) as materialize_temp:
        offices, routed = _route_to_offices(tables, materialize_temp)
        # Overwriting with header-only files clears earlier runs and ensures that empty partitions still have a file.
        headers = map_from_arrays(
            lit(list(tables)), lit([",".join(df.columns) for df in tables.values()])
        )
        office_inputs = offices.select(
            *_OFFICE_COLUMNS, explode(headers).alias("input", "line")
        )
        _partitioned_writer(office_inputs.drop("benefit_office"), "overwrite").text(
            exports_dir
        )
        for name, df in routed.items():
            assigned_df = df.filter(col("office").isNotNull()).select(
                "row.*", "office", lit(name).alias("input")
            )
            _partitioned_writer(assigned_df, "append").csv(
                exports_dir, **LOSSLESS_CSV_OPTIONS
            )
            replace_table(
                df.filter(col("office").isNull()).select("row.*"),
                join_path(output_dir, "untaken", name),
            )
        manifest = lit("\n".join(f"input={name}" for name in INPUT_NAMES)).alias("line")
        _partitioned_writer(
            offices.select("office", lit("manifest").alias("input"), manifest), "append"
        ).text(exports_dir)

        assignments = (
            df.select("office", lit(name).alias("input"), "is_shared")
            for name, df in routed.items()
        )
        counts = reduce(DataFrame.union, assignments).groupBy("office", "input")
        counts = counts.agg(
            count("*").alias("row_count"), count_if("is_shared").alias("shared_rows")
        )
        report = (
            office_inputs.join(counts, ["office", "input"], "left")
            .fillna(0)
            .withColumnRenamed("input", "input_name")
        )
        report = report.select(
            "benefit_office", "input_name", "row_count", "shared_rows", "office"
        )
        return replace_table(report, join_path(output_dir, "report")).drop("office")


def split_export_by_office(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split a stored export by benefit office, and return row counts per office and input."""
    output_dir = output_dir or new_scratch_path(spark, "offices")
    check_no_path_overlap(
        spark, [output_dir], [table_path(table_dir, name) for name in INPUT_NAMES]
    )
    return split_export(
        {name: read_table(spark, table_dir, name) for name in INPUT_NAMES}, output_dir
    )


def _route_to_offices(
    tables: Mapping[str, DataFrame], materialize_temp: Materializer
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the offices and the routed inputs. Each ``row`` appears once per assigned office, or once with a null office."""

    def get_column_aliases(name: str) -> list[str]:
        """Return aliases for an input's columns that allow joining it without duplicating its key columns."""
        key_aliases = {
            header: column
            for header, column in INPUT_COLUMNS[name].items()
            if column in ORG_KEY + CONTRACT_KEY
        }
        return [
            key_aliases.get(header.lower(), f"field_{index}")
            for index, header in enumerate(tables[name].columns)
        ]

    def with_join_keys(name: str, **derived: Column) -> DataFrame:
        return (
            tables[name]
            .select("*", *derived.values())
            .toDF(*get_column_aliases(name), *derived)
        )

    def get_source_column(name: str, column: str) -> Column:
        return col(
            next(
                header
                for header, internal_name in INPUT_COLUMNS[name].items()
                if internal_name == column
            )
        )

    def collect_offices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.dropna(subset=[*keys, "office"])
            .groupBy(*keys)
            .agg(collect_set("office").alias("offices"))
        )

    def assign_offices(
        df: DataFrame,
        offices_by_key: DataFrame,
        join_keys: Sequence[str],
        *sample_columns: str,
    ) -> DataFrame:
        joined = lookup_join(
            df,
            offices_by_key,
            join_keys,
            KeySample(df.select(*join_keys, *sample_columns), sample_columns),
        )
        routing = explode_outer("offices").alias("office"), (size("offices") > 1).alias(
            "is_shared"
        )
        return materialize_temp(joined.select(*df.columns, *routing))

    group = trim(get_source_column("group_lookup", "group_no"))
    office = get_source_column("group_lookup", "benefit_office")
    groups = with_join_keys(
        "group_lookup", group_no=group, benefit_office=office
    ).dropna(subset="group_no")
    groups = aggregate_by(
        groups, ["group_no"], F.min("benefit_office").alias("benefit_office")
    )
    groups = materialize_temp(
        groups.withColumn("office", _office_partition_value(col("benefit_office")))
    )
    offices = materialize_temp(groups.select(*_OFFICE_COLUMNS).distinct())

    offices_by_group = groups.select("group_no", array("office").alias("offices"))
    contracts = with_join_keys(
        "contract_stubs",
        group_no=reference_group(get_source_column("contract_stubs", "reference_no")),
    )
    routed = {
        "group_lookup": assign_offices(
            with_join_keys("group_lookup", group_no=group),
            offices_by_group,
            ["group_no"],
        )
    }
    routed["contract_stubs"] = assign_offices(
        contracts, offices_by_group, ["group_no"], *CONTRACT_KEY
    )
    offices_by_contract = collect_offices(routed["contract_stubs"], CONTRACT_KEY)
    routed["party_roles"] = assign_offices(
        with_join_keys("party_roles"), offices_by_contract, CONTRACT_KEY, *ORG_KEY
    )
    offices_by_organization = materialize_temp(
        collect_offices(routed["party_roles"], ORG_KEY)
    )
    for name in ("organizations", "contacts"):
        routed[name] = assign_offices(
            with_join_keys(name), offices_by_organization, ORG_KEY
        )
    for name in ("domain_codes", "master_orgs"):
        all_offices = collect_offices(offices.withColumn("list", lit(name)), ["list"])
        routed[name] = assign_offices(
            with_join_keys(name, list=lit(name)), all_offices, ["list"]
        )

    def build_row_struct(name: str) -> Column:
        return struct(
            *(
                col(field).alias(header)
                for field, header in zip(get_column_aliases(name), tables[name].columns)
            )
        )

    return offices, {
        name: df.select(build_row_struct(name).alias("row"), *_ROUTING_COLUMNS)
        for name, df in routed.items()
    }


def _replace_empty_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns({name: empty_as_null(col(name)) for name in df.columns})


def _office_partition_value(office: Column) -> Column:
    """Return the office code if path-safe, otherwise its hash. A null office becomes ``-``."""
    safe_code = when(office.rlike(r"\A[A-Z0-9][A-Z0-9_-]{0,49}\z"), office)
    return coalesce(safe_code, concat(lit("~"), sha2(office, 256)), lit("-"))


def _partitioned_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("office", "input")
    )
