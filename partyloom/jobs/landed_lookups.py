"""Prepare the group lookup of each landed export, reading each column from whichever of its last two inputs has it.

Some regions store columns such as the market segment with the business units rather than with the groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, lookup_join, semi_join
from partyloom.plans.lookup import ACTIVE, PREPARED_HEADERS
from partyloom.schema import INPUT_NAMES
from partyloom.sources.landing import (
    extract_file_headers,
    get_manifest_positions,
    parse_lines,
)
from partyloom.sources.tables import read_table
from partyloom.storage.folders import join_path
from partyloom.storage.scratch import materialize, new_scratch_path
from partyloom.storage.sinks import replace_table

# The join key and filter columns, which must be present in that specific input.
_INPUT_SPECIFIC_COLUMNS = {
    "group_lookup": ["curr_cdabc"],
    "master_orgs": ["org_nmabc", "org_stusabc"],
}
_COLUMNS = [*PREPARED_HEADERS, *_INPUT_SPECIFIC_COLUMNS["master_orgs"]]
_TRIMMED_COLUMNS = ("group_noabc", "acct_noabc")


def check_input_schemas(manifests: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the ``absent_inputs``, ``missing_columns`` and ``ambiguous_columns`` of each manifest.

    An input has a column if any of its files does. A column is ambiguous if both inputs have it.
    """
    folder_columns = headers.select(
        "folder", explode("header_names").alias("name")
    ).groupBy("folder")
    folder_columns = folder_columns.agg(
        collect_set(when(col("name").isin(_COLUMNS), col("name"))).alias("names")
    )
    agg_exprs = [
        F.max(when(_is_input(name), col("names"))).alias(name)
        for name in _INPUT_SPECIFIC_COLUMNS
    ]
    inputs = (
        lookup_join(get_manifest_positions(manifests), folder_columns, ["folder"])
        .groupBy("manifest_name")
        .agg(*agg_exprs)
    )

    input_columns = {name: coalesce(name, array()) for name in _INPUT_SPECIFIC_COLUMNS}
    lookup_columns = lit(list(PREPARED_HEADERS))
    missing = [
        array_except(lit(required), input_columns[name])
        for name, required in _INPUT_SPECIFIC_COLUMNS.items()
    ]
    missing = array_distinct(
        concat(*missing, array_except(lookup_columns, concat(*input_columns.values())))
    )
    return inputs.select(
        "manifest_name",
        array_compact(
            array(*(when(isnull(name), name) for name in _INPUT_SPECIFIC_COLUMNS))
        ).alias("absent_inputs"),
        sort_array(missing).alias("missing_columns"),
        sort_array(
            array_intersect(lookup_columns, array_intersect(*input_columns.values()))
        ).alias("ambiguous_columns"),
    )


def prepare_landed_lookups(
    manifests: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Return the prepared lookup of every valid manifest, and write schema errors to ``unsound``."""
    manifest_inputs = get_manifest_positions(manifests).filter(
        _is_input("group_lookup") | _is_input("master_orgs")
    )
    manifest_inputs = materialize(manifest_inputs, "positions")
    headers = extract_file_headers(semi_join(lines, manifest_inputs, ["folder"]))
    schema_errors = check_input_schemas(manifests, headers).filter(
        size(concat("missing_columns", "ambiguous_columns")) > 0
    )
    manifest_inputs = manifest_inputs.join(
        replace_table(schema_errors, join_path(output_dir, "unsound")),
        "manifest_name",
        "anti",
    )

    def parse_input(name: str) -> DataFrame:
        manifest_folders = manifest_inputs.filter(_is_input(name)).select(
            "manifest_name", "folder"
        )
        df = inner_join(
            parse_lines(
                lines, semi_join(headers, manifest_folders, ["folder"]), _COLUMNS
            ),
            manifest_folders,
            ["folder"],
        )
        return df.withColumn("unit_key", trim(_INPUT_SPECIFIC_COLUMNS[name][0]))

    join_keys = ["manifest_name", "unit_key"]
    units = parse_input("master_orgs").filter(col("org_stusabc") == ACTIVE)
    units = materialize(
        units.select(*join_keys, struct(*PREPARED_HEADERS).alias("unit")), "units"
    )
    group_lookup = materialize(parse_input("group_lookup"), "entries")
    joined = lookup_join(
        group_lookup,
        units,
        join_keys,
        KeySample(group_lookup.select(*join_keys, "line_no"), ["line_no"]),
    )
    # In a valid manifest, each column comes from one side of the join and is null on the other.
    coalesced_columns = [
        coalesce(name, f"unit.{name}").alias(name) for name in PREPARED_HEADERS
    ]
    return joined.select("manifest_name", *coalesced_columns).withColumns(
        {name: trim(name) for name in _TRIMMED_COLUMNS}
    )


def landed_lookup(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the lookup of each stored manifest from the landed lines, skipping invalid manifests."""
    manifests = read_table(spark, table_dir, "manifests")
    lines = read_table(spark, table_dir, "landing_lines")
    return prepare_landed_lookups(
        manifests, lines, output_dir or new_scratch_path(spark, "lookups")
    )


def _is_input(name: str) -> Column:
    return col("position") == INPUT_NAMES.index(name) + 1
