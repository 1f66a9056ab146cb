"""Prepare the group lookup, match accounts against it, and apply the fallback for rejects.

A *reject* is a row that has no group name after the exact match, whether or not its key was found.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim, when

from partyloom.operators.copies import COPIES_COLUMN, collapse_duplicates
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import (
    is_broadcastable,
    lookup_join,
    mark_matches,
    outer_join,
)
from partyloom.operators.once import with_columns_computed_once
from partyloom.schema import ACCOUNT_KEY, INPUT_COLUMNS, LOOKUP_ATTRIBUTES
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export

# Status of an active business unit. The comparison is case- and whitespace-sensitive.
ACTIVE = "ACTIVE"
# Export headers for the prepared lookup: the lookup headers, with the unit sequence number after the source column.
_HEADERS = tuple(INPUT_COLUMNS["group_lookup"])
_AFTER_SOURCE_INDEX = _HEADERS.index("srcabc") + 1
PREPARED_HEADERS = (
    *_HEADERS[:_AFTER_SOURCE_INDEX],
    "org_seq_idabc",
    *_HEADERS[_AFTER_SOURCE_INDEX:],
)


def is_reject() -> Column:
    """Return whether a row has no group name after the lookup."""
    return col("group_name").isNull()


def is_active() -> Column:
    """Return whether a master list row describes an active business unit."""
    return col("unit_status") == ACTIVE


def unit_key() -> Column:
    """Return the trimmed business unit name, used as the join key between the lookup and the master list."""
    return trim("unit_name").alias("unit_key")


def with_trimmed_keys(lookup: DataFrame) -> DataFrame:
    """Trim spaces from the group and account keys. Tabs are preserved, and contract references are not trimmed."""
    return lookup.withColumns({key: trim(key) for key in ACCOUNT_KEY})


def prepare_lookup(export: Export) -> DataFrame:
    """Trim the lookup keys and left join active business units by name, repeating a row for each matching unit."""
    active_units = export.units.filter(is_active()).select(
        *export.scope, unit_key(), "unit_sequence"
    )
    lookup = with_trimmed_keys(export.lookup).select("*", unit_key())
    return lookup.join(active_units, [*export.scope, "unit_key"], "left").drop(
        "unit_key"
    )


def reject_reason() -> Column:
    """Derive the reject reason from the ``has_entry`` and ``has_group`` flags; null if the row is not a reject."""
    return (
        when(~is_reject(), None)
        .when(col("has_entry"), "unnamed_entry")
        .when(col("has_group"), "unknown_account")
        .otherwise("unknown_group")
    )


class GroupLookup:
    """Enriches an export's contracts from its group lookup table.

    Duplicate entries are collapsed into a count, and the fallback joins one aggregated row per group.
    Lookup duplicates therefore increase a contract's ``copies`` instead of causing join fan-out.
    """

    def __init__(self, export: Export) -> None:
        self._account = [*export.scope, *ACCOUNT_KEY]
        self._group = [*export.scope, "group_no"]
        self._sample = export.contract_sample
        self._row_sample = export.lookup_sample
        self.rows = prepare_lookup(export)

    def match(self, contracts: DataFrame) -> DataFrame:
        """Left join the lookup attributes on group and account, adding ``has_entry`` and ``copies``."""
        columns = [*self._account, *LOOKUP_ATTRIBUTES]
        entry_sample = KeySample(
            self.rows.select(*columns), LOOKUP_ATTRIBUTES, distinct=True
        )
        entries = collapse_duplicates(
            self._row_sample.gathered(self.rows, self._account), columns
        )
        enriched = outer_join(
            contracts, entries, self._account, self._sample, entry_sample
        )
        return enriched.withColumns(
            {
                "has_entry": col(COPIES_COLUMN).isNotNull(),
                COPIES_COLUMN: coalesce(COPIES_COLUMN, lit(1)),
            }
        )

    def group_sizes(self) -> DataFrame:
        """Count the prepared lookup rows per group as ``lookup_rows``."""
        return self.rows.groupBy(*self._group).agg(count("*").alias("lookup_rows"))

    def with_group_size(self, contracts: DataFrame) -> DataFrame:
        """Add the ``lookup_rows`` count for each row's group, or 0 for an unknown group."""
        return lookup_join(
            contracts, self.group_sizes(), self._group, self._sample
        ).fillna({"lookup_rows": 0})

    def with_reject_reason(self, enriched: DataFrame) -> DataFrame:
        """Add a ``reason`` column explaining why each reject has no group name."""
        flagged = mark_matches(
            enriched, self.rows, self._group, "has_group", self._sample
        )
        return flagged.withColumn("reason", reject_reason()).drop("has_group")

    def repeat_rejects(self, enriched: DataFrame) -> DataFrame:
        """Apply the classic fallback: repeat each reject per lookup row in its group, or drop it if there are none."""
        multiplier = when(is_reject(), col("lookup_rows")).otherwise(1)
        repeated = self._for_rejects(enriched, self.with_group_size).withColumn(
            COPIES_COLUMN, col(COPIES_COLUMN) * multiplier
        )
        return repeated.filter(col(COPIES_COLUMN) > 0).drop("lookup_rows")

    def fill_rejects(self, enriched: DataFrame) -> DataFrame:
        """Apply the corrected fallback: fill all of a reject's lookup attributes from its group's first named entry.

        Entries are ordered by account, then by attributes, nulls last. Rows with no named entry remain rejects.
        """
        sort_keys = []
        for name in ("account_no", *LOOKUP_ATTRIBUTES):
            sort_keys += [col(name).isNull().alias(f"no_{name}"), col(name)]
        fallbacks = (
            self.rows.filter(~is_reject())
            .groupBy(*self._group)
            .agg(F.min(struct(*sort_keys)).alias("donor"))
        )
        fallback = col("donor")
        use_fallback = is_reject() & fallback.isNotNull()
        filled_columns = {
            name: when(use_fallback, fallback[name]).otherwise(col(name))
            for name in LOOKUP_ATTRIBUTES
        }
        joined = self._for_rejects(
            enriched, lambda df: lookup_join(df, fallbacks, self._group, self._sample)
        )
        return joined.withColumns(filled_columns).drop("donor")

    def _for_rejects(
        self, enriched: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a join that only rejects need. If it requires a shuffle, the other rows bypass it."""
        if is_broadcastable(self.rows):
            return join_fn(enriched)
        # Prevent predicate pushdown below the exact-match join, so that both branches reuse its shuffle.
        df = with_columns_computed_once(
            enriched.withColumnRenamed("group_name", "_name"),
            {"group_name": col("_name")},
        )
        rejected = df.filter(is_reject())
        matched = df.filter(~is_reject())
        return (
            join_fn(rejected)
            .unionByName(matched, allowMissingColumns=True)
            .drop("_name")
        )


def prepared_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the stored lookup with trimmed keys and active business units, using the export headers."""
    column_by_header = INPUT_COLUMNS["group_lookup"] | INPUT_COLUMNS["master_orgs"]
    columns = [
        col(column_by_header[header]).alias(header) for header in PREPARED_HEADERS
    ]
    return prepare_lookup(read_stored_export(spark, table_dir)).select(*columns)
