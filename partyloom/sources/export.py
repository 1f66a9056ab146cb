"""Source-independent access to an export's seven input tables, with canonical column names."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from partyloom.functions.keys import split_reference
from partyloom.functions.text import empty_as_null
from partyloom.operators.hot_keys import KeySample, is_large
from partyloom.schema import ACCOUNT_KEY, CONTRACT_KEY, INPUT_COLUMNS, ORG_KEY
from partyloom.storage.scratch import Materializer


class ExportError(ValueError):
    """Raised when an export's manifest has too few lines, or a path or required column is missing."""


def select_required_columns(raw_df: DataFrame, input_name: str) -> DataFrame:
    """Select an input's required columns as strings with lowercase names, ignoring source case and order."""
    columns_by_lower_name = {
        column.lower(): column for column in reversed(raw_df.columns)
    }
    headers = INPUT_COLUMNS[input_name]
    missing = [header for header in headers if header not in columns_by_lower_name]
    if missing:
        raise ExportError(f"input {input_name} lacks the columns {', '.join(missing)}")
    return raw_df.selectExpr(
        *(
            f"CAST(`{columns_by_lower_name[header]}` AS STRING) AS {header}"
            for header in headers
        )
    )


def conform(raw_df: DataFrame, input_name: str) -> DataFrame:
    """Select an input's required columns and rename them to their canonical names."""
    return select_required_columns(raw_df, input_name).toDF(
        *INPUT_COLUMNS[input_name].values()
    )


def conform_updates(raw_df: DataFrame) -> DataFrame:
    """Rename the columns of the organization change feed to their canonical names."""
    return raw_df.withColumnsRenamed(INPUT_COLUMNS["organizations"])


class Export:
    """The seven conformed inputs, each loaded lazily by ``load(input_name)``.

    Multiple exports can be processed together. ``scope`` then lists the columns, present in all seven
    tables, that identify each export; the party master includes them in every join key.
    """

    def __init__(
        self, load: Callable[[str], DataFrame], scope: Sequence[str] = ()
    ) -> None:
        self.table = cache(load)
        self.scope = tuple(scope)

    @property
    def organizations(self) -> DataFrame:
        return self.table("organizations")

    @property
    def roles(self) -> DataFrame:
        return self.table("party_roles")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contract_stubs")

    @property
    def codes(self) -> DataFrame:
        return self.table("domain_codes")

    @property
    def contacts(self) -> DataFrame:
        return self.table("contacts")

    @property
    def lookup(self) -> DataFrame:
        return self.table("group_lookup")

    @property
    def units(self) -> DataFrame:
        return self.table("master_orgs")

    @cached_property
    def org_sample(self) -> KeySample:
        """Sample used by joins to detect hot keys in the organizations table."""
        return KeySample(self.organizations.select(*self.scope, *ORG_KEY))

    @cached_property
    def role_sample(self) -> KeySample:
        """Sample used by joins to detect hot organization and contract keys in the roles table."""
        return KeySample(
            self.roles.select(*self.scope, *ORG_KEY, *CONTRACT_KEY),
            ["org_id", "contract_id"],
        )

    @cached_property
    def contract_sample(self) -> KeySample:
        """Sample used by joins to detect hot contract, group and account keys in the contracts table."""
        contracts = self.contracts.withColumns(split_reference(col("reference_no")))
        return KeySample(
            contracts.select(*self.scope, *CONTRACT_KEY, *ACCOUNT_KEY), ["contract_id"]
        )

    @cached_property
    def lookup_sample(self) -> KeySample:
        """Sample used by joins to detect hot group and account keys in the lookup table."""
        return KeySample(
            self.lookup.select(
                *self.scope, *(trim(key).alias(key) for key in ACCOUNT_KEY)
            )
        )

    def replacing(self, **tables: DataFrame) -> "Export":
        """Return a copy with the named inputs replaced by the given conformed DataFrames."""
        return Export(
            lambda name: tables[name] if name in tables else self.table(name),
            self.scope,
        )

    def with_roles(self, roles: DataFrame) -> "Export":
        """Return a copy with the given ``roles``, reusing the organization and contract samples."""
        export = self.replacing(party_roles=roles)
        export.org_sample, export.contract_sample = (
            self.org_sample,
            self.contract_sample,
        )
        return export

    def parsed_once(self, materialize: Materializer) -> "Export":
        """Return a copy that materializes each large input on first use.

        Joins rescan large inputs to detect hot keys. That is cheap for a table, but would parse text files twice.
        """

        def load(name: str) -> DataFrame:
            return (
                materialize(self.table(name))
                if is_large(self.table(name))
                else self.table(name)
            )

        return Export(load, self.scope)

    def without_empty_values(self) -> "Export":
        """Return a copy with empty strings converted to null, matching the CSV reader."""

        def load(name: str) -> DataFrame:
            df = self.table(name)
            data_columns = [
                column
                for column in df.columns
                if column in INPUT_COLUMNS[name].values()
            ]
            return df.withColumns(
                {column: empty_as_null(col(column)) for column in data_columns}
            )

        return Export(load, self.scope)
