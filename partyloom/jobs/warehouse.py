"""Load parties, accounts and contract roles into a star schema, with surrogate keys that are stable across loads."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from partyloom.changes.versions import keep_latest
from partyloom.jobs.contracts import TERM_COLUMNS, select_valid_terms
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, lookup_join
from partyloom.plans.lookup import with_trimmed_keys
from partyloom.schema import ACCOUNT_KEY, CONTRACT_KEY, ORG_KEY
from partyloom.sources.export import Export
from partyloom.sources.keyed_table import KeyedTable
from partyloom.sources.tables import read_stored_export
from partyloom.storage.folders import join_path
from partyloom.storage.scratch import new_scratch_path, temporary_tables
from partyloom.storage.sinks import replace_table

# Surrogate key of the unknown member, used for facts with no dimension match. Its other columns are all null.
UNKNOWN_KEY = 0
# Approximate rows per hash bucket when assigning keys to new members. Each bucket is numbered by a single task.
_LOT_ROWS = 1_000_000


class Dimension:
    """A Type 1 dimension whose members keep their surrogate ``key``, even after they disappear from the source."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, natural_key: Sequence[str]
    ) -> None:
        self._table = KeyedTable(spark, path, natural_key)
        self._key = key
        self._natural_key = list(natural_key)

    def update(self, members: DataFrame) -> None:
        """Upsert new and changed ``members`` in a single merge. The input must already be deduplicated."""
        key = col(self._key)
        if not self._table.exists():
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in members.schema
            ]
            unknown_member = members.sparkSession.range(
                UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
            ).toDF(self._key)
            self._table.replace(unknown_member.select(key, *null_columns))
        existing = self._table.read()
        values = struct(*members.columns)
        joined = members.join(
            existing.select(*self._natural_key, key, values.alias("held")),
            self._natural_key,
            "left",
        )
        with temporary_tables(members.sparkSession) as materialize_temp:
            changed = materialize_temp(
                joined.filter(~values.eqNullSafe(col("held"))).select(
                    key, *members.columns
                )
            )
            new_members = _assign_surrogate_keys(
                changed.filter(key.isNull()),
                self._key,
                self._natural_key,
                existing.agg(F.max(key)).first()[0],
            )
            self._table.merge(changed.filter(key.isNotNull()).union(new_members))

    def read(self) -> DataFrame:
        """Return all members, including the unknown member."""
        return self._table.read()

    def with_key(self, facts: DataFrame, sample: KeySample) -> DataFrame:
        """Add the surrogate key to ``facts`` by natural key lookup, using ``UNKNOWN_KEY`` for unmatched rows."""
        key_lookup = self.read().select(*self._natural_key, self._key)
        return lookup_join(facts, key_lookup, self._natural_key, sample).fillna(
            {self._key: UNKNOWN_KEY}
        )


class Warehouse:
    """The ``parties`` and ``accounts`` dimensions and the ``roles`` fact table, stored under one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.parties = Dimension(spark, join_path(path, "parties"), "party_sk", ORG_KEY)
        self.accounts = Dimension(
            spark, join_path(path, "accounts"), "account_sk", ACCOUNT_KEY
        )
        self._facts = join_path(path, "roles")

    def load(self, export: Export) -> DataFrame:
        """Upsert both dimensions, then overwrite and return the facts: each distinct role in a valid contract.

        The load is idempotent, so an interrupted load can be completed by rerunning it.
        """
        self.parties.update(keep_latest(export.organizations))
        self.accounts.update(
            with_trimmed_keys(export.lookup).select(*ACCOUNT_KEY).dropna().distinct()
        )
        roles = export.roles.distinct()
        terms = select_valid_terms(export.contracts).distinct()
        roles = self.parties.with_key(roles, export.role_sample)
        terms = self.accounts.with_key(terms, export.contract_sample)
        facts = inner_join(
            roles, terms, CONTRACT_KEY, export.role_sample, export.contract_sample
        )
        return replace_table(
            facts.select(
                *ORG_KEY, "role_code", *TERM_COLUMNS, "party_sk", "account_sk"
            ),
            self._facts,
        )


def party_warehouse_load(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a stored export into the warehouse in ``output_dir``, and return the fact table."""
    return Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse")).load(
        read_stored_export(spark, table_dir)
    )


def _assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], last: int
) -> DataFrame:
    """Assign consecutive ``key`` values starting at ``last + 1``. ``df`` must already be materialized."""
    num_buckets = df.count() // _LOT_ROWS + 1
    bucket = pmod(F.hash(*order_by), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    offsets = lit(
        list(
            accumulate(
                (bucket_sizes.get(bucket_id, 0) for bucket_id in range(num_buckets)),
                initial=last,
            )
        )
    )
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*order_by))
    return df.withColumn(key, offsets[bucket].cast("bigint") + row_number)
