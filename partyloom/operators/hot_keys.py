"""Detect hot keys: skewed key values with too many rows for a single task."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    floor,
    isnull,
    spark_partition_id,
    xxhash64,
)

from partyloom.storage.scratch import materialize_for

# A table whose sources are smaller than this fits in a single task and is not worth sampling.
MIN_BYTES = 16 << 20
SAMPLE_FRACTION = 0.001
# Target rows per salt bucket; a key that fills two buckets is hot. Buckets grow only if the table would need more
# than MAX_SALT_BUCKETS, which exceeds a stage's task count. This caps the number of hot keys at MAX_SALT_BUCKETS / 2.
ROWS_PER_PART = 50_000
MAX_SALT_BUCKETS = 1 << 20


class KeySample:
    """A small, lazily computed sample of a table's keys, shared by all joins on that table.

    ``salt_columns`` names columns that vary among the rows of a hot key. With ``distinct``, duplicate rows
    count once, which suits a table that is deduplicated before it is joined.
    The sample affects only how rows are partitioned, never the result of a join.
    """

    def __init__(
        self,
        all_keys: DataFrame,
        salt_columns: Sequence[str] = (),
        distinct: bool = False,
    ) -> None:
        self.all_keys = all_keys
        self._spread_by = tuple(salt_columns)
        self._distinct = distinct
        self._found: dict[tuple[str, ...], list[Row]] = {}

    def hot_keys(self, keys: Sequence[str], with_nulls: bool = False) -> dict[int, int]:
        """Map the ``xxhash64`` of each hot value of ``keys`` to its number of salt buckets."""
        return {
            key.hash: key.parts
            for key in self._hot(*keys)
            if with_nulls or not key.has_null
        }

    def gathered(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition ``df`` by ``keys``, or return it unchanged if any key is hot.

        After repartitioning, aggregates and windows over ``keys`` or a superset of them share one shuffle.
        """
        return df if self.hot_keys(keys, with_nulls=True) else df.repartition(*keys)

    def salt(self, keys: Sequence[str], columns: Sequence[str]) -> Column:
        """Build a salt expression for a DataFrame with the given ``columns``.

        The salt is a hash of the row's values. The partition ID is included only if those values are also
        skewed, as with heavily duplicated rows. Both inputs are stable across task retries.
        """
        salt_columns = [
            name for name in self._spread_by if name in columns and name not in keys
        ]
        partition_salt = (
            [spark_partition_id()] if self._hot(*keys, *salt_columns) else []
        )
        return F.hash(*salt_columns, *partition_salt)

    def _hot(self, *keys: str) -> list[Row]:
        if self._sample is None:
            return []
        if keys not in self._found:
            has_null = array_contains(array(*map(isnull, keys)), True).alias("has_null")
            num_buckets = floor(
                count("*")
                / max(
                    SAMPLE_FRACTION * ROWS_PER_PART,
                    self._sample_rows / MAX_SALT_BUCKETS,
                )
            )
            key_stats = self._sample.groupBy(
                xxhash64(*keys).alias("hash"), has_null
            ).agg(num_buckets.alias("parts"))
            self._found[keys] = key_stats.filter(col("parts") > 1).collect()
        return self._found[keys]

    @cached_property
    def _sample_rows(self) -> int:
        return self._sample.count()

    @cached_property
    def _sample(self) -> DataFrame | None:
        if not is_large(self.all_keys):
            return None
        sample = self.all_keys.sample(SAMPLE_FRACTION, seed=0)
        return materialize_for(
            self,
            sample.distinct() if self._distinct else sample.hint("rebalance"),
            "sample",
        )


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` may be too large for a single task and should be sampled for hot keys."""
    return estimate_source_bytes(df) >= MIN_BYTES


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df``. Spark treats a source of unknown size as very large."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
