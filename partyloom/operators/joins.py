"""Skew-aware equi-joins that distribute hot keys across tasks.

Given a ``sample`` of one side's keys, a join salts the hot keys: their rows are split into salt buckets on
that side and replicated to every bucket on the other. A key that is hot on both sides gets a combined salt,
with one value per pair of buckets. If the samples show no hot keys, a plain Spark join is used, which can
reuse the partitioning of a side that is bucketed or was just aggregated.

Without a sample, skew is left to adaptive query execution (AQE). AQE splits a partition only if both sides come
directly from a shuffle and nothing downstream relies on the join's partitioning, so it silently has no effect
next to an aggregate on the same key. These joins therefore add a hash of the key as an extra join key, which
forces dedicated shuffles.

Only the bounded list of hot keys has a broadcast hint. Otherwise Spark decides whether to broadcast by size.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from partyloom.operators.hot_keys import (
    MAX_SALT_BUCKETS,
    KeySample,
    estimate_source_bytes,
)

_KEY_HASH, _CELL = "_key_hash", "_cell"


def inner_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sample: KeySample | None = None,
    right_sample: KeySample | None = None,
) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys."""
    return _skew_join(left, right, keys, "inner", sample, right_sample)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sample: KeySample | None = None,
) -> DataFrame:
    """Left outer join to a DataFrame with few rows per key, such as an aggregate."""
    return _skew_join(left, right, keys, "left", sample)


def outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sample: KeySample | None,
    right_sample: KeySample,
) -> DataFrame:
    """Left outer join where ``right`` may also have hot keys. ``right_sample`` must be built from exactly its keys.

    The nullable side of an outer join cannot be split, so if it has hot keys, an anti join finds the unmatched rows.
    """
    if not right_sample.hot_keys(keys):
        return lookup_join(left, right, keys, sample)
    unmatched = anti_join(left, right_sample.all_keys, keys, sample)
    return inner_join(left, right, keys, sample, right_sample).unionByName(
        unmatched, allowMissingColumns=True
    )


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sample: KeySample | None = None,
) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return _skew_join(left, right.select(*keys).distinct(), keys, "left_semi", sample)


def anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sample: KeySample | None = None,
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, including those with a null in the join key."""
    return _skew_join(left, right.select(*keys).distinct(), keys, "left_anti", sample)


def mark_matches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` to ``left`` indicating whether the row's join key exists in ``right``."""
    right_keys = right.select(*keys).distinct().withColumn(flag_column, lit(True))
    return lookup_join(left, right_keys, keys, sample).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], sample: KeySample
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot-key and hot-key rows. The latter is ``None`` if ``sample`` shows no hot keys."""
    hot_keys = sample.hot_keys(keys, with_nulls=True)
    if not hot_keys:
        return df, None
    flagged = _with_salt_bucket_count(df, keys, hot_keys)
    return flagged.filter("_parts IS NULL").drop("_parts"), flagged.filter(
        "_parts IS NOT NULL"
    ).drop("_parts")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized ``df`` is within the auto-broadcast threshold, so a join to it needs no sample."""
    return (
        estimate_source_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    sample: KeySample | None,
    right_sample: KeySample | None = None,
) -> DataFrame:
    left_hot_keys = (
        sample.hot_keys(keys, with_nulls=how in ("left", "left_anti")) if sample else {}
    )
    right_hot_keys = right_sample.hot_keys(keys) if right_sample else {}
    if sample and not left_hot_keys and not right_hot_keys:
        return left.join(right, list(keys), how)

    if not left_hot_keys and not right_hot_keys:
        key_hash = F.hash(*keys).cast("bigint")
        left, right = left.withColumn(_KEY_HASH, key_hash), right.withColumn(
            _KEY_HASH, key_hash
        )
        return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)

    # The combined salt is zero for all non-hot keys, so unlike a hash it adds almost nothing to the shuffle size.
    left, right = (df.withColumn(_CELL, lit(0)) for df in (left, right))
    if left_hot_keys:
        left, right = _salt_join_sides(
            left, right, keys, left_hot_keys, sample.salt(keys, left.columns), stride=1
        )
    if right_hot_keys:
        right, left = _salt_join_sides(
            right,
            left,
            keys,
            right_hot_keys,
            right_sample.salt(keys, right.columns),
            stride=MAX_SALT_BUCKETS,
        )
    return left.join(right, [*keys, _CELL], how).drop(_CELL)


def _salt_join_sides(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    salt: Column,
    stride: int,
) -> tuple[DataFrame, ...]:
    """Add a bucket to the combined salt: one bucket per ``skewed`` row, every bucket per ``replicated`` row."""
    num_buckets = coalesce("_parts", lit(1))
    # Spark treats pmod as nullable; without the coalesce it would evaluate it a second time for a null check.
    skewed = _with_salt_bucket_count(skewed, keys, hot_keys).withColumn(
        "_part", coalesce(pmod(salt, num_buckets), lit(0))
    )
    replicated = _with_salt_bucket_count(replicated, keys, hot_keys).withColumn(
        "_part", explode(sequence(lit(0), num_buckets - 1))
    )
    combined_salt = col(_CELL) + col("_part").cast("bigint") * stride
    return tuple(
        df.withColumn(_CELL, combined_salt).drop("_part", "_parts")
        for df in (skewed, replicated)
    )


def _with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int]
) -> DataFrame:
    """Add ``_parts``, the salt bucket count for each row's key, or null if the key is not in ``hot_keys``."""
    entries = from_json(lit(json.dumps(list(hot_keys.items()))), "array<array<bigint>>")
    hot_keys_df = df.sparkSession.tvf.explode(entries).selectExpr(
        "col[0] AS _hot", "CAST(col[1] AS INT) AS _parts"
    )
    return df.join(broadcast(hot_keys_df), xxhash64(*keys) == col("_hot"), "left").drop(
        "_hot"
    )
