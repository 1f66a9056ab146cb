"""Skew-resistant window operations over each key's time-ordered rows.

A window partitioned only by key sorts all rows of a hot key in a single task. These operations split the
timeline into blocks and process each independently, combining only the boundary rows across a key's
blocks. Positions are in milliseconds and must be unique within a key, so block size and block count are
bounded by the time range, regardless of the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    length,
    shiftright,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from partyloom.operators.grouping import aggregate_by
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import lookup_join, mark_matches
from partyloom.storage.scratch import materialize

# A block spans 2**22 milliseconds, about 70 minutes.
_BLOCK_BITS = 22
# Added to epoch milliseconds so that every timestamp from year 1 onwards is positive.
_TICK_OFFSET = 1 << 46
_WINDOW_COUNT_THRESHOLD = 32


def with_previous(
    df: DataFrame, keys: Sequence[str], position: Column, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` by ``position``, or null for each key's first row."""
    block_window = _window_by_key(keys, col("_block")).orderBy("_position")
    is_boundary = col("_is_first") | col("_is_last")
    boundary_window = _window_by_key(keys, when(~is_boundary, col("_block"))).orderBy(
        "_position"
    )
    block_columns = {
        name: lag(value).over(block_window),
        "_is_first": lag("_position").over(block_window).isNull(),
        "_is_last": lead("_position").over(block_window).isNull(),
    }
    return (
        _with_position_block(df, position)
        .withColumns(block_columns)
        .withColumn(
            name,
            when(col("_is_first"), lag(value).over(boundary_window)).otherwise(
                col(name)
            ),
        )
        .drop("_position", "_block", "_is_first", "_is_last")
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], position: Column, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with each key's running maximum of ``value`` by ``position``, excluding the current row."""
    block_partition = _window_by_key(keys, col("_block"))
    block_window = block_partition.orderBy("_position")
    boundary_window = _window_by_key(
        keys, when(~col("_is_last"), col("_block"))
    ).orderBy("_position")
    preceding_frame = (Window.unboundedPreceding, -1)
    block_columns = {
        name: F.max(value).over(block_window.rowsBetween(*preceding_frame)),
        "_is_last": lead("_position").over(block_window).isNull(),
    }
    # Compute the maximum of all earlier blocks on each block's last row, then propagate it to the rest of the block.
    prior_blocks_max = F.max(greatest(name, value)).over(
        boundary_window.rowsBetween(*preceding_frame)
    )
    propagated_max = first("_fetched").over(block_partition.orderBy(desc("_position")))
    return (
        _with_position_block(df, position)
        .withColumns(block_columns)
        .withColumn("_fetched", prior_blocks_max)
        .withColumn(name, greatest(name, propagated_max))
        .drop("_position", "_block", "_is_last", "_fetched")
    )


def with_covering_max(
    points: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add to each point the maximum ``value_column`` among its key's validity windows that contain ``time_column``.

    Windows run from ``valid_from`` to ``valid_to``, both inclusive. For keys with few windows, these are
    collected into an array and joined to the points. For other keys a range join would be quadratic,
    so a sweep-line algorithm is used instead. ``sample`` describes the keys of ``points``.
    """
    intervals = windows.filter(
        (col("valid_from") <= col("valid_to")) & col(value_column).isNotNull()
    ).select(
        *keys,
        _to_tick("valid_from").alias("low"),
        _to_tick("valid_to").alias("high"),
        col(value_column).alias("value")
    )
    intervals = materialize(intervals, "spans")
    hot_keys = materialize(
        intervals.groupBy(*keys).count().filter(col("count") > _WINDOW_COUNT_THRESHOLD),
        "crowded",
    )
    intervals = mark_matches(intervals, hot_keys, keys, "_crowded")
    interval_list = collect_list(when(~col("_crowded"), struct("low", "high", "value")))
    intervals_by_key = aggregate_by(
        intervals, [*keys, "_crowded"], interval_list.alias("_spans")
    )

    covering = F.filter(
        "_spans",
        lambda interval: col("_tick").between(interval["low"], interval["high"]),
    )
    points = lookup_join(
        points.withColumn("_tick", _to_tick(time_column)),
        intervals_by_key,
        keys,
        sample,
    )
    points = (
        points.withColumn(value_column, array_max(covering["value"]))
        .drop("_spans")
        .fillna({"_crowded": False})
    )
    if hot_keys.isEmpty():
        return points.drop("_tick", "_crowded")

    points = materialize(points, "points")
    hot_key_points = points.filter("_crowded").drop(value_column)
    ticks = hot_key_points.select(*keys, "_tick")
    max_by_tick = _sweep_covering_max(
        ticks.distinct(), intervals.filter("_crowded"), keys
    ).withColumnRenamed("value", value_column)
    hot_key_results = lookup_join(
        hot_key_points, max_by_tick, ticks.columns, KeySample(ticks)
    )
    return (
        points.filter(~col("_crowded"))
        .unionByName(hot_key_results)
        .drop("_tick", "_crowded")
    )


def _sweep_covering_max(
    ticks: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximum value of the intervals covering each tick, in time linear in ticks and intervals.

    As in an interval tree, each interval is split at the highest bit where its endpoints differ. The two parts
    lie in adjacent cells of 2**bit ticks and extend to their shared boundary. When a cell is swept towards
    that boundary, intervals open but never close, so the result is a running maximum.
    """
    intervals = intervals.withColumn(
        "bit", length(F.bin(col("low").bitwiseXOR(col("high")))) - 1
    )
    endpoints = intervals.select(
        *keys, "bit", explode(array("low", "high")).alias("_tick"), "value"
    )
    bits_by_key = intervals.groupBy(*keys).agg(collect_set("bit").alias("bits"))
    probes = lookup_join(ticks, bits_by_key, keys).select(
        *keys, explode("bits").alias("bit"), "_tick"
    )
    events = endpoints.unionByName(probes, allowMissingColumns=True).withColumn(
        "cell", expr("shiftright(_tick, bit)")
    )
    events = aggregate_by(
        events, [*keys, "bit", "cell", "_tick"], F.max("value").alias("value")
    )
    sweep_position = when(col("cell").bitwiseAND(1) == 0, col("_tick")).otherwise(
        -col("_tick")
    )
    running_max = with_preceding_max(
        events, [*keys, "bit", "cell"], sweep_position, col("value"), "earlier"
    )
    return aggregate_by(
        running_max,
        [*keys, "_tick"],
        F.max(greatest("value", "earlier")).alias("value"),
    )


def _to_tick(time_column: str) -> Column:
    return unix_millis(time_column) + _TICK_OFFSET


def _window_by_key(keys: Sequence[str], subpartition: Column) -> WindowSpec:
    """Partition by ``keys`` and ``subpartition``. The leading hash speeds up the sort, as in ``aggregate_by``."""
    return Window.partitionBy(xxhash64(*keys, subpartition), *keys, subpartition)


def _with_position_block(df: DataFrame, position: Column) -> DataFrame:
    return df.withColumns(
        {"_position": position, "_block": shiftright(position, _BLOCK_BITS)}
    )
