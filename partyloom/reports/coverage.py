"""Contract coverage of accounts over time. A *term* is a contract row that passes validation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    date_sub,
    explode,
    getbit,
    greatest,
    least,
    lit,
    month,
    nullif,
    sequence,
    stack,
    unix_date,
    when,
    year,
)

from partyloom.functions.totals import total
from partyloom.jobs.contracts import select_valid_terms
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, lookup_join
from partyloom.plans.lookup import with_trimmed_keys
from partyloom.schema import ACCOUNT_KEY, CONTRACT_KEY
from partyloom.sources.export import Export
from partyloom.sources.tables import EXPORT_TIME, read_stored_export
from partyloom.storage.scratch import materialize

# The first month of the reporting period.
FIRST_MONTH = date(2010, 1, 1)
# Sentinel epoch day for open-ended terms, later than any real date.
_OPEN_END_MONTH = 1 << 30
# The number of months encoded in one 64-bit mask.
_MONTHS_PER_MASK = 60


def merge_spans(contracts: DataFrame) -> DataFrame:
    """Merge each account's overlapping or adjacent terms into spans with contract counts. An open end is null."""
    last_day = coalesce(unix_date("end_day"), lit(_OPEN_END_MONTH)).alias("last_day")
    terms = materialize(
        select_valid_terms(contracts).select(
            *ACCOUNT_KEY, *CONTRACT_KEY, "start_day", last_day
        ),
        "terms",
    )
    # Pre-aggregate to one row per start day to bound the window partition size, even for the largest account.
    starts = terms.groupBy(*ACCOUNT_KEY, "start_day").agg(
        F.max("last_day").alias("last_day")
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("start_day")
    covered_until = F.max("last_day").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(unix_date("start_day") <= covered_until + 1, None).otherwise(
        col("start_day")
    )
    starts = starts.withColumn("opening_day", new_span_start).select(
        *ACCOUNT_KEY,
        "start_day",
        F.max("opening_day").over(account_window).alias("span_start")
    )
    return (
        inner_join(
            terms,
            starts,
            [*ACCOUNT_KEY, "start_day"],
            KeySample(terms, ["contract_id"]),
        )
        .groupBy(*ACCOUNT_KEY, "span_start")
        .agg(
            date_from_unix_date(nullif(F.max("last_day"), lit(_OPEN_END_MONTH))).alias(
                "span_end"
            ),
            count_distinct(*CONTRACT_KEY).alias("contract_count"),
        )
    )


def count_in_force(export: Export, first_month: date, last_month: date) -> DataFrame:
    """Count the distinct contracts and groups in force on the first day of each month, by market segment.

    Months are encoded as bitmasks to avoid exploding each term into one row per month. The masks of a
    contract or group are combined with bitwise OR, so overlapping terms are not double-counted.
    """
    origin = lit(first_month.replace(day=1))
    max_offset = _month_offset(lit(last_month), origin)
    segments = aggregate_by(
        with_trimmed_keys(export.lookup),
        ACCOUNT_KEY,
        F.min("market_segment").alias("market_segment"),
    )
    terms = lookup_join(
        select_valid_terms(export.contracts),
        segments,
        ACCOUNT_KEY,
        export.contract_sample,
    ).withColumns(
        {
            "first": greatest(
                _month_offset(date_sub("start_day", 1), origin) + 1, lit(0)
            ),
            "last": least(_month_offset(col("end_day"), origin), max_offset),
        }
    )
    stacked_keys = stack(
        lit(2), lit(True), *CONTRACT_KEY, lit(False), col("group_no"), lit("")
    )
    masks = (
        _with_month_masks(terms)
        .select(
            "market_segment",
            "base",
            "mask",
            stacked_keys.alias("is_contract", "key_1", "key_2"),
        )
        .groupBy("market_segment", "base", "is_contract", "key_1", "key_2")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("market_segment", "base", "is_contract", "mask")
        .count()
    )
    return (
        masks.withColumn("bit", explode(lit(list(range(_MONTHS_PER_MASK)))))
        .filter(getbit("mask", "bit") == 1)
        .groupBy(
            add_months(origin, col("base") + col("bit")).alias("month_start"),
            "market_segment",
        )
        .agg(
            total("count", col("is_contract")).alias("contract_count"),
            total("count", ~col("is_contract")).alias("group_count"),
        )
    )


def account_coverage_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge each account's contracts in a stored export into continuous coverage spans."""
    return merge_spans(read_stored_export(spark, table_dir).contracts)


def contracts_in_force_monthly(
    spark: SparkSession,
    table_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = EXPORT_TIME.date(),
) -> DataFrame:
    """Count a stored export's contracts and groups in force at the start of each month, by market segment."""
    return count_in_force(read_stored_export(spark, table_dir), first_month, last_month)


def _month_offset(day: Column, origin: Column) -> Column:
    return (year(day) - year(origin)) * 12 + month(day) - month(origin)


def _with_month_masks(terms: DataFrame) -> DataFrame:
    """Encode months ``first`` through ``last`` as rows of ``base`` and ``mask``, where bit i represents month base + i."""
    first = col("first")
    last = col("last")
    base = col("base")
    bases = sequence(first - first % _MONTHS_PER_MASK, last, lit(_MONTHS_PER_MASK))
    first_bit = greatest(first - base, lit(0))
    end_bit = least(last + 1 - base, lit(_MONTHS_PER_MASK))
    mask = _power_of_two(end_bit) - _power_of_two(first_bit)
    return (
        terms.filter(first <= last)
        .withColumn("base", explode(bases))
        .withColumn("mask", mask)
    )


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)
