"""Tests comparing timeline operators with brute force for rows within a block, at block boundaries and far apart."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col

from partyloom.operators.timeline import (
    with_covering_max,
    with_preceding_max,
    with_previous,
)
from tests.support import assert_same_rows, collect_multiset

BLOCK_SIZE = 1 << 22
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def random_position(rng: random.Random) -> int:
    return rng.choice(
        [-1_000_000, -2, -1, 0, 1, 2, 7, 400_000]
    ) * BLOCK_SIZE + rng.randrange(-6, 6)


def test_previous_value_and_preceding_max_match_brute_force(spark):
    rng = random.Random(1)
    sizes = {"hot": 200, "few": 5, "one": 1, None: 9}
    timelines = {
        key: sorted(
            {
                random_position(rng): rng.choice([None, *range(900)[::30]])
                for _ in range(size)
            }.items()
        )
        for key, size in sizes.items()
    }
    expected = Counter()
    for key, timeline in timelines.items():
        for index, (position, value) in enumerate(timeline):
            preceding = [preceding_value for _, preceding_value in timeline[:index]]
            preceding_max = max((x for x in preceding if x is not None), default=None)
            expected[
                key,
                position,
                value,
                preceding[-1] if preceding else None,
                preceding_max,
            ] += 1

    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, at bigint, value int"
    )
    df = with_previous(df, ["key"], col("at"), col("value"), "previous")
    assert_same_rows(
        collect_multiset(
            with_preceding_max(df, ["key"], col("at"), col("value"), "greatest")
        ),
        expected,
    )


def test_covering_max_matches_brute_force_for_keys_with_few_or_many_windows(spark):
    rng = random.Random(2)

    def make_timestamp() -> datetime:
        return EPOCH + timedelta(milliseconds=random_position(rng))

    def make_window(key: str | None) -> tuple:
        start = make_timestamp()
        end = rng.choice(
            [
                make_timestamp(),
                start,
                start + timedelta(milliseconds=rng.randrange(5)),
                None,
            ]
        )
        # Give long windows low values so that they do not mask the short ones.
        is_long = end is not None and end - start > timedelta(seconds=1)
        return key, start, end, rng.choice([None, *range(100 if is_long else 1000)])

    windows = [
        make_window(key)
        for key, size in {"hot": 300, "warm": 90, "few": 12, None: 70}.items()
        for _ in range(size)
    ]
    points = [
        (key, make_timestamp())
        for key in ("hot", "warm", "few", "none", None)
        for _ in range(250)
    ]
    expected = Counter()
    for key, timestamp in points:
        key_windows = [
            window for window in windows if window[0] == key and None not in window
        ]
        covering_values = [
            value for _, start, end, value in key_windows if start <= timestamp <= end
        ]
        expected[
            key, timestamp.replace(tzinfo=None), max(covering_values, default=None)
        ] += 1

    result_df = with_covering_max(
        spark.createDataFrame(points, "key string, at timestamp"),
        spark.createDataFrame(
            windows, "key string, valid_from timestamp, valid_to timestamp, name int"
        ),
        ["key"],
        "at",
        "name",
    )
    assert_same_rows(collect_multiset(result_df), expected)
