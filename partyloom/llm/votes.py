"""SimHash of an array of words using only built-in Spark functions.

Each word's hash casts a weighted vote on each of the 64 bits. One column per bit would need 64 sums per word, so
several counters are packed into each integer. Short chunks of words are summed in unrolled expressions with eight
counters per integer, and only the chunk totals are aggregated, with four counters per integer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, shiftright

from partyloom.operators.once import with_columns_computed_once

MAX_WEIGHT = 15
# Longer chunks make the generated method too large for the JVM to compile. Longer parts overflow the counters.
_RUN_WORDS, PART_WORDS = 6, 2040
_EVERY_8TH_BIT = 0x0101010101010101
_EVERY_16TH_BIT = 0x0001000100010001


def word_simhashes(df: DataFrame, words: Column, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and the SimHash ``fingerprint`` of ``words`` for each row that has a non-empty word.

    Words are weighted by byte length, capped at ``MAX_WEIGHT``. A bit is set if the words whose ``xxhash64`` has it
    carry over half the weight. Arrays longer than ``PART_WORDS`` are split into roughly equal parts, one row per part.
    """
    chunks = with_columns_computed_once(
        df.withColumn("row", monotonically_increasing_id()), {"words": words}
    )
    chunks = chunks.select(
        *keys,
        "row",
        "words",
        expr(f"explode(sequence(0, size(words) - 1, {_RUN_WORDS})) AS at"),
    )
    part = f"at * ((size(words) - 1) DIV {PART_WORDS} + 1) DIV size(words) AS part"

    offsets = range(_RUN_WORDS)
    chunks = chunks.selectExpr(
        "*", part, *(f"coalesce(get(words, at + {n}), '') AS word_{n}" for n in offsets)
    )
    hashes = [f"xxhash64(word_{n}) AS hash_{n}" for n in offsets]
    weights = [
        f"CAST(least(octet_length(word_{n}), {MAX_WEIGHT}) AS BIGINT) AS weight_{n}"
        for n in offsets
    ]
    terms = {"weight": [f"weight_{n}" for n in offsets]}
    for bit in range(8):
        terms[f"votes_{bit}"] = [
            f"(shiftright(hash_{n}, {bit}) & {_EVERY_8TH_BIT}) * weight_{n}"
            for n in offsets
        ]
    votes = [f"{' + '.join(exprs)} AS {name}" for name, exprs in terms.items()]
    chunks = chunks.selectExpr("*", *hashes, *weights).selectExpr("*", *votes)

    widened = [
        shiftright(f"votes_{bit % 8}", bit & 8).bitwiseAND(255 * _EVERY_16TH_BIT)
        for bit in range(16)
    ]
    sums = [
        F.sum(counters).alias(f"votes_{bit}") for bit, counters in enumerate(widened)
    ]
    parts = chunks.groupBy(*keys, "row", "part").agg(
        F.sum("weight").alias("weight"), *sums
    )
    # With this bias added, a counter reaches 2**14 if and only if it holds more than half the weight.
    bias = f"({2**14 - 1} - shiftright(weight, 1)) * {_EVERY_16TH_BIT} AS top_up"
    bits = [
        f"shiftleft(shiftright(votes_{bit} + top_up, 14) & {_EVERY_16TH_BIT}, {bit})"
        for bit in range(16)
    ]
    return (
        parts.filter("weight > 0")
        .selectExpr("*", bias)
        .selectExpr(*keys, " | ".join(bits) + " AS fingerprint")
    )
