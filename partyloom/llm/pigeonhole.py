"""Join keys for 64-bit fingerprints, based on Manku, Jain and Das Sarma, "Detecting Near-Duplicates" (2007).

When split into ``radius + k`` blocks, two fingerprints within Hamming distance ``radius`` match on at least ``k``
blocks, so one join key per combination of ``k`` blocks finds every such pair. A larger ``k`` means more keys and
smaller buckets; it affects performance only, not which matches are found.
"""

from itertools import combinations
from math import comb

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, xxhash64


def block_masks(radius: int, n_rows: int, row_cost: float) -> list[int]:
    """Return the cheapest set of join key bitmasks for ``n_rows``, where shuffling a row costs ``row_cost`` comparisons."""
    if not 0 <= radius <= 16:
        raise ValueError("the radius must be between 0 and 16 bits")

    def estimate_cost(blocks_per_key: int) -> float:
        return comb(radius + blocks_per_key, radius) * (
            row_cost + n_rows / 2 ** (64 * blocks_per_key / (radius + blocks_per_key))
        )

    blocks_per_key = min(range(1, 9), key=estimate_cost)
    n_blocks = radius + blocks_per_key
    blocks = [
        (1 << 64 * (i + 1) // n_blocks) - (1 << 64 * i // n_blocks)
        for i in range(n_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]


def explode_buckets(fingerprint_col: str, masks: list[int]) -> Column:
    """Explode a fingerprint into one ``bucket`` per mask. Hash collisions between different keys are harmless."""
    signed_masks = [mask - (mask >> 63 << 64) for mask in masks]
    keys = [
        xxhash64(lit(i), col(fingerprint_col).bitwiseAND(mask))
        for i, mask in enumerate(signed_masks)
    ]
    return explode(array(*keys)).alias("bucket")
