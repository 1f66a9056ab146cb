"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact duplicates add no comparisons.
Distinct fingerprints are grouped into pigeonhole buckets and compared using bit slicing: 64 fingerprints occupy the
lanes of 64 words, one word per bit position, so each bitwise operation updates all 64 distances at once.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, struct

from partyloom.llm.arrays import concat_ranges, split_batches
from partyloom.llm.corpus import (
    NO_ID,
    document_key_columns,
    select_texts,
    sanitize_text,
)
from partyloom.llm.pigeonhole import block_masks, explode_buckets
from partyloom.llm.tiles import SpanningForest, Tiles, compare_in_tiles
from partyloom.operators.components import min_by_component
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import anti_join, inner_join, semi_join
from partyloom.storage.scratch import materialize, temporary_tables

SEED = 42
# Shuffling a fingerprint takes about as long as comparing it with this many others.
_ROW_COST = 1000
_BLOCKS_AT_ONCE = _HASHES_AT_ONCE = 8192
_ALL_LANES = np.uint64(2**64 - 1)


def compute_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, its ``document_key_columns``, and the 64-bit ``fingerprint`` of its full text.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. A text with fewer than ``shingle_size`` words is a single
    shingle; a null text or one with no words has fingerprint 0.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = [
                _compute_simhash(text, shingle_size)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = select_texts(docs).withColumns(document_key_columns(col("text")))
    return texts.mapInArrow(
        hash_batches, "doc_id bigint, id bigint, version bigint, fingerprint bigint"
    )


def near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the row's connected component.

    Documents are linked if their Hamming distance is at most ``radius``. The search is exact and returns one row per
    input row, including duplicates. Empty texts are duplicates of each other. Rows without an id are linked like any
    other; ``component_id`` is null only if no row in the component has an id.
    """
    component_id = nullif(col("first.id"), lit(NO_ID)).alias("component_id")
    return _with_canonical_document(docs, shingle_size, radius).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``near_duplicates`` component, with all columns unchanged."""
    key = struct(
        *(
            value.alias(name)
            for name, value in document_key_columns(sanitize_text()).items()
        )
    ).alias("key")
    keyed_docs = docs.select(struct("*").alias("row"), key)
    key_counts = (
        _with_canonical_document(docs, shingle_size, radius)
        .groupBy(struct("id", "version").alias("key"), "first")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("key != first OR count > 1"), "surplus"
    )
    repeated_canonical_keys = materialize(
        duplicate_keys.filter("key = first").select("key"), "repeated"
    )
    deduplicated_docs = semi_join(
        keyed_docs, repeated_canonical_keys, ["key"]
    ).dropDuplicates(["key"])
    return (
        anti_join(keyed_docs, duplicate_keys, ["key"])
        .unionByName(deduplicated_docs)
        .select("row.*")
    )


def _with_canonical_document(
    docs: DataFrame, shingle_size: int, radius: int
) -> DataFrame:
    """Return the ``compute_fingerprints`` rows with ``first``, the key of their component's canonical document."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_size), "fingerprints")
    with temporary_tables(docs.sparkSession) as materialize_temp:
        nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
        nodes = materialize_temp(
            nodes.agg(F.min(struct("id", "version")).alias("value"))
        )
        num_nodes = nodes.count()
        masks = block_masks(radius, num_nodes, _ROW_COST)
        bucket_members = nodes.select(
            "node",
            explode_buckets("node", masks),
            lit(None).cast("bigint").alias("clique"),
        )
        edges = compare_in_tiles(
            bucket_members,
            num_nodes * len(masks),
            lambda tiles: _links(tiles, radius),
            "node bigint, other bigint",
            materialize_temp,
        )
        canonical_keys = nodes.join(
            min_by_component(nodes, edges, materialize_temp), "node", "left"
        )
        canonical_keys = materialize(
            canonical_keys.selectExpr(
                "node AS fingerprint", "coalesce(least, value) AS first"
            ),
            "components",
        )
    return inner_join(
        fingerprints, canonical_keys, ["fingerprint"], KeySample(fingerprints, ["id"])
    )


def find_close_pairs(
    fingerprints: np.ndarray,
    queries: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row index in ``queries`` with the rows in its ``[start, end)`` range within Hamming distance ``radius``."""
    bits = _unpack_bits(
        np.append(fingerprints, np.zeros(-len(fingerprints) % 64, np.uint64))
    )
    bit_planes = np.packbits(
        np.ascontiguousarray(bits.T), axis=1, bitorder="little"
    ).view("<u8")
    block_counts = np.where(start < end, (end - 1) // 64 - start // 64 + 1, 0)
    query = np.repeat(queries, block_counts)
    block = concat_ranges(start // 64, block_counts)
    skip_low = np.maximum(np.repeat(start, block_counts) - 64 * block, 0).astype(
        np.uint64
    )
    skip_high = np.maximum(64 * block + 64 - np.repeat(end, block_counts), 0).astype(
        np.uint64
    )
    lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
    for offset in range(0, len(query), _BLOCKS_AT_ONCE):
        batch = slice(offset, offset + _BLOCKS_AT_ONCE)
        indices, match_masks = _filter_lanes_by_distance(
            bit_planes,
            fingerprints[query[batch]],
            block[batch],
            lane_masks[batch],
            radius,
        )
        match_rows, match_lanes = np.nonzero(_unpack_bits(match_masks))
        yield query[batch][indices[match_rows]], 64 * block[batch][
            indices[match_rows]
        ] + match_lanes


def _filter_lanes_by_distance(
    bit_planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``probe``/``block`` comparisons with any lane within ``radius``, and their lane masks.

    Distances accumulate in vertical counters, one word per binary digit. The counters are biased so that the first
    differing bit beyond the radius overflows the top digit, which clears that lane's mask bit.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(block), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    indices = np.arange(len(block))
    # Fingerprints in a bucket share contiguous runs of bits, so each pass reads bits strided across the whole word.
    for pass_index in range(8):
        for bit in range(pass_index, 64, 16):
            diff_a, diff_b = (
                bit_planes[pos].take(block) ^ (probe >> pos & 1) * _ALL_LANES
                for pos in (bit, bit + 8)
            )
            # Use a carry-save adder to accumulate two bit planes at once.
            half_sum = diff_a ^ diff_b
            counters[0], carry = (
                counters[0] ^ half_sum,
                diff_a & diff_b | counters[0] & half_sum,
            )
            for digit in range(1, width):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        indices, probe, block, lane_masks, *counters = (
            array[active] for array in (indices, probe, block, lane_masks, *counters)
        )
        if not active.size:
            break
    return indices, lane_masks


def _links(tiles: Tiles, radius: int) -> pa.Table:
    nodes = tiles.rows["node"].to_numpy()
    left_sizes = tiles.left_end - tiles.start
    queries = concat_ranges(tiles.start, left_sizes)
    forest = SpanningForest(nodes)
    start = np.maximum(np.repeat(tiles.right_start, left_sizes), queries + 1)
    for pairs in find_close_pairs(
        nodes.view(np.uint64), queries, start, np.repeat(tiles.end, left_sizes), radius
    ):
        forest.link(*pairs)
    return pa.table({"node": forest.nodes, "other": forest.roots()}).filter(
        forest.nodes != forest.roots()
    )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    chunks = (
        hashes[offset : offset + _HASHES_AT_ONCE]
        for offset in range(0, len(hashes), _HASHES_AT_ONCE)
    )
    bit_counts = sum(
        _unpack_bits(chunk).sum(axis=0, dtype=np.uint32) for chunk in chunks
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
