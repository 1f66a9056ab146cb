"""Tests for SimHash near-duplicate detection against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from partyloom.llm import simhash, tiles
from partyloom.llm.pigeonhole import block_masks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    compute_component_ids,
    make_vocabulary,
)
from tests.support import assert_same_rows, collect_multiset


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return chains of cumulative one-word edits, a near-duplicate cluster, exact duplicates and edge cases."""
    rng = random.Random(5)
    vocab, texts = make_vocabulary(rng), []
    for is_chain in (True, True, False):
        base_words = rng.choices(vocab, k=300)
        for _ in range(40):
            variant = base_words if is_chain else list(base_words)
            variant[rng.randrange(300)] = rng.choice(vocab)
            texts.append(" ".join(variant))
    texts += [texts[0].upper()] * 30 + ["a b", " ".join(rng.choices(vocab, k=20_000))]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    """Return each row's ID, fingerprint, minimum ID in its connected component, and component index."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    roots = compute_component_ids(
        len(rows),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )
    ids_by_root = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots)
            if row_root == root and row[0] is not None
        ]
        for root in roots
    }
    return [
        (row[0], fingerprint, min(ids_by_root[root], default=None), root)
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def test_components_are_exact_when_buckets_are_split_into_tiles(
    spark, rows, expected, monkeypatch
):
    monkeypatch.setattr(tiles, "PART_ROWS", 4)
    monkeypatch.setattr(tiles, "GROUP_ROWS", 200)
    results = simhash.near_duplicates(make_documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    )
    assert_same_rows(actual, Counter(row[:3] for row in expected))


def test_keeps_exactly_one_row_per_component(spark, rows, expected):
    docs_df = make_documents(spark, rows)
    deduped = simhash.drop_near_duplicates(docs_df)
    assert deduped.columns == docs_df.columns
    deduped = collect_multiset(deduped)
    assert deduped <= collect_multiset(docs_df)
    assert Counter(row[0] for row in deduped.elements()) == Counter(
        min_id for min_id, _ in {row[2:] for row in expected}
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_hamming_search(radius):
    rng = random.Random(radius)
    bases = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = [
        rng.choice(bases) ^ sum(1 << bit for bit in rng.sample(range(64), n % 7))
        for n in range(300)
    ]
    queries = np.arange(300)
    starts = queries + 1
    ends = np.minimum(queries + 150, 300)

    batches = simhash.find_close_pairs(
        np.array(fingerprints, np.uint64), queries, starts, ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a in queries
        for b in range(starts[a], ends[a])
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [0, 10**8, 10**12])
def test_close_fingerprints_share_a_blocking_key_at_any_corpus_size(count):
    rng = random.Random(6)
    masks = block_masks(4, count, 1000)
    assert count / 2 ** min(mask.bit_count() for mask in masks) < 2000
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).isEmpty()
