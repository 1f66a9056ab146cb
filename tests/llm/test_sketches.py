"""Tests for sketch-based document diffs against a direct paragraph comparison."""

import math
import random
from collections import Counter

import xxhash

from partyloom.llm.sketches import (
    HASHES,
    WIDTH,
    Fingerprint,
    compare_fingerprints,
    compare_versions,
    paragraph_keys,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    make_vocabulary,
)


def count_paragraphs(text: str | None) -> Counter:
    return Counter(line.strip() for line in (text or "").split("\n") if line.strip())


def hash_extra_paragraphs(counts: Counter, baseline: Counter) -> list[str]:
    return sorted(
        xxhash.xxh64_hexdigest(line.encode(), n)
        for line in counts
        for n in range(baseline[line], counts[line])
    )


def test_recovers_all_changed_paragraphs_growing_the_sketch_if_needed(spark):
    rng = random.Random(7)
    vocab = make_vocabulary(rng)
    lines = [make_random_text(rng, vocab, 8) for _ in range(5000)]
    pairs = [("\n".join(lines[:4000]), "\n\n".join(lines[4:4002]))]
    pairs += [("\n".join(lines[:900]), "\n\n".join(lines[600:1200]))]
    pairs += [
        ["\n".join(rng.choices(lines[:40], k=rng.randint(0, 60))) for _ in "ab"]
        for _ in range(200)
    ]
    pairs += [
        (text, other) for _, text in EDGE_CASE_ROWS for other in (text, None, "x")
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    results = sorted(
        compare_versions(make_documents(spark, rows, "new"), ["new"]).collect()
    )

    for row, (old_text, new_text) in zip(results, pairs, strict=True):
        old, new = count_paragraphs(old_text), count_paragraphs(new_text)
        assert (row.new.removed, row.new.added) == (
            hash_extra_paragraphs(old, new),
            hash_extra_paragraphs(new, old),
        )
        shared_chars, total_chars = (
            sum(map(len, counts.elements())) for counts in (old & new, old + new)
        )
        assert math.isclose(
            row.new.likeness,
            2 * shared_chars / total_chars if total_chars else 1,
            abs_tol=1e-12,
        )
        assert (row.fingerprint == row.new.fingerprint) == (old == new)
        assert row.n_chars == len(old_text or "")
    assert results[0].new.cells == HASHES * WIDTH < 900 < results[1].new.cells


def test_paragraph_with_same_prefix_or_suffix_is_a_revision_with_half_weight(spark):
    rng = random.Random(8)
    vocab = make_vocabulary(rng)
    a, b, c, d = (
        make_random_text(rng, vocab, 50).replace(" ", "")[:100] for _ in range(4)
    )
    cases = [
        (a + b, a + c, [(a + b, a + c)], 0.5),
        (a + b, c + b, [(a + b, c + b)], 0.5),
        (a + b + c, a + d + c, [(a + b + c, a + d + c)], 0.5),
        (a + b, c + d, [], 0),
        (a + b, f"{a}\n{a + c}\n{d + b}", [(a + b, a + c)], 200 / 700),
        (f"{d}\n{a + b}", f"{a}\n{d}", [(a + b, a)], 300 / 500),
    ]
    rows = [(doc_id, old, new) for doc_id, (old, new, _, _) in enumerate(cases)]
    results = sorted(
        compare_versions(make_documents(spark, rows, "new"), ["new"]).collect()
    )

    for row, (_, _, revised, similarity) in zip(results, cases, strict=True):
        assert row.new.revised == [
            tuple(xxhash.xxh64_hexdigest(text.encode()) for text in pair)
            for pair in revised
        ]
        assert math.isclose(row.new.likeness, similarity, abs_tol=1e-12)


def test_stored_fingerprints_recover_small_diffs_without_source_text(spark):
    old, minor_edit, major_edit = (
        "\n".join(map(str, range(start, start + 500))) for start in (100, 101, 300)
    )
    old, minor_edit, major_edit = (
        str(Fingerprint.of(paragraph_keys(text)))
        for text in (old, minor_edit, major_edit)
    )
    docs_df = make_documents(
        spark,
        [(1, None, old, minor_edit), (2, None, old, major_edit), (3, None, None, None)],
        "before",
        "after",
    )
    small_diff, large_diff, empty_diff = sorted(
        compare_fingerprints(docs_df, "before", "after").collect()
    )

    assert (small_diff.removed, small_diff.added) == (
        [xxhash.xxh64_hexdigest(b"100")],
        [xxhash.xxh64_hexdigest(b"600")],
    )
    assert (large_diff.likeness, empty_diff.likeness) == (None, 1)


def test_returns_one_row_per_input_row(spark):
    results = compare_versions(make_documents(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert compare_versions(make_documents(spark, [])).isEmpty()
