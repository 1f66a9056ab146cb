"""Tests for line deduplication against hand-written cases and a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    raise_error,
    when,
)

from partyloom.llm import lines
from partyloom.llm.votes import MAX_WEIGHT, PART_WORDS, word_simhashes
from partyloom.storage.scratch import temporary_tables
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    compute_component_ids,
    make_random_text,
    make_vocabulary,
)
from tests.support import assert_same_rows, collect_multiset, shuffled_columns


def reference_simhash(words: list[str]) -> int:
    weighted_hashes = [
        (xxhash.xxh64_intdigest(word.encode(), 42), min(len(word.encode()), MAX_WEIGHT))
        for word in words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(w if value >> bit & 1 else -w for value, w in weighted_hashes) > 0
    )


def get_retained_ids(spark, texts: list[str], **options) -> set[int]:
    deduped_df = lines.deduplicate_lines(
        make_documents(spark, enumerate(texts)), **options
    )
    return {row.doc_id for row in deduped_df.collect() if row.text}


def brute_force_retained_ids(spark, texts: list[str]) -> set[int]:
    docs_df = make_documents(spark, enumerate(texts)).select("doc_id", "text")
    pairs_df = docs_df.crossJoin(docs_df.toDF("other", "other_text")).filter(
        "doc_id < other"
    )
    max_edits = expr("CAST(greatest(length(text), length(other_text)) DIV 5 AS INT)")
    similar_df = pairs_df.filter(
        call_function("levenshtein", "text", "other_text", max_edits) >= 0
    )
    return set(
        compute_component_ids(
            len(texts), similar_df.select("doc_id", "other").collect()
        )
    )


def test_packed_counters_match_reference_simhash(spark):
    rng = random.Random(8)
    vocab = [*make_vocabulary(rng, 50), "", "é" * 20]
    rows = [rng.choices(vocab, k=size) + ["end"] for size in range(40)] + [
        ["x" * 30] * PART_WORDS
    ]
    long_row = rng.choices(vocab, k=2 * PART_WORDS)
    df = spark.createDataFrame(
        enumerate([*rows, long_row, [""]]), "number int, given array<string>"
    )
    actual = word_simhashes(df, col("given"), ["number"]).collect()
    expected = [
        *enumerate(rows),
        (len(rows), long_row[:PART_WORDS]),
        (len(rows), long_row[PART_WORDS:]),
    ]
    assert sorted((n, value % 2**64) for n, value in actual) == sorted(
        (n, reference_simhash(words)) for n, words in expected
    )


def test_similarity_allows_20_percent_edits_at_any_position(spark):
    text = make_random_text(random.Random(9), make_vocabulary(random.Random(9)), 200)[
        :1000
    ]
    variants = [
        text,
        text[200:],
        text[201:],
        text[:800] + "#" * 200,
        text[:799] + "#" * 201,
        "",
    ]
    pairs_df = spark.createDataFrame(
        [(text, variant) for variant in variants], "line string, other string"
    )
    actual = pairs_df.select(
        lines.are_similar(col("line"), col("other"), 0.8)
    ).collect()
    assert [row[0] for row in actual] == [True, True, False, True, False, False]


def test_keeps_first_occurrence_and_preserves_other_content(spark):
    long_line = make_random_text(
        random.Random(10), make_vocabulary(random.Random(10)), 40_000
    )
    cases = [
        (
            2,
            "Read more\n\nOwn words of two\n---\nREAD  more!\r",
            "\nOwn words of two\n---",
        ),
        (1, "Own text of one\n\n---\n“Read more”\nred green blue\n", None),
        (3, "read\tmore...", ""),
        (3, "read\tmore...", ""),
        (4, "blue green red", None),
        (None, "Own text of one\nAnonymous", "Anonymous"),
        (5, long_line, None),
        (6, f"Before\n{long_line[:9000]}X{long_line[9001:]}", "Before"),
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs_df = make_documents(spark, [row[:2] for row in cases])
    deduped_df = lines.deduplicate_lines(docs_df)

    assert deduped_df.columns == [*docs_df.columns, "n_lines", "n_removed"]
    rows = deduped_df.collect()
    expected_df = make_documents(
        spark, [(doc_id, old if new is None else new) for doc_id, old, new in cases]
    )
    assert_same_rows(Counter(row[:-2] for row in rows), collect_multiset(expected_df))
    assert {row[-2:] for row in rows if row.doc_id in (2, 3, 9001)} == {
        (5, 2),
        (1, 1),
        (0, 0),
    }


def test_keeps_exactly_one_line_per_near_duplicate_cluster(spark, monkeypatch):
    # Force the large-corpus plan: a shuffle join to fetch texts, and a hub for every n-gram.
    monkeypatch.setattr(lines, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(lines, "_CROWD", 1)
    rng = random.Random(11)
    vocab, samples = make_vocabulary(rng), []
    for cluster_id, size in enumerate([150, *[8] * 30, *[1] * 100]):
        original = rng.choices(vocab, k=60)
        for _ in range(size):
            variant = list(original)
            variant[rng.randrange(60)] = rng.choice(vocab)
            samples.append((cluster_id, variant))
    rng.shuffle(samples)
    docs_df = make_documents(
        spark,
        [(doc_id, " ".join(variant)) for doc_id, (_, variant) in enumerate(samples)],
    )
    retained_ids = {
        row.doc_id for row in lines.deduplicate_lines(docs_df).collect() if row.text
    }

    fingerprints = [reference_simhash(list(set(variant))) for _, variant in samples]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(samples)), 2)
        if samples[a][0] == samples[b][0]
    ]
    close_pairs = [
        (a, b)
        for a, b in similar_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert (
        set(compute_component_ids(len(samples), similar_pairs))
        <= retained_ids
        <= set(compute_component_ids(len(samples), close_pairs))
    )
    assert len(retained_ids) < len(samples) - 100
    assert retained_ids == set(compute_component_ids(len(samples), similar_pairs))


def test_empty_input(spark):
    assert lines.deduplicate_lines(make_documents(spark, [])).isEmpty()


def test_repetitive_lines_are_removed_only_if_similar(spark):
    rng = random.Random(14)
    vocab = make_vocabulary(rng)
    texts = [
        make_random_text(rng, vocab, 40) + " over and over" * 50 for _ in range(200)
    ]
    expected = brute_force_retained_ids(spark, texts)
    assert len(expected) == 198 and get_retained_ids(spark, texts) == expected


def test_deduplication_matches_brute_force_across_line_lengths(spark):
    # Synthetic lines, each with variants that have replaced words, a dropped prefix or deliberate typos.
    rng = random.Random(15)
    vocab = make_vocabulary(rng, letters="abcdefghijklmnopéü語")
    texts = []
    for size in [1, 2, 3, 5, 8, 12, 26, 60] * 6:
        line = make_random_text(rng, vocab, size)
        reworded = " ".join(
            rng.choice(vocab) if i % 8 == 3 else word
            for i, word in enumerate(line.split())
        )
        step = 5 if len(line) <= 40 else 25
        mistyped = "".join(
            "x" if i % step == step - 1 else char for i, char in enumerate(line)
        )
        texts += [line, reworded, line[len(line) // 6 :].strip(), mistyped]
    assert get_retained_ids(spark, texts) == brute_force_retained_ids(spark, texts)


def test_exact_chars_extends_exact_search_to_longer_lines(spark):
    # A synthetic line, and a copy with a deliberate typo at every fifth character.
    line = make_random_text(random.Random(16), make_vocabulary(random.Random(16)), 60)
    mistyped = "".join("0" if i % 5 == 4 else char for i, char in enumerate(line))
    assert get_retained_ids(spark, [line, mistyped], exact_chars=1000) == {0}


def test_links_are_independent_of_hubs_and_unrelated_lines(spark, monkeypatch):
    # Synthetic lines with a common prefix. Deliberate typos ensure a copy shares no other n-gram with its original.
    rng = random.Random(17)
    vocab = make_vocabulary(rng)
    prefix = "posted under "
    suffixes = [make_random_text(rng, vocab, 20)[:44] + "z" for _ in range(110)]
    copies = [
        "".join("0" if i % 6 == 2 else char for i, char in enumerate(suffix))
        for suffix in suffixes[:10]
    ]
    texts = [prefix + suffix for suffix in copies + suffixes]
    assert get_retained_ids(spark, texts[:20]) == set(range(10))
    for hot_bucket_threshold in (1, len(texts)):
        monkeypatch.setattr(lines, "_CROWD", hot_bucket_threshold)
        assert get_retained_ids(spark, texts) == {*range(10), *range(20, 120)}


def test_pairs_are_processed_in_batches_without_losing_links(
    spark, monkeypatch, watch_stored
):
    # Synthetic lines with a common prefix, so all 780 pairs are candidates. Five have a copy with deliberate typos.
    rng = random.Random(18)
    vocab = make_vocabulary(rng)
    suffixes = [make_random_text(rng, vocab, 20)[:44] + "z" for _ in range(35)]
    copies = [
        "".join("0" if i % 6 == 2 else char for i, char in enumerate(suffix))
        for suffix in suffixes[:5]
    ]
    texts = ["posted under " + suffix for suffix in suffixes + copies]
    monkeypatch.setattr(lines, "MIN_WAVE_BYTES", 32_000)
    pair_counts = watch_stored(lambda _, df: df.count() if "other" in df.columns else 0)

    assert (
        get_retained_ids(spark, texts)
        == brute_force_retained_ids(spark, texts)
        == set(range(35))
    )
    assert max(pair_counts) < 600


def test_each_pair_is_verified_in_exactly_one_tile(spark):
    # Synthetic lines: those with the same parity differ only in their numeric suffix.
    line_rows = [(node - 6, "ab"[node % 2] * 30 + str(node)) for node in range(12)]
    pairs = [
        (node, other, 31, node % 3 == 0)
        for node, other in combinations(range(-6, 6), 2)
    ]
    with temporary_tables(spark) as materialize:
        pairs_df = materialize(
            spark.createDataFrame(pairs, ["node", "other", "chars", "is_likely"])
        )
        links_df = lines._verified(
            pairs_df,
            spark.createDataFrame(line_rows, ["node", "line"]),
            0.8,
            1000,
            materialize,
        )
        assert collect_multiset(links_df) == {
            (node, other): 1 for node, other, *_ in pairs if (node - other) % 2 == 0
        }


def test_lines_are_paired_once_per_distinct_ngram(spark, monkeypatch):
    # Synthetic lines made of single-letter runs, so they share at most nine distinct n-grams.
    texts = ["a" * 40, "a" * 39, "a" * 20 + "b" * 20]
    original_within_reach = lines._within_reach
    pair_counts = []
    monkeypatch.setattr(
        lines,
        "_within_reach",
        lambda *args: pair_counts.append(args[0].count())
        or original_within_reach(*args),
    )

    assert (
        get_retained_ids(spark, texts)
        == brute_force_retained_ids(spark, texts)
        == {0, 2}
    )
    assert max(pair_counts) <= 3 * 9


def test_posting_lists_are_built_in_one_shuffle(spark):
    occurrences = [
        (1, 7, 50, 0),
        (2, 7, 50, -4),
        (2, 7, 50, 6),
        (2, 8, 52, 2),
        *((3, node, 9, 1) for node in range(17)),
    ]
    postings_df = lines._build_postings(
        spark.createDataFrame(occurrences, ["gram", "node", "chars", "place"])
    )
    assert len(shuffled_columns(postings_df)) == 1
    actual = sorted(
        (row.gram, sorted(map(tuple, row.holders))) for row in postings_df.collect()
    )
    assert actual == [
        (2, [(7, 50, -4, 6), (8, 52, 2, 2)]),
        *((3, [(node, 9, 1, 1)]) for node in range(17)),
    ]


def test_dissimilar_pairs_with_common_suffix_are_not_materialized(spark, watch_stored):
    # Synthetic lines with a common suffix.
    rng = random.Random(19)
    vocab = make_vocabulary(rng)
    suffix = make_random_text(rng, vocab, 6)
    texts = [f"{make_random_text(rng, vocab, 80)[:300]}z {suffix}" for _ in range(150)]
    pair_counts = watch_stored(lambda _, df: df.count() if "other" in df.columns else 0)

    assert get_retained_ids(spark, texts) == set(range(150))
    assert max(pair_counts) < 3 * len(texts)


def test_cross_group_pairs_are_emitted_once_per_passage_across_tiles(
    spark, monkeypatch
):
    # Three n-grams of one passage, shared by a group of ten lines, a group of two and eleven singletons.
    monkeypatch.setattr(lines, "_PART_LINES", 4)
    labels = {node: -10 if node < 0 else max(node, 1) for node in range(-10, 13)}
    postings = [
        (gram, node, 200, 9 * gram + node, 9 * gram + node, labels[node])
        for gram in range(3)
        for node in labels
    ]
    # These two lines fail the position filter on their first n-gram, so they must still be paired on their second.
    postings += [
        (7, 20, 200, 0, 0, 20),
        (7, 21, 200, 90, 90, 21),
        (8, 20, 200, 30, 30, 20),
        (8, 21, 200, 30, 30, 21),
    ]
    members_df = spark.createDataFrame(
        postings, ["gram", "node", "chars", "low", "high", "label"]
    )
    with temporary_tables(spark) as materialize:
        slots_df = materialize(
            lines._assign_hot_bucket_slots(members_df).withColumn(
                "narrowed", lit(b"text")
            )
        )
        batches = [
            collect_multiset(
                lines._find_hot_bucket_candidates(slots_df, 0.8, batch_id, 2).select(
                    "node", "other"
                )
            )
            for batch_id in range(2)
        ]

    expected = [
        (node, other)
        for node, other in combinations(labels, 2)
        if labels[node] != labels[other]
    ]
    assert all(batches)
    assert sorted(
        tuple(sorted(pair)) for batch in batches for pair in batch.elements()
    ) == [*expected, (20, 21)]


def test_snippet_filter_has_no_false_negatives(spark):
    # Synthetic lines and copies with deliberate edits, at random positions or one per snippet from either end.
    rng = random.Random(20)
    alphabet = "abcdefghijklmnopqrstuvwxyz éжя語𝄞"
    samples = []
    for pair_id in range(6000):
        line = "".join(rng.choices(alphabet, k=rng.randint(2, 90)))
        copy = list(line)
        edit_ops = rng.choice(["i", "d", "s", "id", "ids"])
        edit_positions = [
            rng.sample(range(len(line)), len(line)),
            range(1, len(line), 3),
            range(len(line) - 2, 0, -3),
        ]
        for i in edit_positions[pair_id % 3][: len(line) // rng.choice([2, 5, 5, 20])]:
            copy[i] = {"i": copy[i] + rng.choice(alphabet), "d": "", "s": "#"}[
                rng.choice(edit_ops)
            ]
        samples += [(pair_id, line, "".join(copy)), (-1 - pair_id, "".join(copy), line)]
    pairs_df = spark.createDataFrame(samples, ["number", "line", "other_line"])
    pairs_df = pairs_df.withColumn("edits", levenshtein("line", "other_line"))
    single_byte_df = pairs_df.withColumns(
        {
            name: lines._to_single_byte_chars(col(name))
            for name in ("line", "other_line")
        }
    )
    rows = pairs_df.collect()

    for percent in (0, 5, 20, 50):
        similar_ids = {
            row.number
            for row in rows
            if 100 * row.edits <= percent * max(len(row.line), len(row.other_line))
        }
        candidate_ids = {
            row.number
            for row in lines._filter_by_snippets(
                single_byte_df, 1 - percent / 100
            ).collect()
        }
        assert similar_ids and similar_ids <= candidate_ids
        assert percent == 50 or len(candidate_ids) < 0.9 * len(samples)


def test_lines_sharing_only_a_rare_phrase_skip_edit_distance(spark, monkeypatch):
    # Synthetic lines in groups of ten that share a prefix. The last is the first with a deliberate typo.
    rng = random.Random(21)
    vocab = make_vocabulary(rng)
    prefixes = [make_random_text(rng, vocab, 5) for _ in range(6)]
    texts = [
        f"{prefix} {make_random_text(rng, vocab, 80)[:300]}z"
        for prefix in prefixes
        for _ in range(10)
    ]
    texts.append(texts[0][:-1] + "y")
    original_verified = lines._verified
    pair_counts = []
    monkeypatch.setattr(
        lines,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verified(*args),
    )

    assert get_retained_ids(spark, texts) == set(range(60))
    assert sum(pair_counts) < 6 * 45 / 2


def test_dissimilar_pairs_sharing_half_their_text_are_not_materialized(
    spark, watch_stored
):
    # Synthetic lines with an identical second half, which is too much overlap for the snippet filter to prune.
    rng = random.Random(22)
    vocab = make_vocabulary(rng)
    suffix = make_random_text(rng, vocab, 45)
    texts = [f"{make_random_text(rng, vocab, 80)[:300]}z {suffix}" for _ in range(200)]
    pair_counts = watch_stored(lambda _, df: df.count() if "other" in df.columns else 0)

    assert get_retained_ids(spark, [*texts, "x" + texts[7]]) == set(range(200))
    assert max(pair_counts) < 50 * len(texts)


def test_tiles_receive_texts_only_for_their_candidate_pairs(spark, monkeypatch):
    # Of the lines with this n-gram, only the first two pass the position filter and belong to different groups.
    postings = [
        (1, 1, 200, 0, 0, 1),
        (1, 2, 200, 4, 4, 2),
        (1, 3, 200, 150, 150, 3),
        (1, 4, 200, 150, 150, 3),
    ]
    members_df = spark.createDataFrame(
        postings, ["gram", "node", "chars", "low", "high", "label"]
    )
    lines_df = spark.createDataFrame(
        [(1, "due"), (2, "due"), (3, "idle"), (4, "idle")], ["node", "line"]
    )
    expected_pair_check = when(
        concat("line", "other_line") == "duedue", True
    ).otherwise(raise_error(col("line")))
    original_facing, captured_dfs = lines._facing, []
    monkeypatch.setattr(lines, "_one_end_fits", lambda _: expected_pair_check)
    monkeypatch.setattr(
        lines, "_facing", lambda df: captured_dfs.append(df) or original_facing(df)
    )

    with temporary_tables(spark) as materialize:
        candidates_df = lines._find_hot_bucket_candidates(
            materialize(lines._assign_hot_bucket_slots(members_df)), 0.8, 0, 1, lines_df
        )
        assert collect_multiset(candidates_df.drop("tile")) == {
            (1, 2, 200, "due", "due"): 1
        }
        assert [
            collect_multiset(df.select("line"))
            for df in captured_dfs
            if "line" in df.columns
        ] == [{("due",): 2}]


def test_texts_are_fetched_without_shuffling_the_corpus(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_lines_df = spark.createDataFrame(
        [(1, "One, two"), (1, "One, two"), (2, "Three"), (3, "---")], ["node", "line"]
    )
    with lines._distinct_lines(raw_lines_df) as distinct_df:
        joined_df = spark.range(9).toDF("node").join(distinct_df, "node")
        assert all("line" not in columns for columns in shuffled_columns(joined_df))
        assert collect_multiset(joined_df) == {(1, 2, "one two"): 1, (2, 1, "three"): 1}


def test_prefix_suffix_filter_has_no_false_negatives(spark):
    # Synthetic lines and copies with deliberate edits near the edit limit, scattered or clustered at either end.
    rng = random.Random(23)
    alphabet = "abcdefghijklmnopqrstuvwxyz éжя語𝄞"
    samples = []
    for pair_id in range(3000):
        line = "".join(
            rng.choices(alphabet, k=rng.randint(2, 90 if pair_id % 10 else 700))
        )
        copy = list(line)
        edit_ops = rng.choice(["i", "d", "s", "id", "ids"])
        edit_positions = [
            rng.sample(range(len(line)), len(line)),
            range(1, len(line), 3),
            range(len(line) - 2, 0, -3),
        ]
        for i in edit_positions[pair_id % 3][
            : len(line) // rng.choice([2, 4, 5, 5, 20])
        ]:
            copy[i] = {"i": copy[i] + rng.choice(alphabet), "d": "", "s": "#"}[
                rng.choice(edit_ops)
            ]
        samples += [(line, "".join(copy)), ("".join(copy), line)]
    pairs_df = spark.createDataFrame(samples, ["line", "other_line"])
    text_cols = (col("line"), col("other_line"))

    for percent in (0, 5, 20, 70):
        is_similar = 100 * levenshtein(*text_cols) <= percent * greatest(
            *map(length, text_cols)
        )
        actual_cols = [
            lines.are_similar(*text_cols, 1 - percent / 100, is_likely)
            for is_likely in (False, True)
        ]
        result_df = pairs_df.withColumn("similar", array(is_similar, *actual_cols))
        result_df = result_df.withColumns(
            {name: lines._to_single_byte_chars(col(name)) for name in pairs_df.columns}
        )
        outcomes = set(
            collect_multiset(
                result_df.select(
                    "similar", lines._one_end_fits(1 - percent / 100).alias("fits")
                )
            )
        )
        assert outcomes - {((False,) * 3, True), ((False,) * 3, False)} == {
            ((True,) * 3, True)
        }
        assert percent == 70 or ((False,) * 3, False) in outcomes


def test_copies_with_different_prefix_skip_full_levenshtein(spark, monkeypatch):
    # A synthetic line, and copies with words added or removed at the start.
    words = make_random_text(
        random.Random(24), make_vocabulary(random.Random(24)), 600
    ).split()
    copies = [
        ["quoted", "from", "elsewhere", *words],
        words[40:],
        [*words[-30:], *words],
    ]
    pairs_df = spark.createDataFrame(
        [(" ".join(words), " ".join(copy)) for copy in copies], ["line", "other"]
    )
    monkeypatch.setattr(
        F, "call_function", lambda *_: raise_error("whole table of edits").cast("int")
    )

    assert collect_multiset(
        pairs_df.select(
            lines.are_similar(col("line"), col("other"), 0.8).alias("similar")
        )
    ) == {(True,): 3}
