"""Tests that sequence packing emits every token exactly once, fills sequences and groups documents by topic."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from partyloom.llm import packing
from partyloom.llm.queries import PACKING_TOKENIZER, tokenizer_file
from partyloom.llm.word_bpe import WordBpe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    make_vocabulary,
)
from tests.support import collect_multiset

CONTEXT_LENGTH = 256


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(PACKING_TOKENIZER)


def test_token_ids_match_reference_tokenizer(path):
    rng = random.Random(2)
    characters = [
        chr(code_point) for code_point in [*range(0x500), *range(0x2000, 0x2030)]
    ]
    texts = [f"a{character}b {character} {character}'S" for character in characters]
    texts += ["".join(rng.choices("aAbtsé'. ,1\n<|>É́Σ", k=30)) for _ in range(500)]
    texts += [text or "" for _, text in EDGE_CASE_ROWS]
    reference_tokenizer = Tokenizer.from_file(path)

    ids, lengths = WordBpe(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    for text, actual in zip(texts, np.split(ids, lengths.cumsum()[:-1]), strict=True):
        assert (
            actual.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_each_token_is_packed_once_and_sequences_are_full(spark, path):
    rng = random.Random(3)
    vocab = make_vocabulary(rng)
    texts = [make_random_text(rng, vocab, rng.randint(1, 150)) for _ in range(100)] + [
        make_random_text(rng, vocab, 8000)
    ]
    rows = [*enumerate(texts + [texts[0]] * 60), *EDGE_CASE_ROWS]
    reference_tokenizer = Tokenizer.from_file(path)
    segments = packing.pack_sequences(
        make_documents(spark, rows), path, 1, CONTEXT_LENGTH, shard_tokens=8000
    ).collect()

    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, text in rows
        for ids in [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        ]
        for indexed_token in enumerate(ids)
    )
    assert expected == Counter(
        (segment.doc_id, segment.doc_tokens, *indexed_token)
        for segment in segments
        for indexed_token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence_id, sequence_segments in sequences.items():
        *offsets, n_tokens = accumulate(
            (segment.length for segment in sequence_segments), initial=0
        )
        assert [segment.offset for segment in sequence_segments] == offsets
        assert (
            n_tokens == CONTEXT_LENGTH
            or n_tokens < CONTEXT_LENGTH
            and sequence_id + 1 not in sequences
        )
    assert (
        len(
            {
                segment.sequence_id >> 32
                for segment in segments
                if 100 < (segment.doc_id or 0) < 200
            }
        )
        > 1
    )


def test_adjacent_documents_share_topic_regardless_of_partitioning(spark, path):
    rng = random.Random(4)
    common_vocab = make_vocabulary(rng, 20)
    topic_vocabs = [make_vocabulary(rng, 30) for _ in range(10)]
    docs_df = make_documents(
        spark,
        [
            (
                doc_id,
                make_random_text(rng, common_vocab + topic_vocabs[doc_id % 10], 20),
            )
            for doc_id in range(300)
        ],
    )
    packed_df = packing.pack_sequences(docs_df, path, 1, CONTEXT_LENGTH)

    ordered_topics = [
        segment.doc_id % 10
        for segment in packed_df.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert sum(left == right for left, right in pairwise(ordered_topics)) > 0.9 * len(
        ordered_topics
    )
    assert collect_multiset(
        packing.pack_sequences(docs_df.repartition(1), path, 1, CONTEXT_LENGTH)
    ) == collect_multiset(packed_df)


def test_shard_index_scores_match_bm25():
    term_counts = [
        Counter([1, 1, 2, 9]),
        Counter([1, 3]),
        Counter([2, 2, 2, 1, 3, 3]),
        Counter([3]),
    ]
    postings = sorted(
        (term << 20, doc_id, tf)
        for doc_id, counts in enumerate(term_counts)
        for term, tf in counts.items()
    )
    statistics = packing.CorpusStatistics(np.linspace(1, 9, 1 << 13), mean_words=3.0)
    index = packing.ShardIndex(
        *map(np.array, zip(*postings)), statistics, query_words=32
    )

    for counts, score in zip(term_counts[1:], index.scores(0)[1:], strict=True):
        length_norm = packing.K1 * (1 - packing.B + packing.B * counts.total() / 3)
        weights = [
            statistics.idf(term << 20) * counts[term] / (counts[term] + length_norm)
            for term in term_counts[0]
        ]
        assert math.isclose(score, (packing.K1 + 1) * sum(weights))


def test_nearest_neighbour_is_ranked_on_all_seed_terms(spark, path):
    vocab = list(dict.fromkeys(make_vocabulary(random.Random(5))))
    frequent = vocab[:32]
    infrequent = vocab[32:112]
    unrelated = vocab[112:160]
    texts = [
        " ".join(words)
        for words in (frequent * 3 + infrequent, frequent + unrelated, infrequent)
    ]
    segments = (
        packing.pack_sequences(make_documents(spark, enumerate(texts)), path, 1)
        .orderBy("offset")
        .collect()
    )
    assert [segment.doc_id for segment in segments] == [0, 2, 1]


def test_secondary_minhashes_colocate_similar_documents_on_hot_routing_key(spark):
    rows = [(doc_id, b"", 10, [7, doc_id % 2, doc_id % 400]) for doc_id in range(2000)]
    tokenized_df = spark.createDataFrame(
        rows, "doc_id bigint, ids binary, n_tokens bigint, route array<int>"
    )
    assignments = packing._assign_shards(tokenized_df, 5001).collect()
    assert len({(row.doc_id % 400, row.shard) for row in assignments}) == 400
    assert all(
        350 < size < 650 for size in Counter(row.shard for row in assignments).values()
    )


def test_empty_input_and_null_text(spark, path):
    assert packing.pack_sequences(make_documents(spark, []), path, 1).isEmpty()
    packed_df = packing.pack_sequences(make_documents(spark, [(5, None)]), path, 1)
    assert collect_multiset(packed_df.select("doc_id", "length", "ids")) == {
        (5, 1, b"\1\0\0\0"): 1
    }
