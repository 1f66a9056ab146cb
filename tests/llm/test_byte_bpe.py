"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from partyloom.llm import byte_bpe
from partyloom.llm.merges import Merges
from partyloom.llm.queries import BYTE_RANKS_FILE, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    make_vocabulary,
)
from tests.support import assert_same_rows, collect_multiset


@pytest.fixture(scope="module")
def tokens() -> list[bytes]:
    return byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS_FILE))


def test_encoding_matches_tiktoken_and_round_trips(spark, tokens, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STRETCH_BYTES", 100_000)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab e\n\n  .=-'s0é日👍", k=rng.randint(1, 80)))
        for _ in range(300)
    ]
    texts += [
        make_random_text(rng, make_vocabulary(rng), 100_000),
        "a" * 20_001,
        "=" * 999 + " " * 300 + "ha" * 500,
        "0" * 77,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    expected = [
        (
            doc_id,
            np.array(reference_encoder.encode_ordinary(text or ""), "<u4").tobytes(),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    actual = byte_bpe.decode(
        byte_bpe.encode(make_documents(spark, rows), tokens), tokens
    )
    assert_same_rows(collect_multiset(actual), Counter(expected))


def test_handles_empty_input_and_null_documents(spark, tokens):
    assert byte_bpe.encode(make_documents(spark, []), tokens).isEmpty()
    assert collect_multiset(
        byte_bpe.encode(make_documents(spark, [(1, None)]), tokens)
    ) == {(1, 0, b""): 1}
    assert collect_multiset(
        byte_bpe.decode(spark.sql("SELECT 1 doc_id, binary(NULL) ids"), tokens)
    ) == {(1, b"", b""): 1}


def test_merges_apply_by_rank_then_left_to_right_within_words():
    merges = Merges([(1, 1, 3), (2, 1, 4), (3, 3, 5)])
    ids, lengths = merges.replay(
        np.array([2, 1, 1, 1, 1, 1, 1, 2, 1]), np.array([6, 1, 0, 2])
    )
    assert (ids.tolist(), lengths.tolist()) == ([2, 5, 1, 1, 4], [3, 1, 0, 1])


def test_rejects_invalid_merge_ranks(spark):
    with pytest.raises(ValueError, match="not a merge"):
        byte_bpe.encode(
            make_documents(spark, []), [bytes([byte]) for byte in range(256)] + [b"abc"]
        )
