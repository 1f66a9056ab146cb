"""Byte-level BPE encoding and decoding that matches the output of ``tiktoken``.

Each task deduplicates the words in a large batch of documents, applies the merges once per distinct word, and
reassembles the token ids of each document. There is no shuffle: joining every word occurrence to a shared
vocabulary would cost far more than encoding the word once per batch.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from partyloom.llm.arrays import (
    to_binary_column,
    unpack_binary_column,
    split_batches,
    gather_sequences,
)
from partyloom.llm.corpus import document_id, select_texts
from partyloom.llm.merges import Merges

# The published pre-tokenization pattern for the 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger batches deduplicate more words but need more memory: about ten times the batch size.
STRETCH_BYTES = 20 << 20


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file, ordered by rank. A token's rank is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in filter(None, lines)}
    return [tokens[rank] for rank in range(len(tokens))]


def encode(
    docs: DataFrame, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each text in full, returning ``doc_id``, ``n_tokens`` and ``ids`` packed as little-endian uint32.

    Each match of ``pattern`` is encoded independently, and special token strings are treated as ordinary text.
    Returns one row per input row, including duplicates and rows with a null id. Null or empty text has no tokens.
    """
    merges = Merges(_recover_merges(tokens))
    byte_ids = np.array([tokens.index(bytes([byte])) for byte in range(256)], "i4")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in split_batches(batches, STRETCH_BYTES):
            word_to_index = defaultdict(count().__next__)
            doc_words = [
                np.fromiter(
                    map(word_to_index.__getitem__, split(text.as_py())), np.int32
                )
                for text in batch["text"]
            ]
            word_bytes, lengths = unpack_binary_column(
                pa.array(list(word_to_index), pa.string())
            )
            word_to_index.clear()
            word_tokens = merges.replay(byte_ids.take(word_bytes), lengths)
            ids, counts = gather_sequences(
                *word_tokens,
                np.concatenate(doc_words),
                np.array([len(words) for words in doc_words]),
            )
            ids = to_binary_column(ids.astype("<u4"), counts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts, "ids": ids}
            )

    return select_texts(docs).mapInArrow(
        lambda batches: split_batches(encode_batches(batches), column="ids"),
        "doc_id bigint, n_tokens bigint, ids binary",
    )


def decode(encoded: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ``ids`` count as empty; an unknown id is an error."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = unpack_binary_column(pa.array(tokens, pa.binary()))
        for batch in split_batches(batches, column="ids"):
            decoded = gather_sequences(
                *vocab, *unpack_binary_column(batch["ids"], "<u4")
            )
            yield batch.append_column("decoded", to_binary_column(*decoded))

    rows = encoded.select(document_id(), coalesce("ids", lit(b"")).alias("ids"))
    return rows.mapInArrow(decode_batches, "doc_id bigint, ids binary, decoded binary")


def _recover_merges(tokens: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """Recover the merges, which rank files omit, by encoding each token's bytes with only lower-ranked tokens."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merges = []
    for rank, token in enumerate(tokens):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, rank) for left, right in zip(parts, parts[1:])
            ]
            i = pair_ranks.index(min(pair_ranks))
            if pair_ranks[i] >= rank:
                raise ValueError(f"token {rank} is not a merge of two earlier tokens")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append((ranks[parts[0]], ranks[parts[1]], rank))
    return merges
