"""Pack topically related documents into training sequences.

1. Tokenize documents once into a materialized table and compute corpus-wide word statistics.
2. Partition documents into equal-sized shards by a MinHash of their words, so documents with more words in common
   are more likely to share a shard. Additional MinHashes subdivide heavily skewed values.
3. Build an inverted index per shard. Use a seed document as a BM25 query and fill its window with the top-scoring
   unused documents. If a document overflows the window, its remainder seeds the next one.

Every sequence is full except the last in each shard. Token ids are shuffled once, and text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from partyloom.llm.arrays import (
    to_binary_column,
    unpack_binary_column,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_batches,
)
from partyloom.llm.corpus import select_texts
from partyloom.llm.word_bpe import WordBpe
from partyloom.storage.scratch import materialize

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
STRETCH_BYTES = 20 << 20
# Document frequencies are counted in a fixed-size table indexed by this many leading bits of the 32-bit word hash.
_COUNTED_BITS = 21
_NUM_ROUTES = 1 << 16
_NUM_MINHASHES = 3
_TOKENIZED_SCHEMA = "doc_id bigint, ids binary, n_tokens bigint, n_words bigint, route array<int>, counted array<bigint>"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "relevance double"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window_size: int = 2048,
    shard_tokens: int = 1 << 21,
    query_words: int | None = None,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and pack them into sequences of ``window_size`` tokens.

    Returns one row per segment: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``ids`` as little-endian uint32, its ``sequence_id`` and ``offset`` in that sequence, and its BM25 ``relevance``
    (0 if it was not retrieved). Queries use all words the seed shares with other documents, or only the top
    ``query_words`` by weight if set. A larger ``shard_tokens`` gives more candidate neighbours, at about 60 bytes
    of memory per token.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only ``eos_id``, and
    long text spans as many sequences as needed. Ties are broken by lowest ``doc_id``, so the result does not depend
    on input partitioning. Empty input produces empty output.
    """
    tokenizer = WordBpe(Path(tokenizer_path).read_text(encoding="utf-8"))
    word_hasher = WordHashes(tokenizer.ends_word, eos_id)
    id_type = tokenizer.id_type
    tokenized = select_texts(docs).mapInArrow(
        lambda batches: _tokenize_batches(batches, tokenizer, word_hasher, eos_id),
        _TOKENIZED_SCHEMA,
    )
    tokenized = materialize(tokenized, "tokens")
    n_docs, n_words = tokenized.agg(count("*"), F.sum("n_words")).first()
    statistics = _collect_corpus_statistics(tokenized, n_docs, n_words or 0)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, lengths = unpack_binary_column(shard["ids"].combine_chunks(), id_type)
        index = ShardIndex(*word_hasher.postings(ids, lengths), statistics, query_words)
        doc, start, length, relevance = map(
            np.array, zip(*fill_windows(lengths.tolist(), index, window_size))
        )
        sequence, offset = np.divmod(lengths_to_offsets(length)[:-1], window_size)
        segments = {
            "doc_id": shard["doc_id"].take(doc),
            "start": start,
            "length": length,
            "ids": to_binary_column(
                ids.take(
                    concat_ranges(lengths_to_offsets(lengths)[doc] + start, length)
                ).astype("<u4"),
                length,
            ),
            "doc_tokens": lengths[doc].astype(np.int64),
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence,
            "offset": offset,
            "relevance": relevance,
        }
        return pa.table(segments)

    return (
        _assign_shards(tokenized, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


class WordHashes:
    """Computes word hashes from token ids, avoiding a shuffle of the document text."""

    def __init__(self, ends_word: np.ndarray, eos_id: int) -> None:
        self._ends_word = ends_word.copy()
        self._ends_word[eos_id] = True
        self._own, multipliers = np.random.default_rng(0).integers(
            1 << 32, size=(2, len(ends_word)), dtype=np.uint32
        )
        self._carried = np.where(self._ends_word, np.uint32(1), multipliers | 1)

    def postings(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (word hash, document, term frequency) arrays sorted by word and document. EOS counts as a word."""
        ids = ids.astype(np.intp)
        token_hashes = self._own.take(ids)
        token_hashes[1:] *= self._carried.take(ids[:-1])
        word_ends = np.flatnonzero(self._ends_word.take(ids))
        word = np.diff(
            token_hashes.cumsum(dtype=np.uint32).take(word_ends), prepend=np.uint32(0)
        )
        doc = np.repeat(
            np.arange(len(lengths), dtype=np.uint64),
            np.diff(word_ends.searchsorted(lengths_to_offsets(lengths))),
        )
        keys = np.sort(word.astype(np.uint64) << 32 | doc)
        bounds = run_bounds(keys)
        keys = keys.take(bounds[:-1])
        return (
            (keys >> 32).astype(np.uint32),
            keys.astype(np.uint32).astype(np.intp),
            np.diff(bounds),
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics: the IDF table and mean document length in words."""

    rarity: np.ndarray
    mean_words: float

    def idf(self, word: np.ndarray) -> np.ndarray:
        return self.rarity.take(word >> (32 - _COUNTED_BITS))


class ShardIndex:
    """An inverted index over the postings of one shard."""

    def __init__(
        self,
        word: np.ndarray,
        doc: np.ndarray,
        term_freq: np.ndarray,
        statistics: CorpusStatistics,
        query_words: int | None,
    ) -> None:
        n_words = np.bincount(doc, term_freq)
        doc_freq = np.diff(run_bounds(word))
        # Drop words that occur in only one document, since they cannot match another.
        is_shared = np.repeat(doc_freq > 1, doc_freq)
        word = word[is_shared]
        doc = doc[is_shared]
        term_freq = term_freq[is_shared]
        doc_freq = doc_freq[doc_freq > 1]
        length_norm = K1 * (1 - B + B * n_words / statistics.mean_words)
        self._doc = doc
        self._weight = (
            statistics.idf(word)
            * term_freq
            * (K1 + 1)
            / (term_freq + length_norm.take(doc))
        )
        self._list_start = np.repeat(lengths_to_offsets(doc_freq)[:-1], doc_freq)
        self._list_length = np.repeat(doc_freq, doc_freq)
        self._by_doc = doc.astype(np.min_scalar_type(len(n_words))).argsort(
            kind="stable"
        )
        self._doc_bounds = lengths_to_offsets(
            np.bincount(doc, minlength=len(n_words))
        ).tolist()
        self._query_words = query_words
        # For common words, adding a dense row of weights is faster than traversing a long posting list.
        is_common = doc_freq * 8 > len(n_words)
        self._row = np.repeat(
            np.where(is_common, is_common.cumsum() - 1, -1).astype(np.int32), doc_freq
        )
        self._common, is_dense = (
            np.zeros((is_common.sum(), len(n_words))),
            self._row >= 0,
        )
        self._common[self._row[is_dense], doc[is_dense]] = self._weight[is_dense]

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return the BM25 score of every document in the shard, using ``seed_doc`` as the query."""
        query = self._by_doc[
            self._doc_bounds[seed_doc] : self._doc_bounds[seed_doc + 1]
        ]
        if self._query_words is not None:
            query = query.take(
                self._weight.take(query).argsort(kind="stable")[-self._query_words :]
            )
        dense_rows = self._row.take(query)
        rare_terms = query[dense_rows < 0]
        hits = concat_ranges(
            self._list_start.take(rare_terms), self._list_length.take(rare_terms)
        )
        scores = self._common[dense_rows[dense_rows >= 0]].sum(axis=0)
        return scores + np.bincount(
            self._doc.take(hits), self._weight.take(hits), len(scores)
        )


def fill_windows(
    lengths: list[int], index: ShardIndex, window_size: int
) -> Iterator[tuple[int, int, int, float]]:
    """Yield a shard's segments in window order as (document, start, length, relevance)."""
    used_mask = np.zeros(len(lengths))
    remaining, seed_doc, scores = window_size, 0, None
    for _ in lengths:
        if remaining == window_size:
            doc, relevance = int(used_mask.argmax()), 0.0
        else:
            scores = index.scores(seed_doc) if scores is None else scores
            doc = int((scores + used_mask).argmax())
            relevance = float(scores[doc])
        used_mask[doc], start = -np.inf, 0
        while start < lengths[doc]:
            if remaining == window_size:
                seed_doc, scores, relevance = doc, None, 0.0
            length = min(remaining, lengths[doc] - start)
            yield doc, start, length, relevance
            start = start + length
            remaining = remaining - length or window_size


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: WordBpe,
    word_hasher: WordHashes,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with each document's token ids and MinHash signature (``route``).

    The first row of each batch also holds the whole batch's document frequencies in ``counted``.
    """
    for batch in split_batches(batches, STRETCH_BYTES):
        ids, lengths = tokenizer.encode(batch["text"])
        ids = np.insert(ids, lengths.cumsum(), eos_id)
        lengths = lengths + 1
        rows = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_binary_column(ids, lengths),
                "n_tokens": lengths,
            }
        )
        doc_freq = np.zeros(1 << _COUNTED_BITS, np.int64)
        n_words = []
        signatures = []
        for chunk in split_batches([rows], 1 << 19, "ids"):
            word, doc, term_freq = word_hasher.postings(
                *unpack_binary_column(chunk["ids"], ids.dtype)
            )
            np.add.at(doc_freq, word >> (32 - _COUNTED_BITS), 1)
            n_words.append(np.bincount(doc, term_freq).astype(np.int64))
            signatures.append(_compute_minhashes(word, doc, chunk.num_rows))
        slots = np.flatnonzero(doc_freq)
        packed_counts = pa.ListArray.from_arrays(
            [0] + [len(slots)] * rows.num_rows, doc_freq[slots] << _COUNTED_BITS | slots
        )
        signature_col = pa.ListArray.from_arrays(
            np.arange(rows.num_rows + 1) * _NUM_MINHASHES,
            np.concatenate(signatures).ravel(),
        )
        columns = [*rows.columns, np.concatenate(n_words), signature_col, packed_counts]
        yield pa.record_batch(
            columns, [*rows.column_names, "n_words", "route", "counted"]
        )


def _compute_minhashes(word: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Return one MinHash signature per document, using a different word permutation for each hash."""
    min_hashes = np.full((_NUM_MINHASHES, n_docs), np.iinfo(np.uint32).max, np.uint32)
    for row in min_hashes:
        np.minimum.at(row, doc, word)
        word = (word ^ word >> 15) * np.uint32(0x9E3779B1)
    return (min_hashes.T % _NUM_ROUTES).astype(np.int32)


def _collect_corpus_statistics(
    tokenized: DataFrame, n_docs: int, n_words: int
) -> CorpusStatistics:
    """Aggregate per-batch document frequencies. The fixed table size bounds the data collected to the driver."""
    entry = col("entry")
    grouped_by_slot = tokenized.select(explode("counted").alias("entry")).groupBy(
        entry % (1 << _COUNTED_BITS)
    )
    totals = grouped_by_slot.agg(F.sum(shiftright(entry, _COUNTED_BITS))).toArrow()
    doc_freq = np.zeros(1 << _COUNTED_BITS, np.float32)
    doc_freq[totals[0].to_numpy()] = np.minimum(totals[1].to_numpy(), n_docs)
    return CorpusStatistics(
        np.log((int(n_docs) + 1) / (doc_freq + 0.5)), n_words / max(n_docs, 1)
    )


def _assign_shards(tokenized: DataFrame, shard_tokens: int) -> DataFrame:
    """Range-partition documents into shards by MinHash signature, sizing each range by its token count.

    Each first MinHash gets a range, as does any longer signature prefix that fills a significant fraction of a shard.
    Within a range, documents with the same next MinHash get the same position. Only large groups with identical
    signatures are spread by document hash. Data collected to the driver scales with shard count, not document count.
    """
    prefixes = [F.slice("route", 1, depth + 1) for depth in range(_NUM_MINHASHES)]
    prefix_sizes = tokenized.select(explode(array(*prefixes)).alias("path"), "n_tokens")
    prefix_sizes = prefix_sizes.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    prefix_sizes = prefix_sizes.filter(
        (size("path") == 1) | (col("tokens") > shard_tokens // 64)
    ).collect()
    range_sizes = dict(
        sorted((tuple(prefix), n_tokens) for prefix, n_tokens in prefix_sizes)
    )
    for prefix, n_tokens in prefix_sizes:
        if len(prefix) > 1:
            range_sizes[tuple(prefix[:-1])] -= n_tokens
    lengths = np.fromiter(range_sizes.values(), np.int64)
    bounds = lengths_to_offsets(lengths)
    ranges = pa.table(
        {
            "path": pa.array(list(range_sizes), pa.list_(pa.int32())),
            "begins": bounds[:-1],
            "tokens": lengths,
        }
    )
    ranges = broadcast(
        tokenized.sparkSession.createDataFrame(ranges.filter(lengths > 0))
    )

    rows = tokenized.withColumn("point", lit(None).cast("bigint"))
    for prefix_col, hash_key in zip(prefixes, [*prefixes[1:], struct("doc_id", "ids")]):
        position = coalesce(
            col("begins") + pmod(xxhash64(hash_key), col("tokens")), "point"
        ).alias("point")
        rows = (
            rows.withColumn("path", prefix_col)
            .join(ranges, "path", "left")
            .select("doc_id", "ids", "route", position)
        )
    balanced_shard_size = int(bounds[-1] // (bounds[-1] // shard_tokens + 1) + 1)
    return rows.select(
        floor(col("point") / balanced_shard_size).alias("shard"), "doc_id", "ids"
    )
