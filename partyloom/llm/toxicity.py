"""Toxic passage detection using maximal-scoring segments, as in biological sequence analysis.

1. Each word is scored by its log-odds of appearing in toxic versus clean text, smoothed by a Dirichlet prior
   (Monroe, Colaresi and Quinn, 2008). A word without significant counts falls back to the score of its stem, which
   covers rare inflected forms. All other words are pooled and score slightly below zero.
2. A single pass finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999), so a passage is detected
   at any position and is not diluted by the surrounding clean text.
3. In ``n`` clean words, about ``K n exp(-lambda s)`` segments reach a score ``s`` by chance (Karlin and Altschul,
   1990). Both constants are fitted to the clean examples and determine which segments are significant. A
   text's evidence measures how unlikely the sum of its top segment scores is (Karlin and Altschul, 1993).
4. Logistic calibration converts evidence to a probability. Like the two constants, it is fitted to
   leave-one-out scores, which exclude each example's own counts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from partyloom.functions.totals import total
from partyloom.llm.arrays import code_points, lengths_to_offsets, split_batches
from partyloom.llm.calibration import Logistic
from partyloom.llm.corpus import document_id, select_texts, sanitize_text
from partyloom.llm.letters import build_case_folding_table
from partyloom.storage.scratch import Materializer, temporary_tables

# Words are hashed to this many bits, which bounds model size regardless of vocabulary size.
WORD_BITS = 24
# Length of the prefix used as a word's stem. Stems are counted like words.
STEM_LETTERS = 6
# Prior pseudocount per word, split between the classes in proportion to their size.
PRIOR_COUNT = 1.0
# A word is significant, and gets its own score, if it is at least MIN_RATIO times as frequent in toxic texts and the
# likelihood ratio statistic exceeds both SIGNIFICANT_G (p < 0.001) and twice the log of the number of words tested.
MIN_RATIO, SIGNIFICANT_G = 8, 10.83
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_SCORED_SCHEMA = (
    "doc_id bigint, score double, evidence double, "
    "passages array<struct<start bigint, end bigint, log_odds double, p_value double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The ``toxic`` and ``clean`` document frequencies of candidate ``words``, plus totals over all words."""

    words: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: int
    all_clean: int

    def scores(self, without: int | None = None) -> "WordScores":
        """Compute word scores. For leave-one-out scoring, ``without`` is the label of the text to exclude."""
        toxic, clean = np.maximum(self.toxic - (without == 1), 0), np.maximum(
            self.clean - (without == 0), 0
        )
        toxic_prior = (self.all_toxic + 1) / (self.all_toxic + self.all_clean + 2)
        log_likelihood_ratio = sum(
            count
            * np.log(np.maximum(count, 1) / (np.maximum(toxic + clean, 1) * prior))
            for count, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
        )
        is_significant = 2 * log_likelihood_ratio > max(
            SIGNIFICANT_G, 2 * math.log(len(self.words) + 1)
        )
        is_significant &= toxic / toxic_prior > MIN_RATIO * clean / (1 - toxic_prior)

        def log_odds(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
            return np.log(
                (n_toxic / toxic_prior + PRIOR_COUNT)
                / (n_clean / (1 - toxic_prior) + PRIOR_COUNT)
            )

        toxic, clean = toxic[is_significant], clean[is_significant]
        default_score = log_odds(
            self.all_toxic - toxic.sum(), self.all_clean - clean.sum()
        )
        words = np.append(self.words[is_significant], 1 << WORD_BITS).astype(np.uint32)
        return WordScores(words, log_odds(toxic, clean), float(default_score))


@dataclass(frozen=True)
class WordScores:
    """The ``log_odds`` of the sorted, sentinel-terminated ``words``. All other words get the ``ordinary`` score."""

    words: np.ndarray
    log_odds: np.ndarray
    ordinary: float

    def segments(self, hashes: np.ndarray) -> list[tuple[int, int, float]]:
        """Return a text's maximal-scoring segments, given one row of word hashes and one row of stem hashes."""
        indices = self.words.searchsorted(hashes)
        is_significant = self.words.take(indices) == hashes
        if not is_significant.any():
            return []
        return maximal_segments(
            np.select(
                is_significant, self.log_odds.take(indices, mode="clip"), self.ordinary
            )
        )


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of scores in clean text: ``exp(log_k - decay * s)`` segments per word reach score ``s``."""

    decay: float
    log_k: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> "ExtremeValues":
        """Fit an exponential tail to the upper half of the ``scores`` of all segments in ``n_words`` clean words.

        True log-odds have a decay of 1. This is used as a prior worth a few segments, so very clean examples still fit.
        """
        threshold = float(np.median(scores)) if len(scores) else 0.0
        excess = scores[scores >= threshold] - threshold
        decay = min((len(excess) + 5) / (excess.sum() + 5), 1.0)
        return cls(
            decay, math.log((len(excess) + 1) / (n_words + 1)) + decay * threshold
        )

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log of the expected number of segments reaching ``score`` in ``n_words`` clean words."""
        return self.decay * score - self.log_k - math.log(n_words)

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Return the surprise of the sum of the top k segment scores, maximized over k and floored at 0."""
        best = running_sum = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            running_sum += self.surprise(score, n_words)
            # The tail of the sum of r scores is exp(-t) t^(r-1) / (r! (r-1)!), which holds only for large sums.
            if running_sum > 2 * (count - 1):
                log_factorials = math.lgamma(count + 1) + math.lgamma(count)
                best = max(
                    best,
                    running_sum - (count - 1) * math.log(running_sum) + log_factorials,
                )
            if self.surprise(score, n_words) < 0:
                break
        return best


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: word scores, null distribution and calibration curve."""

    scores: WordScores
    chance: ExtremeValues
    curve: Logistic


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and sum of every maximal-scoring segment, in linear time."""
    prefix_sums = np.append(0.0, scores.cumsum())
    positive = np.flatnonzero(scores > 0)
    # Each entry holds start, end, their prefix sums, and the index of the nearest earlier entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for index, low, high in zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    ):
        start, prev = index, len(stack) - 1
        while True:
            while prev >= 0 and stack[prev][2] >= low:
                prev = stack[prev][4]
            if prev < 0 or stack[prev][3] >= high:
                break
            merge_index = prev
            start, _, low, _, prev = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, index + 1, low, high, prev))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` documents whose ``doc_id`` has a ``toxic`` value in ``labels``.

    Examples are sampled by id hash. Labels other than 0 and 1 are ignored, and a document with both is treated as
    toxic. Unless both classes are present, no word is significant and all texts get the same score, at most 0.5.
    """
    valid = (
        labels.select(document_id(), col("toxic").cast("int").alias("toxic"))
        .where("toxic IN (0, 1)")
        .dropna()
    )
    valid = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = valid.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    with temporary_tables(docs.sparkSession) as materializer:
        examples = select_texts(docs).join(broadcast(materializer(sampled)), "doc_id")
        lexicon = _build_lexicon(examples, materializer)
        scored = examples.mapInArrow(
            lambda batches: _score_leave_one_out(batches, lexicon),
            "toxic int, n bigint, sums array<double>",
        )
        scored = sorted(
            zip(*(column.to_pylist() for column in scored.toArrow().columns))
        )

    clean = [(n_words, sums) for toxic, n_words, sums in scored if not toxic]
    null_model = ExtremeValues.fit(
        np.array([value for _, sums in clean for value in sums]),
        sum(n for n, _ in clean),
    )
    evidence = np.array(
        [null_model.evidence(sums, n_words) for _, n_words, sums in scored]
    )
    curve = Logistic.fit(
        np.log1p(evidence), np.array([toxic == 1 for toxic, _, _ in scored], bool)
    )
    return ToxicityModel(
        lexicon.scores(),
        null_model,
        Logistic(max(curve.slope, 0.0), min(curve.intercept, 0.0)),
    )


def score(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return each document's ``doc_id``, full-text toxicity probability (``score``), ``evidence`` and ``passages``.

    Passages are all segments with a ``p_value`` of at most ``significance``, with their ``log_odds``, ``start`` and
    exclusive ``end`` in code points. Null or empty text gets no passages and the minimum score. Each input row yields
    one output row, including duplicates and null ids. Runtime is linear in text length, and no shuffle is required.
    """
    schema = DataType.fromDDL(_SCORED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_table = build_case_folding_table(_WORD_CHARACTER)
        for batch in split_batches(batches):
            rows = [
                row | _score_text(row["text"], fold_table, model, significance)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return select_texts(docs).mapInArrow(score_batches, schema)


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Filter ``docs`` to rows whose ``score`` is below ``threshold``, leaving all columns unchanged."""

    @arrow_udf("double")
    def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fold_table = build_case_folding_table(_WORD_CHARACTER)
        for texts in batches:
            yield pa.array(
                [
                    _score_text(text.as_py(), fold_table, model)["score"]
                    for text in texts
                ],
                pa.float64(),
            )

    return docs.where(toxicity_score(sanitize_text()) < threshold)


def _score_text(
    text: str, fold_table: np.ndarray, model: ToxicityModel, significance: float = 0.0
) -> dict:
    hashes, starts, ends = _words(text, fold_table)
    segments = model.scores.segments(hashes)
    passages = []
    for start, end, log_odds in segments:
        p_value = -math.expm1(-math.exp(-model.chance.surprise(log_odds, len(starts))))
        if p_value <= significance:
            passages.append(
                {
                    "start": starts[start],
                    "end": ends[end - 1],
                    "log_odds": log_odds,
                    "p_value": p_value,
                }
            )
    evidence = model.chance.evidence(
        [log_odds for *_, log_odds in segments], len(starts)
    )
    return {
        "score": model.curve(math.log1p(evidence)),
        "evidence": evidence,
        "passages": passages,
    }


def _words(
    text: str, fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize ``text`` into alphanumeric runs and return their word and stem hashes, start offsets and end offsets."""
    chars = fold_table.take(code_points(f" {text} "))
    in_word = chars > 0
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    bounds = lengths_to_offsets(ends - starts)
    positions = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], ends - starts)).astype(
        np.uint32
    )
    char_hashes = (chars[in_word] + positions * np.uint32(0x9E3779B1)) * np.uint32(
        0x85EBCA6B
    )
    char_hashes = (char_hashes ^ char_hashes >> 15) * np.uint32(0xC2B2AE35)
    char_hashes ^= char_hashes >> 13
    sums = np.append(np.uint32(0), char_hashes.cumsum(dtype=np.uint32))
    words = np.diff(sums[bounds])
    stems = sums.take(bounds[:-1] + STEM_LETTERS, mode="clip") - sums[bounds[:-1]]
    # Invert stem hashes so they don't collide with identically spelled words. A shorter word is its own stem.
    stems = np.where(ends - starts >= STEM_LETTERS, ~stems, words)
    return np.stack([words, stems]) >> (32 - WORD_BITS), starts, ends


def _build_lexicon(examples: DataFrame, materializer: Materializer) -> Lexicon:
    counts = examples.mapInArrow(
        _count_document_frequencies, "word int, toxic int, clean int"
    ).groupBy("word")
    counts = materializer(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    total_toxic, total_clean = counts.agg(total("toxic"), total("clean")).first()
    # Collect only words that could be significant, allowing for one clean text being left out.
    is_candidate = col("toxic") / (total_toxic + 1) > MIN_RATIO * (col("clean") - 1) / (
        total_clean + 1
    )
    candidates = (
        counts.where(is_candidate & (col("toxic") > 1)).toArrow().sort_by("word")
    )
    return Lexicon(
        *(column.to_numpy() for column in candidates.columns), total_toxic, total_clean
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each word once per text, so repetition within a single text cannot make a word significant."""
    fold_table = build_case_folding_table(_WORD_CHARACTER)
    counts = np.zeros((2, 1 << WORD_BITS), np.int32)
    for batch in split_batches(batches):
        for row in batch.to_pylist():
            counts[row["toxic"]][_words(row["text"], fold_table)[0]] += 1
    words = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"word": words, "toxic": counts[1, words], "clean": counts[0, words]}
    )


def _score_leave_one_out(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    fold_table = build_case_folding_table(_WORD_CHARACTER)
    scores = [lexicon.scores(without=label) for label in (0, 1)]
    for batch in split_batches(batches):
        doc_hashes = [_words(text, fold_table)[0] for text in batch["text"].to_pylist()]
        segments = [
            scores[label].segments(hashes)
            for label, hashes in zip(batch["toxic"].to_pylist(), doc_hashes)
        ]
        sums = pa.array(
            [[segment[2] for segment in doc_segments] for doc_segments in segments],
            pa.list_(pa.float64()),
        )
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "n": [hashes.shape[1] for hashes in doc_hashes],
                "sums": sums,
            }
        )
