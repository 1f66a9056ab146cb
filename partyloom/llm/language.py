"""Language identification based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).

A text is represented by the mean embedding of its hashed character n-grams, and a linear softmax classifier
predicts its language. Both are trained by stochastic gradient descent. Held-out examples are then used to
calibrate the softmax temperature and the confidence threshold below which a prediction is rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64

from partyloom.llm.arrays import code_points, split_batches
from partyloom.llm.calibration import threshold_for_precision
from partyloom.llm.corpus import select_texts, sanitize_text
from partyloom.llm.letters import build_case_folding_table

UNDETERMINED = "und"
BUCKET_BITS, DIMENSIONS, LONGEST_NGRAM = 18, 16, 4
# Augment each example with excerpts of these lengths, so that the model and its calibration also suit short texts.
EXCERPT_CHARS = (12, 40, 160)
_WINDOW_CHARS = 1 << 16
_LETTER = r"\p{L}"
_WORD_CHARACTER = r"[\p{L}\p{M}]"

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size is fixed: 16 MB of embeddings and one ``weights`` column per language."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def chances(self, mean_embeddings: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each mean embedding."""
        return _softmax(
            (mean_embeddings @ self.weights).astype(np.float64) / self.temperature
        )


def fit(
    docs: DataFrame,
    max_examples: int = 3000,
    steps: int = 30_000,
    learning_rate: float = 1.0,
    precision: float = 0.99,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents, for ``steps`` single-example updates.

    The sample is stratified, with an equal quota of at least one example per language. Examples are selected by
    text hash, so the model does not depend on ids or partitioning. Rows with a null language or no letters are
    ignored. The threshold is the lowest value, at least 0.5, at which accepted predictions reach ``precision``.
    """
    examples = _sample_examples(docs, max_examples).mapInArrow(
        _build_ngram_bags, "lang string, draw bigint, ngrams binary, shares binary"
    )
    examples = sorted(
        zip(*(column.to_pylist() for column in examples.toArrow().columns))
    )
    languages = sorted({example[0] for example in examples})
    bags = [
        (np.frombuffer(ngrams, np.uint32), np.frombuffer(freqs, np.float32))
        for *_, ngrams, freqs in examples
    ]
    labels = np.array([languages.index(example[0]) for example in examples], np.intp)

    # Hold out every fifth document of each language, together with its excerpts.
    holdout_mask = np.zeros(len(examples), bool)
    text_hashes = np.array([example[1] for example in examples], np.int64)
    for label in range(len(languages)):
        holdout_mask[labels == label] = (
            np.unique(text_hashes[labels == label], return_inverse=True)[1] % 5 == 4
        )
    model = _fit_gradient_descent(
        languages,
        [bags[i] for i in np.flatnonzero(~holdout_mask)],
        labels[~holdout_mask],
        steps,
        learning_rate,
    )
    if not holdout_mask.any():
        return model
    return _calibrate(
        model,
        [bags[i] for i in np.flatnonzero(holdout_mask)],
        labels[holdout_mask],
        precision,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred``, ``score`` and a ``rejected`` flag.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if the
    model has no languages. Ties go to the language that sorts first. Returns one row per input row, including
    duplicates and rows with a null id. Long texts are processed in windows, and there is no shuffle.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = build_case_folding_table(_WORD_CHARACTER)
        letter_pattern = regex.compile(_LETTER)
        for batch in split_batches(batches):
            predictions = [UNDETERMINED] * batch.num_rows
            scores = np.zeros(batch.num_rows)
            for row, text in enumerate(batch["text"].to_pylist()):
                if model.languages and letter_pattern.search(text):
                    probs = model.chances(
                        _mean_embedding(
                            model.embeddings, _hash_ngrams(text, folding_table)
                        )
                    )
                    predictions[row], scores[row] = (
                        model.languages[probs.argmax()],
                        probs.max(),
                    )
            columns = {
                "lang_pred": predictions,
                "score": scores,
                "rejected": scores < model.threshold,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return select_texts(docs).mapInArrow(
        predict_batches,
        "doc_id bigint, lang_pred string, score double, rejected boolean",
    )


def _sample_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language. Only hashes are shuffled for ranking."""
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled = labelled.filter(col("text").rlike(_LETTER)).withColumn(
        "draw", xxhash64("text")
    )
    quota = max(
        max_examples // max(docs.select("lang").dropna().distinct().count(), 1), 1
    )
    # Spark only pushes a rank limit below the shuffle when the limit is small, so take a few hundred hashes
    # from each of several buckets. This also prevents a dominant language from skewing a single task.
    n_buckets = -(-quota // 250)
    rank = row_number().over(
        Window.partitionBy("lang", pmod("draw", lit(n_buckets))).orderBy("draw")
    )
    sampled_keys = (
        labelled.select("lang", "draw")
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= quota // n_buckets)
    )
    return labelled.join(broadcast(sampled_keys), ["lang", "draw"], "semi").distinct()


def _build_ngram_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each text and its excerpts to distinct n-grams and relative frequencies. The bucket count bounds bag size."""
    folding_table = build_case_folding_table(_WORD_CHARACTER)
    for batch in split_batches(batches):
        bags = []
        for row in batch.to_pylist():
            text = row.pop("text")
            excerpts = [
                (row["draw"] % (len(text) - size), size)
                for size in EXCERPT_CHARS
                if size < len(text)
            ]
            for segment in [
                text,
                *(text[start : start + size] for start, size in excerpts),
            ]:
                ngrams, counts = np.unique(
                    np.concatenate(list(_hash_ngrams(segment, folding_table))),
                    return_counts=True,
                )
                if len(ngrams):
                    freqs = (counts / counts.sum()).astype(np.float32)
                    bags.append(
                        {**row, "ngrams": ngrams.tobytes(), "shares": freqs.tobytes()}
                    )
        if bags:
            yield pa.RecordBatch.from_pylist(bags)


def _hash_ngrams(text: str, folding_table: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams (n >= 2), with a boundary marker at each end of the word."""
    text = f" {text} "
    for start in range(0, len(text), _WINDOW_CHARS):
        chars = folding_table.take(
            code_points(text[start : start + _WINDOW_CHARS + LONGEST_NGRAM - 1])
        )
        in_word = chars > 0
        hashes = (chars + 1) * np.uint32(0x85EBCA6B)
        for length in range(2, LONGEST_NGRAM + 1):
            hashes = (hashes[:-1] + chars[length - 1 :]) * np.uint32(0x9E3779B1)
            if length == 2:
                is_subword = in_word[:-1] | in_word[1:]
            else:
                is_subword = is_subword[:-1] & in_word[length - 2 : -1]
            yield hashes[:_WINDOW_CHARS][is_subword[:_WINDOW_CHARS]] >> (
                32 - BUCKET_BITS
            )


def _mean_embedding(embeddings: np.ndarray, ngrams: Iterator[np.ndarray]) -> np.ndarray:
    total, count = np.zeros(embeddings.shape[1]), 0
    for buckets in ngrams:
        total += np.ones(len(buckets), np.float32) @ embeddings.take(buckets, axis=0)
        count += len(buckets)
    return total / max(count, 1)


def _fit_gradient_descent(
    languages: list[str],
    bags: Sequence[Bag],
    labels: np.ndarray,
    steps: int,
    learning_rate: float,
) -> LanguageModel:
    """Train with SGD. Embeddings are zero-initialized, so unseen n-grams only dilute the signal from the others."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, len(languages))).astype(np.float32)
    for step, example_index in enumerate(
        rng.integers(len(bags), size=steps).tolist() if bags else []
    ):
        ngrams, freqs = bags[example_index]
        ngram_embeddings = embeddings.take(ngrams, axis=0)
        mean_embedding = freqs @ ngram_embeddings
        error = _softmax(mean_embedding @ weights)
        error[labels[example_index]] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[ngrams] = ngram_embeddings - freqs[:, None] * (weights @ error)
        weights -= mean_embedding[:, None] * error
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, bags: Sequence[Bag], labels: np.ndarray, precision: float
) -> LanguageModel:
    mean_embeddings = np.array(
        [freqs @ model.embeddings[ngrams] for ngrams, freqs in bags]
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.chances(mean_embeddings)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    model = min(
        (replace(model, temperature=float(t)) for t in np.geomspace(0.5, 16, 41)),
        key=log_loss,
    )
    probs = model.chances(mean_embeddings)
    return replace(
        model,
        threshold=threshold_for_precision(
            probs.max(axis=1), probs.argmax(axis=1) == labels, precision
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
