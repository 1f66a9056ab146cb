"""Naive Bayes classification over token features, with a 20% holdout set for evaluation.

The model is a table of counts per token and label that is joined to the features,
so it supports any number of labels and tokens and is deterministic across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, struct, when

from partyloom.functions.keys import is_holdout
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, lookup_join
from partyloom.storage.scratch import materialize, temporary_tables

# Smoothing pseudocount added to each token, distributed across labels in proportion to the class priors.
# This limits the influence of tokens with comparatively few examples.
_PRIOR_EXAMPLES = 3


def predict_labels(
    examples: DataFrame, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_test`` and ``predicted`` to ``examples``, which has one row per key and a nullable ``known`` label.

    ``features`` has any number of rows per key, each with a ``token``. The model is trained on the labelled
    examples outside the holdout set. An example without informative features gets the most frequent label.
    """
    with temporary_tables(examples.sparkSession) as materializer:
        examples = materializer(
            examples.withColumn("is_test", col("known").isNotNull() & is_holdout(*keys))
        )
        training = examples.filter(col("known").isNotNull() & ~col("is_test")).select(
            *keys, "known"
        )
        labels = training.groupBy("known").agg(count("*").alias("examples"))
        majority_class = F.min(struct(-col("examples"), "known", "examples"))
        n_train, majority_class = labels.agg(F.sum("examples"), majority_class).first()
        if not n_train:
            return materialize(
                examples.withColumn("predicted", lit(None).cast("string")),
                "predictions",
            )

        features = materializer(features.select(*keys, "token").dropna().distinct())
        sample = KeySample(features, [*keys, "token"])
        prior = col("examples") / n_train
        counts = (
            inner_join(features, training, keys, sample)
            .groupBy("token", "known")
            .count()
        )
        gain = _fixed_point_log(1 + col("count") / (_PRIOR_EXAMPLES * prior)).alias(
            "gain"
        )
        model = inner_join(counts, labels, ["known"]).select(
            "token", "known", gain, _fixed_point_log(prior).alias("prior")
        )

        scores = inner_join(features, model, ["token"], sample).groupBy(
            *keys, "known", "prior"
        )
        scores = scores.agg((col("prior") + F.sum("gain")).alias("score"))
        best = aggregate_by(
            scores, keys, F.min(struct(-col("score"), "known", "score")).alias("best")
        )
        # Labels never seen with any of an example's tokens score only their prior; the majority class has the highest.
        beats_baseline = col("best.score") > _fixed_point_log(
            lit(majority_class["examples"] / n_train)
        )
        predicted = (
            when(beats_baseline, col("best.known"))
            .otherwise(majority_class["known"])
            .alias("predicted")
        )
        return materialize(
            lookup_join(examples, best, keys).select(*examples.columns, predicted),
            "predictions",
        )


def _fixed_point_log(ratio: Column) -> Column:
    """Return the log of ``ratio`` in integer millionths, so sums do not depend on row order."""
    return (log(ratio) * 1e6).cast("bigint")
