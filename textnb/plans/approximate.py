"""Approximate summaries of the training records, for very large corpora.

Tokens and labels as in training: every row counts; the label is the key's
text before its first colon (the whole key if none); tokens are maximal runs
of characters other than space, tab, LF, CR and form feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.operators import records as rec
from textnb.operators import sketches, train
from textnb.plans.common import training_documents
from textnb.sources import tables

# Binary logarithm of the words a vocabulary sketch holds: exact below that
# many, and within 2% of the truth with near certainty above.
VOCABULARY_SKETCH_LOG_SIZE = 15
# Count-Min sketch error (a share of the class's tokens) and failure probability.
SKETCH_EPSILON = 0.001
SKETCH_DELTA = 0.01
# Words that a summary of the most frequent ones keeps count of, for each class.
WORDS_TRACKED = 10_000
# Fraction of training rows kept for the sampled priors.
PRIOR_SAMPLE_FRACTION = 0.1
# Accuracy parameter of the approximate percentiles (relative error 1/accuracy).
PERCENTILE_ACCURACY = 10_000


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return train.training_tokens(training_documents(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``vocab_estimate`` (exact for small vocabularies) and exact ``total_tokens``.

    One pass over the records, with a theta sketch of bounded size per task.
    """
    sketch = F.theta_sketch_agg("word", VOCABULARY_SKETCH_LOG_SIZE)
    return _tokens(spark, data_dir).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("vocab_estimate"),
        F.count(F.lit(1)).alias("total_tokens"),
    )


def approx_class_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, word, n_estimate`` read from a per-class Count-Min sketch.

    The sketch has a fixed size per class; the set of pairs reported is the
    exact set of counted pairs.
    """
    tokens = _tokens(spark, data_dir)
    sketch = sketches.count_min_sketch(tokens, SKETCH_EPSILON, SKETCH_DELTA)
    pairs = tokens.select("label", "word").distinct()
    return sketches.sketch_estimates(pairs, sketch, SKETCH_EPSILON, SKETCH_DELTA)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per class: ``label, rank, word, n_estimate``.

    One pass with a heavy-hitter summary per class, whose size does not depend
    on the vocabulary.  Estimates are never below the true count and exceed it
    by less than a thousandth of the class's tokens.  Classes with up to about
    ``WORDS_TRACKED`` words are counted exactly.
    """
    # More words than asked for, so that equal estimates at the end are told apart by name.
    summary = F.call_function("approx_top_k", F.col("word"), F.lit(8 * k), F.lit(max(WORDS_TRACKED, 8 * k)))
    found = _tokens(spark, data_dir).groupBy("label").agg(summary.alias("_top"))
    ordered = F.array_sort(F.transform("_top", lambda t: F.struct((-t["count"]).alias("n"), t["item"].alias("word"))))
    ranked = found.select("label", F.posexplode(F.slice(ordered, 1, k)).alias("_place", "_t"))
    return ranked.select("label", (F.col("_place") + 1).alias("rank"), "_t.word", (-F.col("_t.n")).alias("n_estimate"))


def approx_document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: exact ``n_rows`` and approximate ``p50, p90, p99`` of tokens per row."""
    lengths = rec.token_lengths(tables.train_records(spark, data_dir))
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        lengths.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(
            "label",
            "n_rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, prior_estimate``: token shares of a 10% Bernoulli sample of training rows."""
    sample = training_documents(spark, data_dir).sample(withReplacement=False, fraction=PRIOR_SAMPLE_FRACTION)
    totals = train.class_token_totals(train.class_word_counts(sample))
    return train.class_priors_from_totals(totals).select("label", F.col("prior").alias("prior_estimate"))
