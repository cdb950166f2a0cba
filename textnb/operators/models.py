"""Comparing, validating and merging models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textnb.operators.train import NaiveBayesModel


def validate_export(model: NaiveBayesModel, stored_totals: DataFrame) -> DataFrame:
    """Check an exported model's record sets against each other.

    ``check, subject, stored, computed, ok``: one ``class_total`` row per label
    in the counts or the stored totals (stored total versus the 64-bit sum of
    its counts), and one ``vocabulary_size`` row (stored vocabulary rows versus
    distinct counted words).  A wrapped 32-bit total shows as not ok.
    """
    computed = model.totals.select("label", F.col("n_tokens").alias("computed"))
    stored = stored_totals.select("label", F.col("n_tokens").alias("stored"))
    per_class = stored.join(computed, "label", "full_outer").select(
        F.lit("class_total").alias("check"),
        F.col("label").alias("subject"),
        F.col("stored").cast("bigint").alias("stored"),
        F.col("computed").cast("bigint").alias("computed"),
    )
    n_stored = model.vocabulary.agg(F.count(F.lit(1))).scalar()
    n_words = model.counts.select("word").distinct().agg(F.count(F.lit(1))).scalar()
    vocab = model.counts.sparkSession.range(1).select(
        F.lit("vocabulary_size").alias("check"),
        F.lit("*").alias("subject"),
        n_stored.cast("bigint").alias("stored"),
        n_words.cast("bigint").alias("computed"),
    )
    ok = F.coalesce(F.col("stored") == F.col("computed"), F.lit(False))
    return per_class.unionByName(vocab).withColumn("ok", ok)


def _side_counts(saved: DataFrame, new: DataFrame) -> DataFrame:
    return saved.select("label", "word", F.col("n").alias("saved_n")).join(
        new.select("label", "word", F.col("n").alias("new_n")), ["label", "word"], "full_outer"
    )


def compare_models(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Per label on either side: token and word totals of both, and shared words.

    ``label, saved_tokens, new_tokens, saved_words, new_words, shared_words``;
    a side's figures are null when it lacks the label.
    """
    both = _side_counts(saved, new)
    per_label = both.groupBy("label").agg(
        F.sum("saved_n").cast("bigint").alias("saved_tokens"),
        F.sum("new_n").cast("bigint").alias("new_tokens"),
        F.count("saved_n").alias("_saved_words"),
        F.count("new_n").alias("_new_words"),
        F.count(F.when(F.col("saved_n").isNotNull() & F.col("new_n").isNotNull(), 1)).alias("shared_words"),
    )
    return per_label.select(
        "label",
        "saved_tokens",
        "new_tokens",
        F.when(F.col("_saved_words") > 0, F.col("_saved_words")).alias("saved_words"),
        F.when(F.col("_new_words") > 0, F.col("_new_words")).alias("new_words"),
        "shared_words",
    )


def vocabulary_diff(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Words counted on one side only: ``word, side, n`` (n = the word's total on its side)."""
    saved_words = saved.groupBy("word").agg(F.sum("n").cast("bigint").alias("saved_n"))
    new_words = new.groupBy("word").agg(F.sum("n").cast("bigint").alias("new_n"))
    both = saved_words.join(new_words, "word", "full_outer")
    return both.where(F.col("saved_n").isNull() != F.col("new_n").isNull()).select(
        "word",
        F.when(F.col("new_n").isNull(), F.lit("saved_only")).otherwise(F.lit("new_only")).alias("side"),
        F.coalesce("saved_n", "new_n").alias("n"),
    )


def add_counts(saved: DataFrame, new: DataFrame) -> DataFrame:
    """``label, word, n``: counts of both sides added by key (a missing side is 0)."""
    return _side_counts(saved, new).select(
        "label",
        "word",
        (F.coalesce("saved_n", F.lit(0)) + F.coalesce("new_n", F.lit(0))).cast("bigint").alias("n"),
    )
