"""Packed records: ``record_key`` ('label:doc') and ``body``.

Operators that turn records into labelled documents and audit them before
training.  A key's label is the text before its first colon and its document
id the rest; a key without a colon is both, so unlabelled input can still be
scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textnb.functions import key_doc_id, key_fold, key_has_label, key_label, whitespace_tokens
from textnb.operators.train import tokens_of


def split_document_key(records: DataFrame, key: str = "record_key") -> DataFrame:
    """``doc_key, label, doc_id`` for every row."""
    return records.select(
        F.col(key).alias("doc_key"), key_label(key).alias("label"), key_doc_id(key).alias("doc_id")
    )


def documents_from_records(records: DataFrame, key: str = "record_key", body: str = "body") -> DataFrame:
    """``doc_key, label, doc_id, text``: records as typed documents, body unchanged."""
    return records.select(
        F.col(key).alias("doc_key"),
        key_label(key).alias("label"),
        key_doc_id(key).alias("doc_id"),
        F.col(body).alias("text"),
    )


def gold_labels(records: DataFrame, key: str = "record_key") -> DataFrame:
    """``label, doc_id`` of every labelled row, repeats kept."""
    return records.where(key_has_label(key)).select(
        key_label(key).alias("label"), key_doc_id(key).alias("doc_id")
    )


def tokenize(records: DataFrame, tokenizer: str = "whitespace", key: str = "record_key", body: str = "body") -> DataFrame:
    """``doc_key, pos, word``: one row per token of every row, with 0-based positions."""
    return records.select(
        F.col(key).alias("doc_key"), F.posexplode(tokens_of(body, tokenizer)).alias("pos", "word")
    ).select("doc_key", F.col("pos").cast("int"), "word")


# Checks of validate_records, in the order they are applied.
VALIDATION_REASONS = ("no_label", "empty_label", "label_space", "null_body", "no_tokens")


def record_problem(key: str = "record_key", body: str = "body"):
    """Column naming the first failed check of a record, or null when it passes."""
    label = key_label(key)
    return (
        F.when(~key_has_label(key), F.lit("no_label"))
        .when(label == "", F.lit("empty_label"))
        .when(label.rlike(r"\A\s|\s\z"), F.lit("label_space"))
        .when(F.col(body).isNull(), F.lit("null_body"))
        .when(F.size(whitespace_tokens(body)) == 0, F.lit("no_tokens"))
    )


def validated(records: DataFrame, key: str = "record_key", body: str = "body") -> DataFrame:
    """All rows and columns of ``records`` with ``reason``: the first failed check, or null."""
    return records.withColumn("reason", record_problem(key, body))


def duplicate_records(records: DataFrame, key: str = "record_key", body: str = "body") -> DataFrame:
    """``record_key, body, n_copies`` for every (key, body) held by two or more rows.

    A null body equals only a null body (grouping treats null as one value).
    """
    return (
        records.groupBy(F.col(key).alias("record_key"), F.col(body).alias("body"))
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def conflicting_records(records: DataFrame, key: str = "record_key", body: str = "body") -> DataFrame:
    """``record_key, n_rows, n_bodies`` for keys carrying two or more distinct bodies.

    Distinct bodies are counted with null as one value of its own.  Rows are
    first reduced to distinct (key, body) with their counts, so a hot key with
    many identical rows is collapsed before the per-key shuffle.
    """
    per_body = records.groupBy(F.col(key).alias("record_key"), F.col(body).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_body.groupBy("record_key")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_bodies"))
        .where(F.col("n_bodies") >= 2)
    )


def document_lengths(records: DataFrame, key: str = "record_key", body: str = "body") -> DataFrame:
    """Per label: ``n_rows, n_token_free, mean_tokens, max_tokens`` (all rows count)."""
    n = F.size(whitespace_tokens(body))
    return (
        records.select(key_label(key).alias("label"), n.alias("_n"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_n") == 0, 1)).alias("n_token_free"),
            F.avg("_n").alias("mean_tokens"),
            F.max("_n").cast("bigint").alias("max_tokens"),
        )
    )


def token_lengths(records: DataFrame, key: str = "record_key", body: str = "body") -> DataFrame:
    """``label, n_tokens`` per row."""
    return records.select(key_label(key).alias("label"), F.size(whitespace_tokens(body)).cast("bigint").alias("n_tokens"))


def same_name_documents(records: DataFrame, key: str = "record_key") -> DataFrame:
    """Document names carried by two or more distinct labels.

    ``doc_id, n_labels, labels (sorted, distinct), n_rows``.  Rows are reduced to
    distinct (doc_id, label) with counts first; the per-name label list holds
    at most one entry per distinct label of that name.
    """
    per_label = (
        records.where(key_has_label(key))
        .select(key_doc_id(key).alias("doc_id"), key_label(key).alias("label"))
        .groupBy("doc_id", "label")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_label.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_labels"),
            F.sort_array(F.collect_list("label")).alias("labels"),
            F.sum("_n").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_labels") >= 2)
    )


def holdout_split(records: DataFrame, n_folds: int = 5, holdout_fold: int = 0, key: str = "record_key") -> DataFrame:
    """``record_key, split, n_rows``: 'holdout' for keys in ``holdout_fold``, else 'train'."""
    return (
        records.groupBy(F.col(key).alias("record_key"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "record_key",
            F.when(key_fold("record_key", n_folds) == holdout_fold, F.lit("holdout")).otherwise(F.lit("train")).alias("split"),
            "n_rows",
        )
    )


def clean_records(records: DataFrame, key: str = "record_key", body: str = "body") -> DataFrame:
    """``record_key, body`` with every body reduced to its letter-only lines."""
    from textnb.functions import clean_alpha_lines

    return records.select(F.col(key).alias("record_key"), clean_alpha_lines(body).alias("body"))

