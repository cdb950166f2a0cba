"""Pieces shared by the jobs: reading records as documents and fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textnb.operators import records as rec
from textnb.operators import train
from textnb.sources import model_store, storage, tables

# SQL (DuckDB dialect) shared by the reference SQL of the jobs: training rows
# with their label, and their whitespace tokens.
TRAIN_TOKENS_SQL = r"""
train_rows AS (
    SELECT split_part(record_key, ':', 1) AS label, coalesce(body, '') AS body
    FROM train_records
),
train_tokens AS (
    SELECT label, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM train_rows
),
counts AS (
    SELECT label, word, count(*)::BIGINT AS n FROM train_tokens GROUP BY label, word
),
totals AS (
    SELECT label, sum(n)::BIGINT AS n_tokens FROM counts GROUP BY label
),
corpus AS (
    SELECT (SELECT sum(n_tokens) FROM totals)::BIGINT AS total_tokens,
           (SELECT count(DISTINCT word) FROM counts)::BIGINT AS vocab_size
)"""

# Test rows with their key parts and whitespace tokens.
TEST_ROWS_SQL = r"""
test_rows AS (
    SELECT record_key AS doc_key,
           CASE WHEN strpos(record_key, ':') > 0
                THEN substr(record_key, strpos(record_key, ':') + 1) ELSE record_key END AS doc_id,
           coalesce(body, '') AS body,
           row_number() OVER () AS row_id
    FROM test_records
)"""


def training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records as ``doc_key, label, doc_id, text``."""
    return rec.documents_from_records(tables.train_records(spark, data_dir))


def test_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test records as ``doc_key, label, doc_id, text``."""
    return rec.documents_from_records(tables.test_records(spark, data_dir))


def fit(docs: DataFrame, path: str | None = None, mode: str = "error", store: str = "all") -> train.NaiveBayesModel:
    """Train a model on ``label, text`` documents.

    With ``path`` the model is written there and the returned model reads it
    back, so scoring starts from stored tables instead of recomputing
    training.  ``store="all"`` writes counts, class totals and vocabulary;
    ``store="counts"`` writes only the counts (the other two are small
    aggregates of them, derived when needed).
    """
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(docs))
    if path is None:
        return model
    if store == "counts":
        counts = storage.write_table(model.counts, f"{path.rstrip('/')}/counts", mode)
        return train.NaiveBayesModel.from_counts(counts)
    if store != "all":
        raise ValueError(f"unknown store {store!r}; expected 'all' or 'counts'")
    return model_store.save_model(model, path, "parquet", mode)


def fit_stored(spark: SparkSession, docs: DataFrame, name: str, store: str = "counts") -> train.NaiveBayesModel:
    """Train and store the model in a fresh folder of this run."""
    return fit(docs, storage.new_run_dir(spark, name), store=store)
