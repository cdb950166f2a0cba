"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a stored table,
and all but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.llm import mixing, packing, quality_classifier, secrets, simhash
from textnb.sources import storage, tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, accepts."""
    model = quality_classifier.learn(docs, tables.read_table(spark, data_dir, "labels"))
    scored = quality_classifier.with_quality(docs, model, "_quality")
    return scored.where(F.col("_quality") >= quality_classifier.KEEP_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced by a mark."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of fixed length: the token ids of every piece of every document, and its place."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and read again."""
    docs = tables.read_table(spark, data_dir, "documents")
    folder = storage.new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = storage.write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
