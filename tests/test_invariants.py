"""Invariants: the likelihoods agree with MLlib's, and the physical layout of
the input does not change predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textnb.operators import records as rec
from textnb.operators import score as sc
from textnb.operators import train

TRAIN = [
    ("china", "Chinese Beijing Chinese "),
    ("china", "Chinese Chinese Shanghai "),
    ("china", "Chinese Macao "),
    ("japan", "Tokyo Japan Chinese "),
]


def test_likelihoods_match_mllib_theta(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer, StringIndexer

    docs = spark.createDataFrame(TRAIN, "label string, text string")
    tokens = docs.withColumn("words", F.split(F.rtrim("text"), " "))
    cv = CountVectorizer(inputCol="words", outputCol="features").fit(tokens)
    indexed = StringIndexer(inputCol="label", outputCol="y").fit(tokens)
    data = indexed.transform(cv.transform(tokens))
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="features", labelCol="y").fit(data)
    theta = nb.theta.toArray()
    ours = {(r["label"], r["word"]): r["prob"] for r in train.NaiveBayesModel.from_counts(train.class_word_counts(docs)).word_likelihoods().collect()}
    for ci, label in enumerate(indexed.labels):
        for wi, word in enumerate(cv.vocabulary):
            if (label, word) in ours:
                assert math.log(ours[(label, word)]) == pytest.approx(theta[ci][wi], abs=1e-12)


def test_repartitioned_input_predicts_the_same(spark, sf001):
    records = spark.read.parquet(f"{sf001}/train_records.parquet")
    tests = spark.read.parquet(f"{sf001}/test_records.parquet")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(rec.documents_from_records(records)))
    reshuffled = train.NaiveBayesModel.from_counts(
        train.class_word_counts(rec.documents_from_records(records.repartition(13, "body")))
    )
    a = {r["doc_key"]: r["predicted"] for r in sc.predict(model, rec.documents_from_records(tests)).collect()}
    b = {r["doc_key"]: r["predicted"] for r in sc.predict(reshuffled, rec.documents_from_records(tests.repartition(7))).collect()}
    assert a == b and len(a) == tests.select("record_key").distinct().count()


def test_priors_sum_to_one_and_masses_are_one(spark, sf001):
    records = spark.read.parquet(f"{sf001}/train_records.parquet")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(rec.documents_from_records(records)))
    rows = train.model_invariants(model).collect()
    assert math.isclose(sum(r["prior"] for r in rows), 1.0, rel_tol=1e-12)
    assert all(abs(r["mass"] - 1) <= 1e-9 for r in rows)
