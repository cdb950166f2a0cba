"""Classes that tie exactly: the smallest name wins, however the weights were added up."""

from __future__ import annotations

import random

import pytest

from textnb.operators import score, train


@pytest.mark.parametrize("unseen", ["laplace", "legacy"])
def test_long_documents_with_equal_classes(spark, unseen):
    rng = random.Random(4)
    body = " ".join(f"w{i} " * rng.randint(1, 9) for i in range(80))
    training = spark.createDataFrame([(c, body) for c in "fbdace"], "label string, text string")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(training))
    docs = [(str(i), " ".join(f"w{rng.randrange(80)}" for _ in range(300))) for i in range(40)]
    found = score.predict(model, spark.createDataFrame(docs, "doc_key string, text string").repartition(7), unseen=unseen)
    assert {r.predicted for r in found.collect()} == {"a"}
