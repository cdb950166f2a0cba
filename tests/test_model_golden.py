"""The small golden case and the edge cases of training and scoring.

Training documents and t1 follow Table 13.1 of Manning, Raghavan and Schuetze,
Introduction to Information Retrieval (2008); priors here are token shares, so
scores differ from the book's.  Expected values were worked out by hand.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textnb.operators import score as sc
from textnb.operators import train
from textnb.sources import model_store

TRAIN = [
    ("d1", "china", "Chinese Beijing Chinese "),
    ("d2", "china", "Chinese Chinese Shanghai "),
    ("d3", "china", "Chinese Macao "),
    ("d4", "japan", "Tokyo Japan Chinese "),
]
TEST = [
    ("t1", "Chinese Chinese Chinese Tokyo Japan "),
    ("t2", "Tokyo Japan "),
    ("t3", "Beijing Shanghai "),
    ("t4", "Osaka "),
    ("t5", ""),
]
# doc -> ((china, japan) default scores, predicted, (china, japan) compatibility-mode scores, predicted)
EXPECTED = {
    "t1": ((-8.138462, -8.819670), "china", (2.417767, -8.819670), "china"),
    "t2": ((-5.596568, -4.307438), "japan", (4.959661, -4.307438), "china"),
    "t3": ((-4.210274, -5.693732), "china", (-4.210274, 3.095166), "japan"),
    "t4": ((-2.957511, -3.496508), "china", (2.320604, 0.897942), "china"),
    "t5": ((-0.318454, -1.299283), "china", (2.320604, 0.897942), "china"),
}


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(TRAIN, "doc_id string, label string, text string")
    return train.NaiveBayesModel.from_counts(train.class_word_counts(docs))


@pytest.fixture(scope="module")
def test_docs(spark):
    return spark.createDataFrame(TEST, "doc_key string, text string")


def test_counts_totals_vocabulary(model):
    counts = {(r["label"], r["word"]): r["n"] for r in model.counts.collect()}
    assert counts[("china", "Chinese")] == 5 and counts[("japan", "Chinese")] == 1
    assert {r["label"]: r["n_tokens"] for r in model.totals.collect()} == {"china": 8, "japan": 3}
    assert model.vocabulary.count() == 6


def test_priors_likelihoods_and_unseen(model):
    stats = {r["label"]: r for r in model.class_stats().collect()}
    assert stats["china"]["prior"] == pytest.approx(8 / 11)
    assert stats["japan"]["prior"] == pytest.approx(3 / 11)
    probs = {(r["label"], r["word"]): r["prob"] for r in model.word_likelihoods().collect()}
    assert probs[("china", "Chinese")] == pytest.approx(6 / 14)
    assert probs[("china", "Macao")] == pytest.approx(2 / 14)
    assert probs[("japan", "Tokyo")] == pytest.approx(2 / 9)
    unseen = {r["label"]: r["weight"] for r in model.unseen_word_weights("laplace").collect()}
    legacy = {r["label"]: r["weight"] for r in model.unseen_word_weights("legacy").collect()}
    assert unseen == pytest.approx({"china": 1 / 14, "japan": 1 / 9})
    assert legacy == pytest.approx({"china": 14.0, "japan": 9.0})


def test_model_invariants(model):
    rows = train.model_invariants(model).collect()
    assert all(abs(r["mass"] - 1) < 1e-12 for r in rows)
    assert math.isclose(sum(r["prior"] for r in rows), 1.0)


def _scores(model, docs, unseen, tokenizer):
    rows = sc.score_documents(model, docs, "doc_key", "text", unseen, tokenizer).collect()
    return {(r["doc_key"], r["label"]): r["score"] for r in rows}


def test_default_scores_and_predictions(model, test_docs):
    scores = _scores(model, test_docs, "laplace", "whitespace")
    assert len(scores) == len(TEST) * 2
    predicted = {r["doc_key"]: r["predicted"] for r in sc.predict(model, test_docs, "doc_key").collect()}
    for doc, (want, label, _, _) in EXPECTED.items():
        assert scores[(doc, "china")] == pytest.approx(want[0], abs=1e-6)
        assert scores[(doc, "japan")] == pytest.approx(want[1], abs=1e-6)
        assert predicted[doc] == label


def test_compatibility_scores_and_predictions(model, test_docs):
    scores = _scores(model, test_docs, "legacy", "single_space")
    predicted = {
        r["doc_key"]: r["predicted"]
        for r in sc.predict(model, test_docs, "doc_key", unseen="legacy", tokenizer="single_space").collect()
    }
    for doc, (_, _, want, label) in EXPECTED.items():
        assert scores[(doc, "china")] == pytest.approx(want[0], abs=1e-6)
        assert scores[(doc, "japan")] == pytest.approx(want[1], abs=1e-6)
        assert predicted[doc] == label


def test_same_name_documents_compete_only_when_merged(spark, model):
    # china:x holds t3's text, japan:x holds t2's; each is scored on its own.
    docs = spark.createDataFrame(
        [("china:x", "x", "Beijing Shanghai "), ("japan:x", "x", "Tokyo Japan ")], "doc_key string, doc_id string, text string"
    )
    per_key = {r["doc_key"]: r["predicted"] for r in sc.predict(model, docs, ["doc_key", "doc_id"], by="doc_key").collect()}
    assert per_key == {"china:x": "china", "japan:x": "japan"}
    merged = sc.predict(model, docs, ["doc_key", "doc_id"], by="doc_id").collect()
    assert [(r["doc_id"], r["predicted"]) for r in merged] == [("x", "china")]


def test_repeated_rows_score_like_one(spark, model):
    once = spark.createDataFrame([("k", "Tokyo Japan ")], "doc_key string, text string")
    thrice = spark.createDataFrame([("k", "Tokyo Japan ")] * 3, "doc_key string, text string")
    a = _scores(model, once, "laplace", "whitespace")
    b = _scores(model, thrice, "laplace", "whitespace")
    assert a == pytest.approx(b)


def test_key_with_two_bodies_takes_best_row(spark, model):
    docs = spark.createDataFrame([("k", "Tokyo Japan "), ("k", "Beijing Shanghai ")], "doc_key string, text string")
    scores = _scores(model, docs, "laplace", "whitespace")
    assert scores[("k", "china")] == pytest.approx(-4.210274, abs=1e-6)
    assert scores[("k", "japan")] == pytest.approx(-4.307438, abs=1e-6)


def test_tie_goes_to_smallest_label(spark):
    docs = spark.createDataFrame([("a", "x "), ("b", "y ")], "label string, text string")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(docs))
    test = spark.createDataFrame([("d", "z ")], "doc_key string, text string")
    assert sc.predict(model, test, "doc_key").first()["predicted"] == "a"
    assert sc.predict(model, test, "doc_key", unseen="legacy").first()["predicted"] == "a"


def test_colon_words_and_case_are_distinct(spark):
    docs = spark.createDataFrame([("c", "a:b a:c Cat cat ")], "label string, text string")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(docs))
    assert model.vocabulary.count() == 4


def test_empty_class_and_null_label_do_not_exist(spark):
    docs = spark.createDataFrame(TRAIN + [("e1", "e", ""), ("n1", None, "Chinese ")], "doc_id string, label string, text string")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(docs))
    assert sorted(r["label"] for r in model.totals.collect()) == ["china", "japan"]
    assert model.vocabulary.count() == 6


def test_null_test_text_scores_as_empty(spark, model):
    docs = spark.createDataFrame([("n", None)], "doc_key string, text string")
    scores = _scores(model, docs, "laplace", "whitespace")
    assert scores[("n", "china")] == pytest.approx(-0.318454, abs=1e-6)


def test_empty_model_predicts_nothing(spark):
    docs = spark.createDataFrame([("a", "")], "label string, text string")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(docs))
    test = spark.createDataFrame([("d", "x ")], "doc_key string, text string")
    assert sc.predict(model, test, "doc_key").count() == 0
    assert train.corpus_totals(model.counts).first().asDict() == {"total_tokens": 0, "vocab_size": 0}


def test_export_refuses_values_beyond_32_bits(spark):
    counts = spark.createDataFrame([("c", "w", 2**31 - 1), ("c", "v", 1)], "label string, word string, n bigint")
    model = train.NaiveBayesModel.from_counts(counts)
    assert model.totals.first()["n_tokens"] == 2**31
    with pytest.raises(Exception, match="32-bit"):
        model_store.export_records(model).collect()


def test_export_refuses_labels_with_colons(spark):
    counts = spark.createDataFrame([("a:b", "w", 1)], "label string, word string, n bigint")
    with pytest.raises(Exception, match="colon"):
        model_store.export_records(train.NaiveBayesModel.from_counts(counts)).collect()


def test_model_split_over_part_files_predicts_the_same(spark, model, test_docs):
    records = model_store.export_records(model).withColumn(
        "part_file", F.concat(F.lit("part-r-0000"), (F.abs(F.hash("record_key")) % 3).cast("string"))
    )
    reloaded = model_store.model_from_records(records)
    a = {r["doc_key"]: r["predicted"] for r in sc.predict(model, test_docs, "doc_key").collect()}
    b = {r["doc_key"]: r["predicted"] for r in sc.predict(reloaded, test_docs, "doc_key").collect()}
    assert a == b


def test_scores_have_keys_times_classes_rows(model, test_docs):
    assert sc.score_documents(model, test_docs).count() == len(TEST) * 2


def test_posteriors_margin_and_top_k(model, test_docs):
    scores = sc.score_documents(model, test_docs)
    post = sc.class_posteriors(scores).groupBy("doc_key").agg(F.sum("posterior").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in post)
    margin = {r["doc_key"]: r for r in sc.prediction_margin(scores).collect()}
    assert margin["t2"]["predicted"] == "japan"
    assert margin["t2"]["margin"] == pytest.approx(-4.307438 + 5.596568, abs=1e-6)
    top = sc.top_k_classes(scores, 3).where("doc_key = 't1'").orderBy("rank").collect()
    assert [(r["rank"], r["label"]) for r in top] == [(1, "china"), (2, "japan")]


def test_any_number_of_classes(spark):
    # Made-up counts: class cI holds word wI twice and the shared word "common" once; c000001 has one word more.
    n = 150_000
    name = F.format_string("%06d", "id")
    pairs = F.array(F.struct(F.concat(F.lit("w"), name).alias("word"), F.lit(2).alias("n")), F.struct(F.lit("common").alias("word"), F.lit(1).alias("n")))
    counts = spark.range(n).select(F.concat(F.lit("c"), name).alias("label"), F.explode(pairs).alias("p")).select("label", "p.*")
    counts = counts.unionAll(spark.createDataFrame([("c000001", "extra", 1)], "label string, word string, n int"))
    model = train.NaiveBayesModel.from_counts(counts)
    test = spark.createDataFrame([("d1", "w000007 common"), ("d2", "unknown"), ("d3", ""), ("d4", "w149999")], "doc_key string, text string")
    predicted = {r["doc_key"]: r["predicted"] for r in sc.predict(model, test).collect()}
    assert predicted == {"d1": "c000007", "d2": "c000001", "d3": "c000001", "d4": "c149999"}
    scores = sc.score_documents(model, test.where("doc_key < 'd3'"))
    assert scores.count() == 2 * n
    assert {r["doc_key"]: r["predicted"] for r in sc.predict_from_scores(scores).collect()} == {"d1": "c000007", "d2": "c000001"}


@pytest.mark.parametrize("vocabulary, sizes", [(1, [1]), (6, [4, 9, 9]), (500, [1, 2, 3, 50, 499, 500, 7000]), (40_000, list(range(1, 9_000, 37)))])
def test_best_class_by_length_equals_a_search_of_all(spark, vocabulary, sizes):
    rows = [(f"c{i:04d}", s, float(s + vocabulary)) for i, s in enumerate(sizes)]
    classes = spark.createDataFrame(rows, "label string, n_tokens long, denom double")
    best = sc.best_by_length(classes).select("_from", "_to", "_best").distinct().collect()
    assert len(best) <= 2 * vocabulary**0.5 + 3
    for length in [*range(40), 100, 999, 39_999, 40_001, 10**6, 10**9]:
        exact = {label: math.log(n) - length * math.log(denom) for label, n, denom in rows}
        near = {r["_best"] for r in best if r["_from"] <= length <= r["_to"]}
        top = max(exact.values())
        assert near and all(exact[b] == pytest.approx(top, rel=1e-12, abs=1e-9) for b in near)


def test_frequent_words_are_dealt_over_tasks(spark):
    docs = spark.createDataFrame([(f"d{i}", f"common common x{i % 5}") for i in range(200)], "doc_key string, text string")
    words = spark.createDataFrame([("a", "common", 1.0), ("b", "common", 2.0), ("b", "x1", 4.0)], "label string, word string, w double")
    frequent = spark.createDataFrame([("common", 7)], "word string, parts int")
    plain, dealt = (
        sc.shared_words(docs, words, ["doc_key"], {"s": F.col("w")}, frequent=f).select("doc_key", "label", "_len", "_rows", "s") for f in (None, frequent)
    )
    assert sorted(map(str, plain.collect())) == sorted(map(str, dealt.collect())) and plain.where("s = 8").count() == 40


def test_texts_are_summed_by_blocks_of_classes(spark):
    """A word that all classes count meets a text once for each block, and the sums are those of the single classes."""
    training = spark.createDataFrame([(f"c{i}", " ".join(["shared"] * (i + 1)) + f" w{i % 7}") for i in range(40)], "label string, text string")
    docs = spark.createDataFrame([("a", "shared shared w3"), ("b", "w5 other"), ("c", "other"), ("d", None)], "doc_key string, text string")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(training))
    weights = model.counts.select("label", "word", F.log1p("n").alias("w"))
    shared, members = sc.block_sums(docs, weights, model.class_table(), ["doc_key"], 16)
    by_class = shared.select("doc_key", F.explode(F.array(*members)).alias("c")).where("c is not null").select("doc_key", "c.label", "c._s")
    single = sc.shared_words(docs, weights, ["doc_key"], {"_s": F.col("w")}).where("label is not null").select("doc_key", "label", "_s")
    assert sorted(map(tuple, by_class.collect())) == sorted(map(tuple, single.collect()))
    assert {r["doc_key"]: r["count"] for r in shared.where("_block is not null").groupBy("doc_key").count().collect()} == {"a": 3, "b": 3}
