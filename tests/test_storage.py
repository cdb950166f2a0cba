"""Round trips through SequenceFiles and model stores, and write modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textnb.operators import records as rec
from textnb.operators import score as sc
from textnb.operators import train
from textnb.plans.records import scan_documents_seqfile
from textnb.sources import model_store, seqfile

TRAIN = [("china:d1", "Chinese Beijing Chinese "), ("china:d2", "Chinese Chinese Shanghai "), ("japan:d4", "Tokyo Japan Chinese ")]


@pytest.fixture(scope="module")
def model(spark):
    docs = rec.documents_from_records(spark.createDataFrame(TRAIN, "record_key string, body string"))
    return train.NaiveBayesModel.from_counts(train.class_word_counts(docs))


def test_text_pairs_round_trip_byte_for_byte(spark, scratch):
    # Made-up records, including an empty value, a tab, a colon in the name and accents.
    rows = [("a:1", "x y "), ("a:2", ""), ("b c:x y+z%.txt", "café\tline\r\nnext"), ("s:a:b", " ")]
    df = spark.createDataFrame(rows, "key string, value string")
    seqfile.write_pairs(df, f"{scratch}/docs")
    back = seqfile.read_pairs(spark, f"{scratch}/docs")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    docs = scan_documents_seqfile(spark, f"{scratch}/docs").collect()
    assert {(r["label"], r["doc_id"]) for r in docs} == {("a", "1"), ("a", "2"), ("b c", "x y+z%.txt"), ("s", "a:b")}


def test_sequence_file_replaced_only_with_overwrite(spark, scratch):
    df = spark.createDataFrame([("k", "v")], "key string, value string")
    seqfile.write_pairs(df, f"{scratch}/p")
    with pytest.raises(FileExistsError):
        seqfile.write_pairs(df, f"{scratch}/p")
    seqfile.write_pairs(df, f"{scratch}/p", mode="ignore")
    assert seqfile.read_pairs(spark, f"{scratch}/p").count() == 1
    for value in ("w", "x"):
        seqfile.write_pairs(df.select("key", F.lit(value)), f"{scratch}/p", mode="overwrite")
        assert list(map(tuple, seqfile.read_pairs(spark, f"{scratch}/p").collect())) == [("k", value)]


@pytest.mark.parametrize("fmt", ["parquet", "seqfile"])
def test_model_round_trip_keeps_predictions(spark, scratch, model, fmt):
    stored = model_store.save_model(model, f"{scratch}/m", fmt)
    loaded = model_store.load_model(spark, f"{scratch}/m", fmt)
    test = spark.createDataFrame([("t1", "Chinese Chinese Tokyo "), ("t2", "Tokyo Japan "), ("t3", "")], "doc_key string, text string")
    want = {r["doc_key"]: r["predicted"] for r in sc.predict(model, test).collect()}
    for m in (stored, loaded):
        assert {r["doc_key"]: r["predicted"] for r in sc.predict(m, test).collect()} == want
    assert sorted(map(tuple, loaded.counts.collect())) == sorted(map(tuple, model.counts.collect()))


def test_seqfile_export_layout(spark, scratch, model):
    model_store.save_model(model, f"{scratch}/m", "seqfile")
    records = {(r["dataset"], r["record_key"]): r["value"] for r in model_store.read_exported_records(spark, f"{scratch}/m").collect()}
    assert records[("ClassWordCounts", "china:Chinese")] == 4
    assert records[("ClassTotalWords", "china")] == 6
    assert records[("DiffTotalWords", "Tokyo")] == 1


def test_parquet_model_replaced_only_with_overwrite(spark, scratch, model):
    model_store.save_model(model, f"{scratch}/m")
    with pytest.raises(Exception):
        model_store.save_model(model, f"{scratch}/m")
    model_store.save_model(model, f"{scratch}/m", mode="overwrite")
    assert model_store.load_model(spark, f"{scratch}/m").counts.count() == model.counts.count()


def test_merge_batch_applies_each_batch_once(spark, scratch, model):
    base = f"{scratch}/store"
    extra = spark.createDataFrame([("china", "Chinese", 2), ("korea", "Seoul", 1)], "label string, word string, n bigint")
    model_store.merge_batch(spark, base, model.counts, "seed")
    first = model_store.merge_batch(spark, base, extra, "b1")
    again = model_store.merge_batch(spark, base, extra, "b1")
    want = {("china", "Chinese"): 6, ("korea", "Seoul"): 1}
    for m in (first, again):
        counts = {(r["label"], r["word"]): r["n"] for r in m.counts.collect()}
        assert all(counts[k] == v for k, v in want.items())
        assert {r["label"]: r["n_tokens"] for r in m.totals.collect()}["china"] == 8
    assert model_store.applied_batches(spark, base).count() == 2
    assert model_store.merge_batch(spark, base, extra, "b2").counts.where(F.col("word") == "Seoul").first()["n"] == 2
