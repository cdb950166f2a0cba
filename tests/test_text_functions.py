"""Tokenizers, line cleaning, key splitting and folds on small hand-made rows."""

from __future__ import annotations

import zlib

import pytest

from textnb.functions import (
    clean_alpha_lines,
    key_doc_id,
    key_fold,
    key_label,
    one_word_per_line,
    single_space_tokens,
    whitespace_tokens,
)

# text, whitespace tokens, single-space pieces, cleaned lines
CASES = [
    ("", [], [""], ""),
    (" ", [], [], ""),
    ("a b ", ["a", "b"], ["a", "b"], ""),
    ("a  b", ["a", "b"], ["a", "", "b"], ""),
    (" a", ["a"], ["", "a"], ""),
    ("a\tb\nc", ["a", "b", "c"], ["a\tb\nc"], "c "),
    ("a\x0bb", ["a\x0bb"], ["a\x0bb"], ""),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"], ""),
    ("abc\n", ["abc"], ["abc\n"], "abc "),
    ("abc\u2028", ["abc\u2028"], ["abc\u2028"], ""),
    ("abc ", ["abc"], ["abc"], ""),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")


def test_tokenizers_and_cleaning(texts):
    got = {
        r["i"]: r
        for r in texts.select(
            "i",
            whitespace_tokens("text").alias("ws"),
            single_space_tokens("text").alias("ss"),
            clean_alpha_lines("text").alias("clean"),
        ).collect()
    }
    for i, (_, ws, ss, clean) in enumerate(CASES):
        assert got[i]["ws"] == ws, CASES[i]
        assert got[i]["ss"] == ss, CASES[i]
        assert got[i]["clean"] == clean, CASES[i]


def test_null_text(spark):
    row = spark.createDataFrame([(None,)], "text string").select(
        whitespace_tokens("text").alias("ws"),
        single_space_tokens("text").alias("ss"),
        clean_alpha_lines("text").alias("clean"),
        one_word_per_line("text").alias("lines"),
    ).first()
    assert row["ws"] == [] and row["ss"] == [""] and row["clean"] == "" and row["lines"] == ""


def test_mixed_line_ends(spark):
    text = "cat\r\nDog\rx1\n\ntwo words\ncafé\nend"
    got = spark.createDataFrame([(text,)], "text string").select(clean_alpha_lines("text")).first()[0]
    assert got == "cat Dog end "


def test_one_word_per_line_keeps_other_breaks(spark):
    got = spark.createDataFrame([("a \t b\r\nc\fd",)], "text string").select(one_word_per_line("text")).first()[0]
    assert got == "a\nb\r\nc\nd"


def test_key_parts(spark):
    keys = ["markets:12", "c:x:y", ":n", "notes", " markets:1"]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select(
        "k", key_label("k").alias("label"), key_doc_id("k").alias("doc_id")
    ).collect()
    parts = {r["k"]: (r["label"], r["doc_id"]) for r in got}
    assert parts == {
        "markets:12": ("markets", "12"),
        "c:x:y": ("c", "x:y"),
        ":n": ("", "n"),
        "notes": ("notes", "notes"),
        " markets:1": (" markets", "1"),
    }


def test_fold_is_crc32_of_utf8(spark):
    keys = ["general:a.txt", "santé:1", "x", "", "world news:doc-1"]
    got = {
        r["k"]: r["f"]
        for r in spark.createDataFrame([(k,) for k in keys], "k string").select("k", key_fold("k").alias("f")).collect()
    }
    assert got == {k: zlib.crc32(k.encode("utf-8")) % 5 for k in keys}


def test_whitespace_tokens_match_python(spark):
    import re

    texts = ["x  y\tz\n\r\fw", "\x0b\xa0 one two three", "", "  lead trail  "]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whitespace_tokens("t").alias("w")).collect()
    for r in got:
        assert r["w"] == re.findall(r"[^ \t\n\r\f]+", r["t"])


def test_utc_date_ignores_session_time_zone(spark):
    import datetime as dt

    from textnb.functions import utc_date

    ts = dt.datetime(2026, 10, 1, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.date(2026, 10, 1)
