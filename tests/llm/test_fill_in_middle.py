"""Fill-in-the-middle texts against a plain Python version, and back again."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F
from textnb.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text, changed=50, suffix_first=80):
    text, key = text or "", "" if key is None else key
    draws = [int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    tokens = TOKEN.findall(text)
    first, second = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or any(m in text for m in fim.MARKS) or draws[2] % 100 >= changed:
        return len(tokens), "plain", None, None, text
    cuts = len(prefix), len(middle)
    if draws[3] % 100 < suffix_first:
        return len(tokens), "spm", *cuts, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", *cuts, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_a_plain_version_and_can_be_restored(spark, odd_docs):
    odd = [(100 + i, t) for i, t in enumerate(["  lead", "trail \n", "é ü x 😀😀 z", "a <P> b", "<<P", "<S", "one", "a\x0bb\x0cc"])]
    many = [(1000 + i, "née <" * (i % 7) + " word\t😀 end " * (i % 11)) for i in range(300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(odd + many, "doc_id long, text string"))
    for changed, suffix_first in ((50, 80), (100, 50)):
        column = fim.fill_in_middle("text", "doc_id", changed_percent=changed, suffix_first_percent=suffix_first)
        rows = docs.withColumn("fim", column).withColumn("back", fim.restored("fim.output", "fim.form")).collect()
        assert len(rows) == 18 + 300 and {r.fim.form for r in rows} == {"plain", "psm", "spm"}
        for r in rows:
            assert tuple(r.fim) == expected(r.doc_id, r.text, changed, suffix_first)
            assert r.back == (r.text or "")


def test_empty_table(no_docs):
    assert no_docs.select(fim.fill_in_middle("text", "doc_id").alias("fim")).select("fim.*").collect() == []


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "mine", 7)], "doc_id long, text string, form string, n int")
    row = docs.select("*", fim.fill_in_middle("text", F.col("doc_id")).alias("fim")).first()
    assert (row["form"], row["n"], row["fim"]["n"]) == ("mine", 7, 3)


def test_rank_index_is_exact_and_bounded():
    rng = np.random.default_rng(3)
    for steps in (np.ones(1, int), rng.integers(1, 9, 5_000), np.concatenate([rng.integers(1, 5, 900), [70_000], rng.integers(1, 900, 900)])):
        offsets = np.append(0, np.cumsum(steps))
        for bound in (1, 16, 127):
            index = fim.RankIndex.fit(offsets, bound)
            assert np.array_equal(index.offset(np.arange(len(offsets))), offsets)
            assert np.abs(index.residuals.astype(int)).max() <= bound
    assert len(fim.RankIndex.fit(np.arange(0, 60_000, 6)).starts) == 1
