"""Passages found by the positional index against a search of every text for every phrase."""

import random
import re

import pytest
from textnb.llm import decontamination as dc

WORD = re.compile(dc.WORD_PATTERN)


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def phrases_of(text, width):
    found = split(text)
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def brute_force(docs, items, width):
    owners = {}
    for item_id, text in items:
        for phrase in phrases_of(text, width):
            owners.setdefault(phrase, set()).add("" if item_id is None else str(item_id))
    for doc_id, text in docs:
        found, hit, ids = split(text), set(), set()
        for i in range(len(found)):
            for n in range(1, width + 1):
                if i + n <= len(found) and tuple(found[i : i + n]) in owners:
                    hit |= set(range(i, i + n))
                    ids |= owners[tuple(found[i : i + n])]
        yield doc_id, len(found), len(hit), tuple(sorted(ids))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "Née", "née", "x1", "cat", "ÉTÉ", "été", "dog"]
    draw = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, draw(rng.choice([3, 4, 7, 9]))) for i in range(25)]
    items += [(25, None), (26, ""), (27, "!?"), (28, "unheard of"), (3, items[3][1]), (30, items[3][1]), (None, "cat cat cat")]
    docs = [(i, draw(rng.choice([0, 1, 3, 30, 60]))) for i in range(60)]
    docs += [(100, None), (101, " .. "), (7, docs[7][1]), (7, docs[7][1]), (None, items[0][1]), (102, "cat " * 3_000)]
    return docs, items


@pytest.mark.parametrize("width", [4, 10])
def test_hits_equal_brute_force(spark, texts, width):
    docs, items = texts
    rows = dc.contaminated_words(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        width,
    ).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in rows), key=key) == sorted(brute_force(docs, items, width), key=key)


def test_words_near_their_places(spark, scratch):
    docs = [(0, "a quick brown fox"), (1, "a brown quick fox"), (2, "a quick very brown fox"), (3, "fox brown quick a"), (4, "quick brown")]
    index = dc.positional_index(spark.createDataFrame(docs, "doc_id long, text string"), f"{scratch}/index")
    phrases, _ = dc.item_phrases(spark.createDataFrame([(1, "quick brown fox")], "item_id long, text string"), scratch)
    ids = {r.row: r.doc_id for r in index.select("row", "doc_id").distinct().collect()}
    found = [{ids[r.row] for r in dc.phrase_matches(index, phrases, f"{scratch}/{n}", slack=n).collect()} for n in (0, 1, 2)]
    assert found[0] == {0} and found[1] >= {0, 2} and found[2] >= {0, 1, 2} and 4 not in found[2]


def test_empty_tables(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "the cat")], "item_id long, text string")
    assert dc.contaminated_words(no_docs, items).collect() == []
    found = dc.contaminated_words(odd_docs, items.where("false")).collect()
    assert len(found) == 10 and all(r.n_hit == 0 and r.item_ids == [] for r in found)
