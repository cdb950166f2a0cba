"""Fingerprints, near-duplicates, mixing, packing and sharding against plain versions."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textnb.llm import components, fingerprints, mixing, packing, sharding, simhash
from textnb.sources import storage


def test_fingerprints_estimate_weighted_overlap():
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.5, 300) % 200) for _ in range(40)]
    found = fingerprints.signatures(texts)
    for i in range(0, 40, 2):
        a, b = Counter(texts[i].split()), Counter(texts[i + 1].split())
        exact = sum((a & b).values()) / sum((a | b).values())
        assert abs((found[i] == found[i + 1]).mean() - exact) < 0.2


def test_each_text_meets_the_next_by_id(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, f"text number {i} " * (i % 7)) for i in range(100)], "doc_id long, text string")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    for row in fingerprints.edit_likeness(docs).collect():
        edited = fingerprints.edited_text(texts[row.doc_id], texts[(row.doc_id + 1) % 100])
        assert row.edited_fingerprint == fingerprints.as_text(fingerprints.signatures([edited])[0])
        assert row.n_chars == len(texts[row.doc_id])
    assert fingerprints.edit_likeness(odd_docs).count() == 10
    assert fingerprints.edit_likeness(no_docs).count() == 0


def test_trie_join_finds_every_near_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 150, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 6), replace=False))) for b in np.repeat(base[:40], 5)]
    leaves = np.unique(np.concatenate([base, np.array(near, np.uint64)]))
    apart = np.bitwise_count(leaves[:, None] ^ leaves[None, :])
    for starts in ([0], [0, 50, 51, 120]):
        group = np.searchsorted(starts, np.arange(len(leaves)), side="right")
        found = [(int(a), int(b)) for x, y in simhash.near_leaves(leaves, np.array(starts), 4) for a, b in zip(x, y)]
        together = (apart <= 4) & (group[:, None] == group[None, :])
        assert sorted(found) == [(int(a), int(b)) for a, b in zip(*np.nonzero(together)) if a < b]


@pytest.mark.parametrize("at_once", [50, 1 << 20])
def test_links_connect_all_near_fingerprints(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(simhash, "LEAVES_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    base = np.repeat(rng.integers(0, 2**64, 60, dtype=np.uint64), 8)
    prints = np.unique(base ^ np.array([sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in base], np.uint64))
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    groups = components.connected_components(simhash.near_links(rows), scratch).collect()
    found = {r.node: r.component for r in groups}
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    while (smallest := np.where(near, label[None, :], len(label)).min(axis=1)).tolist() != label.tolist():
        label = smallest
    component = [found.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len({(a, b) for a, b in zip(component, label.tolist())}) == len(set(component)) == len(set(label.tolist()))


def test_long_chains_take_few_turns(spark, scratch):
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionAll(spark.createDataFrame([(2000, 2001)], "a long, b long"))
    found = components.connected_components(links, scratch).groupBy("component").count().collect()
    assert sorted(r["count"] for r in found) == [2, 1001]
    assert len([f for f in os.listdir(scratch) if f.startswith(("links", "moves"))]) <= 14


def test_near_duplicate_groups(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    group = {r.doc_id: r.component_id for r in found}
    assert len(found) == 10 and group[7] == group[1] == 1 and group[3] == group[4] == group[5] == 3 and group[8] == 8
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.component for r in found})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_mix_meets_targets(spark, odd_docs, no_docs, scratch):
    rows = [(i, "abc"[i % 7 % 3], 1 + i % 50) for i in range(3000)]
    docs = storage.write_table(spark.createDataFrame(rows, "doc_id long, source string, size long"), f"{scratch}/sized")
    sources = defaultdict(list)
    for r in mixing.with_copies(docs).collect():
        sources[r.source].append(r)
    for held in sources.values():
        assert abs(sum(r.copies * r.size for r in held) - held[0].target) < 60
        assert all(0 <= r.copies <= 2 for r in held) and held[0].target <= 2 * held[0].source_size
    assert abs(sum(h[0].target for h in sources.values()) - 1.5 * sum(r[2] for r in rows)) < 1e-6
    assert mixing.with_copies(odd_docs.withColumn("size", mixing.word_count("text"))).count() == 10
    assert mixing.mixed_documents(no_docs).count() == 0


def test_copies_equal_a_walk_along_each_source(spark, scratch):
    rows = [(i, "ab"[i % 2], 1 + i * i % 90) for i in range(400)]
    docs = storage.write_table(spark.createDataFrame(rows, "doc_id long, source string, size long"), f"{scratch}/walk")
    sources = defaultdict(list)
    for r in mixing.with_copies(docs, weights=(3, 1)).collect():
        sources[r.source].append(r)
    for held in sources.values():
        expected, sizes = held[0].target / held[0].source_size, defaultdict(list)
        for r in held:
            # One offset and equal steps: any run of the line-up is taken as often as it expects, but for one copy.
            sizes[int(4 * np.log2(r.size + 1))].append(r.copies)
        taken = wanted = 0
        for group in sorted(sizes, reverse=True):
            taken, wanted = taken + sum(sizes[group]), wanted + expected * len(sizes[group])
            assert abs(taken - wanted) <= 1


def test_mix_counts_words_whatever_columns_documents_have(spark, scratch):
    rows = [(i, "ab"[i % 2], "word " * (1 + i % 9), 1000 * (i % 5), -i) for i in range(200)]
    docs = storage.write_table(spark.createDataFrame(rows, "doc_id long, source string, text string, size long, copies long"), f"{scratch}/own")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(
        rows[r.doc_id] for r in mixing.mixed_documents(docs.drop("size", "copies")).collect()
    )


@pytest.mark.parametrize("pieces", [0, 3, 500])
def test_patterns_cover_the_demand(pieces):
    demand = np.bincount(np.random.default_rng(2).integers(0, 31, pieces), minlength=32)
    patterns = packing.cutting_patterns(demand)
    assert (sum((p * n for p, n in patterns), np.zeros(32, int)) == demand).all()
    assert all((p * np.arange(1, 33)).sum() <= 32 for p, _ in patterns)


def test_packed_tokens_are_all_tokens(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for r in odd_docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], np.uint32)
        expected.update((r.doc_id, i, zlib.crc32(ids[i : i + 2048])) for i in range(0, len(ids), 2048))
    found = packing.pack_documents(odd_docs, path).collect()
    assert Counter((r.doc_id, r.start, zlib.crc32(r.ids)) for r in found) == expected
    assert all(len(r.ids) == 4 * r.length for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == list(np.cumsum([0] + [n for _, n in held])[:-1]) and sum(n for _, n in held) <= 2048
    assert packing.pack_documents(no_docs, path).count() == 0


def test_words_are_tokenized_once_for_all_spellings():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    words = packing.WordTokenizer(path)
    words.encode(pa.array(["Hello, hello! HELLO?", None, "hello&&& (Hello)"]), 1)
    assert {w for w in words.known if "hello" in w.lower()} <= {"hello", "(hello"}
    # Made up for the test: marks in odd places, accents, composed and not, and reserved tokens.
    odd = ["Don't x'real rock'n'roll", "É,é e\u0301, A=\u0338b I\u0307.", "a1b2.c3-d_e", "İstanbul... STRASSE/ß", "", "x\u00a0y\u3000z\x1c."]
    for texts in (odd, [*odd, "end<|endoftext|>", "End<|EndOfText|>"]):
        ids, bounds = words.encode(pa.array(["cut off", *texts]).slice(1), 1)
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [[*words.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_pipeline_ends_with_the_tokens_of_all_documents(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    expected = Counter()
    for r in odd_docs.collect():
        expected.update([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    name, last = corpus_pipeline.STAGES[-1]
    assert name == "packing"
    assert Counter(i for r in last(spark, odd_docs, "").collect() for i in np.frombuffer(r.ids, "<u4").tolist()) == expected


def test_shards_are_exact_and_gapless(spark, odd_docs, no_docs):
    many = spark.range(0, 1003, 1, 5).select("id", F.lit("own").alias("_block"), F.lit(7).alias("slot"))
    for docs, rows in ((many, 1003), (odd_docs, 10), (no_docs, 0)):
        found, slots = sharding.shuffled_into_shards(docs).collect(), defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        columns = [c for c in docs.columns if c != "slot"]
        assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(map(tuple, docs.select(columns).collect()))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert {len(s) for s in slots.values()} <= {rows // 8, -(-rows // 8)}


def test_shuffle_is_uniform(spark):
    # Rows of each third of the table should reach every quarter of every shard equally often.
    found = sharding.shuffled_into_shards(spark.range(0, 9600, 1, 3), 2).toPandas()
    landed = found.groupby([found.id // 3200, "shard", found.slot // 1200]).size()
    assert len(landed) == 24 and abs(landed - 400).max() < 80


def test_hypergeometric_draws_have_the_right_mean_and_variance():
    import random

    rng = random.Random(1)
    draws = np.array([sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(draws.mean() - 6) < 0.1 and abs(draws.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
