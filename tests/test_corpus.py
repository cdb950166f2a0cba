"""The directory corpus: ingesting and packing hand-made files."""

from __future__ import annotations

import os

import pytest

from textnb.plans import corpus as plans
from textnb.sources import corpus
from textnb.streaming.jobs import packed_records

SCHEMA = "path string, size_bytes bigint, modified_at timestamp, content binary"


def files(spark, entries):
    rows = [(p, len(b), None, bytearray(b)) for p, b in entries]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up corpus files: a Latin-1 (invalid UTF-8) file, odd names, a top-level file.
ENTRIES = [
    ("train/A/1.txt", b"cat\ndog\n"),
    ("train/A/empty.txt", b""),
    ("train/A/bad.txt", b"caf\xe9\nok\n"),
    ("train/B c/x y+z%.txt", b"eel\n"),
    ("train/A/_u.txt", b"under\n"),
    ("train/A/.h", b"hidden\n"),
    ("train/top.txt", b"top\n"),
    ("train/A/mixed.txt", b"cat\r\nDog\rx1\n\ntwo words\ncaf\xc3\xa9\nend"),
    ("test/A/t.txt", b"dog\n"),
]


def test_ingest_keeps_names_and_decodes(spark):
    got = {(r["label"], r["doc_id"]): r["text"] for r in corpus.ingest_corpus(files(spark, ENTRIES), "train").collect()}
    assert got[("A", "1.txt")] == "cat\ndog\n"
    assert got[("A", "empty.txt")] == ""
    assert got[("A", "bad.txt")] == "caf�\nok\n"
    assert ("B c", "x y+z%.txt") in got and ("A", "_u.txt") in got and ("A", ".h") in got
    assert len(got) == 7


def test_pack_cleans_to_letter_lines(spark):
    got = {r["record_key"]: r["body"] for r in corpus.pack_corpus(files(spark, ENTRIES), "train").collect()}
    assert got["A:1.txt"] == "cat dog "
    assert got["A:empty.txt"] == ""
    assert got["A:bad.txt"] == "ok "
    assert got["B c:x y+z%.txt"] == "eel "
    assert got["A:mixed.txt"] == "cat Dog end "
    assert "top.txt" not in "".join(got)


def test_nested_file_is_an_error(spark):
    with pytest.raises(Exception, match="nested"):
        corpus.ingest_corpus(files(spark, ENTRIES + [("train/B c/n/deep.txt", b"x\n")]), "train").collect()


def test_colon_in_class_directory_is_an_error_when_packing(spark):
    with pytest.raises(Exception, match="colon"):
        corpus.pack_corpus(files(spark, [("train/a:b/f", b"x\n")]), "train").collect()


def test_report_counts_files(spark):
    rows = {(r["root"], r["class"]): r for r in corpus.corpus_file_report(files(spark, ENTRIES)).collect()}
    a = rows[("train", "A")]
    assert (a["n_files"], a["n_empty"], a["n_bad_utf8"]) == (6, 1, 1)
    assert a["n_clean_empty"] == 1
    assert rows[("train", None)]["n_files"] == 1


def test_stream_packing_matches_batch_packing(spark):
    df = files(spark, ENTRIES)
    streamed = {(r["root"], r["record_key"], r["body"]) for r in packed_records(df).collect()}
    for root in ("train", "test"):
        batch = {(root, r["record_key"], r["body"]) for r in corpus.pack_corpus(df, root).collect()}
        assert {s for s in streamed if s[0] == root} == batch


def lay_out(tree, entries):
    for path, body in entries:
        full = os.path.join(tree, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(body)


def test_directory_reader(spark, scratch):
    lay_out(scratch, ENTRIES)
    read = {r["path"]: (r["size_bytes"], bytes(r["content"])) for r in corpus.read_corpus_dir(spark, scratch).collect()}
    assert read == {path: (len(body), body) for path, body in ENTRIES}
    assert {r["path"] for r in corpus.read_corpus_dir(spark, scratch, ["test"]).collect()} == {"test/A/t.txt"}
    with pytest.raises(FileNotFoundError):
        corpus.read_corpus_dir(spark, scratch, ["absent"])


def test_pack_tree(spark, scratch):
    tree = f"{scratch}/tree"
    lay_out(tree, ENTRIES)
    packed = {(r["root"], r["key"]): r["value"] for r in plans.pack_tree(spark, tree, f"{scratch}/out").collect()}
    want = {(root, r["record_key"]): r["body"] for root in ("train", "test") for r in corpus.pack_corpus(files(spark, ENTRIES), root).collect()}
    assert packed == want and ("train", "A:.h") in packed and packed[("train", "A:empty.txt")] == ""
    with pytest.raises(FileExistsError):
        plans.pack_tree(spark, tree, f"{scratch}/out")
    lay_out(tree, [("test/A/new", b"fresh\n")])
    again = plans.pack_tree(spark, tree, f"{scratch}/out", mode="overwrite").where("key = 'A:new'").collect()
    assert [r["value"] for r in again] == ["fresh "]
    for odd, reason in (("train/B c/n/deep.txt", "nested"), ("train/a:b/f", "colon")):
        lay_out(f"{scratch}/{reason}", [(odd, b"x\n")])
        with pytest.raises(Exception, match=reason):
            plans.pack_tree(spark, f"{scratch}/{reason}", f"{scratch}/out-{reason}", ["train"])
