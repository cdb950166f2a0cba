"""Jobs over the directory corpus (``corpus_files``: ``path, size_bytes, modified_at, content``)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.functions import key_doc_id
from textnb.operators import records as rec
from textnb.operators import score as sc
from textnb.plans.common import fit
from textnb.sources import corpus, seqfile, storage, tables
from textnb.sources.predictions import write_predictions


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_text_table(spark, data_dir, "corpus_files")


def ingest_corpus_dir(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """Documents of one corpus root, decoded but not cleaned: ``label, doc_id, text``."""
    return corpus.ingest_corpus(_files(spark, data_dir), root)


def pack_corpus_to(spark: SparkSession, data_dir: str, root: str, path: str, mode: str = "error") -> DataFrame:
    """Pack one root into records stored at ``path``; return the stored ``record_key, body``."""
    return storage.write_table(corpus.pack_corpus(_files(spark, data_dir), root), path, mode)


def pack_corpus(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """Pack one corpus root into cleaned records, stored in a fresh folder of this run."""
    return pack_corpus_to(spark, data_dir, root, storage.new_run_dir(spark, f"pack_corpus-{root}") + "/records")


def write_documents_seqfile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-root documents packed into a ``Text``/``Text`` SequenceFile and read back.

    Key ``label:doc``, value the uncleaned text; returns ``key, value`` as read.
    A label containing a colon is an error, since the key could not be split back.
    """
    docs = corpus.corpus_documents(_files(spark, data_dir), "train", forbid_colon=True)
    pairs = docs.select(F.concat("label", F.lit(":"), "doc_id").alias("key"), F.col("text").alias("value"))
    path = storage.new_run_dir(spark, "write_documents_seqfile") + "/documents"
    seqfile.write_pairs(pairs, path, seqfile.TEXT)
    return seqfile.read_pairs(spark, path, seqfile.TEXT, ("key", "value"))


def pack_tree(spark: SparkSession, tree: str, output: str, roots: Sequence[str] = ("train", "test"), mode: str = "error") -> DataFrame:
    """Pack a directory tree ``root/CLASS/FILE`` into one record file per root: ``root, key, value`` as read back.

    Keys are ``CLASS:FILE``, values the text's letter-only lines.  Every file
    is read, whatever its name; files directly under a root are left out.  A
    file nested deeper, or a class directory with a colon in its name, is an
    error.  Earlier record files under ``output`` are replaced only with
    ``mode="overwrite"``.
    """
    packed = []
    for root in roots:
        path = f"{output.rstrip('/')}/{root}"
        seqfile.write_pairs(corpus.pack_corpus(corpus.read_corpus_dir(spark, tree, [root]), root), path, seqfile.TEXT, mode)
        packed.append(seqfile.read_pairs(spark, path, seqfile.TEXT).select(F.lit(root).alias("root"), "key", "value"))
    return reduce(DataFrame.unionAll, packed)


def corpus_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root and class directory: files, bytes, empty, undecodable and cleaned-empty files."""
    return corpus.corpus_file_report(_files(spark, data_dir))


def corpus_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from the directory corpus.

    Packs the ``train`` and ``test`` roots, trains on the first, classifies the
    second, and stores the packed records, the model tables and the
    predictions in a fresh folder of this run.  Returns the stored predictions
    ``record_key, doc_id, predicted``.
    """
    run = storage.new_run_dir(spark, "corpus_to_predictions")
    train_records = pack_corpus_to(spark, data_dir, "train", f"{run}/train_records")
    test_records = pack_corpus_to(spark, data_dir, "test", f"{run}/test_records")
    model = fit(rec.documents_from_records(train_records), f"{run}/model")
    predictions = sc.predict(model, rec.documents_from_records(test_records), "doc_key").select(
        F.col("doc_key").alias("record_key"), "predicted"
    )
    stored = write_predictions(predictions, f"{run}/predictions")
    return stored.select("record_key", key_doc_id("record_key").alias("doc_id"), "predicted")


def packed_corpus_class_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-word counts trained on the packed training root: ``label, word, n``.

    The directory corpus goes through the packer's cleaning (letter-only
    lines) and then the first training job, as a corpus kept on disk would.
    """
    from textnb.operators import train

    packed = corpus.pack_corpus(_files(spark, data_dir), "train")
    return train.class_word_counts(rec.documents_from_records(packed))
