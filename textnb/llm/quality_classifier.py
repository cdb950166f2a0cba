"""Quality classifier: logistic regression over hashed word n-grams.

A text is a sparse vector: it counts, per hash bucket, its words, its pairs of
neighbouring words, and the same for the outlines of words (what kind of
character a word begins and ends with), which also say something about words
never seen in training.  The counts are divided by the square root of their
sum.  Training follows the regularised leader (FTRL-proximal): one pass
updates, per text, only the buckets it holds, and weights that have not earned
their place stay zero.  A score is the sparse dot product of text and weights,
through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textnb.llm import hashing, training
from textnb.sources import tables

BUCKETS = 1 << 18
MAX_TRAINING_DOCUMENTS = 8_000
PASSES = 4
KEEP_FROM = 0.7

# FTRL-proximal: step size, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 1.0

# Kinds of characters in a word's outline; punctuation stands for itself.
_OUTLINE = np.arange(256, dtype=np.uint64)
_OUTLINE[48:58] = 48
_OUTLINE[65:91] = 65
_OUTLINE[97:123] = 97
_OUTLINE[128:] = 97


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(texts: hashing.TextBytes) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of each word, word pair, outline and outline pair, and each text's word range.

    Every array has one entry per word; a text's last word pairs with nothing
    and takes its own bucket again, as does the last word of a piece of a long text.
    """
    words = hashing.Words.of(texts)
    if not len(words.first):
        return [np.zeros(0, np.int64)] * 4, words.offsets
    data, mask = texts.data, np.uint64(BUCKETS - 1)
    second = np.minimum(words.first + 1, words.last - 1)
    outlines = hashing.mixed(
        (_OUTLINE[data[words.first]] << np.uint64(16)) + (_OUTLINE[data[second]] << np.uint64(8)) + _OUTLINE[data[words.last - 1]] + np.uint64(1 << 40)
    )
    following = np.arange(1, len(words.first) + 1)
    ends = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    following[ends] = ends
    found = []
    for kind in (words.hashes, outlines):
        pairs = hashing.mixed(kind * np.uint64(3) + kind[following])
        pairs[ends] = kind[ends]
        found += [(kind & mask).astype(np.int64), (pairs & mask).astype(np.int64)]
    return found, words.offsets


def fit_ftrl(table: pa.Table) -> QualityModel:
    """Learn from ``text, label`` (0 or 1).  Without rows every text scores 0.5."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    examples = []
    for batch in table.to_batches():
        for part in hashing.slices(batch):
            found = [_features(piece) for piece in hashing.TextBytes.of(part.column("text")).pieces()]
            for i, label in enumerate(part.column("label").to_pylist()):
                held, counts = np.unique(np.concatenate([b[o[i] : o[i + 1]] for buckets, o in found for b in buckets]), return_counts=True)
                values = counts / np.sqrt(max(1, counts.sum()))
                examples.append((np.append(held, BUCKETS), np.append(values, 1.0), label))

    def weights(held) -> np.ndarray:
        shrunk = np.sign(z[held]) * np.maximum(0, np.abs(z[held]) - L1)
        return -shrunk / ((BETA + np.sqrt(n[held])) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            held, values, label = examples[i]
            w = weights(held)
            gradient = (_logistic(w @ values) - label) * values
            step = (np.sqrt(n[held] + gradient**2) - np.sqrt(n[held])) / ALPHA
            z[held] += gradient - step * w
            n[held] += gradient**2
    learned = weights(slice(None))
    return QualityModel(learned[:-1].astype(np.float32), float(learned[-1]))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text of one slice."""
    total, words = np.zeros(len(column)), np.zeros(len(column))
    for piece in hashing.TextBytes.of(column).pieces():
        buckets, offsets = _features(piece)
        total += hashing.sums_by_text(sum(model.weights[b].astype(np.float64) for b in buckets), offsets)
        words += np.diff(offsets)
    return _logistic(model.bias + total / np.sqrt(np.maximum(1, 4 * words)))


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """Fit the classifier on a sample of about ``max_documents`` labelled documents."""
    return training.fit_in_task(training.labelled_sample(docs, labels, label, max_documents), fit_ftrl)


def with_quality(docs: DataFrame, model: QualityModel, score: str = "quality_score") -> DataFrame:
    """All rows and columns of ``docs`` and a column ``score``, from 0 to 1.

    Null and empty texts score what the model holds of a text without words.
    A column that already has the name ``score`` is replaced.
    """
    kept = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch):
                yield part.append_column(score, pa.array(score_texts(model, part.column("text")), pa.float64()))

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(score, T.DoubleType())]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of the ids."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = tables.read_table(spark, data_dir, "labels")
    model = learn(docs, labels.where(training.id_remainder("doc_id", 4) != 2))
    held_out = training.id_remainder("doc_id", 4) == 2
    return scored_ids(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def scored_ids(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row; texts do not leave the task that scores them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch):
                scores = pa.array(score_texts(model, part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, rows.select("doc_id").schema.add("score", "double"))
