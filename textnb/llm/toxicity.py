"""Toxic spans, tagged word by word with a linear-chain conditional random field.

Labels say whether a document is toxic, not where.  Training first labels
words: a word is toxic where it occurs in toxic documents far more often than
chance allows.  The chain then learns, from those labelled words, how strongly
each word speaks for the tag and how tags follow each other.  For a new text
the forward-backward algorithm gives every word its marginal probability;
words above one half make the offending spans, and the strongest word makes
the score, calibrated against the labels.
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
MAX_TRAINING_DOCUMENTS = 12_000
# Documents without a toxic word that teach the chain, for each one with.
CLEAN_PER_TOXIC = 3
# Texts whose sets of words overlap by this share are near copies.
COPY_OVERLAP = 0.8
# Near copies agree in all hashes of one group or another: 0.9998 of pairs at that overlap.
HASH_GROUPS = 16
HASHES_PER_GROUP = 4
# Words whose chains are worked out at once; each takes about 300 bytes.
CHAIN_WORDS = 1 << 17
STEPS = 25
RIDGE = 0.5
MAX_LOG_ODDS = 20.0

SPANS_TYPE = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass
class TaggingModel:
    """Log-potentials of the chain (for tag 1 against tag 0) and the score's calibration."""

    words: np.ndarray
    bias: float
    transitions: np.ndarray
    slope: float
    intercept: float


def _words(texts: hashing.TextBytes) -> tuple[hashing.Words, np.ndarray]:
    """Runs of letters and digits in lower case, and the bucket of each."""
    words = hashing.Words.of(texts.lower(), hashing.IS_NOT_ALNUM)
    return words, (words.hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _running(steps: np.ndarray) -> np.ndarray:
    """Row vectors ``v[t] = v[t - 1] @ steps[t]``, each scaled to sum 1, for ``(n, 2, 2)`` steps.

    The chain is cut into pieces of equal length.  All pieces advance
    together: first to find what each does to any vector, then, once the
    vector at its beginning is known, to find the vectors inside.
    """
    n = len(steps)
    length = max(1, int(np.sqrt(n)))
    pieces = -(-n // length)
    padded = np.broadcast_to(np.eye(2), (pieces * length, 2, 2)).copy()
    padded[:n] = steps
    step = np.ascontiguousarray(padded.reshape(pieces, length, 2, 2).transpose(1, 2, 3, 0))
    whole = step[0]
    for s in step[1:]:
        whole = whole[:, :1] * s[0] + whole[:, 1:] * s[1]
        whole = whole / whole.sum(axis=(0, 1))
    begin, v = np.empty((2, pieces)), np.array([0.5, 0.5])
    for i in range(pieces):
        begin[:, i] = v
        v = v @ whole[:, :, i]
        v = v / v.sum()
    out, v = np.empty((length, 2, pieces)), begin
    for i, s in enumerate(step):
        v = v[0] * s[0] + v[1] * s[1]
        v = v / v.sum(axis=0)
        out[i] = v
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def forward_backward(emission: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of tag 1 at each word, and the expected ``(2, 2)`` tag pairs, of many chains in a row.

    ``emission`` holds each word's log-odds for tag 1, ``starts`` is true
    where a new text begins, ``transitions`` are log-potentials.
    """
    if not len(emission):
        return np.zeros(0), np.zeros((2, 2))
    weight = np.stack([np.ones(len(emission)), np.exp(np.clip(emission, -MAX_LOG_ODDS, MAX_LOG_ODDS))], axis=1)
    steps = np.where(starts[:, None, None], 1.0, np.exp(transitions)[None]) * weight[:, None, :]
    forward = _running(steps)
    after = np.full((len(emission), 2), 0.5)
    after[:-1] = _running(steps[:0:-1].transpose(0, 2, 1))[::-1]
    both = forward * after
    marginal = both[:, 1] / both.sum(axis=1)
    pairs = forward[:-1, :, None] * steps[1:] * after[1:, None, :]
    pairs = pairs / pairs.sum(axis=(1, 2), keepdims=True)
    return marginal, pairs[~starts[1:]].sum(axis=0)


def _counted_once(words: np.ndarray, word_of: np.ndarray, doc_of: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """True for every text but near copies of an earlier one with the same label.

    ``word_of`` and ``doc_of`` pair the distinct words of each text with it, in
    ascending order.  Texts that agree in a group of minimum hashes are
    compared, word by word, with the first of them.
    """
    n = len(labels)
    pairs, sizes, once = word_of * n + doc_of, np.bincount(doc_of, minlength=n), np.ones(n, bool)
    for group in range(HASH_GROUPS):
        key = labels.astype(np.uint64)
        for salt in range(group * HASHES_PER_GROUP, (group + 1) * HASHES_PER_GROUP):
            smallest = np.full(n, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(smallest, doc_of, hashing.mixed(hashing.mixed(words + np.uint64(salt)))[word_of])
            key = hashing.mixed(key + smallest)
        left, first = np.flatnonzero(once), np.arange(n)
        _, index, alike = np.unique(key[left], return_index=True, return_inverse=True)
        first[left] = left[index[alike]]
        compared = first != np.arange(n)
        word, doc = word_of[compared[doc_of]], doc_of[compared[doc_of]]
        wanted = word * n + first[doc]
        found = pairs[np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)] == wanted
        shared = np.bincount(doc[found], minlength=n)
        once &= ~(compared & (shared >= COPY_OVERLAP * (sizes + sizes[first] - shared)))
    return once


def _toxic_words(hashes: np.ndarray, doc: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Hashes of words that occur in toxic documents more often than chance allows.

    Each word is tested by its log-likelihood ratio against the overall share
    of toxic documents; the bar rises with the number of words tested.  Near
    copies count once, so that a text copied many times does not make its own
    words toxic.
    """
    if not len(hashes):
        return hashes
    words, index = np.unique(hashes, return_inverse=True)
    held = np.unique(index * len(labels) + doc)
    word_of, doc_of = held // len(labels), held % len(labels)
    chosen = _counted_once(words, word_of, doc_of, labels)
    word_of, doc_of = word_of[chosen[doc_of]], doc_of[chosen[doc_of]]
    toxic = np.bincount(word_of, labels[doc_of], len(words))
    found = np.maximum(1, np.bincount(word_of, minlength=len(words)))
    base = np.clip(labels[chosen].mean(), 1e-6, 1 - 1e-6)
    share = np.clip(toxic / found, 1e-9, 1 - 1e-9)
    gain = toxic * np.log(share / base) + (found - toxic) * np.log((1 - share) / (1 - base))
    return words[(share > 0.5) & (gain > np.log(len(words)))]


def fit_tagger(table: pa.Table) -> TaggingModel:
    """Learn from ``text, label`` (0 or 1).  Without toxic words every text scores the share of label 1."""
    buckets, hashes, docs, labels, seen = [], [], [], [], 0
    for batch in table.to_batches():
        for part in hashing.slices(batch):
            words, bucket = _words(hashing.TextBytes.of(part.column("text")))
            buckets.append(bucket)
            hashes.append(words.hashes)
            docs.append(words.text_of_word() + seen)
            labels += part.column("label").to_pylist()
            seen += part.num_rows
    labels = np.array(labels, dtype=np.int64)
    model = TaggingModel(np.zeros(BUCKETS), 0.0, np.zeros((2, 2)), 0.0, _log_odds((labels.sum() + 0.5) / (len(labels) + 1)))
    if not seen:
        return model
    bucket, word, doc = np.concatenate(buckets), np.concatenate(hashes), np.concatenate(docs)
    tags = np.isin(word, _toxic_words(word, doc, labels))
    tags &= labels[doc] == 1
    with_toxic = np.bincount(doc, tags, seen) > 0
    if not with_toxic.any():
        return model
    clean = np.flatnonzero(labels == 0)
    used = with_toxic.copy()
    used[clean[: CLEAN_PER_TOXIC * with_toxic.sum()]] = True
    _fit_chain(model, bucket[used[doc]], tags[used[doc]], doc[used[doc]])
    peaks = np.full(seen, -MAX_LOG_ODDS)
    np.maximum.at(peaks, doc, _log_odds(_marginals(model, bucket, doc)[0]))
    model.slope, model.intercept = _calibrated(peaks, labels)
    return model


def _chain(model: TaggingModel, bucket: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.ones(len(doc), bool)
    starts[1:] = doc[1:] != doc[:-1]
    return model.words[bucket] + model.bias, starts, model.transitions


def _marginals(model: TaggingModel, bucket: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``forward_backward`` of any number of texts, a run of whole texts at a time."""
    bounds = np.r_[0, np.flatnonzero(doc[1:] != doc[:-1]) + 1, len(doc)]
    cuts = np.unique(np.r_[bounds[np.searchsorted(bounds, np.arange(0, len(doc), CHAIN_WORDS))], len(doc)])
    runs = [forward_backward(*_chain(model, bucket[a:b], doc[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.concatenate([marginal for marginal, _ in runs]), sum(pairs for _, pairs in runs)


def _fit_chain(model: TaggingModel, bucket: np.ndarray, tags: np.ndarray, doc: np.ndarray) -> None:
    """Maximise the conditional likelihood of the tags; steps are scaled by how often a feature occurs."""
    uses = np.bincount(bucket, minlength=BUCKETS)
    tag = tags.astype(np.int64)
    inner = doc[1:] == doc[:-1]
    observed = np.bincount(2 * tag[:-1][inner] + tag[1:][inner], minlength=4).reshape(2, 2)
    model.bias = _log_odds((tag.sum() + 0.5) / (len(tag) + 1))
    for _ in range(STEPS):
        marginal, expected = _marginals(model, bucket, doc)
        error = np.bincount(bucket, tag - marginal, BUCKETS)
        model.words += (error - RIDGE * model.words / 10) / (uses / 4 + RIDGE)
        model.bias += (tag - marginal).sum() / (len(tag) / 4 + RIDGE)
        model.transitions += 0.5 * (observed - expected - RIDGE * model.transitions) / (observed + expected + RIDGE)


def _log_odds(p):
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def _calibrated(peaks: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from strongest word to label, by Newton steps."""
    x = np.stack([peaks, np.ones(len(peaks))], axis=1)
    fitted = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        move = np.linalg.solve(bend, x.T @ (labels - p) - 0.1 * fitted)
        fitted += np.clip(move, -1, 1)
    return max(0.0, float(fitted[0])), float(fitted[1])


def tag_texts(model: TaggingModel, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Score and offending spans (in code points) of each text of one slice."""
    texts = hashing.TextBytes.of(column)
    words, bucket = _words(texts)
    doc = words.text_of_word()
    marginal, _ = forward_backward(*_chain(model, bucket, doc))
    peaks = np.full(len(column), -MAX_LOG_ODDS)
    np.maximum.at(peaks, doc, _log_odds(marginal))
    scores = 1 / (1 + np.exp(-(model.slope * peaks + model.intercept)))

    toxic = np.flatnonzero(marginal > 0.5)
    first = toxic[np.r_[True, (np.diff(toxic) > 1) | (np.diff(doc[toxic]) > 0)]] if len(toxic) else toxic
    last = toxic[np.r_[(np.diff(toxic) > 1) | (np.diff(doc[toxic]) > 0), True]] if len(toxic) else toxic
    points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    origin = points[texts.offsets[doc[first]]]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(points[words.first[first]] - origin, pa.int32()),
            pa.array(points[words.last[last]] - origin, pa.int32()),
        ],
        ["start", "end"],
    )
    offsets = np.searchsorted(doc[first], np.arange(len(column) + 1))
    return scores, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans).cast(_SPANS_ARROW)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_documents: int = MAX_TRAINING_DOCUMENTS) -> TaggingModel:
    """Fit the tagger on a sample of about ``max_documents`` labelled documents."""
    return training.fit_in_task(training.labelled_sample(docs, labels, label, max_documents), fit_tagger)


def tagged(docs: DataFrame, model: TaggingModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, with ``score`` (0 to 1) and ``spans``.

    Null and empty texts have no span and score what the model holds of a
    text without words.
    """
    rows = docs.select(*keep, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "_text"):
                scores, spans = tag_texts(model, part.column("_text"))
                kept = [part.column(c) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(scores), spans], [*keep, "score", "spans"])

    return rows.mapInArrow(run, rows.select(*keep).schema.add("score", "double").add("spans", SPANS_TYPE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and offending spans of every document, learned from the labels of four fifths of the ids."""
    docs = tables.read_table(spark, data_dir, "documents")
    labels = tables.read_table(spark, data_dir, "labels")
    model = learn(docs, labels.where(training.id_remainder("doc_id", 5) != 0))
    held_out = training.id_remainder("doc_id", 5) == 0
    return tagged(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
