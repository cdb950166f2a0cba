"""Language identification from averaged subword embeddings.

Every run of three to five bytes inside a word, its edges included, is hashed
to an embedding; a text is the average of its embeddings, and a linear softmax
turns it into probabilities.  Embeddings and softmax are trained together by
stochastic gradient descent.  Texts set aside during training then calibrate
the probabilities and the bar below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.llm import hashing, training
from textnb.sources import tables

BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORD_BYTES = (3, 4, 5)
MAX_TRAINING_DOCUMENTS = 4_000
PASSES = 5
STEP = 2.0
# Share of right predictions that those above the bar must reach.
ACCEPTED_ACCURACY = 0.99
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``evidence`` is the embedding table times the softmax weights: log-odds per bucket and language."""

    languages: list[str]
    evidence: np.ndarray
    bias: np.ndarray
    sharpness: float
    accept_from: float


def _subwords(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all texts, and where each text's begin and end, for each subword length and piece of a long text."""
    for piece in hashing.TextBytes.of(column).pieces():
        yield from _subwords_of(piece)


def _subwords_of(texts: hashing.TextBytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    plain = np.where(hashing.IS_NOT_ALNUM[texts.data], 32, hashing.ASCII_LOWER[texts.data]).astype(np.uint8)
    # One space before each text and after the last marks the edges of words.
    offsets = texts.offsets + np.arange(len(texts.offsets))
    spaced = hashing.TextBytes(np.insert(plain, texts.offsets, 32), offsets)
    sums = spaced.prefix_sums()
    spaces = np.concatenate([[0], np.cumsum(spaced.data == 32, dtype=np.int32)])
    for n in SUBWORD_BYTES:
        first = np.arange(max(0, len(spaced.data) - n + 1))
        first = first[spaces[first + n - 1] == spaces[first + 1]]
        hashes = spaced.range_hashes(sums, first, first + n)
        yield (hashes & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(first, offsets)


def fit_embeddings(table: pa.Table) -> LanguageModel:
    """Learn from ``text, label``.  Without rows the only language is ``und``."""
    examples, names = [], table.column("label").to_pylist()
    languages = sorted(set(names)) or [UNDETERMINED]
    for batch in table.to_batches():
        for part in hashing.slices(batch):
            found = list(_subwords(part.column("text")))
            for i in range(part.num_rows):
                held, counts = np.unique(np.concatenate([b[o[i] : o[i + 1]] for b, o in found]), return_counts=True)
                examples.append((held, counts / max(1, counts.sum())))
    answers = np.array([languages.index(x) for x in names], dtype=np.int64)
    rng = np.random.default_rng(11)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(examples))
    aside, used = order[: len(order) // 5], order[len(order) // 5 :]
    for turn in range(PASSES):
        step = STEP * (1 - turn / PASSES)
        for i in rng.permutation(used):
            held, shares = examples[i]
            average = shares @ embeddings[held]
            error = _softmax(average @ weights + bias)
            error[answers[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(average, error)
            bias -= 0.1 * step * error
            # Each subword moves by its share of the text, scaled up because shares are small.
            embeddings[held] -= 10 * step * shares[:, None] * back
    evidence = embeddings @ weights
    logits = np.array([examples[i][1] @ evidence[examples[i][0]] + bias for i in aside]).reshape(-1, len(languages))
    sharpness, accept_from = _calibrated(logits, answers[aside])
    return LanguageModel(languages, evidence.astype(np.float32), bias, sharpness, accept_from)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _calibrated(logits: np.ndarray, answers: np.ndarray) -> tuple[float, float]:
    """The sharpness that makes the answers likeliest, and the lowest bar that keeps enough of them right."""
    if not len(answers):
        return 1.0, 0.5
    picks = np.arange(len(answers))
    loss = {s: -np.log(_softmax(s * logits)[picks, answers] + 1e-9).mean() for s in 2.0 ** np.arange(-3, 3.5, 0.5)}
    sharpness = min(loss, key=loss.get)
    scores = _softmax(sharpness * logits)
    top, right = scores.max(axis=1), scores.argmax(axis=1) == answers
    order = np.argsort(-top, kind="stable")
    accurate = np.flatnonzero(np.cumsum(right[order]) >= ACCEPTED_ACCURACY * np.arange(1, len(order) + 1))
    return float(sharpness), float(top[order][accurate[-1]]) if len(accurate) else 1.0


def classify_texts(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Probability of each language for each text of one slice."""
    logits, counts = np.zeros((len(column), len(model.languages))), np.zeros(len(column))
    for buckets, offsets in _subwords(column):
        counts += np.diff(offsets)
        for i in range(len(model.languages)):
            logits[:, i] += hashing.sums_by_text(model.evidence[:, i][buckets], offsets)
    return _softmax(model.sharpness * (logits / np.maximum(1, counts)[:, None] + model.bias))


def learn(docs: DataFrame, language: str = "lang", max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on about ``max_documents`` documents whose ``language`` is known."""
    known = docs.where(F.col(language).isNotNull()).select("doc_id", "text", F.col(language).alias("label"))
    return training.fit_in_task(training.sampled(known, max_documents), fit_embeddings)


def identified(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is the likeliest language, ``score`` its probability, and
    ``accepted`` is false below the calibrated bar.  Null texts and texts
    without a letter are ``und``, with score 0, and not accepted.
    """
    rows = docs.select(*keep, F.col("text").alias("_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "_text"):
                chances = classify_texts(model, part.column("_text"))
                letters = part.column("_letters").to_numpy(zero_copy_only=False)
                best = np.where(letters, np.array(model.languages, object)[chances.argmax(axis=1)], UNDETERMINED)
                score = np.where(letters, chances.max(axis=1), 0.0)
                found = [pa.array(best, pa.string()), pa.array(score), pa.array(letters & (score >= model.accept_from))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *found], [*keep, "lang_pred", "score", "accepted"])

    schema = rows.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the known languages of four fifths of the ids."""
    docs = tables.read_table(spark, data_dir, "documents")
    model = learn(docs.where(training.id_remainder("doc_id", 5) != 0))
    held_out = training.id_remainder("doc_id", 5) == 0
    return identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
