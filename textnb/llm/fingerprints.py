"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each of a fixed
number of samples picks one word and a level of its weight, from gamma
variables that depend on nothing but the word and the sample's number.  Two
texts pick the same with a probability equal to their generalised Jaccard
similarity (shared weight over joint weight), so the share of equal samples
estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textnb.llm import hashing
from textnb.sources import tables

SAMPLES = 128
# A text without words has the fingerprint of zeros.
_NO_WORDS = np.uint16(0)
_TERMS_AT_ONCE = 1 << 9
# Text bytes compared at once: larger runs hold fewer distinct words for their size.
_SLICE_BYTES = 1 << 20


def _gamma_quantiles() -> np.ndarray:
    """Values of a gamma variable of shape 2 at evenly spaced probabilities, found by bisection."""
    share = (np.arange(1 << 16) + 0.5) / (1 << 16)
    low, high = np.zeros(1 << 16), np.full(1 << 16, 40.0)
    for _ in range(50):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low.astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def _scrambled(x: np.ndarray) -> np.ndarray:
    """Spread 32-bit values in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def _levels(terms: np.ndarray, weights: np.ndarray | None, samples: int) -> np.ndarray:
    """For each weighted term and sample, the value whose minimum over a text's terms is the text's pick.

    With gamma variables r and c and a uniform b, the weight is rounded down
    to a level t on a grid of step r and offset b; the value is
    ln c - r * (t - b) - r, so it depends on the weight only through t.
    Without ``weights`` all are 1, whose level is 0.
    """
    salts = _scrambled(np.arange(1, 2 * samples + 1, dtype=np.uint32))
    low, high = terms.astype(np.uint32), (terms >> np.uint64(24)).astype(np.uint32)
    first = _scrambled(low[:, None] ^ salts[:samples])
    second = _scrambled((first + high[:, None]) ^ salts[samples:])
    r = _GAMMA[second & np.uint32(0xFFFF)]
    b = ((first >> np.uint32(8)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)
    log_c = _LOG_GAMMA[second >> np.uint32(16)]
    if weights is None:
        return log_c + r * (b - np.float32(1))
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / r + b)
    return log_c - r * (level - b + np.float32(1))


def _in_parts(terms: np.ndarray, weights: np.ndarray | None, samples: int) -> list[np.ndarray]:
    """``_levels`` a few terms at a time, so that temporary arrays stay in the processor's cache."""
    parts = range(0, len(terms), _TERMS_AT_ONCE)
    return [_levels(terms[i : i + _TERMS_AT_ONCE], None if weights is None else weights[i : i + _TERMS_AT_ONCE], samples) for i in parts]


def signatures(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """``(len(texts), samples)`` 16-bit picks; equal texts have equal rows.

    Works on up to 65,536 texts at a time.
    """
    if len(texts) > 1 << 16:
        return np.concatenate([signatures(texts[: 1 << 16], samples), signatures(texts[1 << 16 :], samples)])
    words = hashing.Words.of(hashing.TextBytes.of(pa.array(texts, pa.string())).lower())
    found = np.full((len(texts), samples), _NO_WORDS)
    if not len(words.first):
        return found
    # 48 bits of a word's hash and the number of its text, in one sortable value.
    held, counts = np.unique((words.hashes & ~np.uint64(0xFFFF)) | words.text_of_word().astype(np.uint64), return_counts=True)
    term, text = held >> np.uint64(16), (held & np.uint64(0xFFFF)).astype(np.uint16)
    begins = np.concatenate([[True], term[1:] != term[:-1]])
    row = np.cumsum(begins) - 1
    distinct = term[begins]
    often = np.flatnonzero(counts > 1)
    repeated, place = np.unique(row[often] * (counts.max() + 1) + counts[often], return_inverse=True)
    row[often] = len(distinct) + place
    levels = _in_parts(distinct, None, samples)
    levels += _in_parts(distinct[repeated // (counts.max() + 1)], repeated % (counts.max() + 1), samples)
    levels = np.concatenate(levels)
    order = np.argsort(text, kind="stable")
    row, bounds = row[order], np.searchsorted(text[order], np.arange(len(texts) + 1))
    for i in range(len(texts)):
        if bounds[i] < bounds[i + 1]:
            pick = levels[row[bounds[i] : bounds[i + 1]]].min(axis=0).view(np.uint32)
            found[i] = np.maximum(1, _scrambled(pick + np.uint32(1)) & np.uint32(0xFFFF))
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal picks, row by row: an estimate of generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def as_text(signature: np.ndarray) -> str:
    """Four hexadecimal digits for each pick."""
    return signature.astype(">u2").tobytes().hex()


def with_fingerprint(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """All rows and columns of ``docs`` and ``fingerprint``; null and empty texts get zeros."""
    kept = docs.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, max_bytes=_SLICE_BYTES):
                found = signatures([t or "" for t in part.column("text").to_pylist()], samples)
                yield part.append_column("fingerprint", pa.array([as_text(x) for x in found], pa.string()))

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("fingerprint", T.StringType())]))


def _in_id_order(docs: DataFrame) -> DataFrame:
    """``doc_id, text, guest``: each partition holds a run of ids in order, then the row that follows it.

    The cuts are ids of the table, so the row that follows a run is known by
    its id and is sent to both sides; after the last run comes the first row
    of all.  Rows that are there only as followers are ``guest``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [0]))

    @F.pandas_udf("int")
    def run_of(doc_id: pd.Series) -> pd.Series:
        found = np.searchsorted(cuts, doc_id.fillna(cuts[0]).to_numpy(cuts.dtype), side="right") - 1
        return pd.Series(np.clip(found, 0, None))

    begins_run = F.col("doc_id").isNull() | F.col("doc_id").isin(cuts.tolist())
    own = F.struct(F.col("run"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("run") - 1, F.lit(len(cuts))).alias("run"), F.lit(True).alias("guest"))
    placed = docs.select("doc_id", "text", run_of("doc_id").alias("run"))
    placed = placed.select("doc_id", "text", F.explode(F.when(begins_run, F.array(own, before)).otherwise(F.array(own))).alias("place"))
    return (
        placed.select("doc_id", "text", "place.run", "place.guest")
        .repartitionById(len(cuts), "run")
        .sortWithinPartitions("guest", "doc_id", "text")
        .select("doc_id", "text", "guest")
    )


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    replaced = len(text) // 4
    return text[: len(text) - replaced] + following[:replaced]


def edit_likeness(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How fingerprints react to an edit, for every row of ``docs`` (``doc_id, text``).

    Each text is compared with the next one by ascending ``doc_id`` (null
    first; after the last comes the first) and with itself after its last
    quarter gave way to the beginning of the next.  Repeated ids follow each
    other by text; null texts count as empty.
    """
    rows = _in_id_order(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in batches:
            for part in hashing.slices(batch, max_bytes=_SLICE_BYTES):
                own = len(part) - int(np.sum(part.column("guest").to_numpy(zero_copy_only=False)))
                stop = min(len(part), own + 1)
                ids += part.column("doc_id").to_pylist()[:stop]
                texts += [t or "" for t in part.column("text").to_pylist()[:stop]]
                if len(texts) > 1:
                    yield compared(ids, texts)
                    ids, texts = ids[-1:], texts[-1:]
                if own < len(part):
                    return

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
        found = signatures(texts + edited, samples)
        plain, changed, following = found[: len(edited)], found[len(texts) :], found[1 : len(texts)]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": ids[:-1],
                "n_chars": [len(t) for t in texts[:-1]],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [as_text(x) for x in plain],
                "edited_fingerprint": [as_text(x) for x in changed],
                "near_edited": likeness(plain, changed),
                "near_next": likeness(plain, following),
            },
            schema=pa.schema(
                [(n, pa.int64()) for n in ("doc_id", "n_chars")]
                + [(n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
                + [(n, pa.float64()) for n in ("near_edited", "near_next")]
            ),
        )

    return rows.mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, before and after an edit, with both likenesses."""
    return edit_likeness(tables.read_table(spark, data_dir, "documents"))
