"""Fill-in-the-middle training texts: prefix, middle and suffix change places.

A model learns to fill a gap when the text after the gap stands before the
text that fills it.  Each text is cut at two random places between its tokens.

Where the k-th token ends is looked up in a learned rank index: a few straight
lines predict the offsets of all token ends within a fixed error, and a small
residual for each end makes the prediction exact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textnb.llm import hashing
from textnb.sources import tables

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
SEED = 42
CHANGED_PERCENT = 50
# Among changed texts: those that begin with the suffix; the others begin with the prefix.
SUFFIX_FIRST_PERCENT = 80
# Residuals up to this error fit in one signed byte.
MAX_ERROR = 127


@dataclass
class RankIndex:
    """Offsets by rank, stored as straight lines and one-byte residuals.

    Line ``i`` starts at rank ``starts[i]`` with offset ``bases[i]`` and climbs
    by ``rises[i]`` in ``runs[i]`` ranks.
    """

    starts: np.ndarray
    bases: np.ndarray
    rises: np.ndarray
    runs: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = MAX_ERROR) -> RankIndex:
        """Index of rising ``offsets``; lines that err by more than ``max_error`` (1 to 127) are halved until none does."""
        ranks, starts = np.arange(len(offsets)), np.zeros(1, np.int64)
        while True:
            stops = np.append(starts[1:], len(offsets))
            index = cls(starts, offsets[starts], offsets[stops - 1] - offsets[starts], np.maximum(stops - starts - 1, 1), ranks)
            errors = offsets - index.predicted(ranks, np.repeat(np.arange(len(starts)), stops - starts))
            wide = np.maximum.reduceat(np.abs(errors), starts) > max_error
            if not wide.any():
                index.residuals = errors.astype(np.int8)
                return index
            starts = np.sort(np.concatenate([starts, (starts + stops)[wide] // 2]))

    def predicted(self, ranks: np.ndarray, line: np.ndarray) -> np.ndarray:
        return self.bases[line] + (ranks - self.starts[line]) * self.rises[line] // self.runs[line]

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of ``ranks``."""
        return self.predicted(ranks, np.searchsorted(self.starts, ranks, side="right") - 1) + self.residuals[ranks]


def token_ends(text: np.ndarray) -> np.ndarray:
    """0 and the end of every token, in characters, of a text given as UTF-8 bytes.

    A token is a word with the white space before it; white space after the
    last word is one more token.
    """
    space = hashing.IS_SPACE[text]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    if len(text) and space[-1]:
        ends = np.append(ends, len(text))
    ends = np.append(0, ends)
    later = (text & 0xC0) == 0x80
    return ends - np.append(0, np.cumsum(later))[ends] if later.any() else ends


_CUTS = T.StructType().add("n", "long").add("first", "long").add("second", "long")


@F.arrow_udf(_CUTS)
def _cut(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of tokens, and where the two cuts fall, in characters; without draws there is no cut."""
    texts = hashing.TextBytes.of(text)
    draws = np.stack([d.fill_null(-1).to_numpy(zero_copy_only=False) for d in (one, other)], axis=1)
    found = np.full((len(text), 3), -1)
    for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        ends = token_ends(texts.data[a:b])
        found[i, 0] = len(ends) - 1
        if draws[i, 0] >= 0:
            found[i, 1:] = RankIndex.fit(ends).offset(np.sort(draws[i] % len(ends)))
    cuts = [pa.array(c, mask=c < 0) for c in found.T]
    return pa.StructArray.from_arrays(cuts, _CUTS.names)


def fill_in_middle(
    text: Column | str,
    key: Column | str,
    seed: int = SEED,
    changed_percent: int = CHANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> Column:
    """The training text as a struct ``n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of tokens.  ``form`` tells how to read ``output``:
    ``plain`` is the text itself, ``psm`` holds prefix, suffix and middle in
    this order, each behind its mark, and ``spm`` suffix, prefix and middle.
    ``key`` and ``seed`` decide form and cuts.  Null texts count as empty, null
    keys as the empty string.  Empty texts, and texts that contain a mark,
    stay plain.
    """
    text, key = (F.col(c) if isinstance(c, str) else c for c in (text, key))
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (text == "") | (draws[2] % 100 >= changed_percent)
    for mark in MARKS:
        plain = plain | F.contains(text, F.lit(mark))
    cuts = _cut(text, *(F.when(~plain, d) for d in draws[:2]))
    first, second = cuts["first"].cast("int"), cuts["second"].cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    suffix_first = draws[3] % 100 < suffix_first_percent
    swapped = F.when(suffix_first, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix)).otherwise(
        F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix)
    )
    return F.struct(
        cuts["n"].alias("n"),
        F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm").alias("form"),
        cuts["first"].alias("prefix_chars"),
        (cuts["second"] - cuts["first"]).alias("middle_chars"),
        F.when(plain, text).otherwise(F.concat(swapped, F.lit(MIDDLE), middle)).alias("output"),
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text and of the text rebuilt from it."""
    docs = tables.read_text_table(spark, data_dir, "documents")
    changed = docs.select("doc_id", fill_in_middle("text", "doc_id").alias("fim")).select("doc_id", "fim.*")
    return changed.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
