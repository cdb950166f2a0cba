"""Packing documents into training sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences; what remains of it,
like a short document, is one piece.  How to combine the pieces is a
cutting-stock problem: a pattern says how many pieces of each length class
share a sequence.  Column generation solves it on the histogram of piece
lengths: a linear program weighs the patterns at hand, a knapsack program
finds the pattern that would help most, until none helps.  The rounded
patterns then claim the pieces of each class by rank.  Only the histogram and
the patterns, both of bounded size, are on the driver.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textnb.llm import hashing, ranks
from textnb.sources import storage, tables

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Tokens by which neighbouring length classes differ.
CLASS_TOKENS = 16
# Column generation ends within this share of the fewest sequences possible.
TOLERANCE = 2e-3
SMOOTHING = 0.8
# Memory that a worker may take for the ids of words it has seen.
MAX_CACHED_BYTES = 48 << 20
_WORD_OVERHEAD = 200
_SLICE_BYTES = 2 << 20


class WordTokenizer:
    """A tokenizer that drops white space, applied to each distinct word once.

    Such a tokenizer gives a text the ids of its words, one word after the
    other, so ids are kept by word and put together with array operations.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known, self.known_bytes = Tokenizer.from_file(path), {}, 0
        probe = [self._encode([w])[0] for w in ("two words", "two", "words", "  two \n words")]
        if not probe[0] == probe[1] + probe[2] == probe[3]:
            raise ValueError(f"{path}: this tokenizer does not treat the words of a text one by one")
        # Letters and marks can be told apart, and small letters tokenized without
        # normalizing and splitting, if the tokenizer folds case and splits marks off.
        tokenize, plain = self.tokenizer.model.tokenize, ("two", "words", "tokenizing")
        marks = [m + more for m in string.punctuation for more in ("", m, "s", "re")]
        self.direct = all([[t.id for t in tokenize(w)]] * 3 == self._encode([w, w.title(), w.upper()]) for w in plain)
        self.direct &= self._encode([plain[0] + m for m in marks]) == [probe[1] + ids for ids in self._encode(marks)]
        # Tokens such as an end mark are found in the text as it stands.
        self.reserved = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Know the ids of all ``words``; once the known words take too much memory, others are forgotten."""
        if self.known_bytes > MAX_CACHED_BYTES:
            self.known, self.known_bytes = {w: self.known[w] for w in words if w in self.known}, 0
            self.known_bytes = self._bytes(self.known)
        known, tokenize, others = self.known, self.tokenizer.model.tokenize, []
        fresh = [w for w in words if w not in known]
        for w in fresh:
            if self.direct and w.isascii() and w.isalpha() and w.islower():
                known[w] = array("I", [t.id for t in tokenize(w)]).tobytes()
            else:
                others.append(w)
        for w, ids in zip(others, self._encode(others)):
            known[w] = array("I", ids).tobytes()
        self.known_bytes += self._bytes(fresh)

    def _bytes(self, words: Iterable[str]) -> int:
        """Memory for ``words`` and their ids, roughly."""
        return sum(len(w) + len(self.known[w]) + _WORD_OVERHEAD for w in words)

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids but fewer different words: in small letters, with a space before marks."""
        if not self.direct or self.reserved and pc.any(pc.match_substring_regex(texts, self.reserved, ignore_case=True)).as_py():
            return texts
        return pc.ascii_lower(pc.replace_substring_regex(texts, r"([A-Za-z])([!-/:-@\[-`{-~])", r"\1 \2"))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end`` after each, and where each text begins and ends."""
        split = pc.ascii_split_whitespace(self._simplified(pc.fill_null(texts, "").cast(pa.large_string())))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        found = [self.known[w] for w in words]
        # The end token is one more word, placed after the last word of each text.
        found.append(np.array([end], np.uint32).tobytes())
        starts = np.cumsum([0, *map(len, found)]) // 4
        pool = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.uint32)))
        offsets = split.offsets.to_numpy().astype(np.int64)
        codes = np.insert(coded.indices.to_numpy(zero_copy_only=False), offsets[1:] - offsets[0], len(words))
        placed = pool.take(pa.array(codes))
        last = offsets[1:] - offsets[0] + np.arange(len(texts))
        return placed.flatten().to_numpy(), np.concatenate([[0], placed.offsets.to_numpy()[last + 1].astype(np.int64)])


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with the words it knows, for all tasks of a worker process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Cut every document's ids into pieces of ``length`` and a remainder.

    One row per piece: ``piece`` (unique), ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and ``ids``, the ids as little-endian 32-bit numbers in one
    binary value.  Every document ends with ``end``, so null and empty texts
    have one piece of one token.
    """
    rows = docs.select("doc_id", "text")
    schema = T.StructType().add("piece", "long").add(rows.schema["doc_id"])
    for name in ("start", "length", "doc_tokens"):
        schema = schema.add(name, "long")
    schema = schema.add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, piece = _tokenizer(tokenizer), TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in hashing.slices(batch, max_bytes=_SLICE_BYTES):
                ids, bounds = words.encode(part.column("text"), end)
                totals = np.diff(bounds)
                counts = -(-totals // length)
                doc = np.repeat(np.arange(len(totals)), counts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
                size = np.minimum(length, totals[doc] - start)
                first = bounds[doc] + start
                columns = [np.arange(piece, piece + len(doc)), part.column("doc_id").take(pa.array(doc)), start, size, totals[doc]]
                piece += len(doc)
                places = pa.py_buffer(np.append(4 * first, 4 * bounds[-1]).astype(np.int32))
                columns.append(pa.Array.from_buffers(pa.binary(), len(first), [None, places, pa.py_buffer(ids.astype("<u4", copy=False))]))
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema.names)

    return rows.mapInArrow(run, schema)


def _best_pattern(value: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence, by dynamic programming over its filled part.

    ``value[c]`` is what a piece of ``c + 1`` units is worth; a sequence has
    as many units as there are classes.
    """
    room = len(value)
    best, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for filled in range(1, room + 1):
        worth = value[:filled] + best[filled - 1 :: -1][:filled]
        taken[filled] = np.argmax(worth)
        best[filled] = worth[taken[filled]]
    pattern, filled = np.zeros(room, np.int64), room
    while filled > 0 and best[filled] > 0:
        if value[taken[filled]] > 0:
            pattern[taken[filled]] += 1
        filled -= taken[filled] + 1
    return best[room], pattern


def cutting_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences use each, covering ``demand[c]`` pieces of ``c + 1`` units exactly.

    The linear program's basis starts with one pattern per class.  After
    rounding down, the few pieces left are packed largest first.
    """
    room = len(demand)
    held = np.flatnonzero(demand)
    patterns: list[tuple[np.ndarray, int]] = []
    left = demand.astype(np.int64).copy()
    if len(held):
        wanted = demand[held].astype(float)
        basis = np.zeros((room, len(held)))
        basis[held, np.arange(len(held))] = room // (held + 1)
        cost, steady, bound = np.ones(len(held)), (held + 1) / room, 0.0
        while True:
            square = basis[held]
            prices, amounts = np.linalg.solve(square.T, cost), np.linalg.solve(square, wanted)
            entering, entering_cost = np.zeros(room), 0.0
            if prices.min() < -1e-9:
                # More room than a class needs may stay unused, at no cost.
                entering[held[np.argmin(prices)]] = -1
            else:
                # Prices jump about; a mean with the best so far finds better patterns.
                for mean in (SMOOTHING * steady + (1 - SMOOTHING) * prices, prices):
                    value = np.zeros(room)
                    value[held] = mean
                    worth, pattern = _best_pattern(value)
                    if mean @ wanted / worth > bound:
                        bound, steady = mean @ wanted / worth, mean
                    if prices @ pattern[held] > 1 + 1e-9:
                        break
                if cost @ amounts <= (1 + TOLERANCE) * bound or prices @ pattern[held] <= 1 + 1e-9:
                    break
                entering, entering_cost = pattern.astype(float), 1.0
            change = np.linalg.solve(square, entering[held])
            rising = change > 1e-9
            limits = np.where(rising, np.maximum(amounts, 0) / np.where(rising, change, 1), np.inf)
            leaving = int(np.argmin(limits))
            basis[:, leaving], cost[leaving] = entering, entering_cost
        for column, amount in zip(basis.T, amounts):
            pattern = column.astype(np.int64)
            uses = pattern > 0
            if not uses.any():
                continue
            count = int(min(np.floor(max(0.0, amount) + 1e-9), (left[uses] // pattern[uses]).min()))
            if count > 0:
                patterns.append((pattern, count))
                left -= pattern * count
    while left.any():
        pattern, free = np.zeros(room, np.int64), room
        for c in np.flatnonzero(left)[::-1]:
            pattern[c] = min(left[c], free // (c + 1))
            free -= pattern[c] * (c + 1)
        uses = pattern > 0
        count = int((left[uses] // pattern[uses]).min())
        patterns.append((pattern, count))
        left -= pattern * count
    return patterns


def _slots(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """``class, from_rank, to_rank, each, first_sequence``: which ranks of a class each pattern takes."""
    slots, sequence = [], 0
    next_rank = np.zeros(len(patterns[0][0]) if patterns else 0, np.int64)
    for pattern, count in patterns:
        for c in np.flatnonzero(pattern):
            taken = int(pattern[c]) * count
            slots.append((int(c), int(next_rank[c]), int(next_rank[c]) + taken, int(pattern[c]), sequence))
            next_rank[c] += taken
        sequence += count
    return slots


def packed(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place stored ``pieces`` in sequences: adds ``sequence_id`` and ``offset``, gapless from 0.

    Expects at least the columns ``piece`` and ``length``.
    """
    classes = -(-length // CLASS_TOKENS)
    narrow = pieces.select("piece", "length", F.floor((F.col("length") - 1) / CLASS_TOKENS).cast("int").alias("class"))
    counted = narrow.groupBy("class").count().collect()
    demand = np.zeros(classes, np.int64)
    for row in counted:
        demand[row["class"]] = row["count"]
    slots = pieces.sparkSession.createDataFrame(
        _slots(cutting_patterns(demand)), "class int, from_rank long, to_rank long, each long, first_sequence long"
    )
    cells = ranks.cells_for(int(demand.sum()))
    narrow = narrow.withColumn("cell", F.pmod(F.xxhash64("piece"), F.lit(cells)))
    ranked = ranks.with_rank(narrow, ["class"], ["cell"], [F.col("piece")])
    # At most a few patterns for each class: the table of slots is small whatever the input.
    placed = ranked.join(F.broadcast(slots), "class").where("rank >= from_rank and rank < to_rank")
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each")))
    before = Window.partitionBy("sequence_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("piece", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(placed, "piece")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Tokenize all rows of ``docs`` (``doc_id, text``) and place every token in one sequence.

    One row per piece with its token ids (see ``token_pieces``): the pieces of
    a ``sequence_id``, by ``offset``, are the training sequence.
    """
    folder = storage.new_run_dir(docs.sparkSession, "packing")
    pieces = storage.write_table(token_pieces(docs, tokenizer, length, end), f"{folder}/pieces")
    return packed(pieces, length).drop("piece")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, each piece with the checksum of its ids.

    The tokenizer lies in the folder ``TOKENIZER_DIR``.
    """
    docs = tables.read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
