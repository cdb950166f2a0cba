"""Near-duplicate documents by SimHash, linked through a self-join of a binary trie.

Each text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes
of its word shingles.  Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

To find all links without comparing all pairs, fingerprints are dealt into
groups that agree in two of six parts: those within four bits of each other
meet in one at least.  The fingerprints of a group are the leaves of a binary
trie, and two copies of it are walked together: a pair of nodes carries the
number of bits in which their prefixes differ, and is dropped once that
exceeds the allowed distance.  A task returns only as many links as it takes
to connect what it found, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.llm import components, hashing
from textnb.sources import storage, tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64

# Fingerprints that a task looks at together, unless one group is larger.
LEAVES_AT_ONCE = 1 << 20
# Node pairs with at most this many pairs of leaves are compared leaf by leaf.
FEW_PAIRS = 36
NODE_PAIRS_AT_ONCE = 1 << 19
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: words are split at ASCII white space, with A-Z in lower case.

    A text with fewer words than a shingle is one shingle; without words the
    fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_digest
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        found = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[i : i + _SHINGLES_AT_ONCE], ends[i : i + _SHINGLES_AT_ONCE])])
        votes += np.unpackbits(np.frombuffer(found, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, content, fingerprint`` of every row, as signed 64-bit integers.

    ``content`` is a hash of id and text: rows that share it are repeats.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("content"))
    names = ["doc_id", "content", "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch):
                found = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("content"), pa.array(found.view(np.int64))], names)

    return rows.mapInArrow(run, rows.select("doc_id", "content").schema.add("fingerprint", "long"))


class _Trie:
    """Levels of a binary trie over distinct fingerprints, each as arrays over its nodes.

    The roots are groups of leaves, each group sorted.  A node is a range of
    leaves; ``children`` holds the next level's node for bit 0 and bit 1, or
    -1.  Levels are made when they are needed.
    """

    def __init__(self, leaves: np.ndarray, starts: np.ndarray):
        self.leaves, self.first, self.size = leaves, [starts], [np.diff(starts, append=len(leaves))]
        self.children: list[np.ndarray] = []

    def deepen(self) -> None:
        first, last = self.first[-1], self.first[-1] + self.size[-1]
        ones = (self.leaves >> np.uint64(BITS - 1 - len(self.children))) & np.uint64(1)
        before = np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])
        middle = last - (before[last] - before[first])
        ranges = np.stack([first, middle, middle, last], axis=1).reshape(-1, 2)
        held = ranges[:, 1] > ranges[:, 0]
        self.children.append(np.where(held, np.cumsum(held) - 1, -1).reshape(-1, 2))
        self.first.append(ranges[held, 0])
        self.size.append(ranges[held, 1] - ranges[held, 0])


def near_leaves(leaves: np.ndarray, starts: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of leaves in one group that differ in at most ``budget`` bits, in portions.

    ``starts`` says where each group begins; the fingerprints of a group are
    distinct and sorted.
    """
    trie, roots = _Trie(leaves, starts), np.arange(len(starts))
    open_pairs = [(0, roots, roots, np.zeros(len(starts), np.int64))]
    while open_pairs:
        level, a, b, bits = open_pairs.pop()
        if len(a) > NODE_PAIRS_AT_ONCE:
            half = len(a) // 2
            open_pairs += [(level, a[:half], b[:half], bits[:half]), (level, a[half:], b[half:], bits[half:])]
            continue
        few = trie.size[level][a] * trie.size[level][b] <= FEW_PAIRS
        yield from _compared(trie, level, a[few], b[few], budget)
        if few.all():
            continue
        if len(trie.children) == level:
            trie.deepen()
        a, b, bits = a[~few], b[~few], bits[~few]
        below = []
        for i in (0, 1):
            for j in (0, 1):
                x, y, z = trie.children[level][a, i], trie.children[level][b, j], bits + (i != j)
                kept = (x >= 0) & (x <= y) & (z <= budget)
                below.append((x[kept], y[kept], z[kept]))
        open_pairs.append((level + 1, *(np.concatenate(x) for x in zip(*below))))


def _compared(trie: _Trie, level: int, a: np.ndarray, b: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaf pairs below node pairs, compared one by one in portions of bounded size."""
    wide, pairs = trie.size[level][b], trie.size[level][a] * trie.size[level][b]
    ends = np.cumsum(pairs)
    i = 0
    while i < len(a):
        before = ends[i - 1] if i else 0
        stop = max(i + 1, int(np.searchsorted(ends, before + 4 * NODE_PAIRS_AT_ONCE, side="right")))
        which = np.repeat(np.arange(i, stop), pairs[i:stop])
        place = np.arange(before, ends[stop - 1]) - (ends - pairs)[which]
        row = place // wide[which]
        x, y = trie.first[level][a][which] + row, trie.first[level][b][which] + place - row * wide[which]
        near = (np.bitwise_count(trie.leaves[x] ^ trie.leaves[y]) <= budget) & (x < y)
        if near.any():
            yield x[near], y[near]
        i = stop


def _connect(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the sets of ``x[i]`` and ``y[i]``; afterwards ``parent`` names each set's smallest member."""
    while True:
        x, y = parent[x], parent[y]
        apart = x != y
        if not apart.any():
            return
        x, y = x[apart], y[apart]
        parent[np.maximum(x, y)] = np.minimum(x, y)
        while not np.array_equal(parent, above := parent[parent]):
            parent[:] = above


def _block_masks(blocks: int) -> list[int]:
    """For every two of ``blocks`` equal parts of a fingerprint: a mask of their bits."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` holds each ``fingerprint`` once.  Near fingerprints may be
    linked through others; none that should be connected is left apart.
    Fingerprints are cut into two parts more than bits may differ.  At least
    two parts of a near pair are then equal, and the pair meets in the group
    that shares them.  The number of groups that a fingerprint is in does not
    depend on the size of the table.
    """
    masks = [F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in _block_masks(max_distance + 2)]
    shared = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(m) for m in masks))).alias("parts", "shared")
    dealt = distinct.select("fingerprint", shared).repartition("parts", "shared").sortWithinPartitions("parts", "shared")

    def links(parts: np.ndarray, shared: np.ndarray, leaves: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((leaves, shared, parts))
        parts, shared, leaves = parts[order], shared[order], leaves[order]
        edges = np.flatnonzero((parts[1:] != parts[:-1]) | (shared[1:] != shared[:-1])) + 1
        sizes = np.diff(edges, prepend=0, append=len(leaves))
        linked = []
        # Small groups are compared at once; only large ones need a trie.
        for chosen in ((sizes > 1) & (sizes**2 <= FEW_PAIRS), sizes**2 > FEW_PAIRS):
            if chosen.any():
                held, starts = leaves[np.repeat(chosen, sizes)], np.cumsum(sizes[chosen]) - sizes[chosen]
                parent = np.arange(len(held))
                for x, y in near_leaves(held, starts, max_distance):
                    _connect(parent, x, y)
                moved = np.flatnonzero(parent != np.arange(len(held)))
                linked.append(np.stack([held[moved], held[parent[moved]]]))
        found = np.concatenate([np.zeros((2, 0), np.uint64), *linked], axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append((batch["parts"].to_numpy(), batch["shared"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)))
            rows += len(batch)
            if rows >= LEAVES_AT_ONCE:
                parts, shared, leaves = map(np.concatenate, zip(*waiting))
                # The last group may go on in the next batch.
                whole = int(np.argmax((parts == parts[-1]) & (shared == shared[-1])))
                if whole:
                    yield links(parts[:whole], shared[:whole], leaves[:whole])
                waiting, rows = [(parts[whole:], shared[whole:], leaves[whole:])], rows - whole
        if rows:
            yield links(*map(np.concatenate, zip(*waiting)))

    return dealt.mapInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, content, fingerprint, component, component_id`` of every row of ``docs`` (``doc_id, text``).

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document's own included, and ``component`` names the
    group even where no row of it has an id.  Null and empty texts have
    fingerprint 0 and are linked like any other; repeated rows stay.
    """
    folder = storage.new_run_dir(docs.sparkSession, "near-duplicates")
    prints = storage.write_table(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = storage.write_table(distinct, f"{folder}/distinct")
    groups = components.connected_components(near_links(distinct, max_distance), folder)
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "content", "fingerprint", "component", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``, null last."""
    groups = near_duplicates(docs, shingle_words, max_distance)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")).alias("kept"))
    kept = docs.withColumn("_content", F.xxhash64("doc_id", "text")).join(first.select(F.col("kept.content").alias("_content")), "_content", "left_semi")
    return kept.dropDuplicates(["_content"]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(tables.read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
