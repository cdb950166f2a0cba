"""A uniform shuffle of a table into shards of exact size.

The partitions of the stored rows are blocks.  If all rows were shuffled at
once, the number that goes from each block to each shard would follow a
multivariate hypergeometric law; that matrix is drawn first.  Each block puts
its rows in random order and deals them out by its line of the matrix, and
each shard puts what it received in random order.  Every permutation of the
rows is equally likely.  The rows cross the network once, texts and all, and
no task ever holds a whole shard.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.llm import ranks
from textnb.sources import storage, tables

SHARDS = 8
# Spark numbers the rows of a partition in these low bits of a row's number.
_ROW_BITS = 33


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good.

    Inverts the distribution outwards from its mode, which takes a number of
    steps near its standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    up = down = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def choices(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    chance_up = chance_down = math.exp(choices(good, up) + choices(bad, draws - up) - choices(good + bad, draws))
    left = rng.random() - chance_up
    while left >= 0 and (up < high or down > low):
        if up < high:
            chance_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= chance_up
            if left < 0:
                return up
        if down > low:
            chance_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= chance_down
            if left < 0:
                return down
    return min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))


def communication_matrix(blocks: Sequence[int], shards: Sequence[int], seed: int) -> list[list[int]]:
    """Rows that go from each block to each shard, for blocks and shards of the given sizes."""
    rng, room = random.Random(seed), list(shards)
    matrix = []
    for size in blocks:
        line, rest = [], sum(room)
        for i, free in enumerate(room):
            rest -= free
            taken = draw_hypergeometric(rng, free, rest, size)
            line.append(taken)
            room[i] -= taken
            size -= taken
        matrix.append(line)
    return matrix


def shuffled_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """All rows and columns of ``rows`` with ``shard`` and ``slot``, the place in it, gapless from 0.

    Shards differ by one row at most; with fewer rows than shards the last
    shards stay empty.  Columns of ``rows`` called ``shard`` or ``slot`` are
    replaced.
    """
    spark = rows.sparkSession
    # All columns travel as one, so that none is taken for one of those added here.
    whole = rows.drop("shard", "slot").select(F.struct("*").alias("whole"), F.rand(seed).alias("chance"))
    # In random order within each partition, the running number of a row tells its block and its rank there.
    mixed = whole.sortWithinPartitions("chance").select("whole", F.monotonically_increasing_id().alias("row"))
    mixed = storage.write_table(mixed, storage.new_run_dir(spark, "shards"))
    block, rank = F.shiftright("row", _ROW_BITS), F.col("row").bitwiseAND((1 << _ROW_BITS) - 1)

    sizes = sorted(tuple(x) for x in mixed.groupBy(block.alias("block")).count().collect())
    total = sum(n for _, n in sizes)
    wanted = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([n for _, n in sizes], wanted, seed)
    ends = [(block, list(accumulate(line))) for (block, _), line in zip(sizes, matrix)]
    ends = spark.createDataFrame(ends, "block long, ends array<long>")

    # One line for each partition, about 100 bytes: small beside the partitions themselves.
    dealt = mixed.withColumn("block", block).join(F.broadcast(ends), "block")
    cell = F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(ranks.cells_for(total)))
    dealt = dealt.select("whole", "row", F.size(F.filter("ends", lambda end: end <= rank)).alias("shard"), cell.alias("cell"))
    order = [F.xxhash64("row", F.lit(seed), F.lit(1)), F.col("row")]
    return ranks.with_rank(dealt, ["shard"], ["cell"], order, "slot").select("whole.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text that arrived there."""
    docs = shuffled_into_shards(tables.read_table(spark, data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
