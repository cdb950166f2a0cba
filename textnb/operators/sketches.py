"""Fixed-size summaries of training tokens.

A Count-Min sketch per class is an ordinary aggregation here: each token is
hashed into one bucket of each of ``depth`` rows, and the sketch is the table
of ``(label, row, bucket) -> count``.  Its size is classes x depth x width,
whatever the vocabulary; an estimate is the smallest of a word's ``depth``
counters, which is never below the true count and, with probability
``1 - delta``, exceeds it by at most ``epsilon * N_c``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_min_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` of a Count-Min sketch with error ``epsilon * N`` at confidence ``1 - delta``."""
    return max(1, math.ceil(math.log(1 / delta))), math.ceil(math.e / epsilon)


def _buckets(word: str, depth: int, width: int):
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), F.col(word)), F.lit(width)).alias("bucket"))
                for i in range(depth)
            ]
        )
    )


def count_min_sketch(tokens: DataFrame, epsilon: float = 0.001, delta: float = 0.01) -> DataFrame:
    """``label, row, bucket, count``: one Count-Min sketch per class over ``label, word`` tokens."""
    depth, width = count_min_shape(epsilon, delta)
    return (
        tokens.select("label", _buckets("word", depth, width).alias("b"))
        .groupBy("label", F.col("b.row").alias("row"), F.col("b.bucket").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sketch_estimates(pairs: DataFrame, sketch: DataFrame, epsilon: float = 0.001, delta: float = 0.01) -> DataFrame:
    """``label, word, n_estimate`` for the given ``label, word`` pairs, read from ``sketch``."""
    depth, width = count_min_shape(epsilon, delta)
    probes = pairs.select("label", "word", _buckets("word", depth, width).alias("b")).select(
        "label", "word", F.col("b.row").alias("row"), F.col("b.bucket").alias("bucket")
    )
    return (
        probes.join(sketch, ["label", "row", "bucket"])
        .groupBy("label", "word")
        .agg(F.min("count").cast("bigint").alias("n_estimate"))
    )
