"""Mixing sources to target weights by systematic sampling.

Sources get shares of a word budget by weight; none gets more than a fixed
multiple of what it has, and what it cannot use goes to the others.  Within a
source every document expects the same number of copies.  Adding these
expectations up along the source and starting at one random offset, a document
is taken once for each whole number that its stretch crosses.  Documents are
lined up by size, so that large ones fall on both sides of the expectation in
turn and the words taken stay within about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textnb.llm import ranks
from textnb.sources import storage, tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# Fractions of an offset are exact binary fractions, so whole expectations stay whole.
_OFFSETS = 1 << 20


def word_count(text: Column | str) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.regexp_count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def source_targets(rows: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources take the weights in turn, by code point, null last.  Filling all
    sources at a pace set by their weights, those with the least room per
    weight are full first; the final level follows from how many are.  One
    task orders the sources, one row for each.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sizes = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(turn, F.lit(len(weights)))))
    sizes = sizes.withColumn("room", F.col("source_size") * float(max_repeats))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * budget_share
    level = F.max("level").over(Window.partitionBy())
    return (
        sizes.withColumn("level", (budget - full) / open_weight)
        .withColumn("level", level)
        .select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target"))
    )


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """All rows and columns of stored ``docs`` with ``source_size``, ``target`` and ``copies``.

    Expects ``doc_id``, ``source`` and ``size``.  ``copies`` is how often the
    mix takes the row, from 0 to ``max_repeats``; the same rows and seed give
    the same mix.  Rows of size 0 count as any other; a source of only such
    rows has target 0.
    """
    targets = source_targets(docs, weights, budget_share, max_repeats).withColumnRenamed("source", "_source")
    cells = ranks.cells_for(docs.count())
    chance = F.xxhash64("doc_id", F.lit(seed))
    # Large sizes first; a cell holds sizes within a fifth of each other.
    placed = docs.withColumn("_sizes", -F.floor(4 * F.log2(F.col("size") + 1))).withColumn("_cell", F.pmod(chance, F.lit(cells)))
    ranked = ranks.with_rank(placed, ["source"], ["_sizes", "_cell"], [F.desc("size"), chance, F.col("doc_id")], "_rank")
    placed = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_OFFSETS)) / _OFFSETS
    crossed = F.floor(offset + (F.col("_rank") + 1) * expected) - F.floor(offset + F.col("_rank") * expected)
    return placed.withColumn("copies", F.least(crossed, F.lit(max_repeats))).drop("_sizes", "_cell", "_rank")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of stored ``docs``, each as often as it is taken, with the columns of ``docs``.

    ``options`` are those of ``with_copies``.
    """
    # Columns of the documents that are named like those of the mix step aside.
    kept = docs.withColumnsRenamed({c: f"_own_{c}" for c in ("size", "source_size", "target", "copies")})
    sized = with_copies(kept.select("*", word_count("text").alias("size")), **options)
    taken = sized.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*(F.col(own).alias(c) for own, c in zip(kept.columns, docs.columns)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = tables.read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    sized = storage.write_table(sized, storage.new_run_dir(spark, "source-mix"))
    found = with_copies(sized)
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
