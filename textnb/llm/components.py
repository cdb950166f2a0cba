"""Connected components of a link table, by contracting the graph until no link is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textnb.sources import storage


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, of one type, not null).

    Every node moves to the smallest among itself and its neighbours, follows
    that node's own move until it stands still, and takes its links with it.
    Links inside one place vanish, so the table shrinks in every turn; a star
    or a chain, however large, is gone after one or a few.  Each
    turn is written under ``folder``, so a lost executor costs one turn at
    most.  Nodes of one component share ``component``, one of its nodes.
    """
    links = storage.write_table(links.where("a != b").select("a", "b").distinct(), f"{folder}/links-0")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(moves) + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("target"))
        move = _settled(storage.write_table(nearest, f"{folder}/moves-{turn}"), f"{folder}/moves-{turn}")
        moves.append(move)
        moved = (
            links.join(move.withColumnRenamed("node", "a"), "a")
            .select(F.col("target").alias("x"), "b")
            .join(move.withColumnRenamed("node", "b"), "b")
            .select(F.least("x", "target").alias("a"), F.greatest("x", "target").alias("b"))
        )
        links = storage.write_table(moved.where("a != b").distinct(), f"{folder}/links-{turn}")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("target"), F.col("target").alias("end"))
        found = moves.pop().join(later, "target", "left").select("node", F.coalesce("end", "target").alias("target"))
    return found.select("node", F.col("target").alias("component"))


def _settled(moves: DataFrame, path: str) -> DataFrame:
    """``moves`` (``node, target``) with every target that moves itself replaced by where it ends.

    The steps taken at once double each time.
    """
    step = 0
    while True:
        onward = moves.select(F.col("node").alias("target"), F.col("target").alias("next"))
        if moves.join(onward, "target").where("target != next").isEmpty():
            return moves
        step += 1
        moves = storage.write_table(moves.join(onward, "target").select("node", F.col("next").alias("target")), f"{path}-{step}")
