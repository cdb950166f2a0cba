"""Counting rows within groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers at a time.
ROWS_PER_CELL = 20_000


def cells_for(total: int) -> int:
    """Number of hash cells that keeps any group of a table of ``total`` rows in bounded cells."""
    return max(1, -(-total // ROWS_PER_CELL))


def with_rank(rows: DataFrame, group: Sequence[str], cells: Sequence[str], order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number the rows of each group from 0, in the order of ``cells``, then ``order``.

    Each cell is numbered on its own; the numbers then move up by the sizes of
    the cells before it.  Without ``cells`` groups must be small.  ``rows`` is
    read twice, so it should be a stored table.
    """
    keys = [*group, *cells]
    numbered = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if not cells:
        return numbered.select(*rows.columns, (F.col("_place") - 1).cast("long").alias(rank))
    before = Window.partitionBy(*group).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    starts = sizes.select(*(F.col(k).alias(f"_{k}") for k in keys), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    matches = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return numbered.join(starts, matches).withColumn(rank, F.col("_start") + F.col("_place") - 1).select(*rows.columns, rank)
