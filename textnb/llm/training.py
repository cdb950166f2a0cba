"""Labelled texts to learn from, and fitting a small model on them inside a task.

Models here have a fixed size, so what they gain from more texts ends early.
They are fitted on a sample whose expected size is a parameter; scoring then
covers every document.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; a null id counts as the empty text."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """``text, label`` of about ``max_documents`` labelled documents at most.

    Ids are drawn by their hash, so every run draws the same ones.  Ids with
    two different labels, and null labels, teach nothing and are left out.
    Only the drawn ids are sent to all tasks; their number is bounded by
    ``max_documents``, whatever the size of either table.
    """
    marks = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("doc_id", "label")
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled(marks, max_documents)), "doc_id").select("text", "label")


def sampled(rows: DataFrame, max_rows: int) -> DataFrame:
    """All rows, or a share of the ids that gives about ``max_rows``.

    Fails when there are rows and the share holds none, which takes a very
    small ``max_rows``.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    # Hashes spread evenly over all 64-bit numbers, so any share can be cut off exactly.
    found = rows.where(F.xxhash64("doc_id") < F.lit((max_rows << 64) // total - (1 << 63)))
    if found.isEmpty():
        raise ValueError(f"a sample of {max_rows} from {total} rows is empty; allow more")
    return found


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """Fit a model of fixed size on a bounded sample, in one task, and fetch the model.

    ``fit`` gets the sample as a table in an order that does not depend on
    how Spark cut the input, with copies of a labelled text once; the table
    may be empty.
    """
    schema = sample.select("text", "label").schema

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        table = pa.Table.from_batches(list(batches), schema=to_arrow_schema(schema))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(table.combine_chunks()))]})

    ordered = sample.select("text", "label").dropDuplicates().repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label")
    found = ordered.mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else fit(pa.table({"text": pa.array([], pa.string()), "label": []}))
