"""Storing and loading models.

Two layouts:

* ``"parquet"`` (default): tables ``counts (label, word, n)``,
  ``totals (label, n_tokens)`` and ``vocabulary (word)`` under one folder.
* ``"seqfile"``: the record-file export of three SequenceFile record sets,
  ``ClassWordCounts`` (``Text 'label:word' -> IntWritable n``),
  ``ClassTotalWords`` (``Text label -> IntWritable N_c``) and
  ``DiffTotalWords`` (``Text word -> IntWritable 1``).

Exported records are also read from a table ``dataset, part_file, record_key,
value`` holding all three sets.  Loading always reads every part file, splits
``label:word`` at the first colon only, and recomputes class totals in 64 bits
from the counts, since stored 32-bit totals can wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.functions import KEY_SEPARATOR, key_doc_id, key_label
from textnb.operators.train import NaiveBayesModel, class_token_totals
from textnb.sources import seqfile
from textnb.sources.storage import check_mode, write_table

COUNTS = "ClassWordCounts"
TOTALS = "ClassTotalWords"
VOCABULARY = "DiffTotalWords"
DATASETS = (COUNTS, TOTALS, VOCABULARY)


def model_from_records(records: DataFrame) -> NaiveBayesModel:
    """Model from exported records ``dataset, record_key, value`` (all part files)."""
    counts = records.where(F.col("dataset") == COUNTS).select(
        key_label("record_key").alias("label"),
        key_doc_id("record_key").alias("word"),
        F.col("value").cast("bigint").alias("n"),
    )
    vocabulary = records.where(F.col("dataset") == VOCABULARY).select(F.col("record_key").alias("word"))
    return NaiveBayesModel(counts, class_token_totals(counts), vocabulary)


def stored_totals(records: DataFrame) -> DataFrame:
    """``label, n_tokens`` as stored in the export (may have wrapped)."""
    return records.where(F.col("dataset") == TOTALS).select(
        F.col("record_key").alias("label"), F.col("value").cast("bigint").alias("n_tokens")
    )


def export_records(model: NaiveBayesModel) -> DataFrame:
    """The model as ``dataset, record_key, value int`` rows in the record-file layout.

    Fails when a label contains a colon (its key could not be split back) or a
    value does not fit a 32-bit integer.
    """

    def fits(c):
        return F.when(
            (c >= seqfile.INT32_MIN) & (c <= seqfile.INT32_MAX), c.cast("int")
        ).otherwise(F.raise_error(F.concat(F.lit("value exceeds the 32-bit range: "), c.cast("string"))).cast("int"))

    def clean_label(c):
        return F.when(F.instr(c, KEY_SEPARATOR) == 0, c).otherwise(
            F.raise_error(F.concat(F.lit("label contains a colon: "), c)).cast("string")
        )

    counts = model.counts.select(
        F.lit(COUNTS).alias("dataset"),
        F.concat(clean_label(F.col("label")), F.lit(KEY_SEPARATOR), F.col("word")).alias("record_key"),
        fits(F.col("n")).alias("value"),
    )
    totals = model.totals.select(
        F.lit(TOTALS).alias("dataset"), clean_label(F.col("label")).alias("record_key"), fits(F.col("n_tokens")).alias("value")
    )
    vocab = model.vocabulary.select(F.lit(VOCABULARY).alias("dataset"), F.col("word").alias("record_key"), F.lit(1).alias("value"))
    return counts.unionByName(totals).unionByName(vocab)


def save_model(model: NaiveBayesModel, path: str, format: str = "parquet", mode: str = "error") -> NaiveBayesModel:
    """Store counts, totals and vocabulary under ``path``; return the stored model.

    Earlier output is replaced only with ``mode="overwrite"``.  The returned
    model reads the stored tables, so later work does not recompute training.
    """
    check_mode(mode)
    spark = model.counts.sparkSession
    base = path.rstrip("/")
    if format == "parquet":
        counts = write_table(model.counts, f"{base}/counts", mode)
        # What follows from the counts is computed from the stored ones, not from the texts again.
        rest = NaiveBayesModel.from_counts(counts) if model.derived else model
        totals = write_table(rest.totals, f"{base}/totals", mode)
        vocab = write_table(rest.vocabulary, f"{base}/vocabulary", mode)
        return NaiveBayesModel(counts, totals, vocab)
    if format == "seqfile":
        records = export_records(model)
        for name in DATASETS:
            pairs = records.where(F.col("dataset") == name).select("record_key", "value")
            seqfile.write_pairs(pairs, f"{base}/{name}", seqfile.INT, mode)
        return load_model(spark, path, "seqfile")
    raise ValueError(f"unknown model format {format!r}; expected 'parquet' or 'seqfile'")


def read_exported_records(spark: SparkSession, path: str) -> DataFrame:
    """All three SequenceFile record sets under ``path`` as ``dataset, record_key, value``."""
    parts = [
        seqfile.read_pairs(spark, f"{path.rstrip('/')}/{name}", seqfile.INT, ("record_key", "value")).select(
            F.lit(name).alias("dataset"), "record_key", "value"
        )
        for name in DATASETS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_model(spark: SparkSession, path: str, format: str = "parquet") -> NaiveBayesModel:
    """Read a model stored by :func:`save_model`."""
    base = path.rstrip("/")
    if format == "parquet":
        return NaiveBayesModel(
            spark.read.parquet(f"{base}/counts"),
            spark.read.parquet(f"{base}/totals"),
            spark.read.parquet(f"{base}/vocabulary"),
        )
    if format == "seqfile":
        return model_from_records(read_exported_records(spark, base))
    raise ValueError(f"unknown model format {format!r}; expected 'parquet' or 'seqfile'")


# A versioned model store: every applied batch writes a new model version in a
# folder of its own, and a log table records which batch produced which
# version.  A batch already in the log is never applied again, so a job that
# stops after writing a version but before logging it simply writes a fresh
# version on restart; nothing is overwritten or deleted.
_LOG = "_applied_batches"


def _log_path(base: str) -> str:
    return f"{base.rstrip('/')}/{_LOG}"


def applied_batches(spark: SparkSession, base: str) -> DataFrame:
    """``batch_id, version, path`` of every batch applied to the store at ``base``."""
    from textnb.sources.storage import path_exists

    if not path_exists(spark, _log_path(base)):
        return spark.createDataFrame([], "batch_id string, version int, path string")
    return spark.read.parquet(_log_path(base))


def _record_batch(spark: SparkSession, base: str, batch_id: str, version: int, path: str) -> None:
    row = spark.createDataFrame([(batch_id, version, path)], "batch_id string, version int, path string")
    row.write.mode("append").parquet(_log_path(base))


def current_version(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """``(version, path)`` of the newest model in the store, or None when empty."""
    latest = applied_batches(spark, base).orderBy(F.col("version").desc()).limit(1).collect()
    return (latest[0]["version"], latest[0]["path"]) if latest else None


def merge_batch(
    spark: SparkSession, base: str, new_counts: DataFrame, batch_id: str
) -> NaiveBayesModel:
    """Fold ``new_counts`` (``label, word, n``) into the store once per ``batch_id``.

    Counts are added by (label, word); class totals and vocabulary are
    rewritten from the merged counts.  Returns the store's current model.
    """
    import uuid

    from textnb.operators.models import add_counts

    applied = applied_batches(spark, base)
    if applied.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        _, path = current_version(spark, base)
        return load_model(spark, path)
    latest = current_version(spark, base)
    if latest is None:
        merged = new_counts
        version = 0
    else:
        merged = add_counts(load_model(spark, latest[1]).counts, new_counts)
        version = latest[0] + 1
    path = f"{base.rstrip('/')}/v{version}-{uuid.uuid4().hex}"
    stored = save_model(NaiveBayesModel.from_counts(merged), path)
    _record_batch(spark, base, batch_id, version, path)
    return stored
