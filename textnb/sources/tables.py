"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def task_slots(spark: SparkSession) -> int:
    """Tasks that run at the same time; 1 where the session does not tell."""
    try:
        return spark.sparkContext.defaultParallelism
    except (PySparkAttributeError, PySparkNotImplementedError):
        return 1


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer input splits than task slots over all slots.

    A Parquet row group is never split, so a small table stored as one row
    group is read by a single task; text work on it (tokenizing, cleaning)
    would then run in one thread.  Large inputs with many splits pass
    through unchanged.  The round-robin exchange is deterministic (Spark
    sorts rows before assigning them), so a lost task recomputes the same rows.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without the RDD API (Spark Connect) keep the scan as it is.
        return df
    if splits >= slots:
        return df
    return df.repartition(slots)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows carry text, spread over all task slots."""
    return spread(read_table(spark, data_dir, name))


def train_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "train_records").select("record_key", "body")


def test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "test_records").select("record_key", "body")


def model_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_records")
