"""Hadoop SequenceFiles of ``Text`` keys and ``Text`` or ``IntWritable`` values.

This is the classic Hadoop record layout for text classification: packed documents are
``Text 'label:doc' -> Text body`` and model exports are ``Text key ->
IntWritable count``.  Rows cross into the JVM writer through the RDD API only
at this file boundary; everything before and after is DataFrame work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from textnb.sources.storage import check_mode, path_exists, replace_folder

TEXT = "org.apache.hadoop.io.Text"
INT = "org.apache.hadoop.io.IntWritable"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

INT32_MAX = 2**31 - 1
INT32_MIN = -(2**31)


def write_pairs(df: DataFrame, path: str, value_class: str = TEXT, mode: str = "error") -> None:
    """Write a two-column DataFrame as a SequenceFile of ``(Text, value_class)``.

    The first column is the key and the second the value.  ``mode="error"``
    refuses an existing path and ``mode="ignore"`` leaves it as it is.
    ``mode="overwrite"`` writes the new records first and then puts them in
    place; the earlier folder is not deleted but kept beside it under a hidden
    name (``.NAME.replaced-...``), for the caller to remove.
    """
    mode = check_mode(mode)
    spark = df.sparkSession
    target, replaces = path.rstrip("/"), path_exists(spark, path)
    if replaces:
        if mode == "ignore":
            return
        if mode != "overwrite":
            raise FileExistsError(f"{path} exists; pass mode='overwrite' to replace it")
        target = f"{target}.new-{uuid.uuid4().hex}"
    df.rdd.map(tuple).saveAsNewAPIHadoopFile(target, SEQUENCE_OUTPUT, keyClass=TEXT, valueClass=value_class)
    if replaces:
        replace_folder(spark, target, path)


def read_pairs(spark: SparkSession, path: str, value_class: str = TEXT, names: tuple[str, str] = ("key", "value")) -> DataFrame:
    """Read every part file of a SequenceFile folder as ``key, value`` rows."""
    value_type = T.StringType() if value_class == TEXT else T.IntegerType()
    schema = T.StructType(
        [T.StructField(names[0], T.StringType(), True), T.StructField(names[1], value_type, True)]
    )
    rdd = spark.sparkContext.sequenceFile(path, TEXT, value_class)
    return spark.createDataFrame(rdd, schema)
