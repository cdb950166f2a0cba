"""Labels that are spelled differently but name one class."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textnb.functions import TOKEN_PATTERN, text_or_empty, whitespace_tokens
from textnb.operators.train import explode_tokens

# Stands for a document among its words; no word holds a space.
DOCUMENT = " "


def left_out_reason(label: str = "label", text: str = "text") -> Column:
    """Why a document cannot train a class: ``empty_label`` or ``no_tokens``, null if it can."""
    return F.when(~text_or_empty(label).rlike(TOKEN_PATTERN), "empty_label").when(~text_or_empty(text).rlike(TOKEN_PATTERN), "no_tokens")


def counts_by_spelling(docs: DataFrame) -> DataFrame:
    """``label, word, n`` of the documents that can train, with one row of the word ``DOCUMENT`` for their number."""
    words = F.concat(F.array(F.lit(DOCUMENT)), whitespace_tokens("text"))
    usable = docs.where(left_out_reason().isNull())
    return usable.select("label", explode_tokens(words).alias("word")).groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))


def class_names(spellings: DataFrame) -> DataFrame:
    """The class of each spelling: ``label, class, n_docs`` from ``label, n_docs``.

    Spellings are one class if they are equal after Unicode composition,
    removal of white space at both ends, and lower-casing.  The spelling with
    the most documents names it, ties going to the smallest.
    """

    def folded(labels: pd.Series) -> pd.Series:
        return labels.map(lambda label: unicodedata.normalize("NFC", label).strip(" \t\n\r\f").lower())

    same = Window.partitionBy("_folded")
    name = F.min_by("label", F.struct(-F.col("n_docs"), F.col("label"))).over(same)
    return spellings.withColumn("_folded", F.pandas_udf(folded, "string")("label")).select("label", name.alias("class"), "n_docs")
