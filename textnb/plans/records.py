"""Jobs over packed records: key splitting, tokenizing, cleaning and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.operators import records as rec
from textnb.sources import seqfile, storage, tables

# Label and document id of a key, in DuckDB.
_KEY_PARTS_SQL = (
    "split_part(record_key, ':', 1) AS label, "
    "CASE WHEN strpos(record_key, ':') > 0 THEN substr(record_key, strpos(record_key, ':') + 1) "
    "ELSE record_key END AS doc_id"
)


def split_document_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_key, label, doc_id`` for each distinct test record key."""
    keys = tables.test_records(spark, data_dir).select("record_key").distinct()
    return rec.split_document_key(keys)


SPLIT_DOCUMENT_KEY_SQL = f"SELECT DISTINCT record_key AS doc_key, {_KEY_PARTS_SQL} FROM test_records"


def gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, doc_id`` of every labelled test row, repeats kept."""
    return rec.gold_labels(tables.test_records(spark, data_dir))


GOLD_LABELS_SQL = f"SELECT {_KEY_PARTS_SQL} FROM test_records WHERE strpos(record_key, ':') > 0"


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_key, pos, word``: training-style tokens of every test row."""
    return rec.tokenize(tables.test_records(spark, data_dir), "whitespace")


TOKENIZE_WHITESPACE_SQL = r"""
SELECT doc_key, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS word
FROM (SELECT record_key AS doc_key, regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+') AS tokens FROM test_records)"""


def tokenize_single_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_key, pos, word``: pieces of every test row split at each single space."""
    return rec.tokenize(tables.test_records(spark, data_dir), "single_space")


TOKENIZE_SINGLE_SPACE_SQL = r"""
SELECT doc_key, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS word
FROM (
    SELECT record_key AS doc_key,
           CASE WHEN coalesce(body, '') = '' THEN ['']
                WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(body, ' '), ' ') END AS tokens
    FROM test_records
)"""


def clean_alpha_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with its body reduced to its letter-only lines."""
    return rec.clean_records(tables.train_records(spark, data_dir))


CLEAN_ALPHA_LINES_SQL = r"""
SELECT record_key,
       array_to_string(list_transform(list_filter(string_split_regex(coalesce(body, ''), '\r\n|\r|\n'),
                       lambda x: regexp_full_match(x, '[A-Za-z]+')), lambda x: x || ' '), '') AS body
FROM train_records"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that fail a check, with the first failed check.

    The records are read and checked once and stored in a fresh folder of this
    run, where ``passed=true`` holds the clean rows unchanged and
    ``passed=false`` the rows set aside with their reason, which are returned.
    """
    path = storage.new_run_dir(spark, "validate_records")
    checked = rec.validated(tables.train_records(spark, data_dir)).withColumn("passed", F.col("reason").isNull())
    checked.write.partitionBy("passed").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).where("not passed").select("record_key", "reason")


VALIDATE_RECORDS_SQL = r"""
SELECT record_key, reason FROM (
    SELECT record_key,
           CASE WHEN strpos(record_key, ':') = 0 THEN 'no_label'
                WHEN split_part(record_key, ':', 1) = '' THEN 'empty_label'
                WHEN regexp_matches(split_part(record_key, ':', 1), '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN 'label_space'
                WHEN body IS NULL THEN 'null_body'
                WHEN len(regexp_extract_all(body, '[^ \t\n\r\f]+')) = 0 THEN 'no_tokens'
           END AS reason
    FROM train_records
) WHERE reason IS NOT NULL"""


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows packed more than once with identical key and body."""
    return rec.duplicate_records(tables.train_records(spark, data_dir))


DUPLICATE_RECORDS_SQL = """
SELECT record_key, body, count(*)::BIGINT AS n_copies FROM train_records GROUP BY record_key, body HAVING count(*) >= 2"""


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training keys carrying two or more distinct bodies."""
    return rec.conflicting_records(tables.train_records(spark, data_dir))


CONFLICTING_RECORDS_SQL = """
SELECT record_key, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_bodies
FROM (SELECT record_key, body, count(*) AS n FROM train_records GROUP BY record_key, body)
GROUP BY record_key HAVING count(*) >= 2"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 80/20 split of the distinct training keys by CRC-32 of the key."""
    return rec.holdout_split(tables.train_records(spark, data_dir))


def same_name_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test document names carried by two or more distinct labels."""
    return rec.same_name_documents(tables.test_records(spark, data_dir))


SAME_NAME_DOCUMENTS_SQL = f"""
WITH parts AS (SELECT {_KEY_PARTS_SQL} FROM test_records WHERE strpos(record_key, ':') > 0)
SELECT doc_id, count(DISTINCT label)::BIGINT AS n_labels, list_sort(list_distinct(list(label))) AS labels,
       count(*)::BIGINT AS n_rows
FROM parts GROUP BY doc_id HAVING count(DISTINCT label) >= 2"""


def read_documents_seqfile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training record set scanned as typed documents.

    ``doc_key, label, doc_id, text``: the key split at its first colon and the
    body as stored, null kept as null.  (A SequenceFile of ``Text`` pairs,
    read with ``scan_documents_seqfile``, cannot hold a null body.)
    """
    return rec.documents_from_records(tables.train_records(spark, data_dir))


def scan_documents_seqfile(spark: SparkSession, path: str) -> DataFrame:
    """A SequenceFile of ``Text 'label:doc' -> Text body`` as ``doc_key, label, doc_id, text``."""
    scanned = seqfile.read_pairs(spark, path, seqfile.TEXT, ("record_key", "body"))
    return rec.documents_from_records(scanned)


READ_DOCUMENTS_SEQFILE_SQL = f"SELECT record_key AS doc_key, {_KEY_PARTS_SQL}, body AS text FROM train_records"
