"""Jobs over exported models: load, classify with, evaluate, validate, compare, merge.

The exported earlier model is a table ``dataset, part_file, record_key, value``
holding its three record sets over several part files.  Every part file is
read; ``label:word`` keys split at their first colon only (the word keeps
later colons); class totals are recomputed in 64 bits, since the stored ones
are 32-bit and can wrap; ``V`` is the number of stored vocabulary rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.functions import key_doc_id
from textnb.operators import evaluate
from textnb.operators import models as mo
from textnb.operators import score as sc
from textnb.operators import train
from textnb.plans.classification import default_predictions
from textnb.plans.common import TRAIN_TOKENS_SQL, test_documents, training_documents
from textnb.sources import model_store, storage, tables
from textnb.sources.predictions import write_predictions

# The exported model's counts and vocabulary, in DuckDB.
SAVED_MODEL_SQL = r"""
saved_counts AS (
    SELECT split_part(record_key, ':', 1) AS label, substr(record_key, strpos(record_key, ':') + 1) AS word,
           value::BIGINT AS n
    FROM model_records WHERE dataset = 'ClassWordCounts'
),
saved_totals AS (SELECT label, sum(n)::BIGINT AS n_tokens FROM saved_counts GROUP BY label),
saved_vocab AS (SELECT count(*)::BIGINT AS vocab_size FROM model_records WHERE dataset = 'DiffTotalWords')"""


def saved_model(spark: SparkSession, data_dir: str) -> train.NaiveBayesModel:
    """The exported earlier model of ``data_dir``."""
    return model_store.model_from_records(tables.model_records(spark, data_dir))


def _current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return train.class_word_counts(training_documents(spark, data_dir))


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed likelihoods the exported model implies: ``label, word, prob``."""
    return saved_model(spark, data_dir).word_likelihoods()


LOAD_MODEL_SQL = f"""WITH {SAVED_MODEL_SQL}
SELECT c.label, c.word, (c.n + 1) / (t.n_tokens + (SELECT vocab_size FROM saved_vocab)) AS prob
FROM saved_counts c JOIN saved_totals t USING (label)"""


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a model trained on the training records in the three-record-set layout.

    Written as SequenceFiles to a fresh folder of this run, then read back as
    ``dataset, record_key, value``.
    """
    model = train.NaiveBayesModel.from_counts(_current_counts(spark, data_dir))
    path = storage.new_run_dir(spark, "save_model")
    model_store.save_model(model, path, "seqfile")
    return model_store.read_exported_records(spark, path)


SAVE_MODEL_SQL = f"""WITH {TRAIN_TOKENS_SQL}
SELECT 'ClassWordCounts' AS dataset, label || ':' || word AS record_key, n::INTEGER AS value FROM counts
UNION ALL SELECT 'ClassTotalWords', label, n_tokens::INTEGER FROM totals
UNION ALL SELECT DISTINCT 'DiffTotalWords', word, 1 FROM counts"""


def _saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    return sc.predict(model, test_documents(spark, data_dir), "doc_key")


def classify_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every distinct test key with the exported model and store the predictions.

    Returns the stored ``record_key, doc_id, predicted``.
    """
    predictions = _saved_predictions(spark, data_dir).select(F.col("doc_key").alias("record_key"), "predicted")
    stored = write_predictions(predictions, storage.new_run_dir(spark, "classify_with_model") + "/predictions")
    return stored.select("record_key", key_doc_id("record_key").alias("doc_id"), "predicted")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the exported model on the labelled test keys."""
    return evaluate.accuracy(evaluate.with_gold(_saved_predictions(spark, data_dir), "doc_key"))


def validate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored class totals and vocabulary size against what the stored counts imply."""
    records = tables.model_records(spark, data_dir)
    return mo.validate_export(model_store.model_from_records(records), model_store.stored_totals(records))


VALIDATE_SAVED_MODEL_SQL = f"""WITH {SAVED_MODEL_SQL},
stored AS (SELECT record_key AS label, value::BIGINT AS n FROM model_records WHERE dataset = 'ClassTotalWords'),
classes AS (
    SELECT 'class_total' AS "check", coalesce(s.label, t.label) AS subject, s.n AS stored, t.n_tokens AS computed
    FROM stored s FULL OUTER JOIN saved_totals t ON s.label = t.label
),
vocab AS (
    SELECT 'vocabulary_size' AS "check", '*' AS subject, (SELECT vocab_size FROM saved_vocab) AS stored,
           (SELECT count(DISTINCT word) FROM saved_counts)::BIGINT AS computed
),
every_check AS (SELECT * FROM classes UNION ALL SELECT * FROM vocab)
SELECT "check", subject, stored, computed, coalesce(stored = computed, false) AS ok FROM every_check"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported model against one trained on the current training records, per label."""
    return mo.compare_models(saved_model(spark, data_dir).counts, _current_counts(spark, data_dir))


COMPARE_MODELS_SQL = f"""WITH {TRAIN_TOKENS_SQL}, {SAVED_MODEL_SQL},
both_sides AS (
    SELECT coalesce(s.label, c.label) AS label, s.n AS saved_n, c.n AS new_n
    FROM saved_counts s FULL OUTER JOIN counts c ON s.label = c.label AND s.word = c.word
)
SELECT label, sum(saved_n)::BIGINT AS saved_tokens, sum(new_n)::BIGINT AS new_tokens,
       CASE WHEN count(saved_n) = 0 THEN NULL ELSE count(saved_n) END::BIGINT AS saved_words,
       CASE WHEN count(new_n) = 0 THEN NULL ELSE count(new_n) END::BIGINT AS new_words,
       count(*) FILTER (WHERE saved_n IS NOT NULL AND new_n IS NOT NULL)::BIGINT AS shared_words
FROM both_sides GROUP BY label"""


def vocabulary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words known to only one of the exported and the newly trained model."""
    return mo.vocabulary_diff(saved_model(spark, data_dir).counts, _current_counts(spark, data_dir))


VOCABULARY_DIFF_SQL = f"""WITH {TRAIN_TOKENS_SQL}, {SAVED_MODEL_SQL},
s AS (SELECT word, sum(n)::BIGINT AS n FROM saved_counts GROUP BY word),
c AS (SELECT word, sum(n)::BIGINT AS n FROM counts GROUP BY word)
SELECT coalesce(s.word, c.word) AS word, CASE WHEN c.word IS NULL THEN 'saved_only' ELSE 'new_only' END AS side,
       coalesce(s.n, c.n) AS n
FROM s FULL OUTER JOIN c ON s.word = c.word
WHERE s.word IS NULL OR c.word IS NULL"""


def incremental_train_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold counts of the current training records into the exported model.

    The exported counts seed a versioned store in a fresh folder of this run;
    the training records are merged as one batch (a second application of the
    same batch is a no-op).  Returns the merged counts ``label, word, n``.
    """
    base = storage.new_run_dir(spark, "incremental_train_merge")
    model_store.merge_batch(spark, base, saved_model(spark, data_dir).counts, "exported-model")
    merged = model_store.merge_batch(spark, base, _current_counts(spark, data_dir), "train_records")
    return merged.counts


INCREMENTAL_TRAIN_MERGE_SQL = f"""WITH {TRAIN_TOKENS_SQL}, {SAVED_MODEL_SQL}
SELECT coalesce(s.label, c.label) AS label, coalesce(s.word, c.word) AS word,
       (coalesce(s.n, 0) + coalesce(c.n, 0))::BIGINT AS n
FROM saved_counts s FULL OUTER JOIN counts c ON s.label = c.label AND s.word = c.word"""



def saved_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled test keys counted by true class and the exported model's prediction.

    ``gold, predicted, n``: where the exported model goes wrong, next to the
    confusion matrix of a freshly trained one.
    """
    return evaluate.confusion_matrix(evaluate.with_gold(_saved_predictions(spark, data_dir), "doc_key"))


def model_upgrade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labelled test keys the exported model and a newly trained one get right, per true class.

    ``label, n_docs, both_right, only_old_right, only_new_right, both_wrong,
    n_changed``: the four counts in the middle add up to ``n_docs``, and
    ``n_changed`` counts keys whose two predictions differ.
    """
    old = _saved_predictions(spark, data_dir).select("doc_key", F.col("predicted").alias("old"))
    new = default_predictions(spark, data_dir, "model_upgrade_report").select("doc_key", F.col("predicted").alias("new"))
    both = evaluate.with_gold(old.join(new, "doc_key", "full"), "doc_key")
    old_right, new_right = (F.coalesce(F.col(c) == F.col("gold"), F.lit(False)) for c in ("old", "new"))
    return both.groupBy(F.col("gold").alias("label")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(old_right & new_right).alias("both_right"),
        F.count_if(old_right & ~new_right).alias("only_old_right"),
        F.count_if(~old_right & new_right).alias("only_new_right"),
        F.count_if(~old_right & ~new_right).alias("both_wrong"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
    )
