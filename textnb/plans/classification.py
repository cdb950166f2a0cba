"""Scoring, predicting and evaluating test records with a model trained on the
training records.

Default semantics: add-one unseen weight, whitespace tokens on both sides, one
prediction per distinct test record key (the best score over the key's rows),
ties to the smallest class by code points.  The ``_legacy`` variants use the
compatibility conventions: the inverted unseen weight ``N_c + V``, single-space scoring
tokens and predictions merged by bare document name (the compatibility mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.functions import key_doc_id, key_fold, key_has_label, key_label, text_or_empty
from textnb.operators import evaluate, partial
from textnb.operators import records as rec
from textnb.operators import score as sc
from textnb.operators import train
from textnb.plans.common import TEST_ROWS_SQL, TRAIN_TOKENS_SQL, fit_stored, test_documents, training_documents
from textnb.plans.records import scan_documents_seqfile
from textnb.sources import model_store, seqfile, storage, tables
from textnb.sources.predictions import write_predictions as store_predictions

# Record set of predictions by document name.
DOCUMENT_CLASSES = "DocToClass"

# Reference SQL of the score table: the direct formula, every test token
# against every class, with a left join for counted pairs.
SCORES_SQL_BODY = rf"""{TRAIN_TOKENS_SQL},
{TEST_ROWS_SQL},
stats AS (
    SELECT label, ln(n_tokens / (SELECT total_tokens FROM corpus)) AS log_prior,
           n_tokens + (SELECT vocab_size FROM corpus) AS denom
    FROM totals
),
test_tokens AS (
    SELECT row_id, unnest({{tokens}}) AS word FROM test_rows
),
token_terms AS (
    SELECT t.row_id, s.label,
           sum(CASE WHEN c.n IS NULL THEN {{unseen}} ELSE ln((c.n + 1) / s.denom) END) AS s
    FROM test_tokens t CROSS JOIN stats s LEFT JOIN counts c ON c.label = s.label AND c.word = t.word
    GROUP BY t.row_id, s.label
),
row_scores AS (
    SELECT r.row_id, r.doc_key, r.doc_id, s.label, s.log_prior + coalesce(tt.s, 0) AS score
    FROM test_rows r CROSS JOIN stats s LEFT JOIN token_terms tt ON tt.row_id = r.row_id AND tt.label = s.label
),
scores AS (
    SELECT doc_key, any_value(doc_id) AS doc_id, label, max(score) AS score FROM row_scores GROUP BY doc_key, label
)"""

_WHITESPACE_SQL = r"regexp_extract_all(body, '[^ \t\n\r\f]+')"
_SINGLE_SPACE_SQL = (
    r"CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] "
    r"ELSE string_split(rtrim(body, ' '), ' ') END"
)
_LAPLACE_SQL = "-ln(s.denom)"
_LEGACY_SQL = "ln(s.denom)"

DEFAULT_SCORES_SQL = SCORES_SQL_BODY.format(tokens=_WHITESPACE_SQL, unseen=_LAPLACE_SQL)
LEGACY_SCORES_SQL = SCORES_SQL_BODY.format(tokens=_SINGLE_SPACE_SQL, unseen=_LEGACY_SQL)

PREDICTIONS_SQL = f"""WITH {DEFAULT_SCORES_SQL},
ranked AS (
    SELECT doc_key, doc_id, label, score,
           row_number() OVER (PARTITION BY doc_key ORDER BY score DESC, label) AS rank
    FROM scores
)"""


def _trained(spark: SparkSession, data_dir: str, name: str) -> train.NaiveBayesModel:
    return fit_stored(spark, training_documents(spark, data_dir), name)


def _scores(spark: SparkSession, data_dir: str, unseen: str, tokenizer: str, name: str) -> DataFrame:
    model = _trained(spark, data_dir, name)
    docs = test_documents(spark, data_dir)
    return sc.with_doc_id(sc.score_documents(model, docs, "doc_key", "text", unseen, tokenizer))


def default_predictions(spark: SparkSession, data_dir: str, name: str = "predictions") -> DataFrame:
    """``doc_key, predicted, score``: one default prediction per distinct test key."""
    model = _trained(spark, data_dir, name)
    return sc.predict(model, test_documents(spark, data_dir), "doc_key")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score of every test key under every class: ``doc_key, doc_id, label, score``."""
    return _scores(spark, data_dir, "laplace", "whitespace", "score_documents").select(
        "doc_key", "doc_id", "label", "score"
    )


SCORE_DOCUMENTS_SQL = f"WITH {DEFAULT_SCORES_SQL} SELECT doc_key, doc_id, label, score FROM scores"


def score_documents_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with the inverted unseen weight and single-space scoring tokens."""
    return _scores(spark, data_dir, "legacy", "single_space", "score_documents_legacy").select(
        "doc_key", "doc_id", "label", "score"
    )


SCORE_DOCUMENTS_LEGACY_SQL = f"WITH {LEGACY_SCORES_SQL} SELECT doc_key, doc_id, label, score FROM scores"


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top class per distinct test key: ``doc_key, doc_id, predicted``."""
    return sc.with_doc_id(default_predictions(spark, data_dir, "predict_labels")).select(
        "doc_key", "doc_id", "predicted"
    )


PREDICT_LABELS_SQL = f"{PREDICTIONS_SQL} SELECT doc_key, doc_id, label AS predicted FROM ranked WHERE rank = 1"


def predict_labels_by_doc_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top class per bare document name, same-named documents competing: ``doc_id, predicted``."""
    model = _trained(spark, data_dir, "predict_labels_by_doc_id")
    docs = test_documents(spark, data_dir)
    return sc.predict(model, docs, ["doc_key", "doc_id"], by="doc_id").select("doc_id", "predicted")


PREDICT_LABELS_BY_DOC_ID_SQL = f"""WITH {DEFAULT_SCORES_SQL},
ranked AS (
    SELECT doc_id, label, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS rank FROM scores
)
SELECT doc_id, label AS predicted FROM ranked WHERE rank = 1"""


def top_k_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best classes per test key: ``doc_key, rank, label, score``."""
    scores = _scores(spark, data_dir, "laplace", "whitespace", "top_k_classes")
    return sc.top_k_classes(scores, 3)


TOP_K_CLASSES_SQL = f"{PREDICTIONS_SQL} SELECT doc_key, rank::INTEGER AS rank, label, score FROM ranked WHERE rank <= 3"


def class_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised class probabilities per test key: ``doc_key, label, posterior``."""
    return sc.class_posteriors(_scores(spark, data_dir, "laplace", "whitespace", "class_posteriors"))


CLASS_POSTERIORS_SQL = f"""WITH {DEFAULT_SCORES_SQL},
shifted AS (SELECT doc_key, label, exp(score - max(score) OVER (PARTITION BY doc_key)) AS e FROM scores)
SELECT doc_key, label, e / sum(e) OVER (PARTITION BY doc_key) AS posterior FROM shifted"""


def prediction_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between the best and second-best class score per test key."""
    return sc.prediction_margin(_scores(spark, data_dir, "laplace", "whitespace", "prediction_margin"))


PREDICTION_MARGIN_SQL = f"""{PREDICTIONS_SQL}
SELECT doc_key,
       max(label) FILTER (WHERE rank = 1) AS predicted,
       max(score) FILTER (WHERE rank = 1) AS best_score,
       max(score) FILTER (WHERE rank = 2) AS second_score,
       max(score) FILTER (WHERE rank = 1) - max(score) FILTER (WHERE rank = 2) AS margin
FROM ranked GROUP BY doc_key"""


def train_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole program with default semantics.

    Trains on every training record, stores counts, totals and vocabulary,
    labels every distinct test key and stores the predictions; returns the
    stored predictions ``record_key, doc_id, predicted``.
    """
    run = storage.new_run_dir(spark, "train_and_classify")
    model = fit_stored(spark, training_documents(spark, data_dir), "train_and_classify-model", store="all")
    predictions = sc.predict(model, test_documents(spark, data_dir), "doc_key").select(
        F.col("doc_key").alias("record_key"), "predicted"
    )
    stored = store_predictions(predictions, f"{run}/predictions")
    return stored.select("record_key", key_doc_id("record_key").alias("doc_id"), "predicted")


TRAIN_AND_CLASSIFY_SQL = (
    f"{PREDICTIONS_SQL} SELECT doc_key AS record_key, doc_id, label AS predicted FROM ranked WHERE rank = 1"
)


def train_and_classify_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole program under the compatibility conventions: ``doc_id, predicted``."""
    model = _trained(spark, data_dir, "train_and_classify_legacy")
    docs = test_documents(spark, data_dir)
    return sc.predict(
        model, docs, ["doc_key", "doc_id"], by="doc_id", unseen="legacy", tokenizer="single_space"
    ).select("doc_id", "predicted")


TRAIN_AND_CLASSIFY_LEGACY_SQL = f"""WITH {LEGACY_SCORES_SQL},
ranked AS (
    SELECT doc_id, label, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS rank FROM scores
)
SELECT doc_id, label AS predicted FROM ranked WHERE rank = 1"""


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default predictions written to storage and read back: ``record_key, predicted``."""
    run = storage.new_run_dir(spark, "write_predictions")
    predictions = default_predictions(spark, data_dir, "write_predictions").select(
        F.col("doc_key").alias("record_key"), "predicted"
    )
    return store_predictions(predictions, f"{run}/predictions")


WRITE_PREDICTIONS_SQL = f"{PREDICTIONS_SQL} SELECT doc_key AS record_key, label AS predicted FROM ranked WHERE rank = 1"


def predictions_seqfile_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default predictions written as text records, document name to class, and read back: ``key, value``."""
    run = storage.new_run_dir(spark, "predictions_seqfile_round_trip")
    predictions = default_predictions(spark, data_dir, "predictions_seqfile_round_trip").select(
        key_doc_id("doc_key").alias("key"), F.col("predicted").alias("value")
    )
    return store_predictions(storage.write_table(predictions, f"{run}/predictions"), f"{run}/records", format="seqfile")


PREDICTIONS_SEQFILE_ROUND_TRIP_SQL = f"{PREDICTIONS_SQL} SELECT doc_id AS key, label AS value FROM ranked WHERE rank = 1"


def classify_files(spark: SparkSession, train_path: str, test_path: str, output: str, mode: str = "error") -> DataFrame:
    """Train on one packed record file, label another, and store all results as record files.

    ``output`` receives the model's three record sets and ``DocToClass``, one
    record per document name.  Returns all of them as ``dataset, key, value``.
    """
    run = storage.new_run_dir(spark, "classify_files")
    counts = train.class_word_counts(scan_documents_seqfile(spark, train_path))
    model = train.NaiveBayesModel.from_counts(storage.write_table(counts, f"{run}/counts"))
    model_store.save_model(model, output, "seqfile", mode)
    docs = storage.write_table(scan_documents_seqfile(spark, test_path), f"{run}/test")
    predictions = sc.predict(model, docs, ["doc_key", "doc_id"], by="doc_id").select("doc_id", "predicted")
    classes = store_predictions(
        storage.write_table(predictions, f"{run}/predictions"), f"{output.rstrip('/')}/{DOCUMENT_CLASSES}", mode, "seqfile"
    )
    exported = model_store.read_exported_records(spark, output)
    return exported.select("dataset", F.col("record_key").alias("key"), F.col("value").cast("string").alias("value")).union(
        classes.select(F.lit(DOCUMENT_CLASSES), "doc_id", "predicted")
    )


def classify_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole program on record files: both tables packed, then trained on and classified from the files."""
    run = storage.new_run_dir(spark, "classify_record_files")
    for name, records in (("train", tables.train_records(spark, data_dir)), ("test", tables.test_records(spark, data_dir))):
        seqfile.write_pairs(records.select("record_key", text_or_empty("body").alias("body")), f"{run}/{name}")
    return classify_files(spark, f"{run}/train", f"{run}/test", f"{run}/output")


CLASSIFY_RECORD_FILES_SQL = f"""WITH {DEFAULT_SCORES_SQL},
best AS (
    SELECT doc_id, label, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS rank FROM scores
)
SELECT 'ClassWordCounts' AS dataset, label || ':' || word AS key, n::VARCHAR AS value FROM counts
UNION ALL SELECT 'ClassTotalWords', label, n_tokens::VARCHAR FROM totals
UNION ALL SELECT DISTINCT 'DiffTotalWords', word, '1' FROM counts
UNION ALL SELECT 'DocToClass', doc_id, label FROM best WHERE rank = 1"""


def _labelled_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    predictions = default_predictions(spark, data_dir, name)
    return evaluate.with_gold(predictions, "doc_key")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the default predictions on the labelled test keys."""
    return evaluate.accuracy(_labelled_predictions(spark, data_dir, "evaluate_predictions"))


GOLD_PREDICTIONS_SQL = f"""{PREDICTIONS_SQL},
labelled AS (
    SELECT doc_key, split_part(doc_key, ':', 1) AS gold, label AS predicted
    FROM ranked WHERE rank = 1 AND strpos(doc_key, ':') > 0
)"""

EVALUATE_PREDICTIONS_SQL = f"""{GOLD_PREDICTIONS_SQL}
SELECT count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE gold = predicted)::BIGINT AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE gold = predicted) / count(*) END AS accuracy
FROM labelled"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test keys counted by true and predicted class: ``gold, predicted, n``."""
    return evaluate.confusion_matrix(_labelled_predictions(spark, data_dir, "confusion_matrix"))


CONFUSION_MATRIX_SQL = f"{GOLD_PREDICTIONS_SQL} SELECT gold, predicted, count(*)::BIGINT AS n FROM labelled GROUP BY ALL"


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class ``tp, fp, fn, precision, recall, f1`` of the default predictions."""
    return evaluate.precision_recall(_labelled_predictions(spark, data_dir, "class_precision_recall"))


CLASS_PRECISION_RECALL_SQL = f"""{GOLD_PREDICTIONS_SQL},
classes AS (SELECT gold AS label FROM labelled UNION SELECT predicted FROM labelled),
counts_pr AS (
    SELECT c.label,
           count(*) FILTER (WHERE l.gold = c.label AND l.predicted = c.label)::BIGINT AS tp,
           count(*) FILTER (WHERE l.gold <> c.label AND l.predicted = c.label)::BIGINT AS fp,
           count(*) FILTER (WHERE l.gold = c.label AND l.predicted <> c.label)::BIGINT AS fn
    FROM classes c CROSS JOIN labelled l GROUP BY c.label
),
rates AS (
    SELECT label, tp, fp, fn,
           CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
    FROM counts_pr
)
SELECT label, tp, fp, fn, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM rates"""


def misclassified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled test keys whose prediction is wrong, with both classes' scores."""
    scores = _scores(spark, data_dir, "laplace", "whitespace", "misclassified_documents")
    return evaluate.misclassified(scores)


MISCLASSIFIED_DOCUMENTS_SQL = f"""{GOLD_PREDICTIONS_SQL}
SELECT l.doc_key, l.gold, l.predicted, g.score AS gold_score, p.score AS predicted_score
FROM labelled l
LEFT JOIN scores g ON g.doc_key = l.doc_key AND g.label = l.gold
JOIN scores p ON p.doc_key = l.doc_key AND p.label = l.predicted
WHERE l.gold <> l.predicted"""


def unknown_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled test class, the share of test tokens outside the training vocabulary."""
    vocab = train.vocabulary(train.class_word_counts(training_documents(spark, data_dir)))
    test = tables.test_records(spark, data_dir)
    labelled = test.where(F.instr("record_key", ":") > 0).select(
        key_label("record_key").alias("group"), F.col("body").alias("text")
    )
    return evaluate.unknown_token_share(labelled, vocab, ["group"]).select(
        F.col("group").alias("label"), "n_tokens", "n_unknown", F.col("share").alias("rate")
    )


UNKNOWN_WORD_RATE_SQL = rf"""WITH {TRAIN_TOKENS_SQL},
vocab AS (SELECT DISTINCT word FROM counts),
test_tokens AS (
    SELECT split_part(record_key, ':', 1) AS label,
           unnest(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+')) AS word
    FROM test_records WHERE strpos(record_key, ':') > 0
),
labels AS (SELECT DISTINCT split_part(record_key, ':', 1) AS label FROM test_records WHERE strpos(record_key, ':') > 0),
per_label AS (
    SELECT t.label, count(*)::BIGINT AS n_tokens, count(*) FILTER (WHERE v.word IS NULL)::BIGINT AS n_unknown
    FROM test_tokens t LEFT JOIN vocab v USING (word) GROUP BY t.label
)
SELECT l.label, coalesce(p.n_tokens, 0)::BIGINT AS n_tokens, coalesce(p.n_unknown, 0)::BIGINT AS n_unknown,
       CASE WHEN coalesce(p.n_tokens, 0) = 0 THEN NULL ELSE p.n_unknown / p.n_tokens END AS rate
FROM labels l LEFT JOIN per_label p USING (label)"""


def cross_validated(records: DataFrame, n_folds: int, smoothings: Sequence[float], folder: str) -> DataFrame:
    """Every labelled key predicted by the model of the other folds: ``fold, smoothing, doc_key, gold, predicted``.

    The records are read twice: once to count the words of all folds, once to
    score all keys under all ``smoothings`` at the same time.
    """
    docs = rec.documents_from_records(records).withColumn("fold", key_fold("doc_key", n_folds))
    others = [[part for part in range(n_folds) if part != fold] for fold in range(n_folds)]
    words, classes = partial.fit_parts(partial.part_counts(docs.withColumnRenamed("fold", "part")), others, folder, smoothings)
    models = [(F.col("fold"), a) for a in smoothings]
    found = partial.predict_parts(words, classes, docs.where(key_has_label("doc_key")), ["fold", "doc_key"], models)
    return evaluate.with_gold(found, "doc_key")


def cross_validate_accuracy(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Accuracy per fold of ``n_folds`` key-hashed folds: ``fold, n_docs, n_correct, accuracy``."""
    run = storage.new_run_dir(spark, "cross_validate_accuracy")
    predictions = cross_validated(tables.train_records(spark, data_dir), n_folds, [1.0], run)
    return evaluate.accuracy(predictions, ["fold"])


SMOOTHINGS = (0.01, 0.1, 1.0)


def tune_smoothing_and_classify(spark: SparkSession, data_dir: str, smoothings: Sequence[float] = SMOOTHINGS, n_folds: int = 5) -> DataFrame:
    """Label the test records with the smoothing that does best in cross-validation: ``record_key, predicted, smoothing``.

    The number of keys that each candidate gets right is stored beside the
    predictions.  The most right keys win, ties going to the larger smoothing.
    """
    run = storage.new_run_dir(spark, "tune_smoothing_and_classify")
    predictions = cross_validated(tables.train_records(spark, data_dir), n_folds, smoothings, run)
    every = spark.createDataFrame([(float(a),) for a in smoothings], "smoothing double")
    tried = every.join(evaluate.accuracy(predictions, ["smoothing"]), "smoothing", "left").fillna(0, ["n_docs", "n_correct"])
    tried = storage.write_table(tried.coalesce(1), f"{run}/candidates")
    best = tried.orderBy(F.desc("n_correct"), F.desc("smoothing")).first()["smoothing"]
    counts = spark.read.parquet(f"{run}/words").select("label", "word", "n")
    found = sc.predict(train.NaiveBayesModel.from_counts(counts), test_documents(spark, data_dir), smoothing=best)
    return store_predictions(found.select(F.col("doc_key").alias("record_key"), "predicted", F.lit(best).alias("smoothing")), f"{run}/predictions")


LEARNING_SIXTEENTHS = (1, 2, 4, 8, 16)


def learning_curve(spark: SparkSession, data_dir: str, sixteenths: Sequence[int] = LEARNING_SIXTEENTHS) -> DataFrame:
    """Accuracy on the test records by the amount of training data.

    ``sixteenths, n_rows, vocab_size, n_docs, n_correct, accuracy``: training
    keys are dealt into 16 parts by their CRC-32, and each model learns from the
    first parts, so that it has all that the smaller ones have.  One pass
    counts the words for all models, and one more scores the test records.
    """
    run, part = storage.new_run_dir(spark, "learning_curve"), key_fold("record_key", 16)
    records, test = tables.train_records(spark, data_dir), test_documents(spark, data_dir).where(key_has_label("doc_key"))
    docs = rec.documents_from_records(records).withColumn("part", key_fold("doc_key", 16))
    words, classes = partial.fit_parts(partial.part_counts(docs), [range(m) for m in sixteenths], run)
    found = partial.predict_parts(words, classes, test, ["doc_key"], [(F.lit(i), 1.0) for i in range(len(sixteenths))])
    right = evaluate.accuracy(evaluate.with_gold(found, "doc_key"), ["model"]).select("model", "n_correct")
    rows = records.agg(F.array(*(F.count_if(part < m) for m in sixteenths)).alias("_rows")).select(F.posexplode("_rows").alias("model", "n_rows"))
    n_docs = test.agg(F.count_distinct("doc_key")).scalar()
    curve = rows.join(classes.select("model", "vocab_size").distinct(), "model", "left").join(right, "model", "left").fillna(0)
    return curve.select(
        F.get(F.array(*(F.lit(m) for m in sixteenths)), "model").alias("sixteenths"), "n_rows", "vocab_size", n_docs.alias("n_docs"), "n_correct"
    ).withColumn("accuracy", F.when(F.col("n_docs") > 0, F.col("n_correct") / F.col("n_docs")))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each word of a test document speaks for its class against the runner-up.

    ``record_key, word, predicted, runner_up, n, weight``; a key with several
    bodies is explained by the one that decided its prediction.
    """
    model = _trained(spark, data_dir, "explain_predictions")
    return sc.word_evidence(model, test_documents(spark, data_dir)).withColumnRenamed("doc_key", "record_key")


EXPLAIN_PREDICTIONS_SQL = f"""WITH {DEFAULT_SCORES_SQL},
places AS (
    SELECT row_id, doc_key, label, score, row_number() OVER (PARTITION BY row_id ORDER BY round(score, 9) DESC, label) AS place
    FROM row_scores
),
explained AS (
    SELECT a.doc_key, a.label AS predicted, b.label AS runner_up, r.body
    FROM places a JOIN places b ON b.row_id = a.row_id AND b.place = 2 JOIN test_rows r ON r.row_id = a.row_id
    WHERE a.place = 1
    QUALIFY row_number() OVER (PARTITION BY a.doc_key ORDER BY round(a.score, 9) DESC, a.label, r.body) = 1
),
words AS (SELECT doc_key, predicted, runner_up, unnest({_WHITESPACE_SQL}) AS word FROM explained)
SELECT w.doc_key AS record_key, w.word, w.predicted, w.runner_up, count(*)::BIGINT AS n,
       sum(ln((coalesce(p.n, 0) + 1) / sp.denom) - ln((coalesce(u.n, 0) + 1) / su.denom)) AS weight
FROM words w
JOIN stats sp ON sp.label = w.predicted JOIN stats su ON su.label = w.runner_up
LEFT JOIN counts p ON p.label = w.predicted AND p.word = w.word
LEFT JOIN counts u ON u.label = w.runner_up AND u.word = w.word
GROUP BY ALL"""
