"""Training jobs over the packed training records.

Every training row counts, exact repeats included; the label is the key's
text before its first colon (the whole key when there is none); tokens are
maximal runs of characters other than space, tab, LF, CR and form feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textnb.operators import records as rec
from textnb.operators import train
from textnb.plans.common import TRAIN_TOKENS_SQL, fit, training_documents
from textnb.sources import storage, tables


def _model(spark: SparkSession, data_dir: str) -> train.NaiveBayesModel:
    return train.NaiveBayesModel.from_counts(train.class_word_counts(training_documents(spark, data_dir)))


def _stored_model(spark: SparkSession, data_dir: str, name: str) -> train.NaiveBayesModel:
    """The model over stored counts, for jobs that use the counts several times: the texts are read once."""
    return fit(training_documents(spark, data_dir), storage.new_run_dir(spark, name), store="counts")


def class_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first training job: ``label, word, n``."""
    return train.class_word_counts(training_documents(spark, data_dir))


CLASS_WORD_COUNTS_SQL = f"WITH {TRAIN_TOKENS_SQL} SELECT label, word, n FROM counts"


def class_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second training job: ``label, n_tokens``."""
    return train.class_token_totals(class_word_counts(spark, data_dir))


CLASS_TOKEN_TOTALS_SQL = f"WITH {TRAIN_TOKENS_SQL} SELECT label, n_tokens FROM totals"


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third training job: one ``word`` row per distinct training word."""
    return train.vocabulary(class_word_counts(spark, data_dir))


VOCABULARY_SQL = f"WITH {TRAIN_TOKENS_SQL} SELECT DISTINCT word FROM counts"


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``total_tokens`` and the exact ``vocab_size``."""
    return train.corpus_totals(class_word_counts(spark, data_dir))


CORPUS_TOTALS_SQL = (
    f"WITH {TRAIN_TOKENS_SQL} SELECT coalesce(total_tokens, 0)::BIGINT AS total_tokens, vocab_size FROM corpus"
)


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, prior`` with ``prior = N_c / N``."""
    return _model(spark, data_dir).class_priors()


CLASS_PRIORS_SQL = (
    f"WITH {TRAIN_TOKENS_SQL} SELECT label, n_tokens / (SELECT total_tokens FROM corpus) AS prior FROM totals"
)


def word_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, word, prob`` with ``prob = (n + 1) / (N_c + V)``."""
    return _stored_model(spark, data_dir, "word_likelihoods").word_likelihoods()


WORD_LIKELIHOODS_SQL = f"""WITH {TRAIN_TOKENS_SQL}
SELECT c.label, c.word, (c.n + 1) / (t.n_tokens + (SELECT vocab_size FROM corpus)) AS prob
FROM counts c JOIN totals t USING (label)"""


def unseen_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, weight = 1 / (N_c + V)``."""
    return _stored_model(spark, data_dir, "unseen_word_weights").unseen_word_weights("laplace")


UNSEEN_WORD_WEIGHTS_SQL = f"""WITH {TRAIN_TOKENS_SQL}
SELECT label, 1.0 / (n_tokens + (SELECT vocab_size FROM corpus)) AS weight FROM totals"""


def unseen_word_weights_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, weight = N_c + V``, the inverted weight of the compatibility mode."""
    return _stored_model(spark, data_dir, "unseen_word_weights_legacy").unseen_word_weights("legacy")


UNSEEN_WORD_WEIGHTS_LEGACY_SQL = f"""WITH {TRAIN_TOKENS_SQL}
SELECT label, (n_tokens + (SELECT vocab_size FROM corpus))::DOUBLE AS weight FROM totals"""


def model_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: ``label, n_words, mass, prior``; fails when a mass is not 1."""
    return train.model_invariants(_stored_model(spark, data_dir, "model_invariants"))


MODEL_INVARIANTS_SQL = f"""WITH {TRAIN_TOKENS_SQL},
per_class AS (
    SELECT c.label, count(*)::BIGINT AS n_words, sum((c.n + 1) / (t.n_tokens + v.vocab_size)) AS prob_sum,
           any_value(t.n_tokens) AS n_tokens, any_value(v.vocab_size) AS vocab_size
    FROM counts c JOIN totals t USING (label) CROSS JOIN corpus v
    GROUP BY c.label
)
SELECT label, n_words, prob_sum + (vocab_size - n_words) / (n_tokens + vocab_size) AS mass,
       n_tokens / (SELECT total_tokens FROM corpus) AS prior
FROM per_class"""


def top_words_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words per class: ``label, rank, word, n``."""
    return train.top_words_per_class(class_word_counts(spark, data_dir), 10)


TOP_WORDS_PER_CLASS_SQL = f"""WITH {TRAIN_TOKENS_SQL},
ranked AS (
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS rank, word, n FROM counts
)
SELECT label, rank::INTEGER AS rank, word, n FROM ranked WHERE rank <= 10"""


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: ``label, n_rows, n_token_free, mean_tokens, max_tokens``."""
    return rec.document_lengths(tables.train_records(spark, data_dir))


DOCUMENT_LENGTHS_SQL = r"""
WITH lengths AS (
    SELECT split_part(record_key, ':', 1) AS label,
           len(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+')) AS n
    FROM train_records
)
SELECT label, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE n = 0)::BIGINT AS n_token_free,
       avg(n) AS mean_tokens, max(n)::BIGINT AS max_tokens
FROM lengths GROUP BY label"""


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all training records and store counts, totals and vocabulary.

    The three tables are written to a fresh folder of this run; the returned
    rows are the stored counts, ``label, word, n``.
    """
    model = fit(training_documents(spark, data_dir), storage.new_run_dir(spark, "train_model"))
    return model.counts


TRAIN_MODEL_SQL = CLASS_WORD_COUNTS_SQL


def informative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each training word tells about the class, to choose features and find stop words."""
    return train.informative_words(_stored_model(spark, data_dir, "informative_words").counts)


INFORMATIVE_WORDS_SQL = f"""WITH {TRAIN_TOKENS_SQL},
words AS (SELECT word, sum(n)::DOUBLE AS n_word FROM counts GROUP BY word)
SELECT c.word, sum(c.n)::BIGINT AS n, count(*)::BIGINT AS n_classes,
       greatest(0, sum(c.n * ln(c.n::DOUBLE * (SELECT total_tokens FROM corpus) / (w.n_word * t.n_tokens)))) AS information,
       first(c.label ORDER BY c.n / t.n_tokens DESC, c.label) AS top_class
FROM counts c JOIN totals t USING (label) JOIN words w USING (word) GROUP BY c.word"""
