"""Training: class-word counts, class totals, vocabulary, priors and likelihoods.

The model is multinomial Naive Bayes over raw tokens:

* ``n(c, w)``: occurrences of word ``w`` in the training documents of class ``c``;
* ``N_c = sum_w n(c, w)``, ``N = sum_c N_c``, ``V`` = distinct words over all classes;
* prior ``P(c) = N_c / N`` (a share of tokens, not of documents, unsmoothed);
* likelihood ``theta(c, w) = (n(c, w) + 1) / (N_c + V)`` for counted pairs;
* weight of a word the class never saw: ``1 / (N_c + V)`` (``unseen="laplace"``)
  or the inverted ``N_c + V`` (``unseen="legacy"``, the compatibility mode for
  models and predictions made under the convention that stores the
  denominator instead of its reciprocal).

Only observed pairs are stored; every other pair is implied by the per-class
unseen weight, so the model grows with the vocabulary, never with
classes x vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textnb.functions import single_space_tokens, whitespace_tokens
from textnb.sources import storage

UNSEEN_MODES = ("laplace", "legacy")
TOKENIZERS = ("whitespace", "single_space")

# A word with more than one part in this many of all tokens is dealt over several tasks in scoring.
FREQUENT_PARTS = 256
# Models with fewer pairs are sent to all tasks, some 50 bytes a pair, so frequent words do no harm.
LEAST_PAIRS_DEALT = 10_000_000


def tokens_of(text: Column | str, tokenizer: str = "whitespace") -> Column:
    """Token array of a text column under the named tokenizer."""
    if tokenizer == "whitespace":
        return whitespace_tokens(text)
    if tokenizer == "single_space":
        return single_space_tokens(text)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def explode_tokens(tokens: Column) -> Column:
    """One row per token; pair with ``.where(F.col(name).isNotNull())``.

    ``explode_outer`` is used on purpose: a plain ``explode`` makes the
    optimizer add a ``size(tokens) > 0`` filter on its input and push it
    down towards the scan, where it tokenizes every text a second time
    (and before any repartitioning that spreads the work).
    """
    return F.explode_outer(tokens)


def training_tokens(docs: DataFrame, label: str = "label", text: str = "text") -> DataFrame:
    """One ``(label, word)`` row per token occurrence; rows with a null label are left out."""
    return (
        docs.where(F.col(label).isNotNull())
        .select(F.col(label).alias("label"), explode_tokens(whitespace_tokens(text)).alias("word"))
        .where(F.col("word").isNotNull())
    )


def class_word_counts(docs: DataFrame, label: str = "label", text: str = "text") -> DataFrame:
    """``n(c, w)`` for every observed pair: ``label, word, n``.

    The aggregation is split into a map-side partial count and a final count
    after the shuffle on ``(label, word)``, so a hot word is collapsed inside
    each task before anything moves.
    """
    return (
        training_tokens(docs, label, text)
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_token_totals(counts: DataFrame) -> DataFrame:
    """``N_c`` per class: ``label, n_tokens`` (64-bit)."""
    return counts.groupBy("label").agg(F.sum("n").cast("bigint").alias("n_tokens"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct training words over all classes: ``word``."""
    return counts.select("word").distinct()


def corpus_totals(counts: DataFrame) -> DataFrame:
    """One row: ``total_tokens`` (N) and the exact ``vocab_size`` (V)."""
    per_word = counts.groupBy("word").agg(F.sum("n").alias("n"))
    return per_word.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_tokens"), F.count(F.lit(1)).alias("vocab_size")
    )


def informative_words(counts: DataFrame) -> DataFrame:
    """How much each word tells about the class: ``word, n, n_classes, information, top_class``.

    ``information`` is the sum over classes of ``n(c,w) ln(n(c,w) N / (n(w) N_c))``
    in nats: 0 for a word that all classes use equally often.  ``top_class``
    uses the word most often for its size, ties going to the smallest label.
    A word has at most one row per class, so its window stays small.
    """
    totals = class_token_totals(counts)
    n_total = totals.agg(F.sum("n_tokens").cast("double")).scalar()
    n_word = F.sum("n").over(Window.partitionBy("word"))
    rows = counts.join(totals, "label").select(
        "label", "word", "n", (F.col("n") / F.col("n_tokens")).alias("_share"), (n_word / n_total).alias("_expected")
    )
    gain = F.sum(F.col("n") * F.log(F.col("_share") / F.col("_expected")))
    return rows.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_classes"),
        F.greatest(gain, F.lit(0.0)).alias("information"),
        F.min_by("label", F.struct(-F.col("_share"), F.col("label"))).alias("top_class"),
    )


def class_priors_from_totals(totals: DataFrame) -> DataFrame:
    """``label, prior`` with ``prior = N_c / N``."""
    n_total = totals.agg(F.sum("n_tokens")).scalar()
    return totals.select("label", (F.col("n_tokens") / n_total).alias("prior"))


@dataclass(frozen=True)
class NaiveBayesModel:
    """A trained or loaded model: sparse counts plus what they imply.

    ``counts`` holds ``label, word, n``; ``totals`` holds ``label, n_tokens``;
    ``vocabulary`` holds one ``word`` row per vocabulary entry, so that ``V`` is
    its row count.  A model read from an export keeps the exported vocabulary,
    which need not equal the distinct words of its counts; ``derived`` is true
    where totals and vocabulary follow from the counts alone.
    """

    counts: DataFrame
    totals: DataFrame
    vocabulary: DataFrame
    derived: bool = False

    @classmethod
    def from_counts(cls, counts: DataFrame) -> NaiveBayesModel:
        return cls(counts, class_token_totals(counts), vocabulary(counts), derived=True)

    @property
    def vocab_size(self) -> Column:
        """``V`` as a scalar sub-query column."""
        return self.vocabulary.agg(F.count(F.lit(1)).cast("bigint")).scalar()

    @property
    def total_tokens(self) -> Column:
        """``N`` as a scalar sub-query column."""
        return self.totals.agg(F.sum("n_tokens").cast("bigint")).scalar()

    def class_stats(self, unseen: str = "laplace", smoothing: float = 1.0) -> DataFrame:
        """Per-class statistics used by scoring.

        ``label, n_tokens, prior, log_prior, denom, unseen_weight, log_unseen``
        where ``denom = N_c + smoothing * V`` and ``log_unseen`` is the log
        weight given to a word the class never saw.
        """
        if unseen not in UNSEEN_MODES:
            raise ValueError(f"unknown unseen mode {unseen!r}; expected one of {UNSEEN_MODES}")
        denom = F.col("n_tokens") + self.vocab_size * F.lit(float(smoothing))
        weight = F.lit(float(smoothing)) / denom if unseen == "laplace" else denom
        prior = F.col("n_tokens") / self.total_tokens
        return self.totals.select(
            "label",
            "n_tokens",
            prior.alias("prior"),
            F.log(prior).alias("log_prior"),
            denom.alias("denom"),
            weight.alias("unseen_weight"),
            F.log(weight).alias("log_unseen"),
        )

    def class_table(self, unseen: str = "laplace", smoothing: float = 1.0) -> DataFrame:
        """The class statistics as a stored table: computed once, and of a size that Spark knows."""
        folder = storage.new_run_dir(self.counts.sparkSession, "class-statistics")
        return storage.write_table(self.class_stats(unseen, smoothing).coalesce(1), folder)

    def frequent_words(self) -> DataFrame | None:
        """``word, parts``: words so frequent that scoring deals their rows over that many tasks.

        There are fewer than ``FREQUENT_PARTS`` of them, whatever the corpus.
        None for small models, whose words are not dealt out at all.
        """
        if self.counts.count() < LEAST_PAIRS_DEALT:
            return None
        parts = F.ceil(F.col("n") / self.total_tokens * FREQUENT_PARTS).cast("int")
        return self.counts.groupBy("word").agg(F.sum("n").alias("n")).select("word", parts.alias("parts")).where("parts > 1")

    def word_likelihoods(self) -> DataFrame:
        """``label, word, prob`` with ``prob = (n + 1) / (N_c + V)`` for counted pairs."""
        # One row per class: adaptive execution broadcasts it after measuring
        # its size, and sort-merges instead if there are very many classes.
        stats = self.class_stats().select("label", "denom")
        return self.counts.join(stats, "label").select(
            "label", "word", ((F.col("n") + 1) / F.col("denom")).alias("prob")
        )

    def unseen_word_weights(self, unseen: str = "laplace") -> DataFrame:
        """``label, weight``: the weight of a word the class never saw."""
        return self.class_stats(unseen).select("label", F.col("unseen_weight").alias("weight"))

    def class_priors(self) -> DataFrame:
        """``label, prior``."""
        return self.class_stats().select("label", "prior")

    def matched_word_weights(self, unseen: str = "laplace", classes: DataFrame | None = None) -> DataFrame:
        """``label, word, w`` with ``w = ln theta(c, w) - ln U_c`` for counted pairs.

        A document's score is ``ln P(c) + L * ln U_c + sum of w`` over its tokens
        that class ``c`` counted, which needs only the sparse pairs.  Under the
        add-one weight ``w`` reduces to ``ln(n + 1)``, so no class data is joined.
        """
        if unseen == "laplace":
            return self.counts.select("label", "word", F.log(F.col("n") + 1).alias("w"))
        stats = (self.class_stats(unseen) if classes is None else classes).select("label", "denom", "log_unseen")
        return self.counts.join(stats, "label").select(
            "label",
            "word",
            (F.log((F.col("n") + 1) / F.col("denom")) - F.col("log_unseen")).alias("w"),
        )


def smoothed_weight(n: Column, smoothing: float) -> Column:
    """``ln theta(c, w) - ln U_c`` of a word counted ``n`` times: what it adds to the score of a text."""
    return F.log1p(n / F.lit(float(smoothing)))


def model_invariants(model: NaiveBayesModel, tolerance: float = 1e-9) -> DataFrame:
    """Per class: ``label, n_words, mass, prior``; fails when a mass is off 1.

    ``mass = sum of prob + (V - n_words) / (N_c + V)``: the class's likelihoods
    plus the unseen share of the vocabulary, which must total 1.
    """
    stats = model.class_stats().select("label", "prior", "denom")
    per_class = (
        model.counts.join(stats, "label")
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_words"),
            F.sum((F.col("n") + 1) / F.col("denom")).alias("prob_sum"),
            F.first("denom").alias("denom"),
            F.first("prior").alias("prior"),
        )
    )
    mass = F.col("prob_sum") + (model.vocab_size - F.col("n_words")) / F.col("denom")
    checked = per_class.select("label", "n_words", mass.alias("mass"), "prior")
    return checked.select(
        "label",
        "n_words",
        F.when(F.abs(F.col("mass") - 1) <= tolerance, F.col("mass"))
        .otherwise(F.raise_error(F.concat(F.lit("class mass is not 1 for label "), F.col("label"))).cast("double"))
        .alias("mass"),
        "prior",
    )


def top_words_per_class(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per class: ``label, rank, word, n``.

    Ranked by ``n`` descending, then word ascending.  Each task keeps only its
    local top ``k`` per class before the shuffle, so a hot class sends at most
    ``k`` rows per task instead of its whole vocabulary.
    """
    from textnb.operators.ranking import top_k_per_group

    return top_k_per_group(
        counts, group="label", order=[F.col("n").desc(), F.col("word").asc()], k=k
    ).select("label", "rank", "word", "n")
