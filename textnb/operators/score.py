"""Scoring documents against a model and picking their classes.

With ``u_c = ln U_c`` (the log unseen weight) and ``L`` the number of tokens of
a document, the log score of class ``c`` is::

    score(d, c) = ln P(c) + L * u_c + sum over tokens w of d counted in c of w(c, w)

with ``w(c, w) = ln theta(c, w) - u_c`` (see ``NaiveBayesModel.matched_word_weights``).
The sum needs only an inner join of the document's tokens with the sparse
model on ``word``; classes a document shares no word with score
``ln P(c) + L * u_c``.

Scoring units.  A unit is one distinct document text under one key.  Repeated
rows (same key, same text) are the same unit, so they are scored once.  Units
are identified by the key columns and a 64-bit hash of the text.

Shuffles.  A text shares words with most classes, so the sums of a table are far
larger than its texts.  The texts are therefore brought together by document
first, and the model is sent to them; all sums are then made where the text is.
Only models too large to be sent are joined by shuffling the words.

Blocks of classes.  A frequent word is counted in most classes, so a text has many
more pairs of word and class than words.  A model that is sent to the texts
therefore holds one row for each word and block of classes, with a column for each
class of the block, and a text is summed by block (see ``block_sums``).

Predictions.  Under the add-one weight every counted word raises a class's
score, so a document's best class is either a class it shares a word with, or
the best class by ``ln P(c) + L * u_c`` alone.  The latter is a straight line
in ``L`` for each class, and the best class for any length follows from the
upper envelope of these lines (see ``best_by_length``).  So predicting never
pairs documents with classes they share no word with, however many classes
there are; only the full score table does, because that is its result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textnb.functions import key_doc_id, text_or_empty
from textnb.operators.ranking import top_k_per_group
from textnb.operators.train import FREQUENT_PARTS, NaiveBayesModel, explode_tokens, smoothed_weight, tokens_of

_HASH = "_text_hash"
_ROWS = "_rows"
_LEN = "_len"
_TIMES = "_times"
_WEIGHT = "_s"

# Stands for the text itself among its words.  No tokenizer gives a token that is one space.
EVERY_TEXT = " "

# Most classes of a block, and most weights, counted or not, that all blocks of a model may hold.
BLOCK_CLASSES = 16
BLOCK_WEIGHTS = 40_000_000

# Weights are rounded to this fraction.  Floating-point sums of such numbers
# are exact up to 2**19, in any order, so classes that tie have equal sums.
WEIGHT_STEP = 2.0**-34


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def exact_weight(weight: Column) -> Column:
    """A weight whose sums are the same in any order."""
    return F.rint(weight / WEIGHT_STEP) * WEIGHT_STEP


def by_document(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of a document in one task, so that sums over its words need no more shuffles.

    The number of tasks is fixed: texts are small beside the sums made of them,
    by which Spark cannot size the tasks.
    """
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_words(tokens: DataFrame, words: DataFrame, frequent: DataFrame | None, how: str = "left") -> DataFrame:
    """``tokens`` with the columns of ``words`` for the same ``word``.

    Without ``frequent``, the words are sent to all tasks, one row for each word,
    and the tokens stay where they are.  Otherwise both sides are shuffled, and
    rows of the ``frequent`` words (``word, parts``) are dealt over that many
    tasks by the hash of their text.
    """
    if frequent is None:
        found = F.collect_list(F.struct(*(c for c in words.columns if c != "word"))).alias("_found")
        joined = tokens.join(F.broadcast(words.groupBy("word").agg(found)), "word", how)
        return joined.select(*tokens.columns, F.explode_outer("_found").alias("_found")).select(*tokens.columns, "_found.*")
    parts = F.coalesce("parts", F.lit(1))
    tokens = tokens.join(F.broadcast(frequent), "word", "left").withColumn("_part", F.pmod(F.col(_HASH), parts).cast("int")).drop("parts")
    words = words.join(F.broadcast(frequent), "word", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return tokens.join(words, ["word", "_part"], how).drop("_part")


def text_words(docs: DataFrame, keys: Sequence[str], text: str, tokenizer: str) -> tuple[DataFrame, list[str]]:
    """The words of every unit with their number, ``_times``, and the names of the columns that tell units apart.

    Every text has the word ``EVERY_TEXT`` once more than its tokens.  The texts are read once.
    """
    # The text is projected once before it is hashed and tokenized: it may be
    # an expensive expression (cleaning, reshaping), and Spark does not merge
    # two projections when that would evaluate it several times.
    texts = by_document(docs.select(*keys, text_or_empty(text).alias("_text")), keys)
    texts = texts.groupBy(*keys, "_text").agg(F.count(F.lit(1)).alias(_ROWS))
    units = texts.select(*keys, _ROWS, F.xxhash64("_text").alias(_HASH), tokens_of("_text", tokenizer).alias("_tokens"))
    tokens = units.select(
        *keys, _HASH, _ROWS, F.size("_tokens").alias(_LEN), explode_tokens(F.concat("_tokens", F.array(F.lit(EVERY_TEXT)))).alias("word")
    )
    unit = [*keys, _HASH, _LEN, _ROWS]
    return tokens.groupBy(*unit, "word").agg(F.count(F.lit(1)).alias(_TIMES)), unit


def shared_words(
    docs: DataFrame,
    words: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Column],
    text: str = "text",
    tokenizer: str = "whitespace",
    frequent: DataFrame | None = None,
) -> DataFrame:
    """What each unit shares with each class: ``keys..., _text_hash, label, _len, _rows`` and a sum for each of ``weights``.

    ``words`` holds ``word, label`` and the columns that ``weights`` use.  Where
    it lacks the word ``EVERY_TEXT``, one more row of every unit has a null label, whatever words it
    has.  ``frequent`` is that of ``join_words``.
    """
    tokens, unit = text_words(docs, keys, text, tokenizer)
    sums = [F.sum(F.col(_TIMES) * exact_weight(w)).alias(name) for name, w in weights.items()]
    return join_words(tokens, words, frequent).groupBy(*unit, "label").agg(*sums)


def _base(log_prior: Column, log_unseen: Column, length: Column) -> Column:
    return log_prior + length.cast("double") * log_unseen


def block_sums(
    docs: DataFrame, weights: DataFrame, classes: DataFrame, keys: Sequence[str], width: int, text: str = "text", tokenizer: str = "whitespace"
) -> tuple[DataFrame, list[Column]]:
    """What each unit shares with each block of ``width`` classes, and the classes of a block as columns.

    ``weights`` holds ``word, label, w``.  A class is a struct of ``_minus_score``,
    ``label`` and its sum ``_s``, null where the unit shares no word with it.  Classes
    of similar size share a block, since they have similar numbers of words.  The
    rows without a class are those of ``shared_words``.
    """
    number = F.row_number().over(Window.orderBy(F.col("n_tokens").desc(), "label")) - 1
    places = classes.withColumn("_n", number).withColumn("_block", F.floor(F.col("_n") / width)).withColumn("_at", F.col("_n") % width)
    placed = weights.join(places.select("label", "_block", "_at"), "label")
    sums = [f"_s{i}" for i in range(width)]
    blocks = placed.groupBy("word", "_block").agg(*(F.sum(F.when(F.col("_at") == i, exact_weight(F.col("w")))).alias(s) for i, s in enumerate(sums)))
    tokens, unit = text_words(docs, keys, text, tokenizer)
    shared = join_words(tokens, blocks, None).groupBy(*unit, "_block").agg(*(F.sum(F.col(_TIMES) * F.col(s)).alias(s) for s in sums))
    members = F.array_sort(F.collect_list(F.struct("_at", "label", "log_prior", "log_unseen"))).alias("_classes")

    def member(i: int) -> Column:
        c = F.get("_classes", F.lit(i))
        score = _base(c["log_prior"], c["log_unseen"], F.col(_LEN)) + F.col(sums[i])
        return F.when(F.col(sums[i]).isNotNull(), F.struct((-score).alias("_minus_score"), c["label"].alias("label"), F.col(sums[i]).alias(_WEIGHT)))

    return shared.join(F.broadcast(places.groupBy("_block").agg(members)), "_block", "left"), [member(i) for i in range(width)]


def block_width(model: NaiveBayesModel) -> int:
    """Classes in a block: fewer in large models, whose blocks would otherwise take too much memory."""
    return max(2, min(BLOCK_CLASSES, BLOCK_WEIGHTS // max(1, model.counts.count())))


def _length_group(length: Column) -> Column:
    """Groups of similar lengths, eight for each doubling."""
    return F.floor(8 * F.log2(length + F.lit(1.0))).cast("int")


def best_by_length(classes: DataFrame, models: Sequence[str] = ()) -> DataFrame:
    """The best classes by prior and length alone: ``models..., _group, _from, _to, _best``.

    A text of ``L`` tokens without known words scores ``ln N_c - L ln denom_c``
    plus a constant.  For each length that rises with the size of the class up
    to one size and falls beyond it, so every class is best between the lengths
    where it meets the next larger and the next smaller one.  Only classes with
    a whole number between the two are kept: at most about twice the square
    root of the vocabulary size, however many classes there are.  A length on
    the border has both neighbours.
    """
    sizes = classes.groupBy(*models, "n_tokens").agg(F.min("label").alias("_best"), F.first("denom").alias("denom"))
    by_size = Window.partitionBy(*models).orderBy("n_tokens")

    def meets(smaller: Column, smaller_denom: Column, larger: Column, larger_denom: Column) -> Column:
        return F.log1p((larger - smaller) / smaller) / F.log1p((larger_denom - smaller_denom) / smaller_denom)

    size, denom = F.col("n_tokens"), F.col("denom")
    lowest = meets(size, denom, F.lead(size).over(by_size), F.lead(denom).over(by_size))
    highest = meets(F.lag(size).over(by_size), F.lag(denom).over(by_size), size, denom)
    longest = float(2**31 - 1)
    best = sizes.select(
        *models,
        "_best",
        F.coalesce(F.ceil(lowest * (1 - 1e-9)), F.lit(0)).alias("_from"),
        F.coalesce(F.floor(F.least(highest * (1 + 1e-9), F.lit(longest))), F.lit(int(longest))).alias("_to"),
    ).where("_from <= _to")
    return best.withColumn("_group", F.explode(F.sequence(_length_group(F.col("_from")), _length_group(F.col("_to")))))


def candidate_scores(shared: DataFrame, classes: DataFrame, models: Sequence[str] = ()) -> DataFrame:
    """Scores of all classes that can be a unit's best one: the columns of ``shared`` with ``label`` and ``score``.

    ``shared`` comes from ``shared_words`` with the sum ``_s``; ``classes``
    holds the class statistics.  With several models in ``classes``, the
    columns ``models`` of both say which one scores which rows.
    """
    best = best_by_length(classes, models).withColumnsRenamed({m: f"_{m}" for m in models})
    alone = F.col("label").isNull()
    same = [F.when(alone, _length_group(F.col(_LEN))) == F.col("_group"), F.col(_LEN).between(F.col("_from"), F.col("_to"))]
    same += [F.col(m) == F.col(f"_{m}") for m in models]
    named = shared.join(F.broadcast(best), same, "left").withColumn("label", F.coalesce("label", "_best"))
    scored = named.join(classes.select(*models, "label", "log_prior", "log_unseen"), [*models, "label"])
    score = _base(F.col("log_prior"), F.col("log_unseen"), F.col(_LEN)) + F.coalesce(_WEIGHT, F.lit(0.0))
    return scored.withColumn("score", score)


def unit_scores(
    model: NaiveBayesModel,
    docs: DataFrame,
    keys: str | Sequence[str] = "doc_key",
    text: str = "text",
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
) -> DataFrame:
    """Score of every unit under every class: ``keys..., _text_hash, label, score``."""
    keys, classes = _keys(keys), model.class_table(unseen)
    weights = model.matched_word_weights(unseen, classes)
    # Every text shares one word of no weight with every class, so each pair has its row.
    weights = weights.unionByName(classes.select("label", F.lit(EVERY_TEXT).alias("word"), F.lit(0.0).alias("w")))
    frequent = model.frequent_words()
    if frequent is None:
        shared, members = block_sums(docs, weights, classes, keys, block_width(model), text, tokenizer)
        each = shared.select(*keys, _HASH, F.explode(F.array(*members)).alias("_c")).where("_c is not null")
        return each.select(*keys, _HASH, "_c.label", (-F.col("_c._minus_score")).alias("score"))
    frequent = frequent.unionByName(classes.limit(1).select(F.lit(EVERY_TEXT).alias("word"), F.lit(FREQUENT_PARTS).alias("parts")))
    shared = shared_words(docs, weights, keys, {_WEIGHT: F.col("w")}, text, tokenizer, frequent).where("label is not null")
    score = _base(F.col("log_prior"), F.col("log_unseen"), F.col(_LEN)) + F.col(_WEIGHT)
    return shared.join(F.broadcast(classes), "label").select(*keys, _HASH, "label", score.alias("score"))


def score_documents(
    model: NaiveBayesModel,
    docs: DataFrame,
    keys: str | Sequence[str] = "doc_key",
    text: str = "text",
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
) -> DataFrame:
    """Log score per key and class, the best over the key's rows: ``keys..., label, score``."""
    keys = _keys(keys)
    return (
        unit_scores(model, docs, keys, text, unseen, tokenizer)
        .groupBy(*keys, "label")
        .agg(F.max("score").alias("score"))
    )


def _pick(candidates: DataFrame, by: list[str]) -> DataFrame:
    """Best ``label`` per group: highest score, then smallest label."""
    best = F.min_by(F.struct("label", "score"), F.struct(-F.col("score"), F.col("label")))
    return (
        candidates.groupBy(*by)
        .agg(best.alias("_b"))
        .select(*by, F.col("_b.label").alias("predicted"), F.col("_b.score").alias("score"))
    )


def predict(
    model: NaiveBayesModel,
    docs: DataFrame,
    keys: str | Sequence[str] = "doc_key",
    by: str | Sequence[str] | None = None,
    text: str = "text",
    unseen: str = "laplace",
    tokenizer: str = "whitespace",
    smoothing: float = 1.0,
) -> DataFrame:
    """Top class per group of rows: ``by..., predicted, score``.

    ``keys`` identify a document; ``by`` (default: ``keys``) groups documents
    whose best scores compete, e.g. same-named documents of different classes.
    Ties go to the smallest label; a token-free document gets the largest prior.
    ``smoothing`` is added to every count; the legacy unseen weight needs 1.
    """
    keys = _keys(keys)
    by = keys if by is None else _keys(by)
    if unseen == "laplace":
        classes, frequent = model.class_table(unseen, smoothing), model.frequent_words()
        weights = model.counts.select("label", "word", smoothed_weight(F.col("n"), smoothing).alias("w"))
        if frequent is None:
            # Only the best class of each block can be the best of all.
            shared, members = block_sums(docs, weights, classes, keys, block_width(model), text, tokenizer)
            shared = shared.select(*keys, _HASH, _LEN, _ROWS, F.least(*members).alias("_c")).select("*", "_c.label", f"_c.{_WEIGHT}").drop("_c")
        else:
            shared = shared_words(docs, weights, keys, {_WEIGHT: F.col("w")}, text, tokenizer, frequent)
        candidates = candidate_scores(shared, classes)
    elif smoothing == 1:
        candidates = unit_scores(model, docs, keys, text, unseen, tokenizer)
    else:
        raise ValueError("only the add-one unseen weight can be smoothed")
    return _pick(candidates, by)


def predict_from_scores(scores: DataFrame, by: str | Sequence[str] = "doc_key") -> DataFrame:
    """Top class per group of an existing score table: ``by..., predicted, score``."""
    return _pick(scores, _keys(by))


def top_k_classes(scores: DataFrame, k: int = 3, key: str = "doc_key") -> DataFrame:
    """The ``k`` best classes per key: ``key, rank, label, score``.

    Ordered by score descending, then label ascending.
    """
    return top_k_per_group(scores, key, [F.col("score").desc(), F.col("label").asc()], k).select(
        key, "rank", "label", "score"
    )


def class_posteriors(scores: DataFrame, key: str = "doc_key") -> DataFrame:
    """Normalised class probabilities per key: ``key, label, posterior``.

    ``exp(s - m) / sum exp(s' - m)`` with ``m`` the key's best score, which
    cannot overflow.  A key has one row per class, so both windows stay small
    and share one shuffle.
    """
    of_key = Window.partitionBy(key)
    shifted = scores.withColumn("_e", F.exp(F.col("score") - F.max("score").over(of_key)))
    return shifted.select(key, "label", (F.col("_e") / F.sum("_e").over(of_key)).alias("posterior"))


def two_best(scores: DataFrame, keys: str | Sequence[str] = "doc_key") -> DataFrame:
    """The two best classes per key: ``keys..., predicted, runner_up, best_score, second_score``.

    The runner-up and its score are null for a single-class model.
    """
    top2 = top_k_per_group(scores, keys, [F.col("score").desc(), F.col("label").asc()], 2)

    def place(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(column)))

    return top2.groupBy(*_keys(keys)).agg(
        place(1, "label").alias("predicted"),
        place(2, "label").alias("runner_up"),
        place(1, "score").alias("best_score"),
        place(2, "score").alias("second_score"),
    )


def prediction_margin(scores: DataFrame, key: str = "doc_key") -> DataFrame:
    """Best and second-best class score per key.

    ``key, predicted, best_score, second_score, margin``; the last two are null
    for a single-class model.
    """
    return two_best(scores, key).drop("runner_up").withColumn("margin", F.col("best_score") - F.col("second_score"))


def word_evidence(model: NaiveBayesModel, docs: DataFrame, key: str = "doc_key", text: str = "text") -> DataFrame:
    """What each word says for the predicted class against the runner-up: ``key, word, predicted, runner_up, n, weight``.

    ``weight`` is the word's count times the difference of its log
    probabilities in the two classes.  A key with several texts is explained by
    the one with the highest score; equal scores go to the smallest class, then
    to the smallest text.  Texts without words have no rows.
    """
    ranked = Window.partitionBy(key).orderBy(F.col("best_score").desc(), "predicted")
    best = two_best(unit_scores(model, docs, key, text), [key, _HASH]).withColumn("_rank", F.rank().over(ranked)).where("_rank = 1")
    texts = docs.select(key, text_or_empty(text).alias("_text")).withColumn(_HASH, F.xxhash64("_text"))
    chosen = texts.join(best, [key, _HASH]).groupBy(key).agg(F.min(F.struct("_text", "predicted", "runner_up")).alias("_c")).select(key, "_c.*")
    words = (
        chosen.select(key, "predicted", "runner_up", explode_tokens(tokens_of("_text")).alias("word"))
        .where("word is not null and runner_up is not null")
        .groupBy(key, "word", "predicted", "runner_up")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = model.class_stats()
    for side in ("predicted", "runner_up"):
        counted = model.counts.select(F.col("label").alias(side), "word", F.col("n").alias("_n"))
        found = words.join(counted, [side, "word"], "left").join(stats.select(F.col("label").alias(side), "denom"), side)
        words = found.withColumn(f"_{side}", F.log((F.coalesce("_n", F.lit(0)) + 1) / F.col("denom"))).drop("_n", "denom")
    return words.select(key, "word", "predicted", "runner_up", "n", (F.col("n") * (F.col("_predicted") - F.col("_runner_up"))).alias("weight"))


def with_doc_id(df: DataFrame, key: str = "doc_key") -> DataFrame:
    """Add ``doc_id``: the part of the key after its first colon (whole key if none)."""
    return df.withColumn("doc_id", key_doc_id(key))
