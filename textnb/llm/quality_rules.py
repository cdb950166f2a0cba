"""Quality rules combined by weak supervision instead of all having to pass.

Each rule looks at one statistic of a text and votes good, bad, or abstains.
How far each rule can be trusted is not set by hand: expectation-maximisation
finds, from how the rules agree with each other over all documents, how often
each is right on good and on bad texts, and how common good texts are.  The
votes then give every text a posterior probability of being good.  The
estimation needs only how many documents have each combination of votes, a
table whose size depends on the number of rules alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.sources import storage, tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
# The eight characters #*$%&|<> count as symbols; runs may also hold ! and ?.
SYMBOL_RUN_PATTERN = r"[#*$%&|<>!?]+"
WINDOW_WORDS = 3

# A text fails outright below this many words, or if more than this percentage
# of its words lie in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

ROUNDS = 100
KEEP_FROM = 0.5


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` of a statistic, bad from ``bad`` on, and abstains between."""

    name: str
    statistic: str
    good: float
    bad: float


RULES = (
    Rule("few_symbols", "n_symbols / n_words", 0.02, 0.15),
    Rule("few_symbol_runs", "n_symbol_runs / n_words", 0.02, 0.15),
    Rule("few_lone_symbols", "n_lone_symbols / n_words", 0.02, 0.15),
    Rule("few_repeated_words", "n_repeat_words / n_words", 0.15, 0.4),
    Rule("few_repeated_lines", "n_dup_lines / n_lines", 0.05, 0.3),
    Rule("few_capitals", "n_capital_runs / n_words", 0.05, 0.2),
    Rule("usual_word_length", "abs(word_chars / n_words - 6)", 2.5, 6.0),
    Rule("long_enough", "100 / n_words", 1.0, 4.0),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, with the counts that the rules use.

    Words are split at ASCII white space; a null text has none.
    ``n_repeat_words`` counts the words that lie in a window of three words
    found twice or more in the text, ``n_dup_lines`` the lines with a word
    that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c != "text"]
    words = docs.select(*kept, text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("_words"))
    hashed = words.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
        F.regexp_extract_all("_text", F.lit(SYMBOL_RUN_PATTERN), F.lit(0)).alias("_runs"),
        F.regexp_count("_text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
        F.filter(F.split("_text", "\n", -1), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "").alias("_lines"),
    )
    # Each window as its hash and place; sorted, equal windows are neighbours.
    windows = F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW_WORDS - 1), F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, *(F.get("_hashes", i + k) for k in range(1, WINDOW_WORDS))).alias("hash"), i.alias("place")),
    )
    symbols = F.array_join("_runs", "")
    counted = hashed.select(
        *kept,
        "n_words",
        "word_chars",
        "n_capital_runs",
        F.length(F.regexp_replace(symbols, "[!?]", "")).cast("long").alias("n_symbols"),
        F.size(F.filter("_runs", lambda run: F.length(run) > 1)).cast("long").alias("n_symbol_runs"),
        F.size(F.filter("_runs", lambda run: F.length(run) == 1)).cast("long").alias("n_lone_symbols"),
        "_lines",
        F.sort_array(windows).alias("_windows"),
    )
    repeated = F.zip_with(
        "_windows",
        F.slice("_windows", F.lit(2), F.size("_windows")),
        lambda a, b: F.when(a["hash"] == b["hash"], F.concat(*(F.sequence(w["place"], w["place"] + (WINDOW_WORDS - 1)) for w in (a, b)))),
    )
    places = F.flatten(F.filter(repeated, lambda pair: pair.isNotNull()))
    return counted.select(
        *(c for c in counted.columns if not c.startswith("_")),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(places)).cast("long").alias("n_repeat_words"),
    )


def vote(rule: Rule) -> Column:
    """1 for good, 0 for bad, null to abstain; every rule abstains on a text without words."""
    value = F.when(F.col("n_words") > 0, F.expr(rule.statistic))
    return F.when(value <= rule.good, 1).when(value >= rule.bad, 0)


@dataclass
class VoteModel:
    """``good_share`` of all texts, and how often each rule votes good on good and on bad texts."""

    good_share: float
    on_good: list[float]
    on_bad: list[float]


def estimate_accuracies(patterns: Sequence[tuple[Sequence[int | None], int]], rules: int, rounds: int = ROUNDS) -> VoteModel:
    """Expectation-maximisation over combinations of votes and how many texts have each.

    It starts from good texts that break hardly any rule and bad ones that
    break a few, which also settles which of the two classes is called good.
    Pseudo-counts of the same kind keep every rate away from 0 and 1.
    """
    model = VoteModel(0.8, [0.98] * rules, [0.6] * rules)
    for _ in range(rounds):
        good, total = 1.0, 2.0
        good_votes = [[0.98, 0.02] for _ in range(rules)]
        bad_votes = [[0.6, 0.4] for _ in range(rules)]
        for votes, texts in patterns:
            chance = posterior(model, votes)
            good += chance * texts
            total += texts
            for i, v in enumerate(votes):
                if v is not None:
                    good_votes[i][1 - v] += chance * texts
                    bad_votes[i][1 - v] += (1 - chance) * texts
        model = VoteModel(good / total, [a / (a + b) for a, b in good_votes], [a / (a + b) for a, b in bad_votes])
    return model


def _evidence(model: VoteModel, rule: int) -> tuple[float, float]:
    """Log-odds that a good and a bad vote of a rule add."""
    g, b = model.on_good[rule], model.on_bad[rule]
    return math.log(g / b), math.log((1 - g) / (1 - b))


def posterior(model: VoteModel, votes: Sequence[int | None]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(model.good_share / (1 - model.good_share))
    odds += sum(_evidence(model, i)[1 - v] for i, v in enumerate(votes) if v is not None)
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def with_posterior(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Stored ``statistics`` with ``votes`` and ``good_probability``; every row counts in the estimation."""
    voted = statistics.withColumn("votes", F.array(*map(vote, rules)))
    patterns = [(row["votes"], row["count"]) for row in voted.groupBy("votes").count().orderBy("votes").collect()]
    model = estimate_accuracies(patterns, len(rules))
    odds = F.lit(math.log(model.good_share / (1 - model.good_share)))
    for i in range(len(rules)):
        for_good, for_bad = _evidence(model, i)
        v = F.get("votes", F.lit(i))
        odds = odds + F.when(v == 1, for_good).when(v == 0, for_bad).otherwise(0.0)
    return voted.withColumn("good_probability", 1 / (1 + F.exp(-odds)))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, whether it fails outright, and whether the rules keep it."""
    statistics = text_statistics(tables.read_table(spark, data_dir, "documents").select("doc_id", "text"))
    statistics = storage.write_table(statistics, storage.new_run_dir(spark, "quality-rules"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return with_posterior(statistics).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("good_probability") >= KEEP_FROM)).alias("kept"), "good_probability", "votes",
    )
