"""Finding secrets with a trigram index in front of the regular expressions.

Most documents hold no secret, and running every rule over every text is
mostly wasted.  From each rule's regular expression follows a Boolean query
over trigrams: three-character strings that any match must contain.  The index
lists, for each trigram of these queries, the documents that hold it.
Intersecting the lists gives the candidates of a rule, and only they are
searched with its expression.  A rule without a mandatory trigram searches all
documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _constants as parts
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textnb.sources import storage, tables


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its group ``value`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
)
BASE_KINDS = ("assign", "access", "hex")

# Strings tried for one place of an expression before it counts as anything.
_MAX_STRINGS = 40

# A query is a tuple of alternatives, each a set of trigrams that all must occur.
Query = tuple[frozenset[str], ...]


def trigram_query(pattern: str) -> Query:
    """Trigrams (in lower case) that any match contains: one of the sets, in full.

    An empty result means that the expression has no mandatory trigram.
    """
    runs = _literal_runs(parser.parse(pattern))
    alternatives = [q for q in ({frozenset(_trigrams(s)) for s in run} for run in runs) if frozenset() not in q]
    if not alternatives:
        return ()
    # Several places may have trigrams; the one with the fewest alternatives
    # leads, and places with a single string add theirs to each alternative.
    lead = min(alternatives, key=lambda q: (len(q), -min(map(len, q))))
    certain = frozenset().union(*(s for q in alternatives if len(q) == 1 for s in q))
    return tuple(sorted((s | certain for s in lead), key=sorted))


def _trigrams(text: str) -> list[str]:
    return [text[i : i + 3] for i in range(len(text) - 2)]


def _literal_runs(parsed) -> list[set[str]]:
    """For each stretch of an expression that is one of a few strings: those strings."""
    runs, open_run = [], {""}
    for strings in map(_strings, parsed):
        if strings is not None and len(open_run) * len(strings) <= _MAX_STRINGS:
            open_run = {a + b for a in open_run for b in strings}
        else:
            runs.append(open_run)
            open_run = strings or {""}
    return [*runs, open_run]


def _strings(item) -> set[str] | None:
    """All strings that one element of an expression matches, in lower case, or None if they are many."""
    kind, value = item
    if kind is parts.LITERAL:
        return {chr(value).lower()}
    if kind is parts.IN and all(k is parts.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is parts.SUBPATTERN:
        return _sequence(value[-1])
    if kind is parts.BRANCH:
        found = [_sequence(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if kind is parts.MAX_REPEAT and value[1] is not parts.MAXREPEAT and value[1] <= 3:
        once = _sequence(value[2])
        if once is not None and len(once) == 1:
            return {next(iter(once)) * n for n in range(value[0], value[1] + 1)}
    return None


def _sequence(parsed) -> set[str] | None:
    found = {""}
    for strings in map(_strings, parsed):
        if strings is None or len(found) * len(strings) > _MAX_STRINGS:
            return None
        found = {a + b for a in found for b in strings}
    return found


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Posting lists ``trigram, key``: which rows of ``docs`` (``key, text``) hold which of ``trigrams``, in any case."""
    folded = docs.select("key", F.lower("text").alias("text"))
    held = F.filter(F.array(*(F.when(F.contains("text", F.lit(t)), t) for t in trigrams)), lambda t: t.isNotNull())
    return folded.select("key", F.explode(held).alias("trigram")).select("trigram", "key")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``key, kinds``: for each row in the index, the rules whose query its trigrams satisfy.

    The lists are intersected by gathering the trigrams of each key; a key
    has at most as many as there are in the queries.
    """
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    satisfied = []
    for kind, query in queries.items():
        alternatives = [F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(q))))) == len(q) for q in query]
        satisfied.append(F.when(_any(alternatives), kind))
    kinds = F.filter(F.array(*satisfied), lambda k: k.isNotNull())
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _any(conditions: Sequence[Column]) -> Column:
    found = conditions[0]
    for condition in conditions[1:]:
        found = found | condition
    return found


SPANS_TYPE = "array<struct<start:int,end:int,rank:int,kind:string,first_byte:int,last_byte:int>>"
# Values that running() adds up at a time; the time for one text grows with its matches times this number.
_STRETCH = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even where ``use`` names it in a function over arrays."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """All values of an integer array merged up to each place, as in running totals; merging starts at 0.

    Short stretches are merged one by one, then moved by what came before them.
    """
    nothing = F.array().cast("array<int>")

    def along(array: Column) -> Column:
        last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
        return F.aggregate(array, nothing, lambda done, value: F.concat(done, F.array(merge(last(done), value).cast("int"))))

    def moved(stretches: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), along(F.transform(stretches, lambda s: F.element_at(s, -1))))
        before = F.slice(before, F.lit(1), F.size(stretches))
        return F.flatten(F.zip_with(stretches, before, lambda s, b: F.transform(s, lambda v: merge(b, v).cast("int"))))

    def cut(array: Column) -> Column:
        firsts = F.when(F.size(array) > 0, F.sequence(F.lit(1), F.size(array), F.lit(_STRETCH))).otherwise(nothing)
        return F.transform(firsts, lambda first: along(F.slice(array, first, _STRETCH)))

    return let(let(values, cut), moved)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule, leftmost first and not overlapping, as spans of code points and of UTF-8 bytes.

    The text between matches and the matches themselves, laid end to end,
    give the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else matches
    # What follows the last match is a gap without a match, and gives no span.
    steps = F.zip_with(F.split(text, rule.pattern, -1), matches, lambda gap, match: F.struct(gap.alias("gap"), F.coalesce(match, F.lit("")).alias("match")))

    def ends(steps: Column, size: Callable[[Column], Column]) -> Column:
        return running(F.transform(steps, lambda s: size(s["gap"]) + size(s["match"])), lambda a, b: a + b)

    def spans(steps: Column) -> Column:
        found = F.arrays_zip(steps.alias("step"), values.alias("value"), ends(steps, F.length).alias("end"), ends(steps, F.octet_length).alias("last_byte"))
        return F.transform(
            F.filter(found, lambda f: F.length(f["value"]) >= rule.shortest),
            lambda f: F.struct(
                (f["end"] - F.length(f["step"]["match"])).alias("start"),
                f["end"].alias("end"),
                F.lit(rank).alias("rank"),
                F.lit(rule.kind).alias("kind"),
                (f["last_byte"] - F.octet_length(f["step"]["match"])).alias("first_byte"),
                f["last_byte"].alias("last_byte"),
            ),
        )

    return F.when(text.rlike(rule.pattern), let(steps, spans)).otherwise(F.array().cast(SPANS_TYPE))


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc``, a struct of all columns of ``docs``, and ``secrets``: spans ``start, end, rank, kind`` in order.

    Positions are code points, ``end`` is exclusive and ``rank`` is the rule's
    place in ``rules``; ``first_byte`` and ``last_byte`` give the same place
    in the UTF-8 text.  Null texts count as empty and have no span.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    # Equal texts share their postings, whatever row they are in.
    text = F.coalesce("doc.text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("doc")).select("doc", text.alias("text"), F.xxhash64(text).alias("key"))
    index = trigram_index(keyed.select("key", "text"), trigrams).distinct()
    folder = storage.new_run_dir(docs.sparkSession, "trigram-index")
    index = storage.write_table(index, f"{folder}/postings")
    # As a stored table the candidates have a known size: while they are few
    # Spark sends them to the texts, and otherwise both sides are shuffled.
    found = storage.write_table(candidates(index, queries), f"{folder}/candidates")
    searched = keyed.join(found, "key", "left")
    spans = []
    for rank, rule in enumerate(rules):
        every = rule_spans(F.col("text"), rule, rank)
        if rule.kind in queries:
            every = F.when(F.array_contains("kinds", rule.kind), every).otherwise(F.array().cast(SPANS_TYPE))
        spans.append(every)
    return searched.select("doc", F.sort_array(F.concat(*spans)).alias("secrets"))


def redacted(docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans are replaced as one."""
    text = F.coalesce("doc.text", F.lit(""))
    ends = running(F.transform("secrets", lambda s: s["last_byte"]), F.greatest)

    def piece(content: Column) -> Callable[[Column, Column], Column]:
        # Spans that begin inside an earlier one are covered by its mark.
        gap = lambda span, before: F.substring(content, before + 1, span["first_byte"] - before).cast("string")
        return lambda span, before: F.when(span["first_byte"] >= before, F.concat(gap(span, before), F.lit(mark))).otherwise("")

    def joined(source: Column) -> Column:
        content, covered = source["content"], source["covered"]
        rest = F.substring(content, F.element_at(covered, -1) + 1, F.octet_length(content)).cast("string")
        return F.concat(F.array_join(F.zip_with("secrets", F.slice(covered, F.lit(1), F.size("secrets")), piece(content)), ""), rest)

    source = F.struct(F.encode(text, "UTF-8").alias("content"), F.concat(F.array(F.lit(0)), ends).alias("covered"))
    clean = F.when(F.size("secrets") > 0, let(source, joined)).otherwise(F.col("doc.text"))
    found = with_secrets(docs, rules)
    found = found.select("doc", clean.alias("clean"))
    return found.select(*((F.col("clean") if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = with_secrets(tables.read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc.doc_id", "secrets")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
