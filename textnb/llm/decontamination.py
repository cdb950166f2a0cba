"""Finding benchmark passages in training texts with a positional inverted index.

The index lists for every word the texts and positions where it stands.  It
lies beside the texts it was made from and is never moved as a whole.  To find
a phrase, the lists of its rarest words come first: shifted by their places in
the phrase, they agree on few starts, and only there all other words are
looked up.  With some slack, words may also stand near their places.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textnb.sources import storage, tables

# Runs of digits, ASCII letters and characters beyond ASCII, of a text in lower case.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
# Words of a phrase whose lists are intersected before all others are looked up.
LEADING_WORDS = 2
# Numbers of texts that may be sent to all tasks; each takes a few dozen bytes there.
MAX_ROWS_SENT = 1_000_000


def words(text: Column | str) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(folded, F.lit(WORD_PATTERN), F.lit(0))


def positional_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of ``docs`` (``doc_id, text``) to ``path``: ``row, doc_id, n_words, position, term``.

    ``row`` numbers the rows of ``docs``, so repeated ids stay apart.  A text
    without words has one entry, whose position and term are null.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words("text").alias("words"))
    entries = rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words").alias("position", "term"))
    return storage.write_table(entries, path)


def item_phrases(items: DataFrame, path: str, n_words: int = PHRASE_WORDS) -> tuple[DataFrame, DataFrame]:
    """All runs of ``n_words`` words of ``items`` (``item_id, text``); a shorter text is one phrase.

    Returns ``phrase, place, term``, each distinct phrase once, and
    ``phrase, item_id``, with ids as strings and a null id as the empty
    string.  Items without words have no phrase.
    """
    runs = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n_words + 1, F.lit(1)))
    runs = runs.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), F.lit(n_words)).alias("words"))
    runs = storage.write_table(runs.distinct(), f"{path}/runs")
    phrases = storage.write_table(runs.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), f"{path}/phrases")
    return phrases.select("phrase", F.posexplode("words").alias("place", "term")), runs.join(phrases, "words").select("phrase", "item_id")


def phrase_matches(index: DataFrame, phrases: DataFrame, path: str, slack: int = 0) -> DataFrame:
    """``row, start, phrase, n_places`` of every place in the indexed texts where a phrase begins.

    ``phrases`` holds ``phrase, place, term``.  With ``slack`` every word may
    stand up to so many positions off its place, counted from the rarest word;
    one word may then fill several places.  ``path`` takes what is found on
    the way, so that the size of each side of a join is known.
    """
    frequency = index.join(phrases.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    of_phrase = Window.partitionBy("phrase")
    listed = F.coalesce("n", F.lit(0))
    ranked = (
        phrases.join(frequency, "term", "left")
        .withColumn("rarity", F.row_number().over(of_phrase.orderBy(listed, "place")))
        .withColumn("n_places", F.count("*").over(of_phrase))
        # A phrase with a word that no text holds is nowhere.
        .withColumn("fewest", F.min(listed).over(of_phrase))
        .where("fewest > 0")
        .drop("n", "fewest")
    )
    ranked = storage.write_table(ranked, f"{path}/places")
    around = lambda column: F.explode(F.sequence(F.col(column) - slack, F.col(column) + slack))
    found = F.count_distinct("place") if slack else F.count("*")

    leading = ranked.where(F.col("rarity") <= LEADING_WORDS)
    lists = index.join(leading, "term").select("row", "phrase", "n_places", "place", "rarity", (F.col("position") - F.col("place")).alias("start"))
    if slack:
        lists = lists.where("rarity = 1").unionByName(lists.where("rarity > 1").withColumn("start", around("start")))
    starts = lists.groupBy("row", "start", "phrase", "n_places").agg(found.alias("n"), F.min("rarity").alias("rarest"))
    starts = starts.where((F.col("n") == F.least("n_places", F.lit(LEADING_WORDS))) & (F.col("rarest") == 1))
    starts = storage.write_table(starts.select("row", "start", "phrase", "n_places"), f"{path}/starts")

    places = starts.join(ranked.select("phrase", "place", "term"), "phrase").withColumn("position", F.col("start") + F.col("place"))
    if slack:
        places = places.withColumn("position", around("position"))
    lists = index.select("row", "position", "term").join(ranked.select("term").distinct(), "term", "left_semi")
    rows = storage.write_table(starts.select("row").distinct(), f"{path}/rows")
    if rows.count() <= MAX_ROWS_SENT:
        # The lists of all other texts then stay where they are.
        lists = lists.join(F.broadcast(rows), "row", "left_semi")
    held = places.join(lists, ["row", "position", "term"]).groupBy("row", "start", "phrase", "n_places").agg(found.alias("n"))
    return held.where("n = n_places").drop("n")


def contaminated_words(docs: DataFrame, items: DataFrame, n_words: int = PHRASE_WORDS) -> DataFrame:
    """How much of each text is found in ``items``: ``doc_id, n_words, n_hit, item_ids``.

    ``n_hit`` counts the words inside any phrase of an item, and ``item_ids``
    lists these items, as sorted strings.  One row per row of ``docs``; texts
    that are null or have no word have no hit.
    """
    folder = storage.new_run_dir(docs.sparkSession, "decontamination")
    index = positional_index(docs, f"{folder}/index")
    phrases, owners = item_phrases(items, folder, n_words)
    matches = storage.write_table(phrase_matches(index, phrases, folder), f"{folder}/matches")
    inside = F.explode(F.sequence("start", F.col("start") + F.col("n_places") - 1)).alias("position")
    hits = matches.select("row", "start", "n_places").distinct().select("row", inside).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    owned = matches.select("row", "phrase").distinct().join(owners, "phrase").groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    texts = index.where("position is null or position = 0").select("row", "doc_id", "n_words")
    return (
        texts.join(hits.join(owned, "row"), "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and a digest of the items they come from."""
    docs = tables.read_text_table(spark, data_dir, "documents")
    found = contaminated_words(docs, tables.read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
