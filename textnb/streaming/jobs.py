"""Structured Streaming jobs over arriving messages, judgements and corpus files.

Sources are file streams of Parquet (a landing folder, or one table file of a
data folder selected with ``pathGlobFilter``).  Stateful steps use Spark's
own operators (streaming aggregation and de-duplication, watermarks, state
stores kept in the checkpoint); per-batch work runs in ``foreachBatch`` with
exactly-once batch-keyed sinks (see ``textnb.streaming.sinks``).  Every job
keeps its progress in a checkpoint folder, so a stop and restart neither
loses nor repeats input.

The ``(spark, data_dir)`` jobs run a stream over the whole table until no
input is left (``availableNow``) and return the final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from textnb.functions import KEY_SEPARATOR, clean_alpha_lines, decode_utf8, utc_date, whitespace_tokens
from textnb.operators import evaluate, partial
from textnb.operators import score as sc
from textnb.operators import train
from textnb.plans.common import fit, training_documents
from textnb.sources import corpus, storage, tables
from textnb.streaming import sinks

# Files that one batch of a table stream takes.
BATCH_BYTES = 2**30
# Lateness allowance of the hourly counts: rows whose send time is further
# behind the newest send time seen may be left out.
HOURLY_LATENESS = "4 days"
# A message is late when it arrives more than this after it was sent.
LATE_AFTER_SECONDS = 3600

DELIVERY_SCHEMA = "msg_id bigint, received_at timestamp, n bigint"
MESSAGE_SCHEMA = "msg_id bigint, received_at timestamp, sent_at timestamp, channel string, doc_name string, body string"
SCORED_SCHEMA = "msg_id bigint, channel string, sent_at timestamp, predicted string"
UPSERT_SCHEMA = "msg_id bigint, predicted string, last_received_at timestamp, n_deliveries bigint"
JUDGEMENT_SCHEMA = "msg_id bigint, label string, judged_at timestamp, n_judgements bigint"


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of a data folder as a file stream.

    The table may be a single file or a folder of part files.  A batch takes
    files up to ``BATCH_BYTES``: each batch costs some seconds however small it
    is, so the number of batches follows the size of the table, not the number
    of its files.
    """
    path = tables.table_path(data_dir, table)
    stream = spark.readStream.schema(tables.read_table(spark, data_dir, table).schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if storage.is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def read_landing(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first, one per trigger."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming write until all available input is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _job_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = storage.new_run_dir(spark, name)
    return f"{run}/output", f"{run}/checkpoint"


def _train_model(spark: SparkSession, data_dir: str, name: str) -> train.NaiveBayesModel:
    """The default model trained on all training records, stored before any stream starts."""
    return fit(training_documents(spark, data_dir), storage.new_run_dir(spark, name) + "/model", store="counts")


# -- de-duplication -------------------------------------------------------------


def dedup_messages(incoming: DataFrame, output: str, checkpoint: str) -> None:
    """Store each message once and keep count of its deliveries.

    Every batch appends to two tables under ``output``: ``deliveries``, one
    narrow row per message of the batch, and ``messages``, the text and other
    fields of messages not stored yet.  A redelivery adds to the first only,
    unless it bears an earlier time than all before it: then its row is the
    message's first one, and is stored as such.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy("msg_id").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n"))
        sinks.write_batch(arrived, f"{output}/deliveries", batch_id)
        arrived = sinks.read_batch(batch.sparkSession, f"{output}/deliveries", batch_id, DELIVERY_SCHEMA)
        # Ids rise with time, so their range lets Spark skip the files of most earlier batches.
        lowest, highest = arrived.agg(F.min("msg_id"), F.max("msg_id")).first()
        known = sinks.read_before(batch.sparkSession, f"{output}/deliveries", batch_id, DELIVERY_SCHEMA)
        known = known.where(F.col("msg_id").between(lowest, highest)).groupBy("msg_id").agg(F.min("received_at").alias("_known"))
        fresh = arrived.join(known, "msg_id", "left").where("_known is null or received_at < _known").select("msg_id", "received_at")
        first = batch.join(fresh, ["msg_id", "received_at"]).dropDuplicates(["msg_id"])
        sinks.write_batch(first.select("msg_id", "received_at", "sent_at", "channel", "doc_name", "body"), f"{output}/messages", batch_id)

    run_to_end(incoming.writeStream.foreachBatch(write), checkpoint)


def read_messages(spark: SparkSession, output: str) -> DataFrame:
    """One row per message with its first arrival and its number of deliveries so far."""
    deliveries = sinks.read_appended(spark, f"{output}/deliveries", DELIVERY_SCHEMA).groupBy("msg_id").agg(F.sum("n").alias("n_deliveries"))
    stored = sinks.read_appended(spark, f"{output}/messages", MESSAGE_SCHEMA)
    first = stored.groupBy("msg_id").agg(F.min("received_at").alias("received_at"))
    return stored.join(first, ["msg_id", "received_at"]).join(deliveries, "msg_id").withColumnRenamed("received_at", "first_received_at")


def stream_dedup_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incoming message after redeliveries and repeated rows."""
    output, checkpoint = _job_dirs(spark, "stream_dedup_incoming")
    dedup_messages(read_table_stream(spark, data_dir, "incoming_docs"), output, checkpoint)
    return read_messages(spark, output).select(
        "msg_id", "sent_at", "first_received_at", "channel", "doc_name", "body", "n_deliveries"
    )


# -- scoring --------------------------------------------------------------------


def _predict_messages(model: train.NaiveBayesModel, messages: DataFrame, keys: list[str]) -> DataFrame:
    return sc.predict(model, messages.withColumnRenamed("body", "text"), keys, by=keys)


def score_messages(model: train.NaiveBayesModel, incoming: DataFrame, output: str, checkpoint: str) -> None:
    """Classify each message once: ``msg_id, channel, sent_at, predicted`` appended to ``output``.

    The first delivery of a message passes a streaming de-duplication by
    ``msg_id``; later ones are dropped, however late they come.  Its state
    holds one id per message.
    """
    first_deliveries = first_arrivals(incoming)

    def score(batch: DataFrame) -> DataFrame:
        return _predict_messages(model, batch.select("msg_id", "channel", "sent_at", "body"), ["msg_id", "channel", "sent_at"]).select(
            "msg_id", "channel", "sent_at", "predicted"
        )

    run_to_end(first_deliveries.writeStream.foreachBatch(sinks.batch_writer(output, score)), checkpoint)


def first_arrivals(incoming: DataFrame) -> DataFrame:
    """The first delivery of each message, as a stream."""
    return incoming.dropDuplicates(["msg_id"])


def scored_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = _train_model(spark, data_dir, name)
    output, checkpoint = _job_dirs(spark, name)
    score_messages(model, read_table_stream(spark, data_dir, "incoming_docs"), output, checkpoint)
    return sinks.read_appended(spark, output, SCORED_SCHEMA)


def stream_score_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming message classified once with the stored default model."""
    return scored_messages(spark, data_dir, "stream_score_incoming").select("msg_id", "channel", "sent_at", "predicted")


def classify_incoming_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct incoming message labelled in one batch, predictions stored.

    ``msg_id, channel, predicted``; the stored table is written to a fresh
    folder of this run and read back.
    """
    model = _train_model(spark, data_dir, "classify_incoming_batch")
    rows = tables.read_text_table(spark, data_dir, "incoming_docs")
    messages = rows.groupBy("msg_id").agg(F.first("channel").alias("channel"), F.first("body").alias("body"))
    predicted = _predict_messages(model, messages, ["msg_id", "channel"]).select("msg_id", "channel", "predicted")
    path = storage.new_run_dir(spark, "classify_incoming_batch") + "/predictions"
    return storage.write_table(predicted, path)


def upsert_predictions(model: train.NaiveBayesModel, incoming: DataFrame, output: str, checkpoint: str) -> None:
    """Keep ``msg_id, predicted, last_received_at, n_deliveries`` up to date per message."""
    per_message = incoming.groupBy("msg_id").agg(
        F.first("body").alias("body"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )

    def score(batch: DataFrame) -> DataFrame:
        keys = ["msg_id", "last_received_at", "n_deliveries"]
        return _predict_messages(model, batch, keys).select("msg_id", "predicted", "last_received_at", "n_deliveries")

    run_to_end(
        per_message.writeStream.outputMode("update").foreachBatch(sinks.batch_writer(output, score)), checkpoint
    )


def stream_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction table keyed by message, redeliveries merged into the existing row."""
    model = _train_model(spark, data_dir, "stream_predictions_upsert")
    output, checkpoint = _job_dirs(spark, "stream_predictions_upsert")
    upsert_predictions(model, read_table_stream(spark, data_dir, "incoming_docs"), output, checkpoint)
    return sinks.read_latest(spark, output, ["msg_id"], UPSERT_SCHEMA)


# -- event-time windows -----------------------------------------------------------


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, predicted string, n bigint"
SCORED_TIMES_SCHEMA = "msg_id bigint, sent_at timestamp, predicted string"


def classify_first_deliveries(
    model: train.NaiveBayesModel, incoming: DataFrame, output: str, checkpoint: str, lateness: str = HOURLY_LATENESS
) -> None:
    """Append ``msg_id, sent_at, predicted`` once per message to ``output``.

    De-duplication keeps its state for ``lateness`` past each send time (a
    watermark on ``sent_at``); rows later than that may be left out.
    """
    messages = incoming.withWatermark("sent_at", lateness).dropDuplicatesWithinWatermark(["msg_id"])

    def score(batch: DataFrame) -> DataFrame:
        predicted = _predict_messages(model, batch.select("msg_id", "sent_at", "body"), ["msg_id", "sent_at"])
        return predicted.select("msg_id", "sent_at", "predicted")

    run_to_end(messages.writeStream.foreachBatch(sinks.batch_writer(output, score)), checkpoint)


def windowed_class_counts(
    spark: SparkSession, scored: str, output: str, checkpoint: str, lateness: str = HOURLY_LATENESS
) -> None:
    """Count classified messages per one-hour window of ``sent_at``, each window emitted once.

    A streaming windowed aggregation in append mode over the classified
    messages: a window is written to ``output`` once the watermark
    (``lateness`` behind the newest send time) has passed its end, and its
    state lives in the checkpoint until then.
    """
    schema = spark.createDataFrame([], f"{SCORED_TIMES_SCHEMA}, {sinks.BATCH} bigint").schema
    counts = (
        spark.readStream.schema(schema)
        .parquet(scored)
        .withWatermark("sent_at", lateness)
        .groupBy(F.window("sent_at", "1 hour").alias("w"), "predicted")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "predicted", "n")
    )
    run_to_end(counts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def hourly_counts_at_end(spark: SparkSession, scored: str, emitted: str) -> DataFrame:
    """Emitted windows plus, at the end of input, the windows still open."""
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(emitted)
    messages = sinks.read_appended(spark, scored, SCORED_TIMES_SCHEMA)
    all_windows = messages.groupBy(F.window("sent_at", "1 hour").alias("w"), "predicted").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "predicted", "n")
    still_open = all_windows.join(closed.select("window_start", "predicted"), ["window_start", "predicted"], "left_anti")
    return closed.unionByName(still_open)


def stream_hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour of sending and predicted class, tolerant of late arrivals."""
    model = _train_model(spark, data_dir, "stream_hourly_class_counts")
    run = storage.new_run_dir(spark, "stream_hourly_class_counts")
    classify_first_deliveries(model, read_table_stream(spark, data_dir, "incoming_docs"), f"{run}/scored", f"{run}/ck-scored")
    windowed_class_counts(spark, f"{run}/scored", f"{run}/windows", f"{run}/ck-windows")
    return hourly_counts_at_end(spark, f"{run}/scored", f"{run}/windows")


def channel_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted class among each channel's messages."""
    scored = scored_messages(spark, data_dir, "channel_class_mix")
    per_class = scored.groupBy("channel", "predicted").agg(F.count(F.lit(1)).alias("n"))
    per_channel = per_class.groupBy("channel").agg(F.sum("n").alias("_total"))
    return per_class.join(per_channel, "channel").select(
        "channel", "predicted", "n", (F.col("n") / F.col("_total")).alias("share")
    )


# -- judgements -------------------------------------------------------------------


def _latest_label(judged_at: str = "judged_at") -> F.Column:
    """The label of the latest judgement; among equal times, the smallest label."""
    return F.min_by(F.struct("label", judged_at), F.struct(-F.unix_micros(judged_at), F.col("label")))


def latest_labels(judgements: DataFrame, output: str, checkpoint: str) -> None:
    """Keep the current label of each judged message, later judgements replacing earlier ones."""
    per_message = (
        judgements.where(F.col("label").isNotNull())
        .groupBy("msg_id")
        .agg(_latest_label().alias("_l"), F.count(F.lit(1)).alias("n_judgements"))
        .select("msg_id", F.col("_l.label").alias("label"), F.col("_l.judged_at").alias("judged_at"), "n_judgements")
    )
    run_to_end(per_message.writeStream.outputMode("update").foreachBatch(sinks.batch_writer(output)), checkpoint)


def current_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    output, checkpoint = _job_dirs(spark, name)
    latest_labels(read_table_stream(spark, data_dir, "judgements"), output, checkpoint)
    return sinks.read_latest(spark, output, ["msg_id"], JUDGEMENT_SCHEMA)


def latest_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current human label of each judged message."""
    return current_labels(spark, data_dir, "latest_judgements").select("msg_id", "label", "judged_at", "n_judgements")


def stream_online_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accuracy of streamed predictions against the current human labels."""
    scored = scored_messages(spark, data_dir, "stream_online_accuracy")
    labels = current_labels(spark, data_dir, "stream_online_accuracy-labels")
    joined = scored.join(labels.select("msg_id", F.col("label").alias("gold")), "msg_id")
    return (
        joined.groupBy(utc_date("sent_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_judged"),
            F.count(F.when(F.col("predicted") == F.col("gold"), 1)).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_judged"))
    )


def _deltas(signed: DataFrame, bodies: DataFrame) -> DataFrame:
    """``label, word, n`` count changes from ``msg_id, label, sign`` rows and message bodies."""
    return (
        signed.join(bodies, "msg_id")
        .select("label", "sign", train.explode_tokens(whitespace_tokens("body")).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("label", "word")
        .agg(F.sum("sign").cast("bigint").alias("n"))
        .where(F.col("n") != 0)
    )


ARRIVED_SCHEMA = "msg_id bigint, body string"
LABEL_SCHEMA = "msg_id bigint, label string, judged_at timestamp"
DELTA_SCHEMA = "label string, word string, n bigint"


def _label_of_each(labels: DataFrame, name: str) -> DataFrame:
    return labels.groupBy("msg_id").agg(_latest_label().alias("_l")).select("msg_id", F.col("_l.label").alias(name))


def train_counts(spark: SparkSession, incoming: DataFrame, judgements: DataFrame, output: str, checkpoint: str) -> None:
    """Maintain class-word counts of judged messages as count changes under ``output``.

    Messages and judgements are one stream with one checkpoint.  A batch looks
    up the earlier state of the messages it touches: one that was counted
    under another label gives ``-1`` per token to it, and one that has both
    arrived and been judged gives ``+1`` to its current label.  State and
    changes are written under the batch id and only earlier batches are read,
    so a batch that runs again after a stop replaces what it wrote.
    """
    messages = first_arrivals(incoming).select("msg_id", "body", F.lit(True).alias("arrives"), *_nulls("label string", "judged_at timestamp"))
    labels = judgements.where(F.col("label").isNotNull()).select(
        "msg_id", *_nulls("body string"), F.lit(False).alias("arrives"), "label", "judged_at"
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        arriving = batch.where("arrives").select("msg_id", "body")
        judged = batch.where("not arrives").select("msg_id", "label", "judged_at")
        touched = batch.select("msg_id").distinct()
        before = sinks.read_before(spark, f"{output}/arrived", batch_id, ARRIVED_SCHEMA).join(touched, "msg_id")
        known = sinks.read_before(spark, f"{output}/labels", batch_id, LABEL_SCHEMA).join(touched, "msg_id")
        counted = _label_of_each(known, "old").join(before.select("msg_id"), "msg_id")
        bodies = before.unionByName(arriving)
        current = _label_of_each(known.unionByName(judged), "new").join(bodies.select("msg_id"), "msg_id")
        changes = current.join(counted, "msg_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
        signed = changes.select("msg_id", F.col("new").alias("label"), F.lit(1).alias("sign")).unionByName(
            changes.where(F.col("old").isNotNull()).select("msg_id", F.col("old").alias("label"), F.lit(-1).alias("sign"))
        )
        sinks.write_batch(_deltas(signed, bodies), f"{output}/deltas", batch_id)
        sinks.write_batch(arriving, f"{output}/arrived", batch_id)
        sinks.write_batch(judged, f"{output}/labels", batch_id)

    run_to_end(messages.unionByName(labels).writeStream.foreachBatch(apply), checkpoint)


def _nulls(*columns: str) -> list[F.Column]:
    """Null columns, each given as ``name type``."""
    return [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in columns)]


def read_train_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current counts: all changes added up."""
    deltas = sinks.read_appended(spark, f"{output}/deltas", DELTA_SCHEMA)
    return deltas.groupBy("label", "word").agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") != 0)


def stream_train_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-word counts of judged messages under their current labels."""
    output, checkpoint = _job_dirs(spark, "stream_train_counts")
    incoming, judgements = (read_table_stream(spark, data_dir, t) for t in ("incoming_docs", "judgements"))
    train_counts(spark, incoming, judgements, output, checkpoint)
    return read_train_counts(spark, output)


def messages_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its current human label, null where nobody has judged it: ``msg_id, text, label``."""
    judgements = tables.read_table(spark, data_dir, "judgements").where(F.col("label").isNotNull())
    first = F.min_by("body", F.struct("received_at", "body")).alias("text")
    messages = tables.read_text_table(spark, data_dir, "incoming_docs").groupBy("msg_id").agg(first)
    return messages.join(_label_of_each(judgements, "label"), "msg_id", "left")


def label_message_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message without a human label, classified by a model that learned from all labelled ones.

    ``msg_id, predicted, runner_up, margin``: a small margin between the two
    best classes marks a message worth reviewing.
    """
    run = storage.new_run_dir(spark, "label_message_backlog")
    messages = storage.write_table(messages_with_labels(spark, data_dir), f"{run}/messages")
    known = messages.where(F.col("label").isNotNull()).select("label", "text")
    model = fit(training_documents(spark, data_dir).select("label", "text").unionByName(known), f"{run}/model", store="counts")
    scores = sc.score_documents(model, messages.where(F.col("label").isNull()), "msg_id")
    return sc.two_best(scores, "msg_id").select("msg_id", "predicted", "runner_up", (F.col("best_score") - F.col("second_score")).alias("margin"))


LABEL_MESSAGE_BACKLOG_SQL = r"""
WITH messages AS (SELECT msg_id, any_value(coalesce(body, '')) AS body FROM incoming_docs GROUP BY msg_id),
labels AS (
    SELECT msg_id, first(label ORDER BY judged_at DESC, label) AS label FROM judgements WHERE label IS NOT NULL GROUP BY msg_id
),
texts AS (
    SELECT split_part(record_key, ':', 1) AS label, coalesce(body, '') AS body FROM train_records
    UNION ALL SELECT label, body FROM messages JOIN labels USING (msg_id)
),
tokens AS (SELECT label, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM texts),
counts AS (SELECT label, word, count(*) AS n FROM tokens GROUP BY ALL),
stats AS (
    SELECT label, ln(sum(n) / (SELECT sum(n) FROM counts)) AS log_prior,
           sum(n) + (SELECT count(DISTINCT word) FROM counts) AS denom
    FROM counts GROUP BY label
),
backlog AS (SELECT * FROM messages ANTI JOIN labels USING (msg_id)),
words AS (SELECT msg_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM backlog),
terms AS (
    SELECT w.msg_id, s.label, sum(ln((coalesce(c.n, 0) + 1) / s.denom)) AS term
    FROM words w CROSS JOIN stats s LEFT JOIN counts c ON c.label = s.label AND c.word = w.word GROUP BY ALL
),
scores AS (
    SELECT b.msg_id, s.label, s.log_prior + coalesce(t.term, 0) AS score
    FROM backlog b CROSS JOIN stats s LEFT JOIN terms t ON t.msg_id = b.msg_id AND t.label = s.label
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY round(score, 9) DESC, label) AS rank FROM scores)
SELECT msg_id, max(label) FILTER (WHERE rank = 1) AS predicted, max(label) FILTER (WHERE rank = 2) AS runner_up,
       max(score) FILTER (WHERE rank = 1) - max(score) FILTER (WHERE rank = 2) AS margin
FROM ranked GROUP BY msg_id"""


# A batch of messages is scored in this many equal spans of arrival time, each by the model of its moment.
REFRESHES_PER_BATCH = 8
REFRESHED_SCHEMA = "msg_id bigint, channel string, sent_at timestamp, predicted string, judged_messages bigint"


def _label_changes(labels: DataFrame) -> DataFrame:
    """``msg_id, part, label, sign``: a message joins the label given in a part and leaves the one before."""
    latest = labels.groupBy("msg_id", "part").agg(_latest_label().alias("_l")).select("msg_id", "part", "_l.label")
    changes = latest.withColumn("_old", F.lag("label").over(Window.partitionBy("msg_id").orderBy("part")))
    joins = changes.select("msg_id", "part", "label", F.lit(1).alias("sign"))
    return joins.unionByName(changes.where("_old is not null").select("msg_id", "part", F.col("_old").alias("label"), F.lit(-1).alias("sign")))


def score_with_refreshing_model(
    base: DataFrame, incoming: DataFrame, messages: DataFrame, judgements: DataFrame, output: str, checkpoint: str, refreshes: int = REFRESHES_PER_BATCH
) -> None:
    """Classify each message once, by ``base`` counts and the judgements known when it arrived.

    A batch is cut into ``refreshes`` equal spans of arrival time.  The model of
    a span knows the judgements given before its start, of messages that had
    arrived by then, so no message is scored with a later judgement.  All
    models of a batch are counted in one pass and score it in another.
    ``messages`` (``msg_id, body, received_at``) are the texts of judged messages.
    """
    spark = base.sparkSession
    known = judgements.where(F.col("label").isNotNull()).join(messages, "msg_id")
    known = known.withColumn("_known_at", F.unix_micros(F.greatest("judged_at", "received_at")))

    def score(batch: DataFrame) -> DataFrame:
        first, last = batch.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
        if first is None:
            return spark.createDataFrame([], REFRESHED_SCHEMA)
        span = (last - first) // refreshes + 1
        # What becomes known during one span is used from the next one on; the first span has all earlier judgements.
        part = F.greatest(F.floor((F.col("_known_at") - first) / span) + 1, F.lit(0)).cast("int")
        labels = known.where(F.col("_known_at") <= last).withColumn("part", part).where(F.col("part") < refreshes)
        changes = _label_changes(labels)
        tokens = changes.join(messages, "msg_id").select("part", "label", "sign", train.explode_tokens(whitespace_tokens("body")).alias("word"))
        extra = tokens.where("word is not null").groupBy("part", "label", "word").agg(F.sum("sign").alias("n"))
        counts = extra.unionByName(base.select(F.lit(0).alias("part"), "label", "word", "n"))
        run = storage.new_run_dir(spark, "refreshed-models")
        words, classes = partial.fit_parts(counts, [range(i + 1) for i in range(refreshes)], run)
        docs = batch.withColumn("span", F.floor((F.unix_micros("received_at") - first) / span).cast("int"))
        keys = ["span", "msg_id", "channel", "sent_at"]
        predicted = partial.predict_parts(words, classes, docs, keys, [(F.col("span"), 1.0)], "body")
        judged = changes.agg(F.array(*(F.coalesce(F.sum(F.when(F.col("part") <= i, F.col("sign"))), F.lit(0)) for i in range(refreshes)))).scalar()
        return predicted.select("msg_id", "channel", "sent_at", "predicted", F.get(judged, "span").alias("judged_messages"))

    run_to_end(first_arrivals(incoming).writeStream.foreachBatch(sinks.batch_writer(output, score)), checkpoint)


def stream_score_with_refreshing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify messages with a model that grows as judgements arrive, so later messages use newer counts.

    ``msg_id, channel, sent_at, predicted, judged_messages``: the last one tells
    how many judged messages the model had learned from.
    """
    base = train.class_word_counts(training_documents(spark, data_dir))
    base = storage.write_table(base, storage.new_run_dir(spark, "stream_score_with_refreshing_model") + "/base_counts")
    first = F.min_by(F.struct("body", "received_at"), F.struct("received_at", "body")).alias("_m")
    messages = tables.read_text_table(spark, data_dir, "incoming_docs").groupBy("msg_id").agg(first).select("msg_id", "_m.*")
    output, checkpoint = _job_dirs(spark, "stream_score_with_refreshing_model")
    incoming, judgements = read_table_stream(spark, data_dir, "incoming_docs"), tables.read_table(spark, data_dir, "judgements")
    score_with_refreshing_model(base, incoming, messages, judgements, output, checkpoint)
    return sinks.read_appended(spark, output, REFRESHED_SCHEMA)


# -- arrival audits -------------------------------------------------------------------


def _distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_text_table(spark, data_dir, "incoming_docs")
    return rows.groupBy("msg_id").agg(
        F.first("sent_at").alias("sent_at"),
        F.min("received_at").alias("first_received_at"),
        F.first("channel").alias("channel"),
        F.first("body").alias("body"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: messages, late ones (first arrival over an hour after sending), early ones, worst delay."""
    delay = (F.unix_micros("first_received_at") - F.unix_micros("sent_at")) / 1e6
    return (
        _distinct_messages(spark, data_dir)
        .select("channel", delay.alias("delay"))
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
            F.count(F.when(F.col("delay") < 0, 1)).alias("n_early"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


LATE_ARRIVALS_SQL = """
WITH messages AS (
    SELECT msg_id, any_value(channel) AS channel, any_value(sent_at) AS sent_at, min(received_at) AS first_received_at
    FROM incoming_docs GROUP BY msg_id
),
delays AS (SELECT channel, (epoch_us(first_received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM messages)
SELECT channel, count(*)::BIGINT AS n_messages, count(*) FILTER (WHERE delay > 3600)::BIGINT AS n_late,
       count(*) FILTER (WHERE delay < 0)::BIGINT AS n_early, max(delay) AS max_delay_seconds
FROM delays GROUP BY channel"""


def incoming_unknown_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of sending and channel: share of incoming tokens outside the training vocabulary."""
    vocab = train.vocabulary(train.class_word_counts(training_documents(spark, data_dir)))
    messages = _distinct_messages(spark, data_dir).select(
        utc_date("sent_at").alias("day"), "channel", F.col("body").alias("text")
    )
    shares = evaluate.unknown_token_share(messages, vocab, ["day", "channel"])
    counts = messages.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.join(shares, ["day", "channel"]).select(
        "day", "channel", "n_messages", "n_tokens", "n_unknown", "share"
    )


INCOMING_UNKNOWN_WORD_SHARE_SQL = r"""
WITH vocab AS (
    SELECT DISTINCT unnest(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+')) AS word FROM train_records
),
messages AS (
    SELECT msg_id, any_value(sent_at) AS sent_at, any_value(channel) AS channel, any_value(body) AS body
    FROM incoming_docs GROUP BY msg_id
),
m AS (SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS day, channel, coalesce(body, '') AS body FROM messages),
tok AS (SELECT day, channel, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM m),
per AS (
    SELECT day, channel, count(*) AS n_tokens, count(*) FILTER (WHERE v.word IS NULL) AS n_unknown
    FROM tok LEFT JOIN vocab v USING (word) GROUP BY day, channel
),
cnt AS (SELECT day, channel, count(*)::BIGINT AS n_messages FROM m GROUP BY day, channel)
SELECT c.day, c.channel, c.n_messages, coalesce(p.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(p.n_unknown, 0)::BIGINT AS n_unknown,
       CASE WHEN coalesce(p.n_tokens, 0) = 0 THEN NULL ELSE p.n_unknown / p.n_tokens END AS share
FROM cnt c LEFT JOIN per p USING (day, channel)"""


# -- corpus files -------------------------------------------------------------------


CORPUS_ROOTS = ("train", "test")


def packed_records(files: DataFrame) -> DataFrame:
    """``root, record_key, body`` for every file exactly at ROOT/CLASS/FILE of a known root.

    Files directly under a root are ignored; a deeper file, and a class
    directory with a colon in its name, is an error.
    """
    root = corpus.path_root("path")
    packed = F.struct(
        F.concat(corpus.class_directory(F.col("path"), True), F.lit(KEY_SEPARATOR), F.split("path", "/", -1)[2]).alias("record_key"),
        clean_alpha_lines(decode_utf8("content")).alias("body"),
    )
    rows = files.select(root.alias("root"), F.when(root.isin(*CORPUS_ROOTS), packed).alias("_r"))
    return rows.select("root", "_r.*").where(F.col("record_key").isNotNull())


def pack_corpus_stream(files: DataFrame, output: str, checkpoint: str) -> None:
    """Append each newly landed file's packed record once (Parquet file sink, exactly once)."""
    run_to_end(packed_records(files).writeStream.format("parquet").option("path", output), checkpoint)


def stream_pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus files packed incrementally as they land: ``root, record_key, body``."""
    output, checkpoint = _job_dirs(spark, "stream_pack_corpus")
    pack_corpus_stream(read_table_stream(spark, data_dir, "corpus_files"), output, checkpoint)
    return spark.read.parquet(output).select("root", "record_key", "body")
