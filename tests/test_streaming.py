"""Streaming jobs over files landing in several batches, with stops and restarts.

All messages, judgements and bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from textnb.operators import records as rec
from textnb.operators import train
from textnb.streaming import jobs

INCOMING = pa.schema(
    [
        ("msg_id", pa.int64()),
        ("sent_at", pa.timestamp("us", tz="UTC")),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("channel", pa.string()),
        ("doc_name", pa.string()),
        ("body", pa.string()),
    ]
)
JUDGED = pa.schema(
    [("msg_id", pa.int64()), ("label", pa.string()), ("judged_at", pa.timestamp("us", tz="UTC")), ("judge_id", pa.string())]
)
T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def land(folder: str, name: str, rows: list[tuple], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    time.sleep(1.1)  # distinct modification times keep the landing order


# (msg_id, sent, received, channel, doc_name, body)
BATCH1 = [
    (1, at(0), at(1), "api", "a", "Chinese Beijing Chinese"),
    (2, at(5), at(6), "api", None, "Tokyo Japan"),
    (2, at(5), at(6), "api", None, "Tokyo Japan"),  # the same row written twice
]
BATCH2 = [
    (3, at(10), at(11), "web", "c", None),
    (1, at(0), at(90), "api", "a", "Chinese Beijing Chinese"),  # redelivery
]
BATCH3 = [
    (4, at(-3000), at(20), "web", "late", "Beijing Shanghai"),  # sent two days earlier
    (2, at(5), at(300), "api", None, "Tokyo Japan"),  # second redelivery
]


@pytest.fixture(scope="module")
def model(spark):
    records = spark.createDataFrame(
        [("china:d1", "Chinese Beijing Chinese "), ("china:d3", "Chinese Macao "), ("japan:d4", "Tokyo Japan Chinese ")],
        "record_key string, body string",
    )
    return train.NaiveBayesModel.from_counts(train.class_word_counts(rec.documents_from_records(records)))


def stream_of(spark, folder, schema: pa.Schema):
    from pyspark.sql.pandas.types import from_arrow_schema

    return jobs.read_landing(spark, folder, from_arrow_schema(schema))


def test_dedup_across_batches_and_restart(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(landing, "b1", BATCH1, INCOMING)
    land(landing, "b2", BATCH2, INCOMING)
    jobs.dedup_messages(stream_of(spark, landing, INCOMING), out, ck)
    land(landing, "b3", BATCH3, INCOMING)
    jobs.dedup_messages(stream_of(spark, landing, INCOMING), out, ck)  # restart from the checkpoint
    jobs.dedup_messages(stream_of(spark, landing, INCOMING), out, ck)  # nothing new: no change
    got = {r["msg_id"]: r for r in jobs.read_messages(spark, out).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["n_deliveries"] == 2 and got[1]["first_received_at"] == at(1).replace(tzinfo=None)
    assert got[2]["n_deliveries"] == 3
    assert got[3]["body"] is None and got[4]["doc_name"] == "late"
    stored = spark.read.parquet(f"{out}/messages").collect()
    assert sorted(r["msg_id"] for r in stored) == [1, 2, 3, 4]  # redeliveries add no text


def test_dedup_keeps_the_row_that_arrived_first(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    # Made-up deliveries of one message, the earliest of which is read last.
    land(landing, "b1", [(1, at(0), at(50), "api", "n", "second"), (1, at(0), at(90), "api", "n", "third")], INCOMING)
    land(landing, "b2", [(1, at(0), at(10), "api", "n", "first")], INCOMING)
    jobs.dedup_messages(stream_of(spark, landing, INCOMING), out, ck)
    (row,) = jobs.read_messages(spark, out).collect()
    assert (row["body"], row["n_deliveries"], row["first_received_at"]) == ("first", 3, at(10).replace(tzinfo=None))


def test_hourly_counts_put_late_messages_in_their_window(spark, scratch, model):
    landing, scored, windows = f"{scratch}/in", f"{scratch}/scored", f"{scratch}/windows"
    land(landing, "b1", BATCH1, INCOMING)
    land(landing, "b2", BATCH2, INCOMING)
    jobs.classify_first_deliveries(model, stream_of(spark, landing, INCOMING), scored, f"{scratch}/ck1")
    jobs.windowed_class_counts(spark, scored, windows, f"{scratch}/ck2", lateness="30 minutes")
    # A message sent much later moves the watermark past the first hour, which
    # is then emitted once; a restart continues from the saved window state.
    land(landing, "b3", BATCH3 + [(5, at(200), at(201), "api", None, "Tokyo")], INCOMING)
    jobs.classify_first_deliveries(model, stream_of(spark, landing, INCOMING), scored, f"{scratch}/ck1")
    jobs.windowed_class_counts(spark, scored, windows, f"{scratch}/ck2", lateness="30 minutes")
    jobs.windowed_class_counts(spark, scored, windows, f"{scratch}/ck2", lateness="30 minutes")
    emitted = spark.read.schema(jobs.WINDOW_SCHEMA).parquet(windows).collect()
    hour0 = T0.replace(tzinfo=None)
    assert sorted((r["window_start"], r["predicted"], r["n"]) for r in emitted if r["window_start"] == hour0) == [
        (hour0, "china", 2),
        (hour0, "japan", 1),
    ]
    final = {(r["window_start"], r["predicted"]): r["n"] for r in jobs.hourly_counts_at_end(spark, scored, windows).collect()}
    assert final[(hour0, "china")] == 2 and final[(hour0, "japan")] == 1
    assert final[(at(180).replace(tzinfo=None), "japan")] == 1
    # Message 4 came too late for the emitted windows but within the
    # classification allowance, so the end-of-input flush counts it once.
    assert final[(at(-3000).replace(minute=0, tzinfo=None), "china")] == 1
    assert sum(final.values()) == 5


INCOMING_FOR_COUNTS = [
    (1, at(0), at(0), "api", None, "red red blue"),
    (2, at(0), at(0), "api", None, "blue"),
    (3, at(0), at(0), "api", None, "green"),
]


def test_train_counts_after_a_stop_between_writing_and_committing(spark, scratch):
    msgs, judged, out, ck = (f"{scratch}/{d}" for d in ("m", "j", "out", "ck"))
    run = lambda: jobs.train_counts(spark, stream_of(spark, msgs, INCOMING), stream_of(spark, judged, JUDGED), out, ck)
    land(msgs, "m1", INCOMING_FOR_COUNTS[:1], INCOMING)
    land(judged, "j1", [(1, "a", at(1), "j1"), (2, "a", at(2), "j1")], JUDGED)
    run()
    # Without its commit the last batch counts as unfinished and runs again.
    last = max(int(name) for name in os.listdir(f"{ck}/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{ck}/commits/{name}")
    land(msgs, "m2", INCOMING_FOR_COUNTS[1:], INCOMING)
    land(judged, "j2", [(1, "b", at(10), "j3"), (3, "b", at(11), "j4")], JUDGED)
    run()
    counts = {(r["label"], r["word"]): r["n"] for r in jobs.read_train_counts(spark, out).collect()}
    assert counts == {("b", "red"): 2, ("b", "blue"): 1, ("a", "blue"): 1, ("b", "green"): 1}


def test_a_table_of_part_files_is_streamed_in_full(spark, scratch):
    land(f"{scratch}/one", "incoming_docs", BATCH1 + BATCH2 + BATCH3, INCOMING)
    for i, rows in enumerate((BATCH1, BATCH2, BATCH3)):
        land(f"{scratch}/parts/incoming_docs.parquet", f"part-{i}", rows, INCOMING)
    one, parts = (
        {(r.msg_id, r.n_deliveries) for r in jobs.stream_dedup_incoming(spark, f"{scratch}/{d}").collect()} for d in ("one", "parts")
    )
    assert one == parts == {(1, 2), (2, 3), (3, 1), (4, 1)}
