"""Jobs without reference SQL, checked against plain-Python versions over the
sf0.001 / sf0.01 tables, and the approximate jobs against their error bounds."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest

from plain_model import PlainModel, doc_id_of, label_of, records_of, tokens
from textnb.plans import approximate as ap
from textnb.plans import classification as cl
from textnb.plans import corpus as co
from textnb.plans import records as rc
from textnb.plans import saved_models as sm
from textnb.streaming import jobs as st

@pytest.fixture(scope="module")
def tables001(sf001):
    names = ("train_records", "test_records", "incoming_docs", "judgements", "model_records")
    return {n: pd.read_parquet(f"{sf001}/{n}.parquet") for n in names}


def test_holdout_split_is_crc32_of_key(spark, sf001, tables001):
    got = {r["record_key"]: (r["split"], r["n_rows"]) for r in rc.holdout_split(spark, sf001).collect()}
    counts = Counter(tables001["train_records"]["record_key"])
    want = {k: ("holdout" if zlib.crc32(k.encode("utf-8")) % 5 == 0 else "train", n) for k, n in counts.items()}
    assert got == want


def test_cross_validation_matches_plain_model(spark, sf001, tables001):
    rows = records_of(tables001["train_records"])
    fold = {k: zlib.crc32(k.encode("utf-8")) % 5 for k, _ in rows}
    want = {}
    for f in range(5):
        model = PlainModel([(label_of(k), b) for k, b in rows if fold[k] != f])
        held = [(k, b) for k, b in rows if fold[k] == f and ":" in k]
        predicted = model.predict_keys(held)
        if predicted:
            correct = sum(1 for k, c in predicted.items() if c == label_of(k))
            want[f] = (len(predicted), correct)
    got = {r["fold"]: (r["n_docs"], r["n_correct"]) for r in cl.cross_validate_accuracy(spark, sf001).collect()}
    assert got == want


def test_tuned_smoothing_matches_plain_models(spark, sf0001, data_root):
    tables = {t: pd.read_parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("train_records", "test_records")}
    rows = records_of(tables["train_records"])
    fold, right = {k: zlib.crc32(k.encode("utf-8")) % 5 for k, _ in rows}, Counter()
    for f in range(5):
        model = PlainModel([(label_of(k), b) for k, b in rows if fold[k] != f])
        held = [(k, b) for k, b in rows if fold[k] == f and ":" in k]
        for model.smoothing in cl.SMOOTHINGS:
            right[model.smoothing] += sum(c == label_of(k) for k, c in model.predict_keys(held).items())
    best = max(cl.SMOOTHINGS, key=lambda a: (right[a], a))
    model = PlainModel([(label_of(k), b) for k, b in rows])
    model.smoothing = best
    want = {k: (c, best) for k, c in model.predict_keys(records_of(tables["test_records"])).items()}
    got = cl.tune_smoothing_and_classify(spark, sf0001)
    assert {r["record_key"]: (r["predicted"], r["smoothing"]) for r in got.collect()} == want
    written = got.inputFiles()[0].rsplit("/predictions/", 1)[0] + "/candidates"
    assert {r["smoothing"]: r["n_correct"] for r in spark.read.parquet(written).collect()} == dict(right)


def test_upgrade_report_agrees_with_both_evaluations(spark, sf001):
    report = sm.model_upgrade_report(spark, sf001).toPandas()
    parts = ["both_right", "only_old_right", "only_new_right", "both_wrong"]
    assert (report[parts].sum(axis=1) == report.n_docs).all() and (report.n_changed <= report.n_docs - report.both_right).all()
    assert (report.n_changed >= report.only_old_right + report.only_new_right).all() and report.label.is_unique
    old, new = sm.evaluate_saved_model(spark, sf001).first(), cl.evaluate_predictions(spark, sf001).first()
    assert report.n_docs.sum() == old["n_docs"] == new["n_docs"]
    assert (report.both_right + report.only_old_right).sum() == old["n_correct"]
    assert (report.both_right + report.only_new_right).sum() == new["n_correct"]


def test_saved_model_predictions_match_plain_model(spark, sf001, tables001):
    recs = tables001["model_records"]
    counts = recs[recs["dataset"] == "ClassWordCounts"]
    model = PlainModel([])
    for key, value in zip(counts["record_key"], counts["value"]):
        model.n[label_of(key)][doc_id_of(key)] += int(value)
    model.totals = {c: sum(w.values()) for c, w in model.n.items()}
    model.total = sum(model.totals.values())
    model.vocab = set(recs[recs["dataset"] == "DiffTotalWords"]["record_key"])
    want = model.predict_keys(records_of(tables001["test_records"]))
    got = {r["record_key"]: r["predicted"] for r in sm.classify_with_model(spark, sf001).collect()}
    assert got == want
    acc = sm.evaluate_saved_model(spark, sf001).first()
    labelled = {k: c for k, c in want.items() if ":" in k}
    assert acc["n_docs"] == len(labelled)
    assert acc["n_correct"] == sum(1 for k, c in labelled.items() if c == label_of(k))


def test_corpus_jobs_on_the_table(spark, sf001):
    files = pd.read_parquet(f"{sf001}/corpus_files.parquet")
    train = {}
    for path, content in zip(files["path"], files["content"]):
        parts = path.split("/")
        if parts[0] == "train" and len(parts) == 3:
            train[(parts[1], parts[2])] = bytes(content).decode("utf-8", "replace")
    got = {(r["label"], r["doc_id"]): r["text"] for r in co.ingest_corpus_dir(spark, sf001).collect()}
    assert got == train
    seq = {r["key"]: r["value"] for r in co.write_documents_seqfile(spark, sf001).collect()}
    assert seq == {f"{c}:{f}": t for (c, f), t in train.items()}
    packed = {r["record_key"]: r["body"] for r in co.pack_corpus(spark, sf001).collect()}
    for (c, f), text in train.items():
        lines = re.split(r"\r\n|\r|\n", text)
        assert packed[f"{c}:{f}"] == "".join(x + " " for x in lines if re.fullmatch(r"[A-Za-z]+", x))


def test_corpus_to_predictions_matches_plain_model(spark, sf001):
    files = pd.read_parquet(f"{sf001}/corpus_files.parquet")
    roots = defaultdict(list)
    for path, content in zip(files["path"], files["content"]):
        parts = path.split("/")
        if len(parts) == 3:
            text = bytes(content).decode("utf-8", "replace")
            body = "".join(x + " " for x in re.split(r"\r\n|\r|\n", text) if re.fullmatch(r"[A-Za-z]+", x))
            roots[parts[0]].append((f"{parts[1]}:{parts[2]}", body))
    model = PlainModel([(label_of(k), b) for k, b in roots["train"]])
    want = model.predict_keys(roots["test"])
    got = {r["record_key"]: r["predicted"] for r in co.corpus_to_predictions(spark, sf001).collect()}
    assert got == want


def test_streamed_messages_match_batch_versions(spark, sf001, tables001):
    inc = tables001["incoming_docs"]
    dedup = {r["msg_id"]: r for r in st.stream_dedup_incoming(spark, sf001).collect()}
    assert set(dedup) == set(inc["msg_id"])
    deliveries = Counter(inc["msg_id"])
    assert all(dedup[m]["n_deliveries"] == n for m, n in deliveries.items())
    firsts = inc.groupby("msg_id")["received_at"].min()
    assert all(pd.Timestamp(dedup[m]["first_received_at"]) == firsts[m].tz_localize(None) for m in firsts.index)

    model = PlainModel([(label_of(k), b) for k, b in records_of(tables001["train_records"])])
    bodies = inc.groupby("msg_id")["body"].first()
    want = model.predict_keys([(m, None if pd.isna(b) else b) for m, b in bodies.items()])
    streamed = {r["msg_id"]: r["predicted"] for r in st.stream_score_incoming(spark, sf001).collect()}
    batch = {r["msg_id"]: r["predicted"] for r in st.classify_incoming_batch(spark, sf001).collect()}
    assert streamed == want and batch == want


def test_latest_judgements_match_plain_version(spark, sf001, tables001):
    j = tables001["judgements"]
    j = j[j["label"].notna()]
    want = {}
    for m, g in j.groupby("msg_id"):
        latest = g["judged_at"].max()
        want[m] = (min(g[g["judged_at"] == latest]["label"]), len(g))
    got = {r["msg_id"]: (r["label"], r["n_judgements"]) for r in st.latest_judgements(spark, sf001).collect()}
    assert got == want


def test_stream_train_counts_equal_counts_of_current_labels(spark, sf001, tables001):
    j = tables001["judgements"]
    j = j[j["label"].notna()]
    current = {}
    for m, g in j.groupby("msg_id"):
        latest = g["judged_at"].max()
        current[m] = min(g[g["judged_at"] == latest]["label"])
    bodies = tables001["incoming_docs"].groupby("msg_id")["body"].first()
    want = Counter()
    for m, label in current.items():
        if m in bodies.index:
            for w in tokens(None if pd.isna(bodies[m]) else bodies[m]):
                want[(label, w)] += 1
    got = {(r["label"], r["word"]): r["n"] for r in st.stream_train_counts(spark, sf001).collect()}
    assert got == dict(want)


def test_late_arrivals_and_channel_mix(spark, sf001, tables001):
    inc = tables001["incoming_docs"]
    first = inc.groupby("msg_id").agg(sent=("sent_at", "first"), recv=("received_at", "min"), channel=("channel", "first"))
    delay = (first["recv"] - first["sent"]).dt.total_seconds()
    got = {r["channel"]: r for r in st.late_arrivals(spark, sf001).collect()}
    for ch, g in first.assign(delay=delay).groupby("channel"):
        assert got[ch]["n_messages"] == len(g)
        assert got[ch]["n_late"] == int((g["delay"] > 3600).sum())
        assert got[ch]["n_early"] == int((g["delay"] < 0).sum())
        assert got[ch]["max_delay_seconds"] == pytest.approx(g["delay"].max())
    mix = st.channel_class_mix(spark, sf001).toPandas()
    assert mix.groupby("channel")["share"].sum().apply(lambda s: abs(s - 1) < 1e-12).all()
    assert mix["n"].sum() == inc["msg_id"].nunique()


def test_exact_counts_behind_the_approximations(spark, sf001, tables001):
    rows = records_of(tables001["train_records"])
    exact = Counter((label_of(k), w) for k, b in rows for w in tokens(b))
    totals = Counter()
    for (c, _), n in exact.items():
        totals[c] += n
    sketch = {(r["label"], r["word"]): r["n_estimate"] for r in ap.approx_class_word_counts(spark, sf001).collect()}
    assert set(sketch) == set(exact)
    assert all(sketch[p] >= n for p, n in exact.items())
    within = sum(1 for p, n in exact.items() if sketch[p] - n <= 0.001 * totals[p[0]])
    assert within >= 0.99 * len(exact)
    vocab = ap.approx_vocabulary_size(spark, sf001).first()
    assert vocab["total_tokens"] == sum(exact.values())
    v = len({w for _, w in exact})
    assert abs(vocab["vocab_estimate"] - v) <= 0.02 * v
    if v < 1000:
        assert vocab["vocab_estimate"] == v
    top = ap.approx_top_words(spark, sf001).toPandas()
    for c, g in top.groupby("label"):
        true = sorted(((n, w) for (cc, w), n in exact.items() if cc == c), key=lambda t: (-t[0], t[1]))
        kth = true[min(10, len(true)) - 1][0]
        must = {w for n, w in true if n > kth + 0.001 * totals[c]}
        assert must <= set(g["word"])
        assert list(g.sort_values("rank")["rank"]) == list(range(1, min(10, len(true)) + 1))
        for word, n in zip(g["word"], g["n_estimate"]):
            assert exact[(c, word)] <= n <= exact[(c, word)] + 0.001 * totals[c]


def test_length_quantiles_are_ranked_values(spark, sf001, tables001):
    lengths = defaultdict(list)
    for k, b in records_of(tables001["train_records"]):
        lengths[label_of(k)].append(len(tokens(b)))
    for r in ap.approx_document_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r["label"]])
        n = len(values)
        assert r["n_rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 1 <= math.ceil((q + 0.01) * n) and hi + 1 >= math.floor((q - 0.01) * n)
            if n <= 100:
                assert v == values[max(math.ceil(q * n), 1) - 1]


def test_sampled_priors_sum_to_one(spark, sf001):
    priors = [r["prior_estimate"] for r in ap.approx_class_priors(spark, sf001).collect()]
    assert math.isclose(sum(priors), 1.0)


def test_small_vocabulary_is_counted_exactly(spark, scratch):
    import os

    os.makedirs(scratch, exist_ok=True)
    # Made-up records with a few hundred distinct words.
    rows = [(f"c{i % 3}:d{i}", " ".join(f"w{j}" for j in range(i, i + 20))) for i in range(300)]
    pd.DataFrame(rows, columns=["record_key", "body"]).to_parquet(f"{scratch}/train_records.parquet")
    got = ap.approx_vocabulary_size(spark, scratch).first()
    assert got["vocab_estimate"] == 319 and got["total_tokens"] == 6000


def test_saved_model_confusion_matrix(spark, sf001, tables001):
    from textnb.plans.saved_models import classify_with_model, saved_model_confusion_matrix

    predicted = {r["record_key"]: r["predicted"] for r in classify_with_model(spark, sf001).collect()}
    want = Counter((label_of(k), c) for k, c in predicted.items() if ":" in k)
    got = {(r["gold"], r["predicted"]): r["n"] for r in saved_model_confusion_matrix(spark, sf001).collect()}
    assert got == dict(want)


def test_packed_corpus_counts(spark, sf001):
    files = pd.read_parquet(f"{sf001}/corpus_files.parquet")
    want = Counter()
    for path, content in zip(files["path"], files["content"]):
        parts = path.split("/")
        if parts[0] == "train" and len(parts) == 3:
            text = bytes(content).decode("utf-8", "replace")
            for line in re.split(r"\r\n|\r|\n", text):
                if re.fullmatch(r"[A-Za-z]+", line):
                    want[(parts[1], line)] += 1
    got = {(r["label"], r["word"]): r["n"] for r in co.packed_corpus_class_word_counts(spark, sf001).collect()}
    assert got == dict(want)


def _letter_lines(text: str) -> str:
    return "".join(x + " " for x in re.split(r"\r\n|\r|\n", text) if re.fullmatch(r"[A-Za-z]+", x))


def test_corpus_file_report_on_the_table(spark, sf001):
    files = pd.read_parquet(f"{sf001}/corpus_files.parquet")
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for path, size, content in zip(files["path"], files["size_bytes"], files["content"]):
        parts = path.split("/")
        key = (parts[0], parts[1] if len(parts) >= 3 else None)
        raw = bytes(content)
        try:
            raw.decode("utf-8")
            bad = 0
        except UnicodeDecodeError:
            bad = 1
        row = want[key]
        row[0] += 1
        row[1] += int(size)
        row[2] += int(len(raw) == 0)
        row[3] += bad
        row[4] += int(_letter_lines(raw.decode("utf-8", "replace")) == "")
    got = {
        (r["root"], r["class"]): [r["n_files"], r["n_bytes"], r["n_empty"], r["n_bad_utf8"], r["n_clean_empty"]]
        for r in co.corpus_file_report(spark, sf001).collect()
    }
    assert got == dict(want)


def test_streamed_packing_equals_batch_packing(spark, sf001):
    streamed = {(r["root"], r["record_key"], r["body"]) for r in st.stream_pack_corpus(spark, sf001).collect()}
    batch = set()
    for root in ("train", "test"):
        batch |= {(root, r["record_key"], r["body"]) for r in co.pack_corpus(spark, sf001, root).collect()}
    assert streamed == batch


def test_upserts_and_hourly_counts_match_plain_versions(spark, sf001, tables001):
    inc = tables001["incoming_docs"]
    model = PlainModel([(label_of(k), b) for k, b in records_of(tables001["train_records"])])
    bodies = inc.groupby("msg_id")["body"].first()
    predicted = model.predict_keys([(m, None if pd.isna(b) else b) for m, b in bodies.items()])
    upserts = {r["msg_id"]: r for r in st.stream_predictions_upsert(spark, sf001).collect()}
    last = inc.groupby("msg_id")["received_at"].max()
    deliveries = Counter(inc["msg_id"])
    assert set(upserts) == set(predicted)
    for m, r in upserts.items():
        assert r["predicted"] == predicted[m]
        assert r["n_deliveries"] == deliveries[m]
        assert pd.Timestamp(r["last_received_at"]) == last[m].tz_localize(None)
    sent = inc.groupby("msg_id")["sent_at"].first()
    want = Counter((sent[m].tz_localize(None).floor("h"), c) for m, c in predicted.items())
    got = {(pd.Timestamp(r["window_start"]), r["predicted"]): r["n"] for r in st.stream_hourly_class_counts(spark, sf001).collect()}
    # Rows far behind the newest send time may be left out; none may be counted twice or misplaced.
    assert all(got[k] <= n for k, n in want.items() if k in got) and set(got) <= set(want)
    assert sum(got.values()) >= 0.95 * len(predicted)


def test_online_accuracy_and_refreshing_scorer(spark, sf001, tables001):
    inc = tables001["incoming_docs"]
    model = PlainModel([(label_of(k), b) for k, b in records_of(tables001["train_records"])])
    bodies = inc.groupby("msg_id")["body"].first()
    predicted = model.predict_keys([(m, None if pd.isna(b) else b) for m, b in bodies.items()])
    j = tables001["judgements"]
    j = j[j["label"].notna()]
    current = {}
    for m, g in j.groupby("msg_id"):
        latest = g["judged_at"].max()
        current[m] = min(g[g["judged_at"] == latest]["label"])
    sent = inc.groupby("msg_id")["sent_at"].first()
    want = defaultdict(lambda: [0, 0])
    for m, label in current.items():
        if m in predicted:
            day = sent[m].tz_convert("UTC").date()
            want[day][0] += 1
            want[day][1] += int(predicted[m] == label)
    got = {r["day"]: [r["n_judged"], r["n_correct"]] for r in st.stream_online_accuracy(spark, sf001).collect()}
    assert got == dict(want)

    refreshed = st.stream_score_with_refreshing_model(spark, sf001).toPandas()
    assert sorted(refreshed["msg_id"]) == sorted(predicted)
    known = set(model.totals) | set(current.values())
    assert set(refreshed["predicted"]) <= known
    assert refreshed["judged_messages"].nunique() > 2 and refreshed["judged_messages"].max() <= len(current)
