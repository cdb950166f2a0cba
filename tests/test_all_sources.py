"""Jobs over all labelled text, the learning curve and word evidence, against plain-Python versions."""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest

from plain_model import PlainModel, label_of, records_of, tokens
from textnb.plans import classification

DOCS = "source string, id string, label string, text string"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def judged_messages(data_dir: str) -> list[tuple[str, str, str]]:
    """``(id, label, text)`` of each message under its latest label."""
    judged = read(data_dir, "judgements").dropna(subset=["label"])
    latest = {}
    for message, group in judged.groupby("msg_id"):
        latest[message] = min(group[group.judged_at == group.judged_at.max()].label)
    bodies = read(data_dir, "incoming_docs").groupby("msg_id").body.first()
    return [(str(m), latest[m], None if pd.isna(b) else b) for m, b in bodies.items() if m in latest]


def test_learning_curve_matches_plain_models(spark, data_dir):
    rows, test = records_of(read(data_dir, "train_records")), records_of(read(data_dir, "test_records"))
    test = [(k, b) for k, b in test if ":" in k]
    want = []
    for m in (1, 2, 4, 8, 16):
        part = [(label_of(k), b) for k, b in rows if zlib.crc32(k.encode()) % 16 < m]
        model = PlainModel(part)
        right = sum(c == label_of(k) for k, c in model.predict_keys(test).items())
        want.append((m, len(part), len(model.vocab), len({k for k, _ in test}), right))
    got = classification.learning_curve(spark, data_dir).orderBy("sixteenths").collect()
    assert [tuple(r)[:5] for r in got] == want
    assert got[-1]["accuracy"] == classification.evaluate_predictions(spark, data_dir).first()["accuracy"]


def test_word_evidence_adds_up_to_the_margin(spark, data_dir):
    evidence = classification.explain_predictions(spark, data_dir).toPandas()
    predicted = classification.train_and_classify(spark, data_dir).toPandas().set_index("record_key").predicted
    margin = classification.prediction_margin(spark, data_dir).toPandas().set_index("doc_key").margin
    model = PlainModel([(label_of(k), b) for k, b in records_of(read(data_dir, "train_records"))])
    bodies = defaultdict(set)
    for key, body in records_of(read(data_dir, "test_records")):
        bodies[key].add(body or "")

    def order(body: str) -> tuple:
        return *min((-round(model.score(body, c), 9), c) for c in model.totals), body

    decides = {key: min(texts, key=order) for key, texts in bodies.items()}
    assert set(evidence.record_key) == {k for k, b in decides.items() if tokens(b)}
    for key, rows in evidence.groupby("record_key"):
        best, second = rows.predicted.iloc[0], rows.runner_up.iloc[0]
        assert best == predicted[key] and dict(zip(rows.word, rows.n)) == Counter(tokens(decides[key]))
        if len(bodies[key]) == 1:
            prior = model.score("", best) - model.score("", second)
            assert rows.weight.sum() + prior == pytest.approx(margin[key], abs=1e-6)


def plainly_mislabelled(docs: list[tuple[str, str, str, str, bool]]) -> dict:
    found, groups = {}, defaultdict(list)
    for source, name, label, text, checked in docs:
        if checked and tokens(text):
            groups[source, name, label].append(text)
    for (source, name, label), texts in groups.items():
        model = PlainModel([(c, t) for s, i, c, t, _ in docs if (s, i) != (source, name)])
        scores = {c: max(model.score(t, c) for t in texts) for c in model.totals}
        if scores:
            best = min(scores, key=lambda c: (-round(scores[c], 9), c))
            if best != label:
                found[source, name] = (label, best, scores[best] - scores[label] if label in scores else None)
    return found


def assert_found(result, want: dict) -> None:
    got = {(r["source"], r["id"]): (r["label"], r["predicted"], r["gain"]) for r in result.collect()}
    assert got.keys() == want.keys()
    for key, (label, predicted, gain) in want.items():
        assert got[key][:2] == (label, predicted)
        assert got[key][2] == (None if gain is None else pytest.approx(gain, abs=1e-6))
