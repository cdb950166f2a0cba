"""Quality classifier, toxic spans and language identification: learning, odd rows and empty tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from textnb.llm import hashing, language_id, quality_classifier, toxicity, training


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts invented for this test; every fourth holds a made-up insult, every fifth is shouting."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        french = i % 3 == 0
        words = list(rng.choice("le la des une est pour avec dans chat maison".split() if french else "the of and with for house cat tree that is".split(), 40))
        words += [f"own{i}x{k}" for k in range(10)]
        if i % 4 == 0:
            words[10] = "blorgface"
        text = " ".join(words)
        rows.append((i, text.upper() + "!!" if i % 5 == 0 else text, "fr" if french else "en", int(i % 5 != 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_quality_on_ids_not_learned_from(corpus):
    model = quality_classifier.learn(corpus, corpus.where("doc_id < 300"))
    scored = quality_classifier.with_quality(corpus.where("doc_id >= 300"), model, "score").collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored)


def test_toxic_words_are_found_in_place(corpus):
    model = toxicity.learn(corpus, corpus.where("doc_id < 300"))
    found = toxicity.tagged(corpus.where("doc_id >= 300"), model, ("text", "toxic")).collect()
    for r in found:
        assert (r.score >= 0.5) == (r.toxic == 1)
        assert [r.text[s.start : s.end].lower() for s in r.spans] == ["blorgface"] * r.toxic


def test_only_near_copies_count_once_for_toxic_words():
    """Texts and insults are made up for this test; all texts draw on the same forty common words."""
    rng = np.random.default_rng(4)
    texts = [list(rng.choice([f"common{k}" for k in range(40)], 20, replace=False)) for _ in range(900)]
    for i in range(240):
        texts[i][i % 20] = f"insult{i % 20}"
    copied = [f"own{k}" for k in range(40)]
    texts += [[*copied[:i], f"edit{i}", *copied[i + 1 :]] for i in range(40)]
    labels = [int(i < 240 or i >= 900) for i in range(len(texts))]
    model = toxicity.fit_tagger(pa.table({"text": [" ".join(t) for t in texts], "label": labels}))
    probes = [f"common1 common2 insult{k} common3" for k in range(20)] + [" ".join(copied)]
    assert toxicity.tag_texts(model, pa.array(probes))[1].to_pylist() == [[{"start": 16, "end": 23 + (k > 9)}] for k in range(20)] + [[]]


def test_languages(corpus):
    model = language_id.learn(corpus.where("doc_id < 300"))
    found = language_id.identified(corpus.where("doc_id >= 300"), model, ("lang",)).collect()
    assert all(r.lang == r.lang_pred for r in found)


def test_long_texts_are_read_in_pieces(corpus):
    text = " ".join(f"mot{k} é{k}\tthe" for k in range(300)) + " " + "x" * 500 + " end"
    whole = hashing.TextBytes.of(pa.array([text]))
    pieces = list(whole.pieces(100))
    assert b"".join(p.data.tobytes() for p in pieces) == text.encode() and max(len(p.data) for p in pieces) <= 100
    words = [p.data[a:b].tobytes().decode() for p in pieces for w in [hashing.Words.of(p)] for a, b in zip(w.first, w.last)]
    assert [w for w in words if "x" not in w] == [w for w in text.split() if "x" not in w] and "".join(words) == "".join(text.split())
    assert list(hashing.TextBytes.of(pa.array([text, "b"])).pieces(100))[0].data.size == len(whole.data) + 1

    # A text repeated until it is longer than a piece has the same average, so the same language.
    language, sentence = language_id.learn(corpus), "the house and the cat for which une maison est that tree "
    short, long = (language_id.classify_texts(language, pa.array([sentence * n])) for n in (20, 40_000))
    assert np.allclose(short, long, atol=1e-3)
    # Twice as many words in all, so the sum under the logistic function grows by the root of two.
    quality = quality_classifier.learn(corpus, corpus)
    a, b = (quality_classifier.score_texts(quality, pa.array([sentence * n]))[0] for n in (9_000, 18_000))
    logit = [np.log(s / (1 - s)) - quality.bias for s in (a, b)]
    assert abs(logit[0]) > 25 or logit[1] / logit[0] == pytest.approx(2**0.5, rel=1e-2)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    emission, transitions = rng.normal(size=5), rng.normal(size=(2, 2))
    starts = np.array([True, False, False, True, False])
    weights, ones = 0.0, np.zeros(5)
    for code in range(32):
        tags = [(code >> i) & 1 for i in range(5)]
        score = sum(emission[i] * t for i, t in enumerate(tags))
        score += sum(transitions[tags[i - 1], tags[i]] for i in range(1, 5) if not starts[i])
        weights += np.exp(score)
        ones += np.exp(score) * np.array(tags)
    assert np.allclose(toxicity.forward_backward(emission, starts, transitions)[0], ones / weights)


def test_odd_rows_and_empty_tables(corpus, odd_docs, no_docs):
    quality = quality_classifier.learn(corpus, corpus)
    toxic = toxicity.learn(corpus, corpus)
    language = language_id.learn(corpus)
    assert quality_classifier.with_quality(odd_docs, quality).where("quality_score between 0 and 1").count() == 10
    assert toxicity.tagged(odd_docs, toxic).where("score between 0 and 0.5 and size(spans) = 0").count() == 10
    undetermined = {r.doc_id for r in language_id.identified(odd_docs, language).where("lang_pred = 'und'").collect()}
    assert undetermined == {3, 4, 5, None}
    assert quality_classifier.with_quality(no_docs, quality).count() == 0
    untrained = no_docs.selectExpr("doc_id", "1 as quality", "1 as toxic")
    assert quality_classifier.with_quality(odd_docs, quality_classifier.learn(no_docs, untrained)).count() == 10
    assert toxicity.tagged(odd_docs, toxicity.learn(no_docs, untrained)).count() == 10
    assert language_id.identified(odd_docs, language_id.learn(no_docs)).count() == 10


def test_samples_of_very_large_tables_are_not_empty(spark):
    rows = spark.range(3_000_000).withColumnRenamed("id", "doc_id")
    assert 0 < training.sampled(rows, 2).count() < 12
    assert 900 < training.sampled(rows, 1_000).count() < 1_100
    assert training.sampled(rows.limit(5), 5).count() == 5 and training.sampled(rows.limit(0), 5).count() == 0
    with pytest.raises(ValueError, match="empty"):
        training.sampled(rows, 0)
