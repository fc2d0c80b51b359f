"""The toxicity model on held-out texts, and on texts without features or labels."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from granary.llm.toxicity import L1, L2, PASSES, RATE, SMOOTHING, features, fit, score_texts, toxicity, train


def _rows(n, seed):
    """Made-up texts; those with one of two insulting words are toxic."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(5, 200))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(["Dolt", "oaf"]))
        out.append((i, " ".join(words), toxic))
    return out


def test_unseen_texts(spark):
    docs = spark.createDataFrame(_rows(600, 1), "doc_id long, text string, label int")
    model = train(docs.drop("label"), docs.select("doc_id", "label"))
    assert len(model[1]) < 2000
    new = _rows(300, 2)
    odd = [(1000, None), (1001, ""), (None, "oaf"), (1002, "w1 " * 50_000 + "dolt")]
    scores = {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame([*[(i, t) for i, t, _ in new], *odd], "doc_id long, text string"), model).collect()}
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in new) >= 0.95 * len(new)
    assert scores[1000] == scores[1001] < 0.5 and scores[None] > 0.5 and scores[1002] > 0.5
    assert train(docs.drop("label"), docs.select("doc_id", "label"))[0] == model[0]


def test_features_are_fitted_as_much_on_more_texts():
    labels = np.arange(1000) % 10 < 3
    rows = [np.array([int(toxic)]) for toxic in labels]
    _, few = fit(rows, labels.astype(float))
    _, many = fit([*rows, *[np.zeros(0, int)] * 9000], np.tile(labels, 10).astype(float))
    assert many[:2] == pytest.approx(few[:2], rel=0.02)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, label int")
    model = train(docs, docs.select("doc_id", "label"))
    assert score_texts(docs, model).first().score < 0.5


def test_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in toxicity(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.score for r in rows if labels[r.doc_id]]
    clean = [r.score for r in rows if not labels[r.doc_id]]
    ahead = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert ahead > 0.95


def _plain_fit(rows, labels):
    """The same learning rule with dictionaries, one feature at a time."""
    pull, squares = {}, {}

    def weight(f):
        z = pull.get(f, 0.0)
        if abs(z) <= L1:
            return 0.0
        return -(z - math.copysign(L1, z)) / ((SMOOTHING + math.sqrt(squares[f])) / RATE + L2)

    share = (sum(labels) + 0.5) / (len(labels) + 2)
    bias = math.log(share / (1 - share))
    for k in range(PASSES):
        for i in np.random.default_rng(k).permutation(len(rows)):
            weights = {f: weight(f) for f in rows[i]}
            error = 1 / (1 + math.exp(-bias - sum(weights.values()))) - labels[i]
            for f, w in weights.items():
                before = squares.get(f, 0.0)
                squares[f] = before + error * error
                pull[f] = pull.get(f, 0.0) + error - (math.sqrt(squares[f]) - math.sqrt(before)) / RATE * w
    return bias, {f: w for f in pull if (w := weight(f))}


def test_fit_equals_plain_version():
    rng = random.Random(5)
    rows = [sorted(rng.sample(range(40), rng.randint(0, 12))) for _ in range(300)]
    labels = [float(3 in r or (7 in r and rng.random() < 0.8)) for r in rows]
    bias, weights = fit([np.array(r, int) for r in rows], np.array(labels))
    plain_bias, plain = _plain_fit(rows, labels)
    assert bias == pytest.approx(plain_bias) and plain
    assert {int(f) for f in np.flatnonzero(weights)} == plain.keys()
    assert all(weights[f] == pytest.approx(w, rel=1e-6) for f, w in plain.items())


def test_features_are_words_pairs_and_skips():
    """Texts made up for the test: one with repeats, odd spaces and capitals, one word, and none."""
    texts = ["You  are\tyou are NOT you", "one", "", None, "a b a b a b"]
    of, _ = features(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        present = {(x,) for x in w} | set(zip(w, w[1:])) | {(b, a) for a, b in zip(w, w[2:])}
        assert (of == i).sum() == len(present)
