"""The n-gram model against a plain restatement, its sum over the vocabulary, and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from granary.llm.language_model import discounts, language_model_scores, score_texts, train


def split(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


class Plain:
    """Interpolated modified Kneser-Ney up to ``order``, straight from its definition."""

    def __init__(self, texts, order):
        docs = [[None, *split(t)] for t in texts]
        self.words = Counter(w for d in docs for w in d[1:])
        times = {n: Counter(tuple(d[i:i + n]) for d in docs for i in range(n == 1, len(d) - n + 1)) for n in range(1, order + 1)}
        self.counts = {order: times[order]}
        for n in range(1, order):
            before = Counter(g[1:] for g in times[n + 1])
            self.counts[n] = {g: before[g] or c for g, c in times[n].items()}
        self.pairs = times[2]
        self.by, self.after = {}, defaultdict(list)
        for n, counts in self.counts.items():
            self.by[n] = discounts([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])
            for g, c in counts.items():
                self.after[g[:-1]].append(c)

    def p(self, context, w):
        """Probability of ``w`` after the tokens of ``context``, () for none."""
        lower = self.p(context[1:], w) if context else 1 / (len(self.words) + 1)
        if context not in self.after:
            return lower
        by, after, n = self.by[len(context) + 1], self.after[context], self.counts[len(context) + 1].get((*context, w), 0)
        return (max(n - by[min(n, 3)], 0) + sum(by[min(x, 3)] for x in after) * lower) / sum(after)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(6000)]
    out = [" ".join(words[i:i + 30]) for i in range(0, 6000, 30)]
    return [*out, None, "", "A Word\tÉa", out[0]]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_equals_definition(spark, texts, order):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    model, plain = train(docs, order), Plain(texts, order)
    new = [(900, "w1 w2 never W1 w3"), (901, None), (None, "w1"), (902, " ".join(["w1"] * 3000))]
    queries = spark.createDataFrame([*[(i, t) for i, t, _ in rows], *new], "doc_id long, text string")
    by = {r.doc_id: r for r in score_texts(queries, model).collect()}
    total, size = sum(plain.words.values()), len(plain.words)
    assert (model.total, model.size, model.links) == (total, size, len(plain.pairs))
    for i, text in [*[(i, t) for i, t, _ in rows], *new]:
        own = split(text)
        assert by[i].n_tokens == len(own) and by[i].n_known == sum(w in plain.words for w in own)
        assert by[i].base_score == pytest.approx(sum(math.log10((plain.words[w] + 1) / (total + size + 1)) for w in own))
        before = [None, *own]
        assert by[i].score == pytest.approx(
            sum(math.log10(plain.p(tuple(before[max(k + 2 - order, 0):k + 1]), w)) for k, w in enumerate(own)), rel=1e-5)
    # Over the vocabulary and one unknown word the model sums to one, after any words.
    assert sum(plain.p(("w2", "w1")[-order + 1:], w) for w in [*plain.words, "never"]) == pytest.approx(1)


def test_second_word_back_counts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a x b", "c x d"] * 5)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a x b"), (2, "a x d")], "doc_id long, text string")
    seen, crossed = [r.score for r in sorted(score_texts(queries, train(docs)).collect())]
    assert seen > crossed + 0.5


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = sorted(score_texts(docs, train(docs.limit(0))).collect())
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in rows] == [(3, 0, 0, 0), (1, 0, 0, 0)]


def test_held_out_texts_of_table(spark, sf001):
    rows = language_model_scores(spark, sf001).toPandas()
    held = rows[rows.held_out]
    assert len(held) > 50 and held.score.sum() > held.base_score.sum()


