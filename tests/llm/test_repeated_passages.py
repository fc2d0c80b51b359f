"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from granary.llm.repeated_passages import remove_repeats, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, n):
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + n]) for w in words for i in range(len(w) - n + 1))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = {i + j for i in range(len(w) - n + 1) if seen[tuple(w[i:i + n])] > 1 for j in range(n)}
        out.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def _rows():
    rng = random.Random(4)

    def word() -> str:
        return rng.choice("abcdefghij") + rng.choice(["", "é", "."])

    shared = [" ".join(word() for _ in range(k)) for k in (6, 7, 8, 15, 40)]
    rows = [(1, None), (2, ""), (None, "no id"), (3, shared[3] + "\n" + shared[3]), (4, "z " * 50)]
    for i in range(5, 200):  # made-up texts that share passages around the limit of 7 words
        parts = [rng.choice(shared) if rng.random() < 0.3 else " ".join(word() for _ in range(rng.randint(0, 9))) for _ in range(6)]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(parts)))
    return [*rows, rows[-1]]


def test_equals_plain_search(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int").repartition(4)
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept.decode()) for r in remove_repeats(docs, 7).collect())
    assert found == plain(rows, 7)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, sf0001).collect())
    assert found == [(*x[:3], hashlib.sha256(x[3].encode()).hexdigest()) for x in plain(rows, 35)]
