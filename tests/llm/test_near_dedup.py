"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from granary.llm.near_dedup import drop_near_duplicates, find_near_duplicates, least_matches, near_duplicates, shingles
from granary.llm.words import slices
from granary.operators.components import connected


def plain(rows, words=4):
    sets = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + words]) for k in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
    top = {i: i for i in sets}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                top[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _rows():
    """Made-up texts: copies with changed words, chains, a shared long passage, short and empty texts."""
    rng = random.Random(11)

    def text(n):
        return [f"w{rng.randint(0, 5000)}" for _ in range(n)]

    out = [None, "", "  ", "one two", "ONE two", "one two three", "é", "É"]
    for n in (12, 60, 200):
        base = text(n)
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, n // 25))):
                copy[rng.randrange(n)] = "changed" + str(rng.randint(0, 99))
            out.append(" ".join(copy))
    chain = text(100)
    for _ in range(25):  # each is close to the one before it, not to the first
        chain = chain[4:] + text(4)
        out.append("\n".join(chain))
    passage = text(60)
    out += [" ".join(passage + text(rng.randint(5, 60))) for _ in range(80)]
    out += [" ".join(text(rng.randint(1, 80))) for _ in range(60)] + [" ".join(text(20_000))] * 2
    rng.shuffle(out)
    return list(enumerate(out, 5))


def test_equals_comparison_of_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_duplicates(docs, 4).collect()}
    want = plain(rows)
    assert found == want
    kept = drop_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    found = near_duplicates(spark, sf0001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_no_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (None, "alone here"), (4, "x"), (4, "x")], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in find_near_duplicates(docs, 4).collect())
    assert found == [("3", "3", True), ("4", "4", True), ("4", "4", True), ("None", "3", False), ("None", "None", True)]
    assert find_near_duplicates(docs.limit(0), 4).count() == 0


def test_components_of_a_long_path(spark, tmp_path):
    links = [(i, i + 1) for i in range(60)] + [(100, 105), (105, 103), (7, 7)]
    found = connected(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "c"))
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(1, 61), 0), 105: 100, 103: 100}


def test_least_matches():
    assert 30 <= least_matches() <= 36
    assert least_matches(64, 100) == pytest.approx(64)


def test_shingling_needs_little_memory(monkeypatch):
    monkeypatch.setattr("granary.llm.words._powers", {})
    texts = pa.array([" ".join(f"w{i}-{j}" for j in range(300)) for i in range(2000)])
    tracemalloc.start()
    try:
        n = sum(len(shingles(texts.slice(a, b - a), 4)[0]) for a, b in slices(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 2000 * 297
    assert peak < 32 << 20
