"""Repetition counts against a plain restatement, on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from granary.llm.quality_rules import keep_clean, measure_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(grams)
    hit = {i + j for i, g in enumerate(grams) if seen[g] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


@pytest.fixture(scope="module")
def rows():
    base = " ".join(f"w{i}é" for i in range(60))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, base), (5, base + "\n" + base), (6, base), (7, "a b\na b\n\na b \n#|<"),
        (8, "x" * 30_000 + " " + base), (9, "ja " * 50), (10, "\n".join(["same line here"] * 3 + [base])),
        (11, "one word   two\x1cthree"), (12, base + " tail\n"), (None, "no id"), (13, "last\n"),
    ]


def test_counts_equal_plain_restatement(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string").coalesce(1)
    found = {r.doc_id: r for r in measure_repetition(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert found[4].kept and found[6].kept and found[10].kept and found[12].kept
    assert not any(found[i].kept for i in (1, 2, 3, 5, 7, 9))


def test_clean_rows_stay_whole(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    kept = keep_clean(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [4, 6, 8, 10, 12]
    assert keep_clean(docs.limit(0)).count() == 0


def test_tables_agree_with_plain_restatement(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in measure_repetition(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id])
