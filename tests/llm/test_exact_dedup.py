"""Exact deduplication against a plain grouping, with colliding digests and arrivals in parts."""

from __future__ import annotations

import hashlib

from granary.llm.exact_dedup import digests, drop_duplicates, exact_duplicates, find_duplicates, remember

SCHEMA = "doc_id long, text string, digest int, _x string"


def _docs(spark, folder, rows):
    spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA).repartition(3).write.parquet(str(folder))
    return spark.read.schema(SCHEMA).parquet(str(folder))


ROWS = [(1, "Same text"), (9, "same TEXT"), (4, "same text "), (2, None), (3, ""), (5, "ÀB"), (6, "àb"), (7, "x" * 100_000),
        (8, "X" * 100_000), (10, "alone"), (10, "alone"), (None, "alone"), (None, "no id")]


def _check(found):
    by = {}
    for i, text in ROWS:
        by.setdefault("".join(c.lower() if c < "\x80" else c for c in text or ""), []).append(i)
    want = sorted((str(i), str(max(g, key=lambda x: (x is not None, x or 0))), len(g)) for g in by.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(by)


def test_groups_equal_plain_grouping(spark, tmp_path):
    _check(find_duplicates(_docs(spark, tmp_path / "d", ROWS)).collect())


def test_colliding_digests_are_told_apart(spark, tmp_path):
    _check(find_duplicates(_docs(spark, tmp_path / "d", ROWS), digest=lambda text: bytes([len(text) % 2])).collect())


def test_rows_that_stay(spark, tmp_path):
    docs = _docs(spark, tmp_path / "d", ROWS)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["9", "4", "3", "5", "6", "8", "10", "None"])
    assert drop_duplicates(_docs(spark, tmp_path / "none", [(1, "a")]).where("doc_id > 1")).count() == 0


def test_state_outlives_a_stream(spark, tmp_path):
    landed, state, out = (str(tmp_path / x) for x in ("landed", "state", "out"))
    for k, rows in enumerate([[(1, "a"), (2, "b")], [(3, "A"), (4, "c")]]):
        digests(_docs(spark, tmp_path / f"d{k}", rows)).write.mode("append").parquet(landed)
        arrivals = spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)
        remember(arrivals, state, out)
    last = spark.read.parquet(out).where("batch = 1").collect()
    assert sorted((r.best.doc_id, r.arrivals) for r in last) == [(3, 2), (4, 1)]


def test_table(spark, sf0001):
    texts = {r.doc_id: (r.text or "") for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in exact_duplicates(spark, sf0001).collect():
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode().lower()).hexdigest()
