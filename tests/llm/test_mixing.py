"""Mixing: targets by a plain water-filling, words near the targets, multipliers against their condition."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from granary.llm.mixing import mix_documents, mixed_rows, multipliers, source_mix


def plain_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        level = (total - sum(capped.values())) / max(1e-12, sum(weight[s] for s in free))
        over = {s: 2.0 * sizes[s] for s in free if weight[s] * level >= 2 * sizes[s]}
        if not over:
            return {**capped, **{s: weight[s] * level for s in free}}
        capped |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 400), rng.choice(["a", "a", "a", "a", "b", "c", "d", "é", None]), "x") for i in range(3000)]
    rows += [(9001, None, "a", "x"), (9002, "", "empty", "x"), (None, "no id", "a", "x"), (7, "w w", "b", "x"), (9003, "w " * 30_000, "c", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _copies string")


def test_words_come_near_targets(docs):
    sizes, mix = mix_documents(docs)
    rows = mix.copies(sizes).collect()
    assert len(rows) == docs.count()
    size, taken, target = {}, {}, {}
    for r in rows:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r._copies
        target[r.source] = r._target
        assert 0 <= r._copies <= 2
    want = plain_targets(size)
    for s in size:
        assert target[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], rel=0.002, abs=3)
    again = {r.doc_id: r._copies for r in mix_documents(docs.repartition(5))[1].copies(sizes).collect()}
    assert again == {r.doc_id: r._copies for r in rows}


def test_rates_follow_their_length_and_one_multiplier(docs):
    sizes, mix = mix_documents(docs)
    tilt = {r.source: r.tilt for r in mix.sources.collect()}
    rows = [r for r in mix.copies(sizes).collect() if r.source == "a" and r.size]
    for low, high in ((32, 64), (128, 256), (256, 512)):
        group = [r for r in rows if low <= r.size < high]
        rate = min(2, low / (low + 64) * math.exp(tilt["a"]))
        assert sum(r._copies for r in group) / len(group) == pytest.approx(rate, abs=0.12)


def test_rows_are_repeated(docs, spark):
    out = mixed_rows(docs)
    assert out.columns == docs.columns
    words = out.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == pytest.approx(1.5 * docs.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0], rel=0.01)
    assert mixed_rows(docs.limit(0)).count() == 0


def test_multipliers_meet_capped_targets(spark, tmp_path):
    # Base rates differ, so the cap binds for some classes only and no closed form holds.
    classes = [("a", 100, 1.0), ("a", 50, 4.0), ("a", 10, 0.1), ("b", 30, 0.5), ("b", 30, 1.5)]
    targets = [("a", 160, 280.0), ("b", 60, 20.0)]
    out = multipliers(spark.createDataFrame(classes, "source string, size long, base double"),
                      spark.createDataFrame(targets, "source string, source_size long, target double"), 2, str(tmp_path / "m"))
    tilt = {r.source: r.tilt for r in out.collect()}
    for source, _, target in targets:
        words = sum(n * min(2, b * math.exp(tilt[source])) for s, n, b in classes if s == source)
        assert words == pytest.approx(target, rel=1e-6)


def test_all_newton_steps_take_one_job(spark, tmp_path):
    """Small jobs for every step would cost the workers more memory than the sums themselves."""
    classes = spark.range(50).selectExpr("'a' AS source", "id + 1 AS size", "1 / (id + 1D) AS base").localCheckpoint()
    targets = spark.createDataFrame([("a", 1275, 1800.0)], "source string, source_size long, target double").localCheckpoint()
    spark.sparkContext.setJobGroup("newton", "")
    try:
        out = multipliers(classes, targets, 2, str(tmp_path / "m"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # An exchange may run as a job of its own before the one that writes.
    assert 1 <= len(spark.sparkContext.statusTracker().getJobIdsForGroup("newton")) <= 2
    assert sum(min(2 * n, math.exp(out.first().tilt)) for n in range(1, 51)) == pytest.approx(1800, rel=1e-6)


def test_table(spark, sf0001):
    rows = source_mix(spark, sf0001).toPandas()
    assert (rows.taken <= 2 * rows["size"]).all()
    per = rows.groupby("target").agg({"taken": "sum", "size": "sum"})
    assert abs(per.taken.sum() - 1.5 * per["size"].sum()) < 0.01 * per["size"].sum()
