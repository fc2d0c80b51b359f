"""Stored history that is compacted, and stored summaries that are repaired."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from granary.operators import history as H
from granary.operators import ingest
from granary.plans import jobs
from granary.plans import summaries as S
from granary.sources.history_store import ENTRY_KEY, HistoryStore
from granary.sources.tables import Tables

CUTOFF = dt.datetime(2026, 3, 2, 9, 30)
AS_OF = dt.datetime(2026, 3, 2, 14, 30)


def test_compaction_removes_expired_entries_and_survives_a_stop(spark, sf0001, monkeypatch):
    store = HistoryStore(spark, "test-history")
    H.history_entries(ingest.decode_envelopes(Tables(spark, sf0001).envelope_log)).withColumn("hour", H.hour_of(F.col("ts"))) \
        .repartition(3).write.partitionBy("hour").parquet(store.path)
    columns = [*ENTRY_KEY, "payload", "copies", "first_broker_ts", "hour"]

    def rows():
        return sorted(map(repr, store.entries().select(*columns).collect()))

    before = store.entries().select(*columns).collect()
    kept = sorted(repr(r) for r in before if r.ts > CUTOFF)
    assert 0 < len(kept) < len(before)

    def stop(files):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_remove", stop)
    with pytest.raises(RuntimeError):
        store.compact(AS_OF)
    assert set(kept) <= set(rows())
    monkeypatch.undo()
    report = store.compact(AS_OF).collect()
    assert rows() == kept
    assert all(r.rows_before == r.rows_removed + r.rows_kept for r in report)
    assert all((r.files_removed > 0) == (r.rows_removed > 0) for r in report)
    assert {r.hour for r in report} == {r.hour for r in before}
    assert all(r.rows_removed == r.files_removed == 0 for r in store.compact(AS_OF).collect())
    assert rows() == kept


def test_repaired_summaries(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    computed = S.silo_summaries(ingest.valid_records(t.envelope_log), t.devices, t.silos).withColumn("created_at", F.col("period_end"))
    # Made up for this test: a row with more readings than there are, and one without a device.
    odd = t.summaries.where("device_id IS NOT NULL").limit(1)
    stored = t.summaries.unionByName(odd.withColumn("n_readings", F.lit(10**6).cast("long")).withColumn("id", F.lit(-1).cast("long"))) \
        .unionByName(odd.withColumn("device_id", F.lit(None).cast("string")).withColumn("id", F.lit(-2).cast("long")))
    found = {(r.device_id, r.period_start): r for r in jobs.repair_summaries(stored, computed, f"{tmp_path}/one").collect()}

    groups, new = {}, {(r.device_id, r.period_start): r for r in computed.collect()}
    for r in stored.collect():
        groups.setdefault((r.device_id, r.period_start), []).append(r)
    want = {}
    for key, rows in groups.items():
        most = max(r.n_readings or 0 for r in rows)
        if key[0] is not None and key in new and new[key].n_readings >= most and (len(rows) > 1 or new[key].n_readings > most):
            want[key] = (len(rows), most, new[key].n_readings)
    assert want and {k: (r.rows_before, r.readings_before, r.n_readings) for k, r in found.items()} == want

    after = spark.read.parquet(f"{tmp_path}/one")
    untouched = sorted(r.id for k, rows in groups.items() if k not in want for r in rows)
    assert sorted(r.id for r in after.collect()) == sorted(untouched + [new[k].id for k in want])
    assert jobs.repair_summaries(after.select(*t.summaries.columns), computed, f"{tmp_path}/two").count() == 0


def test_reads_of_one_device_push_their_filters(spark, sf0001):
    store = HistoryStore(spark, "test-history")
    jobs.ingest_history(Tables(spark, sf0001).envelope_log, store.folder, AS_OF)
    one = store.entries().where((F.col("device_id") == "x") & (F.col("ts") > F.lit(CUTOFF)) & (F.col("hour") >= F.lit(CUTOFF)))
    plan = one._jdf.queryExecution().toString()
    assert "EqualTo(device_id,x)" in plan and "GreaterThan(ts," in plan and "PartitionFilters: [isnotnull(hour" in plan
