"""Streams equal their batch counterparts, across micro-batches, a restart and replayed records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from granary import config
from granary.operators import ingest
from granary.operators import history as H
from granary.plans import summaries as S
from granary.plans.queries import RETENTION_AS_OF
from granary.sources.tables import read_stream, read_table
from granary.streaming import feed as SF
from granary.streaming import history as SH
from granary.streaming import summaries as SS


def _missing(a, b):
    """Rows of ``a`` not matched one-for-one in ``b`` (multiset difference, as counts per row)."""
    cols = a.columns
    return a.groupBy(*cols).count().subtract(b.groupBy(*cols).count()).count()


def _land(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in arrival order, one landing after another."""
    ranked = df.withColumn("_r", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_r") == i).drop("_r").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


_LANDED = [0]


def _copy_parts(src, dst, names):
    """Land files in order; the file source orders new files by modification time."""
    os.makedirs(dst, exist_ok=True)
    for name in names:
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                target = os.path.join(dst, f"{name}-{f}")
                with open(os.path.join(src, name, f), "rb") as a, open(target, "wb") as b:
                    b.write(a.read())
                _LANDED[0] += 1
                stamp = 1_700_000_000 + _LANDED[0]
                os.utime(target, (stamp, stamp))


@pytest.fixture(scope="module")
def landed(spark, sf001):
    """The envelope log landed as six files, fed to the stream in two runs."""
    root = tempfile.mkdtemp(prefix="granary-landed-")
    log = read_table(spark, sf001, "envelope_log")
    _land(spark, log, f"{root}/staged", 6, "timestamp")
    return root


def _run_history(spark, landed, sf001):
    src, out = f"{landed}/source-h", f"{landed}/history-out"
    names = sorted(os.listdir(f"{landed}/staged"))
    _copy_parts(f"{landed}/staged", src, names[:3])
    stream = read_stream(spark, src, "envelope_log", 1)
    SH.start(spark, stream, out, out + "/_ck", as_of=RETENTION_AS_OF).awaitTermination()
    # Restart from the checkpoint with the rest, plus a replay of an already ingested file.
    _copy_parts(f"{landed}/staged", src, names[3:])
    _copy_parts(f"{landed}/staged", os.path.join(src, "again"), names[:1])
    stream = read_stream(spark, src, "envelope_log", 1)
    SH.start(spark, stream, out, out + "/_ck", as_of=RETENTION_AS_OF).awaitTermination()
    return out


def test_stream_history_equals_batch(spark, landed, sf001):
    out = _run_history(spark, landed, sf001)
    valid, rejected = ingest.split_records(read_table(spark, sf001, "envelope_log"))
    batch_hist = H.apply_retention(H.dedup_history(valid), RETENTION_AS_OF)
    a = SH.history(spark, out, RETENTION_AS_OF).select("device_id", "ts", "payload_kind", "payload_key")
    b = batch_hist.join(valid.select("device_id", "ts", "payload_kind", "payload_key").distinct(),
                        ["device_id", "ts", "payload_kind"]).select("device_id", "ts", "payload_kind", "payload_key") \
        .distinct()
    assert a.count() == b.count() == batch_hist.count()
    assert _missing(a, b) == 0
    state = SH.last_state(spark, out).select("device_id", "payload", "ts", "broker_ts", "records")
    expect = H.last_state(valid).select("device_id", "payload", "ts", "broker_ts", "records")
    assert _missing(state, expect) == 0 and _missing(expect, state) == 0
    q = SH.quarantine(spark, out).select("topic", "partition", "offset", "reason")
    assert _missing(q, rejected.select("topic", "partition", "offset", "reason")) == 0
    assert q.count() == rejected.count()
    # What was delivered is remembered by runs of offsets, not by record.
    runs = spark.read.parquet(f"{out}/records")
    assert runs.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] >= valid.count()


def test_consecutive_offsets_are_one_run(spark):
    hour = dt.datetime(2026, 3, 2, 8)
    rows = [(hour, "t", p, o) for p in (0, 1) for o in range(500) if (p, o) != (1, 250)] + [(hour, "t", 0, 7)]
    runs = SH.offset_runs(spark.createDataFrame(rows, "broker_hour timestamp, topic string, partition int, offset long")).collect()
    assert sorted((r.partition, r.first, r.last) for r in runs) == [(0, 0, 499), (1, 0, 249), (1, 251, 499)]


def test_stream_summaries_equal_batch_where_nothing_was_late(spark, landed, sf001):
    src, out = f"{landed}/source-s", f"{landed}/summaries-out"
    names = sorted(os.listdir(f"{landed}/staged"))
    devices, silos = read_table(spark, sf001, "devices"), read_table(spark, sf001, "silos")
    _copy_parts(f"{landed}/staged", src, names[:2])
    SS.start(spark, read_stream(spark, src, "envelope_log", 1), devices, silos, out, out + "/_ck").awaitTermination()
    _copy_parts(f"{landed}/staged", src, names[2:])
    SS.start(spark, read_stream(spark, src, "envelope_log", 1), devices, silos, out, out + "/_ck").awaitTermination()
    # What is kept between batches covers the lateness bound, not the whole log.
    kept = spark.read.parquet(f"{out}/open")
    assert kept.select("batch_id").distinct().count() <= 4
    last = SS.open_entries(spark, out)
    latest, oldest = last.agg(F.max("ts"), F.min("ts")).first()
    assert latest - oldest <= dt.timedelta(seconds=config.STREAM_LATENESS_SECONDS + config.WINDOW_SECONDS)
    SS.close_open_windows(spark, out, devices, silos)
    streamed = SS.summaries(spark, out)
    assert streamed.groupBy("device_id", "period_start").count().where("count > 1").count() == 0

    valid = ingest.decode_envelopes(read_table(spark, sf001, "envelope_log"))
    batch = S.silo_summaries(valid, devices, silos)
    # Windows that received an entry more than the lateness bound behind the
    # records that arrived before it may differ; every other window must match.
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("broker_ts", "partition", "offset") \
        .rowsBetween(__import__("pyspark.sql", fromlist=["Window"]).Window.unboundedPreceding, -1)
    late = valid.withColumn("_prior", F.max("ts").over(w)).where(
        F.col("ts") < F.col("_prior") - F.expr("INTERVAL 30 MINUTES")) \
        .select("device_id", (F.unix_seconds("ts") - F.unix_seconds("ts") % 300).alias("_s")).distinct()
    cols = [c for c in S.SUMMARY_COLUMNS if c != "id"]
    keyed = lambda df: df.withColumn("_s", F.unix_seconds("period_start")).join(late, ["device_id", "_s"], "left_anti")
    a, b = keyed(streamed).select(*cols), keyed(batch).select(*cols)
    assert a.count() == b.count()
    # Sums taken in another order differ in the last bits, so doubles compare with a tolerance.
    joined = a.alias("a").join(b.alias("b"), ["device_id", "period_start"])
    assert joined.count() == a.count()
    bad = F.lit(False)
    for c in cols:
        if c in ("device_id", "period_start"):
            continue
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        if dict(a.dtypes)[c] == "double":
            bad = bad | (F.abs(x - y) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(x), F.abs(y)))
        else:
            bad = bad | ~x.eqNullSafe(y)
    assert joined.where(bad).count() == 0


def test_device_feed_publishes_each_record_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="granary-feed-")
    log = read_table(spark, sf001, "envelope_log")
    _land(spark, log, f"{root}/staged", 3, "timestamp")
    src, out = f"{root}/source", f"{root}/feed"
    _copy_parts(f"{root}/staged", src, sorted(os.listdir(f"{root}/staged")))
    SF.start(spark, read_stream(spark, src, "envelope_log", 1), out, out + "-ck").awaitTermination()
    got = spark.read.parquet(out)
    valid = ingest.decode_envelopes(log)
    assert got.count() == valid.count()
    assert got.select("topic", "partition", "offset").distinct().count() == valid.count()
    assert got.where(F.col("channel") != F.concat(F.lit("device-updates:"), F.col("device_id"))).count() == 0
    # The message is the envelope as it arrived, parsed-equal to the landed value.
    import json
    raw = {(r.topic, r.partition, r.offset): r.value for r in log.collect()}
    for r in got.limit(2000).collect():
        sent = json.loads(r.message)
        landed = json.loads(bytes(raw[(r.topic, r.partition, r.offset)]).decode("utf-8"))
        assert json.dumps(sent, sort_keys=True) == json.dumps(landed, sort_keys=True)


def test_device_feed_keeps_late_records(spark, sf0001, tmp_path):
    """Files that land newest first lose no record."""
    log = read_table(spark, sf0001, "envelope_log")
    hours = sorted({r.h for r in log.select(F.date_trunc("hour", "timestamp").alias("h")).distinct().collect()}, reverse=True)
    for hour in hours[:4]:
        log.where(F.date_trunc("hour", "timestamp") == F.lit(hour)).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    landed = spark.read.schema(log.schema).parquet(str(tmp_path / "log"))
    SF.start(spark, read_stream(spark, str(tmp_path / "log"), "envelope_log", 1), str(tmp_path / "out"),
             str(tmp_path / "state")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == ingest.decode_envelopes(landed).count()
    # The same files landing again publish nothing, and what is remembered is runs of offsets.
    landed.coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    SF.start(spark, read_stream(spark, str(tmp_path / "log"), "envelope_log", 1), str(tmp_path / "out"),
             str(tmp_path / "state")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == ingest.decode_envelopes(landed).count()
    runs = spark.read.parquet(str(tmp_path / "state" / "delivered"))
    assert runs.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] >= landed.select("topic", "partition", "offset").distinct().count()
