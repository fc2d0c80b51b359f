"""Jobs with sinks: reruns add nothing, and generated alerts follow the threshold rule."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from granary.operators import ingest
from granary.plans import jobs
from granary.plans.queries import RETENTION_AS_OF, SPAN_START
from granary.sources import sinks
from granary.sources.tables import Tables, read_table


def _js_number(x: float) -> str:
    text = repr(float(x))
    return text[:-2] if text.endswith(".0") else text


def test_history_ingest_rerun_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="granary-ingest-")
    log = read_table(spark, sf001, "envelope_log")
    first = jobs.ingest_history(log, out, RETENTION_AS_OF)
    n_hist, state = first["history"].count(), sorted(first["last_state"].collect())
    n_quarantine = first["quarantine"].count()
    again = jobs.ingest_history(log.unionByName(log), out, RETENTION_AS_OF)
    assert again["history"].count() == n_hist
    assert sorted(again["last_state"].collect()) == state
    assert again["quarantine"].count() == n_quarantine
    assert again["history"].where(F.col("ts") <= F.lit(RETENTION_AS_OF) - F.expr("INTERVAL 5 HOURS")).count() == 0


def test_analytics_cycle_rerun_appends_nothing(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("envelope_log", "devices", "silos", "summaries")}
    out = tempfile.mkdtemp(prefix="granary-cycle-")
    first = jobs.analytics_cycle(t["envelope_log"], t["devices"], t["silos"], t["summaries"], out, SPAN_START)
    n = first.count()
    assert n > 0
    assert first.where((F.col("alerts") < 0) | (F.col("alerts") > 2)).count() == 0
    again = jobs.analytics_cycle(t["envelope_log"], t["devices"], t["silos"], t["summaries"], out, SPAN_START)
    assert again.count() == 0


def test_stopped_cycle_catches_up(spark, sf0001, tmp_path, monkeypatch):
    """A cycle stopped before its summaries are stored leaves, once repeated, what an unbroken one does."""
    t = Tables(spark, sf0001)

    def cycle(out):
        return jobs.analytics_cycle(t.envelope_log, t.devices, t.silos, t.summaries, str(out), "2026-03-02 06:00:00")

    whole, broken = tmp_path / "whole", tmp_path / "broken"
    cycle(whole)
    append = sinks.append_new_keys

    def stop(df, path, keys, **options):
        if path.endswith("/rooms"):
            raise RuntimeError("stopped")
        return append(df, path, keys, **options)

    monkeypatch.setattr(sinks, "append_new_keys", stop)
    with pytest.raises(RuntimeError):
        cycle(broken)
    monkeypatch.setattr(sinks, "append_new_keys", append)
    cycle(broken)
    for table in ("summaries", "alerts", "rooms"):
        want, found = (spark.read.parquet(f"{x}/{table}").count() for x in (whole, broken))
        assert found == want > 0
