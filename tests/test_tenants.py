"""Silos, limits and company rooms that readings and alerts belong to, against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from granary.operators import readings as R
from granary.plans import queries as Q
from granary.sources.tables import Tables

START = dt.datetime(2025, 1, 1)


def test_readings_take_silo_and_limits(spark):
    readings = spark.createDataFrame([(d,) for d in ("a", "a", "b", "c", "d", "A", "a ", "e", None)], "device_id string")
    devices = spark.createDataFrame([("a", 1, START), ("b", 2, START), ("c", 3, START), ("d", 9, START), ("e", None, START)],
                                    "id string, silo_id long, updated_at timestamp")
    silos = spark.createDataFrame([(1, 30.0, 70.0, START), (2, None, 0.0, START), (3, 0.0, None, START)],
                                  "id long, max_temperature double, max_humidity double, updated_at timestamp")
    out = R.attach_limits(R.assign_silo(readings, devices), silos).collect()
    # The silo of device d has no record, so the defaults hold; null and zero limits stay.
    assert sorted(((r.device_id, r.silo_id, r.temp_limit, r.hum_limit) for r in out), key=str) == sorted(
        [("a", 1, 30.0, 70.0), ("a", 1, 30.0, 70.0), ("b", 2, None, 0.0), ("c", 3, 0.0, None), ("d", 9, 40.0, 80.0)], key=str)


def test_pooled_summaries_count_the_readings_of_all_devices(spark, sf0001):
    pooled = {(r.silo_id, r.period_start): r for r in Q.silo_pooled_summaries(spark, sf0001).collect()}
    single = {}
    for r in Q.silo_summaries(spark, sf0001).collect():
        single.setdefault((r.silo_id, r.period_start), []).append(r)
    assert pooled.keys() == single.keys()
    for key, parts in single.items():
        assert pooled[key].n_readings == sum(p.n_readings for p in parts)
