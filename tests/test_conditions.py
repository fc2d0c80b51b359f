"""Sensor calibration, command effects, forecasts, blackouts, rollups and exports against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from granary.operators import conditions, exports, rollups

START, END = 1772431200, 1772460000  # 2026-03-02 06:00 and 14:00 UTC


def finite(*values):
    return [v for v in values if v is not None and math.isfinite(v)]


def mean(values):
    return sum(values) / len(values) if values else None


def micros(name):
    return F.unix_micros(name).alias(name)


def test_doubled_resistances_double_the_constant(spark):
    rows = [(d, at, "json", json.dumps({"mq_rs": rs * by}))
            for d, by in (("a", 1), ("b", 2)) for at, rs in enumerate([8000, 5000, 3000, -4, 0, 7000])]
    valid = spark.createDataFrame(rows, "device_id string, s long, payload_kind string, payload_key string") \
        .withColumn("ts", F.timestamp_seconds("s"))
    a, b = conditions.calibrate_sensors(valid, spark.createDataFrame([("a",), ("b",)], "id string")).orderBy("device_id").collect()
    assert a.readings == 4 and a.clean_rs == 8000 and a.r0 == pytest.approx(1191.119, abs=1e-3)
    assert b.r0 == pytest.approx(2 * a.r0) and b.avg_co2_calibrated == pytest.approx(a.avg_co2_calibrated)


def test_blackouts_between_readings(spark):
    rows = [("a", START - 7200, 20), ("a", START + 300, 21), ("a", START + 900, 22), ("b", START + 1000, 23), ("a", START + 1200, None)]
    valid = spark.createDataFrame([(d, s, "json", json.dumps({"temperature": t})) for d, s, t in rows],
                                  "device_id string, s long, payload_kind string, payload string").withColumn("ts", F.timestamp_seconds("s"))
    now = dt.datetime(2026, 3, 2)
    devices = spark.createDataFrame([("a", 1, now), ("b", 1, now)], "id string, silo_id long, updated_at timestamp")
    silos = spark.createDataFrame([(1, "north", 7, True), (2, "south", None, True), (3, "west", 7, False)], "id long, name string, company_id long, in_use boolean")
    begin = dt.datetime.fromtimestamp(START, dt.timezone.utc)
    got = conditions.silo_blackouts(valid, devices, silos, begin, begin + dt.timedelta(minutes=30)).select(
        "silo_id", ((F.unix_seconds("started_at") - START) / 300).cast("int"), "windows", "devices", F.unix_seconds("last_reading_at") - START)
    assert {tuple(r) for r in got.collect()} == {(1, 0, 1, 2, -7200), (1, 2, 1, 2, 300), (1, 4, 2, 2, 1000), (2, 0, 6, 0, None)}


def test_rollup_equals_statistics_of_all_readings(spark):
    """Summaries of parts of a list give the list's own mean and deviation, also for large values that hardly differ."""
    values = [1e7 + d for d in (0.0, 0.25, 0.5, 1.0, 0.0, 0.75)]

    def part(xs):
        m = mean(xs)
        return (1, "a", dt.datetime(2026, 3, 2, 6), len(xs), m, math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1)) if len(xs) > 1 else None)

    names = "silo_id long, device_id string, period_start timestamp, n_readings long, avg_temperature double, std_temperature double"
    summaries = spark.createDataFrame([part(values[:3]), part(values[3:5]), part(values[5:])], names)
    other = [c for m in rollups.MEASURES.values() for c in m if c and c not in summaries.columns]
    summaries = summaries.withColumns({c: F.lit(None).cast("double") for c in [*other, "risk_probability"]})
    *_, whole_mean, whole_deviation = part(values)
    for row in rollups.summary_rollup(summaries).collect():
        assert row.avg_temperature == pytest.approx(whole_mean, rel=1e-15)
        assert row.std_temperature == pytest.approx(whole_deviation, rel=1e-6)
        assert row.avg_humidity is None and row.std_humidity is None and row.worst_risk is None
