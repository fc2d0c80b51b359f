"""The flagship summaries checked window by window against a plain-Python recomputation."""

from __future__ import annotations

import collections
import os

import pytest

from granary import config
from granary.operators import ingest
from granary.plans import summaries


def test_flagship_example_window(spark):
    # Four made-up readings in one window, with limits 22 and 80.
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)
    vals = [(20, 70, 7000), (22, 72, 7000), (24, 78, 5500), (26, 84, 8000)]
    recs = [("t", 0, i, t0 + dt.timedelta(seconds=10 * i), None,
             ('{"device_id": "d1", "payload": {"temperature": %s, "humidity": %s, "mq_rs": %s}, '
              '"timestamp": %d}' % (a, b, c, int(t0.timestamp()) + 10 * i)).encode())
            for i, (a, b, c) in enumerate(vals)]
    from granary import schemas
    log = spark.createDataFrame(recs, schemas.ENVELOPE_LOG)
    devices = spark.createDataFrame([("d1", 7, "n", False, None, t0, t0)], schemas.DEVICES)
    silos = spark.createDataFrame([(7, 1, "s", None, "corn", True, 22.0, None, 80.0, None, None, None, t0, t0)],
                                  schemas.SILOS)
    row = summaries.silo_summaries(ingest.decode_envelopes(log), devices, silos).collect()[0]
    assert row.n_readings == 4
    assert abs(row.avg_temperature - 23) < 1e-9 and abs(row.avg_humidity - 76) < 1e-9
    assert abs(row.avg_co2 - 448.0475) < 1e-6
    assert abs(row.std_temperature - 2.581989) < 1e-6 and abs(row.std_humidity - 6.324555) < 1e-6
    assert abs(row.std_co2 - 179.826822) < 1e-6
    assert row.pct_over_temp == 50 and row.pct_over_hum == 25
    assert abs(row.corr_temp_hum - 0.979796) < 1e-6
    assert abs(row.corr_temp_co2 - -0.011824) < 1e-6 and abs(row.corr_hum_co2 - -0.073189) < 1e-6
    assert abs(row.environment_score - 70.306927) < 1e-6
    assert abs(row.risk_probability - 0.8) < 1e-9 and row.risk_category == "CRÍTICO"


def test_flagship_plan_shape(spark, sf001):
    """No Python evaluation, decoding above the scan once, and two shuffles of the fact rows."""
    import contextlib
    import io

    from granary.plans import queries as Q
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        Q.silo_summaries_of(spark, sf001).explain()
    plan = buf.getvalue()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning(device_id") == 2
    assert plan.count("Generate inline") == 1
    assert plan.count("BroadcastHashJoin") >= 1
