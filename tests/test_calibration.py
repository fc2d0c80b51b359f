"""Calibration curves and risk rules on hand-worked values."""

from __future__ import annotations

from pyspark.sql import functions as F

from granary.functions.numeric import co2_log, co2_power
from granary.operators import risk


def test_co2_curves(spark):
    rows = [(1040.0,), (5500.0,), (7000.0,), (8000.0,), (0.0,), (-5.0,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "rs double")
    got = df.select(co2_log(F.col("rs")).alias("a"), co2_power(F.col("rs")).alias("b")).collect()
    assert [r.a for r in got[:4]] == [37275.94, 706.67, 397.97, 289.58]
    assert [r.b for r in got[:4]] == [11738.98, 116.6, 59.8, 41.32]
    assert all(r.a is None and r.b is None for r in got[4:])


def test_heuristic_rows(spark):
    # Hand-worked windows: (T, H, CO2, std of T) -> (branch, risk, category).
    cases = [
        (26, 76, 500, 0, 1, 0.95, "CRÍTICO"), (26, 76, 300, 0, 1, 0.75, "ALTO"),
        (24.5, 72, 520, 1.2, 2, 0.8, "CRÍTICO"), (21, 71, 400, 0, 2, 0.66, "ALTO"),
        (18, 68, 400, 2.2, 3, 0.62, "ALTO"), (18, 74, 400, 1, 4, 0.5, "MODERADO"),
        (18, 71, 400, 1, 4, 0.35, "BAIXO"), (18, 60, 400, 0, 5, 0.05, "BAIXO"),
    ]
    df = spark.createDataFrame([tuple(float(x) for x in c[:4]) for c in cases], "t double, h double, c double, s double")
    t, h, c, s = F.col("t"), F.col("h"), F.col("c"), F.col("s")
    out = df.select(risk.heuristic_branch(t, h, s).alias("b"), risk.heuristic_probability(t, h, c, s).alias("p")) \
        .withColumn("cat", risk.risk_category(F.col("p"))).collect()
    for case, row in zip(cases, out):
        assert row.b == case[4]
        assert abs(row.p - case[5]) < 1e-9
        assert row.cat == case[6]
