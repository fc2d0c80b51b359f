"""Environment score, spoilage features, heuristic spoilage risk and risk bands.

All of it is column arithmetic over sanitized window aggregates, so it runs
inside the same code-generated stage as the aggregation's final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary import config


def environment_score_col(pct_temp: Column, pct_hum: Column, std_co2: Column) -> Column:
    """100 - (pct_temp * 0.3 + pct_hum * 0.3 + (std_co2 / 10) * 0.4); not clamped."""
    return F.lit(100.0) - (pct_temp * 0.3 + pct_hum * 0.3 + (std_co2 / 10) * 0.4)


def environment_score(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "environment_score",
        environment_score_col(F.col("pct_over_temp"), F.col("pct_over_hum"), F.col("std_co2")))


def _neutral(x: Column, neutral: float) -> Column:
    return F.when(x == 0, F.lit(neutral)).otherwise(x)


def feature_columns(windows_prefix: str = "") -> dict[str, Column]:
    """The ten spoilage features from sanitized aggregates (a zero mean means 'no data')."""
    def c(name: str) -> Column:
        return F.col(windows_prefix + name)

    t = _neutral(c("avg_temperature"), config.NEUTRAL_TEMPERATURE)
    h = _neutral(c("avg_humidity"), config.NEUTRAL_HUMIDITY)
    co2 = _neutral(c("avg_co2"), config.NEUTRAL_CO2)
    pt, ph = c("pct_over_temp"), c("pct_over_hum")
    return {
        "avg_temperature": t,
        "avg_humidity": h,
        "avg_co2_ppm": co2,
        "temp_humidity_interaction": (t / 20.0) * (h / 100.0),
        "temp_variability": c("std_temperature"),
        "humid_variability": c("std_humidity"),
        "co2_trend": F.greatest(F.lit(0.0), (co2 - 400.0) / 100.0),
        "consecutive_high_humidity_periods": ph / 100.0,
        "temp_elevation_from_safe": F.greatest(F.lit(0.0), t - 15.0) / 10.0,
        "critical_zone_duration": F.when((t > 21.0) & (h > 65.0), (pt / 100.0) * (ph / 100.0)).otherwise(F.lit(0.0)),
    }


def spoilage_features(windows: DataFrame) -> DataFrame:
    """Add the ten features (overwriting the three means' neutral substitutes into feature names)."""
    feats = feature_columns()
    return windows.select("*", *[v.alias("f_" + k) for k, v in feats.items()])


def heuristic_branch(t: Column, h: Column, st: Column) -> Column:
    """Which of the five heuristic rules applies (first match wins)."""
    return (
        F.when((t > 25) & (h > 75), F.lit(1))
        .when((t > 20) & (h > 70), F.lit(2))
        .when((h > 65) & (st > 2), F.lit(3))
        .when(h > 70, F.lit(4))
        .otherwise(F.lit(5))
    )


def heuristic_probability(t: Column, h: Column, co2: Column, st: Column) -> Column:
    """Five-branch spoilage probability for the next 24 hours, clamped to [0, 1]."""
    branch = heuristic_branch(t, h, st)
    risk = (
        F.when(branch == 1, F.least(F.lit(1.0), 0.85 + (co2 - 400) / 1000))
        .when(branch == 2, F.least(F.lit(0.8), 0.60 + (t - 20) * 0.05 + (h - 70) * 0.01))
        .when(branch == 3, F.least(F.lit(0.65), 0.40 + st * 0.1))
        .when(branch == 4, F.least(F.lit(0.55), 0.30 + (h - 70) * 0.05))
        .otherwise(F.greatest(F.lit(0.0), (h - 50) * 0.005))
    )
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), risk))


def heuristic_risk(features: DataFrame, prefix: str = "f_") -> DataFrame:
    """Add branch and risk_probability from the feature columns."""
    t, h = F.col(prefix + "avg_temperature"), F.col(prefix + "avg_humidity")
    co2, st = F.col(prefix + "avg_co2_ppm"), F.col(prefix + "temp_variability")
    return features.withColumns({
        "branch": heuristic_branch(t, h, st),
        "risk_probability": heuristic_probability(t, h, co2, st),
    })


def _band(p: Column, pick: int) -> Column:
    expr = None
    for bound, *values in config.RISK_BANDS[:-1]:
        expr = (F.when(p >= bound, F.lit(values[pick])) if expr is None
                else expr.when(p >= bound, F.lit(values[pick])))
    return expr.otherwise(F.lit(config.RISK_BANDS[-1][1 + pick]))


def risk_category(p: Column) -> Column:
    return _band(p, 0)


def categorize_risk(scored: DataFrame) -> DataFrame:
    """Add risk_category, risk_color and risk_action from risk_probability."""
    p = F.col("risk_probability")
    return scored.withColumns({
        "risk_category": _band(p, 0),
        "risk_color": _band(p, 1),
        "risk_action": _band(p, 2),
    })
