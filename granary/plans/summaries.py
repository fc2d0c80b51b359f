"""The analytics job: from decoded envelopes to scored window summaries.

Plan shape (all devices in one job):

1. valid envelope records join the small device dimension (broadcast when it
   fits), which drops unmapped devices before any shuffle;
2. one aggregation collapses identical envelopes into history entries
   (partial aggregation removes retries map-side);
3. payloads are parsed into readings with built-in JSON functions;
4. one aggregation per (device or silo, window) computes every measure,
   with map-side partial aggregates, so only partial states cross the wire;
5. sanitising, scoring and banding are projections in the same stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.operators.readings import device_silos, readings_of, silo_limits
from granary.operators.risk import categorize_risk, environment_score_col, feature_columns, heuristic_probability
from granary.operators.windows import sanitize_metrics, window_aggregates

SUMMARY_COLUMNS = [
    "id", "silo_id", "device_id", "period_start", "period_end", "n_readings",
    *config.SUMMARY_METRICS, "environment_score", "risk_probability", "risk_category",
]


def device_dimension(devices: DataFrame, silos: DataFrame, ready_only: bool = True,
                     default_temp: float = config.DEFAULT_TEMP_LIMIT,
                     default_hum: float = config.DEFAULT_HUM_LIMIT) -> DataFrame:
    """Mapped devices with silo and limits: (device_id, silo_id, temp_limit, hum_limit).

    With ``ready_only`` only devices whose silo record exists are kept;
    otherwise a missing silo gets the default limits.
    """
    limits = silo_limits(silos).withColumn("_found", F.lit(True))
    how = "inner" if ready_only else "left"
    dims = device_silos(devices).join(limits, "silo_id", how)
    found = F.col("_found").isNotNull()
    return dims.select(
        "device_id", "silo_id",
        F.when(found, F.col("temp_limit")).otherwise(F.lit(default_temp)).alias("temp_limit"),
        F.when(found, F.col("hum_limit")).otherwise(F.lit(default_hum)).alias("hum_limit"),
    )


def entry_readings(valid: DataFrame, dims: DataFrame) -> DataFrame:
    """One reading per history entry of the devices in ``dims``, tagged with silo and limits."""
    mapped = valid.join(dims, "device_id", "inner")
    # Entries are distinct keys; the canonical payload text parses to the same
    # readings as any of the entry's records, so no payload column is carried.
    entries = mapped.select(
        "device_id", "silo_id", "temp_limit", "hum_limit", "ts", "payload_kind", F.col("payload_key").alias("payload"),
    ).distinct()
    return readings_of(entries)


def scored_windows(windows: DataFrame) -> DataFrame:
    """Sanitize the aggregates, then add environment score, heuristic risk and its band."""
    clean = sanitize_metrics(windows)
    f = feature_columns()
    risk = heuristic_probability(f["avg_temperature"], f["avg_humidity"], f["avg_co2_ppm"], f["temp_variability"])
    scored = clean.withColumns({
        "environment_score": environment_score_col(F.col("pct_over_temp"), F.col("pct_over_hum"), F.col("std_co2")),
        "risk_probability": risk,
    })
    return categorize_risk(scored)


def summary_id(*cols) -> F.Column:
    """Stable 64-bit id of a summary from its natural key, so reruns give the same rows."""
    return F.xxhash64(*cols)


def summarize(valid: DataFrame, devices: DataFrame, silos: DataFrame,
              keys: Sequence[str] = ("device_id",), ready_only: bool = True,
              width_seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Scored window summaries grouped by ``keys`` (device_id, or silo_id to pool devices)."""
    dims = device_dimension(devices, silos, ready_only)
    readings = entry_readings(valid, dims)
    carry = ("silo_id", "temp_limit", "hum_limit")
    extra = []
    if "device_id" not in keys:
        extra.append(F.count_distinct("device_id").alias("devices"))
    windows = window_aggregates(readings, keys=keys, width_seconds=width_seconds,
                                carry=[c for c in carry if c not in keys], extra=extra)
    return scored_windows(windows)


def silo_summaries(valid: DataFrame, devices: DataFrame, silos: DataFrame) -> DataFrame:
    """One scored summary per device and 5-minute window, for devices of ready silos."""
    out = summarize(valid, devices, silos, keys=("device_id",), ready_only=True)
    return out.withColumn("id", summary_id(F.col("device_id"), F.col("period_start"))).select(*SUMMARY_COLUMNS)


def silo_pooled_summaries(valid: DataFrame, devices: DataFrame, silos: DataFrame) -> DataFrame:
    """One scored summary per silo and window over the pooled readings of its devices."""
    out = summarize(valid, devices, silos, keys=("silo_id",), ready_only=True)
    return out.select(
        "silo_id", "period_start", "period_end", "devices", "n_readings",
        *config.SUMMARY_METRICS, "environment_score", "risk_probability", "risk_category",
    )
