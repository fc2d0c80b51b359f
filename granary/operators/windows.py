"""Epoch-aligned tumbling-window statistics of readings.

All measures of a window come from one grouped aggregation, so the readings
are shuffled once and every measure has a map-side partial aggregate:

* counts, means, sample deviations and extremes (nulls ignored; NaN
  propagates to means and deviations and ranks above numbers in max/min);
* the share of readings strictly above the silo's limits, over all readings;
* Pearson correlations of the three sensor pairs over readings where both
  values are present, null for fewer than two pairs or zero variance.

Correlations use the co-moment aggregates with a guarded division instead of
``corr``, which raises a division-by-zero error under ANSI mode when a
series is constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.functions.numeric import finite_or


def window_start(ts: Column, width_seconds: int = config.WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned window holding ``ts`` (independent of the session time zone)."""
    micros = F.unix_micros(ts)
    width = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def _pearson(y: str, x: str) -> Column:
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def _over(value: str, limit: str) -> Column:
    return F.count_if(F.coalesce(F.col(value) > F.col(limit), F.lit(False)))


def window_aggregates(readings: DataFrame, keys: Sequence[str] = ("device_id",),
                      width_seconds: int = config.WINDOW_SECONDS,
                      carry: Sequence[str] = ("silo_id", "temp_limit", "hum_limit"),
                      extra: Sequence[Column] = ()) -> DataFrame:
    """All window measures per ``keys`` and window in one aggregation.

    ``readings`` needs ts, temperature, humidity, co2_ppm and, for the
    exceedances, temp_limit and hum_limit. ``carry`` columns are constant per
    key (a device's silo and limits) and are grouped on so they pass through.
    """
    present = [c for c in carry if c in readings.columns]
    group = [*keys, *present, window_start(F.col("ts"), width_seconds).alias("period_start")]
    n = F.count(F.lit(1))
    measures = [
        n.alias("n_readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("co2_ppm").alias("avg_co2"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("humidity").alias("max_humidity"),
        F.min("humidity").alias("min_humidity"),
        F.stddev_samp("temperature").alias("std_temperature"),
        F.stddev_samp("humidity").alias("std_humidity"),
        F.stddev_samp("co2_ppm").alias("std_co2"),
    ]
    if "temp_limit" in readings.columns:
        measures += [
            (_over("temperature", "temp_limit") / n * 100).alias("pct_over_temp"),
            (_over("humidity", "hum_limit") / n * 100).alias("pct_over_hum"),
        ]
    measures += [
        _pearson("humidity", "temperature").alias("corr_temp_hum"),
        _pearson("co2_ppm", "temperature").alias("corr_temp_co2"),
        _pearson("co2_ppm", "humidity").alias("corr_hum_co2"),
        *extra,
    ]
    out = readings.groupBy(*group).agg(*measures)
    return out.withColumn("period_end", F.col("period_start") + F.make_dt_interval(secs=F.lit(width_seconds)))


def sanitize_metrics(windows: DataFrame, columns: Sequence[str] = config.SUMMARY_METRICS,
                     default: float = 0.0) -> DataFrame:
    """Replace null, NaN and infinite aggregates by ``default`` (0.0), leaving other values unchanged."""
    return windows.withColumns({c: finite_or(F.col(c), default) for c in columns if c in windows.columns})


def sensor_health(readings: DataFrame, width_seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Per device and hour: how much of what a sensor sent was usable.

    Counts readings, the share missing each of temperature, humidity and
    CO2 (NaN counts as missing), the windows with readings and those where
    every reading was empty, and the last reading's time. Readings are first
    reduced to one row per (device, window) with map-side partial aggregates,
    then rolled up to the hour, so a chatty device never lands in one task.
    """
    def missing(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(F.col(c))

    per_window = readings.groupBy(
        "device_id", window_start(F.col("ts"), width_seconds).alias("period_start"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(missing("temperature")).alias("no_t"),
        F.count_if(missing("humidity")).alias("no_h"),
        F.count_if(missing("co2_ppm")).alias("no_c"),
        F.count_if(missing("temperature") & missing("humidity") & missing("co2_ppm")).alias("empty"),
        F.max("ts").alias("last_ts"),
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("period_start") / 3600) * 3600)
    hourly = per_window.groupBy("device_id", hour.alias("hour")).agg(
        F.sum("n").alias("n_readings"),
        F.sum("no_t").alias("_no_t"), F.sum("no_h").alias("_no_h"), F.sum("no_c").alias("_no_c"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("empty") == F.col("n")).alias("empty_windows"),
        F.max("last_ts").alias("last_reading"),
    )
    return hourly.select(
        "device_id", "hour", "n_readings",
        (F.col("_no_t") / F.col("n_readings")).alias("missing_temperature_share"),
        (F.col("_no_h") / F.col("n_readings")).alias("missing_humidity_share"),
        (F.col("_no_c") / F.col("n_readings")).alias("missing_co2_share"),
        "windows", "empty_windows", "last_reading",
    )
