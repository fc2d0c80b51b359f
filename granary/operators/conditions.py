"""What readings tell beyond single windows: sensors, commands, trends towards a limit, and silence.

All of these take decoded envelope records and read each history entry once.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary import config
from granary.functions.numeric import co2_log, finite
from granary.operators.history import _ts_literal
from granary.operators.ranking import number_within_groups
from granary.operators.readings import assign_silo, device_silos, readings_of, silo_limits
from granary.operators.windows import window_start

#: CO2 of clean air, in ppm.
CLEAN_AIR_PPM = 400.0


def history_readings(valid: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """One reading per history entry; with ``devices`` (column ``device_id``) only of those devices."""
    rows = valid if devices is None else valid.join(devices.select("device_id"), "device_id", "left_semi")
    return readings_of(rows.select("device_id", "ts", "payload_kind", F.col("payload_key").alias("payload")).distinct())


def calibrate_sensors(valid: DataFrame, devices: DataFrame, clean_share: int = 95) -> DataFrame:
    """Each gas sensor's own clean-air constant, and its mean CO2 with the common and with its own constant.

    A sensor's resistance is highest in clean air. ``clean_rs`` is the smallest of the
    device's resistances that at least ``clean_share`` percent of them don't exceed,
    so a few spikes don't count as air. ``r0`` makes the curve give 400 ppm there.
    """
    known = devices.select(F.col("id").alias("device_id"))
    used = history_readings(valid, known).where(finite(F.col("mq_rs")) & (F.col("mq_rs") > 0)).select("device_id", "mq_rs")
    placed = number_within_groups(used, ["device_id"], ["mq_rs"])
    sizes = placed.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    at = F.floor((F.col("readings") * clean_share + 99) / 100)
    ratio = 10 ** (config.CO2_LOG_B + config.CO2_LOG_A * math.log10(CLEAN_AIR_PPM))
    own = placed.join(sizes, "device_id").where(F.col("position") == at).select(
        "device_id", "readings", F.col("mq_rs").alias("clean_rs"), (F.col("mq_rs") / ratio).alias("r0"))
    return placed.join(own, "device_id").groupBy("device_id", "readings", "clean_rs", "r0").agg(
        F.avg(co2_log(F.col("mq_rs"))).alias("avg_co2_default"),
        F.avg(co2_log(F.col("mq_rs"), F.col("r0"))).alias("avg_co2_calibrated"))


def command_effect(accepted: DataFrame, valid: DataFrame, span_seconds: int = 1800) -> DataFrame:
    """Mean conditions of a device in the ``span_seconds`` before and after each command it accepted.

    ``accepted`` has command_id, device_id, command and issued_at. Readings are first
    summed up per device and second. Then a command meets only the stretches of
    ``span_seconds`` that its two spans touch, so the work grows with the commands, not
    with the readings of a device times its commands.
    """
    measures = {"temperature": "temperature", "humidity": "humidity", "co2": "co2_ppm"}
    usable = {name: F.when(finite(F.col(c)), F.col(c)) for name, c in measures.items()}
    seconds = history_readings(valid, accepted.select("device_id")).groupBy("device_id", "ts").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(f"sum_{m}") for m, v in usable.items()],
        *[F.count(v).alias(f"n_{m}") for m, v in usable.items()])

    def stretch(micros: Column) -> Column:
        return F.floor(micros / (span_seconds * 1_000_000))

    issued = F.unix_micros("issued_at")
    near = F.sequence(stretch(issued) - 1, stretch(issued) + 1)
    asked = accepted.select("command_id", "device_id", "issued_at", F.explode(near).alias("stretch"))
    met = asked.join(seconds.withColumn("stretch", stretch(F.unix_micros("ts"))), ["device_id", "stretch"])
    past = F.unix_micros("ts") - issued
    sides = {"before": (past >= -span_seconds * 1_000_000) & (past < 0), "after": (past >= 0) & (past < span_seconds * 1_000_000)}
    sums = met.groupBy("command_id").agg(
        *[F.sum(F.when(inside, F.col("n"))).alias(f"readings_{side}") for side, inside in sides.items()],
        *[F.try_divide(F.sum(F.when(inside, F.col(f"sum_{m}"))), F.sum(F.when(inside, F.col(f"n_{m}")))).alias(f"{m}_{side}")
          for m in measures for side, inside in sides.items()])
    return accepted.join(sums, "command_id", "left").select(
        "command_id", "device_id", "command", "issued_at",
        *[F.coalesce(f"readings_{side}", F.lit(0)).alias(f"readings_{side}") for side in sides],
        *[f"{m}_{side}" for m in measures for side in sides])


def limit_forecast(valid: DataFrame, devices: DataFrame, silos: DataFrame, as_of: dt.datetime,
                   trend_seconds: int = 3600, horizon_hours: float = 24.0) -> DataFrame:
    """Hours until a device's temperature or humidity reaches its silo's maximum if its trend goes on.

    The trend is the least-squares line through the readings of the last ``trend_seconds``.
    0 hours: the trend is there already. Null: it takes longer than ``horizon_hours``, or forever.
    """
    now = _ts_literal(as_of)
    recent = valid.where((F.col("ts") > now - F.make_dt_interval(secs=F.lit(trend_seconds))) & (F.col("ts") <= now))
    # Hours from now: the line's value at 0 is the trend's value now, and the sums stay small.
    hours = (F.unix_micros("ts") - F.unix_micros(now)) / 3.6e9
    readings = history_readings(recent, device_silos(devices)).withColumn("x", hours)
    fits = []
    for kind in ("temperature", "humidity"):
        y = F.when(finite(F.col(kind)), F.col(kind))
        x = F.when(y.isNotNull(), F.col("x"))
        fits.append(F.struct(
            F.lit(kind).alias("type"), F.count(y).alias("readings"), F.min(x).alias("first"), F.max(x).alias("last"),
            F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"), F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"),
        ).alias(kind))
    lines = readings.groupBy("device_id").agg(*fits).select("device_id", F.inline(F.array("temperature", "humidity"))) \
        .where(F.col("first") < F.col("last"))
    slope = F.col("sxy") / F.col("sxx")
    limits = silo_limits(silos).select("silo_id", F.inline(F.array(
        F.struct(F.lit("temperature").alias("type"), F.col("temp_limit").alias("limit_value")),
        F.struct(F.lit("humidity").alias("type"), F.col("hum_limit").alias("limit_value")))))
    found = assign_silo(lines, devices).join(limits.where(~F.isnan("limit_value") & (F.col("limit_value") != 0)), ["silo_id", "type"]) \
        .withColumns({"slope": slope, "value_now": F.col("mean_y") - slope * F.col("mean_x")})
    ahead = F.when(F.col("slope") > 0, (F.col("limit_value") - F.col("value_now")) / F.col("slope"))
    return found.select(
        "device_id", "type", "silo_id", "readings", "value_now", "limit_value",
        F.when(F.col("value_now") >= F.col("limit_value"), 0.0).when(ahead <= horizon_hours, ahead).alias("hours_to_limit"))


def silo_blackouts(valid: DataFrame, devices: DataFrame, silos: DataFrame, start: dt.datetime, end: dt.datetime,
                   width_seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Unbroken runs of windows from ``start`` to ``end`` without a usable reading from any device of a silo in use.

    ``start`` and ``end`` lie on window borders. Readings are reduced to the latest one
    per silo and window first, so only a silo's windows are put in order.
    """
    width = F.make_dt_interval(secs=F.lit(width_seconds))
    first, last = _ts_literal(start), _ts_literal(end)
    usable = finite(F.col("temperature")) | finite(F.col("humidity"))
    heard = assign_silo(readings_of(valid.where(F.col("ts") < last).select("device_id", "ts", "payload_kind", "payload")), devices).where(usable)
    # Whatever came before the start counts as one window right before it.
    window = F.greatest(window_start(F.col("ts"), width_seconds), first - width)
    in_use = silos.where("in_use").select(F.col("id").alias("silo_id"), F.col("name").alias("silo_name"), "company_id")
    borders = in_use.select("silo_id", F.explode(F.array(first - width, last)).alias("window"), F.lit(None).cast("timestamp").alias("ts"))
    windows = heard.select("silo_id", window.alias("window"), "ts").unionByName(borders) \
        .groupBy("silo_id", "window").agg(F.max("ts").alias("heard_at"))
    by_time = Window.partitionBy("silo_id").orderBy("window")
    gaps = windows.select(
        "silo_id", (F.col("window") + width).alias("started_at"), F.lead("window").over(by_time).alias("ended_at"),
        F.max("heard_at").over(by_time).alias("last_reading_at")).where(F.col("started_at") < F.col("ended_at"))
    mapped = device_silos(devices).groupBy("silo_id").agg(F.count(F.lit(1)).alias("devices"))
    length = (F.unix_seconds("ended_at") - F.unix_seconds("started_at")) / width_seconds
    return gaps.join(in_use, "silo_id").join(mapped, "silo_id", "left").select(
        "silo_id", "silo_name", "company_id", "started_at", "ended_at", length.cast("long").alias("windows"),
        F.coalesce("devices", F.lit(0)).alias("devices"), "last_reading_at")
