"""Typed sensor readings from payloads, and their device, silo and limits.

A payload is an object, or (older bridge) a string holding one. Each of
temperature, humidity and mq_rs becomes a double when it is a JSON number or
a string holding a decimal number, and null otherwise; CO2 is always
recomputed from the gas-sensor resistance, never taken from the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.functions import json as J
from granary.functions.numeric import co2_log, co2_power

READING_FIELDS = ["temperature", "humidity", "mq_rs"]


def _object_text() -> F.Column:
    """The payload's JSON object text, or '{}' when the payload is not an object."""
    payload, kind = F.col("payload"), F.col("payload_kind")
    as_string = F.when(J.is_json_object(payload), payload)
    as_json = F.when(J.first_char(payload) == "{", payload)
    return F.coalesce(F.when(kind == "string", as_string).otherwise(as_json), F.lit("{}"))


def readings_of(rows: DataFrame, r0: float = config.CO2_LOG_R0) -> DataFrame:
    """Add temperature, humidity, mq_rs and co2_ppm (log-log curve) parsed from payload/payload_kind."""
    fields = J.read_fields_as_text(_object_text(), READING_FIELDS)
    parsed = rows.withColumn("_f", fields)
    out = parsed.select(
        "*",
        J.captured_number(F.col("_f.temperature")).alias("temperature"),
        J.captured_number(F.col("_f.humidity")).alias("humidity"),
        J.captured_number(F.col("_f.mq_rs")).alias("mq_rs"),
    ).drop("_f")
    return out.withColumn("co2_ppm", co2_log(F.col("mq_rs"), r0))


def extract_readings(valid: DataFrame) -> DataFrame:
    """One typed reading per valid record, all-null readings included."""
    return readings_of(valid).select(
        "topic", "partition", "offset", "device_id", "ts", "temperature", "humidity", "mq_rs", "co2_ppm")


def calibrate_co2_log(readings: DataFrame, r0: float = config.CO2_LOG_R0) -> DataFrame:
    """CO2 ppm from resistance with the analytics job's log-log curve."""
    return readings.select("topic", "partition", "offset", "mq_rs", co2_log(F.col("mq_rs"), r0).alias("co2_ppm"))


def calibrate_co2_power(readings: DataFrame, r0: float = config.CO2_POWER_R0) -> DataFrame:
    """CO2 ppm from resistance with the older bridge's power-law curve."""
    return readings.select("topic", "partition", "offset", "mq_rs", co2_power(F.col("mq_rs"), r0).alias("co2_ppm"))


def device_silos(devices: DataFrame) -> DataFrame:
    """Mapped devices as (device_id, silo_id), one row per device id.

    Ids are unique in a healthy table; should a snapshot repeat an id, the
    most recently updated row wins so that every reading maps to one silo.
    """
    mapped = devices.where(F.col("id").isNotNull() & F.col("silo_id").isNotNull())
    best = mapped.groupBy("id").agg(F.max_by("silo_id", F.struct("updated_at", "silo_id")).alias("silo_id"))
    return best.select(F.col("id").alias("device_id"), "silo_id")


def assign_silo(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Tag readings with their device's silo; readings of unmapped devices are skipped.

    Device ids match exactly (case and spaces matter). The device table is a
    dimension: Spark broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    return readings.join(device_silos(devices), "device_id", "inner")


def ready_silos(devices: DataFrame, silos: DataFrame) -> DataFrame:
    """Per silo that devices map to: device count and whether the silo record exists."""
    mapped = devices.where(F.col("silo_id").isNotNull()).groupBy("silo_id").agg(
        F.count(F.lit(1)).alias("devices"))
    known = silos.select(F.col("id").alias("silo_id")).where(F.col("silo_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    return mapped.join(known, "silo_id", "left").select(
        "silo_id", "devices", F.coalesce(F.col("_known"), F.lit(False)).alias("ready"))


def silo_limits(silos: DataFrame) -> DataFrame:
    """(silo_id, temp_limit, hum_limit), one row per silo id (latest update wins on a repeated id)."""
    best = silos.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("max_temperature", "max_humidity"), F.struct("updated_at", "max_temperature")).alias("_l"))
    return best.select(
        F.col("id").alias("silo_id"),
        F.col("_l.max_temperature").alias("temp_limit"),
        F.col("_l.max_humidity").alias("hum_limit"),
    )


def attach_limits(assigned: DataFrame, silos: DataFrame,
                  default_temp: float = config.DEFAULT_TEMP_LIMIT,
                  default_hum: float = config.DEFAULT_HUM_LIMIT) -> DataFrame:
    """Add the silo's maximum temperature and humidity as temp_limit and hum_limit.

    Null and zero limits stay as they are; the defaults apply only when the
    silo has no record at all.
    """
    limits = silo_limits(silos).withColumn("_found", F.lit(True))
    joined = assigned.join(limits, "silo_id", "left")
    found = F.col("_found").isNotNull()
    return joined.withColumn("temp_limit", F.when(found, F.col("temp_limit")).otherwise(F.lit(default_temp))) \
        .withColumn("hum_limit", F.when(found, F.col("hum_limit")).otherwise(F.lit(default_hum))) \
        .drop("_found")


# Restated in DuckDB SQL over the same tables, used to test it.
READY_SILOS_SQL = """
SELECT d.silo_id, count(*) AS devices, bool_or(s.id IS NOT NULL) AS ready
FROM devices d LEFT JOIN (SELECT DISTINCT id FROM silos) s ON s.id = d.silo_id
WHERE d.silo_id IS NOT NULL
GROUP BY d.silo_id
"""
