"""Per-device history: the time-series set, last state, retention and reads of it.

The consumer keeps each device's envelopes in a set ordered by time, so
identical envelopes collapse; these jobs rebuild that store from the valid
decoded records over all devices at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.functions import json as J
from granary.operators.ranking import number_within_groups, top_k_within_groups
from granary.operators.readings import readings_of


def _ts_literal(value: dt.datetime | str):
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


def dedup_history(valid: DataFrame) -> DataFrame:
    """Collapse identical envelopes into history entries.

    Records equal in device_id, ts and payload (parsed JSON for non-string
    payloads, exact text for strings) are one entry. Columns: device_id, ts,
    payload, payload_kind, copies, first_broker_ts. Map-side partial
    aggregation collapses retries before the shuffle, and the shuffle key
    includes ts and payload, so a chatty device spreads over many tasks.
    """
    return history_entries(valid).drop("payload_key")


def history_entries(valid: DataFrame) -> DataFrame:
    """History entries with the canonical ``payload_key`` that stores compare them by."""
    return valid.groupBy("device_id", "ts", "payload_kind", "payload_key").agg(
        F.min("payload").alias("payload"),
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_ts").alias("first_broker_ts"),
    )


def last_state(valid: DataFrame) -> DataFrame:
    """Latest payload and time per device: the record that arrived last wins.

    Arrival order is broker time, then offset, then partition; the winner's
    own timestamp may be older than another record's. ``records`` counts the
    device's distinct valid records.
    """
    winner = F.max(F.struct(
        F.col("broker_ts"), F.col("offset"), F.col("partition"),
        F.col("payload"), F.col("ts"), F.col("payload_kind"),
    ))
    return valid.groupBy("device_id").agg(winner.alias("_w"), F.count(F.lit(1)).alias("records")).select(
        "device_id",
        F.col("_w.payload").alias("payload"),
        F.col("_w.ts").alias("ts"),
        F.col("_w.broker_ts").alias("broker_ts"),
        "records",
        F.col("_w.payload_kind").alias("payload_kind"),
        F.col("_w.offset").alias("offset"),
        F.col("_w.partition").alias("partition"),
    )


def apply_retention(history: DataFrame, as_of, keep_seconds: int = config.RETENTION_SECONDS) -> DataFrame:
    """Keep entries with ts strictly after ``as_of - keep``, for every device; no upper bound."""
    cutoff = _ts_literal(as_of) - F.make_dt_interval(secs=F.lit(keep_seconds))
    return history.where(F.col("ts") > cutoff)


def scan_history(history: DataFrame, since) -> DataFrame:
    """Entries with ts at or after ``since``, all devices, no upper bound."""
    return history.where(F.col("ts") >= _ts_literal(since))


def hour_of(ts_col) -> F.Column:
    """The ts truncated to the hour, computed on epoch seconds so the session zone cannot shift it."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts_col) / 3600) * 3600)


def device_history(retained: DataFrame) -> DataFrame:
    """Each device's retained entries as ordered points: device_id, position, ts, value.

    Oldest first; ties by first arrival, then payload text.
    """
    numbered = number_within_groups(
        retained.select("device_id", "ts", "first_broker_ts", "payload"),
        ["device_id"], ["ts", "first_broker_ts", "payload"], "position")
    return numbered.select("device_id", "position", "ts", F.col("payload").alias("value"))


def chart_series(retained: DataFrame, n: int = 60) -> DataFrame:
    """The latest ``n`` readings per device with both temperature and humidity present.

    NaN counts as present. Columns: device_id, rank (1 = latest), t_ms, temperature, humidity.
    """
    readings = readings_of(retained).where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    top = top_k_within_groups(
        readings, ["device_id"],
        [F.col("ts").desc(), F.col("first_broker_ts").desc(), F.col("payload").desc()], n, "rank")
    return top.select(
        "device_id", F.col("rank").cast("int").alias("rank"),
        F.unix_millis("ts").alias("t_ms"), "temperature", "humidity",
    )


def unregistered_devices(valid: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices that send envelopes but have no device record (exact id match; 'unknown' included)."""
    known = devices.select(F.col("id").alias("device_id")).where(F.col("device_id").isNotNull())
    return (
        valid.join(known, "device_id", "left_anti")
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def device_feed(valid: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """Every valid record published on channel 'device-updates:{device_id}', retries included.

    ``valid`` holds decoded records with their raw ``value``; ``message`` is
    the envelope exactly as it arrived (as JSON text), before the consumer's
    defaults, which only decide the channel. With ``devices`` (column ``device_id``)
    only records of the listed devices are published; ids match exactly.
    """
    rows = valid if devices is None else valid.join(devices.select("device_id"), "device_id", "left_semi")
    message = J.value_text(F.col("value").cast("string"))
    return rows.select(
        "topic", "partition", "offset",
        F.concat(F.lit("device-updates:"), F.col("device_id")).alias("channel"),
        "device_id", "broker_ts", message.alias("message"),
    )
