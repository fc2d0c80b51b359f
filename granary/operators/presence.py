"""Device presence from hello heartbeats, the API's offline sweep, and command gating.

Two definitions coexist, as in the deployed system: the bridge counts any
device whose last hello is under 150 s old as online, while the API tracks
only registered devices and sweeps them offline after more than 60 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.operators.asof import latest_at_or_before, sessions
from granary.operators.history import _ts_literal


def _micros_between(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def latest_hellos(hellos: DataFrame, as_of) -> DataFrame:
    """(device_id, last_seen): each device's latest hello at or before ``as_of``."""
    return hellos.where(F.col("ts") <= _ts_literal(as_of)).groupBy("device_id").agg(F.max("ts").alias("last_seen"))


def online_devices(hellos: DataFrame, as_of, timeout_seconds: int = config.BRIDGE_PRESENCE_TIMEOUT_SECONDS) -> DataFrame:
    """Devices whose latest hello is less than ``timeout`` old at ``as_of``, with the online count.

    The count is a one-row aggregate joined back on a constant key, so no
    window over the whole result is needed.
    """
    last = latest_hellos(hellos, as_of)
    online = last.where(_micros_between(_ts_literal(as_of), F.col("last_seen")) < F.lit(timeout_seconds * 1_000_000))
    total = online.agg(F.count(F.lit(1)).alias("online_count")).withColumn("_one", F.lit(1))
    return online.withColumn("_one", F.lit(1)).join(total, "_one", "inner").select(
        "device_id", "last_seen", "online_count")


def online_by_silo(devices: DataFrame, silos: DataFrame) -> DataFrame:
    """Per silo: number and sorted ids of its devices marked online; zero and empty when none."""
    online = devices.where(F.col("is_online") & F.col("silo_id").isNotNull()).groupBy("silo_id").agg(
        F.count(F.lit(1)).alias("online_count"), F.sort_array(F.collect_list("id")).alias("online_devices"))
    ids = silos.select(F.col("id").alias("silo_id")).where(F.col("silo_id").isNotNull()).distinct()
    return ids.join(online, "silo_id", "left").select(
        "silo_id", F.coalesce("online_count", F.lit(0).cast("long")).alias("online_count"),
        F.coalesce("online_devices", F.array().cast("array<string>")).alias("online_devices"))


def apply_heartbeats(devices: DataFrame, hellos: DataFrame, as_of) -> DataFrame:
    """New device snapshot: registered devices with a hello up to ``as_of`` are online, last seen then.

    Hellos of unregistered devices are ignored; devices without hellos keep their values.
    """
    last = latest_hellos(hellos, as_of).withColumnRenamed("device_id", "id")
    joined = devices.join(last, "id", "left")
    seen = F.col("last_seen").isNotNull()
    return joined.select(
        "id", "silo_id", "name",
        F.when(seen, F.lit(True)).otherwise(F.col("is_online")).alias("is_online"),
        F.when(seen, F.col("last_seen")).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
        "created_at",
        F.when(seen, F.col("last_seen")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def mark_offline(devices: DataFrame, as_of, timeout_seconds: int = config.API_PRESENCE_TIMEOUT_SECONDS) -> DataFrame:
    """Sweep: online devices last seen more than ``timeout`` before ``as_of`` go offline.

    Exactly ``timeout`` old stays online; a null last-seen is left alone. Adds ``changed``.
    """
    stale = (
        F.col("is_online")
        & F.col("last_seen_at").isNotNull()
        & (F.col("last_seen_at") < _ts_literal(as_of) - F.make_dt_interval(secs=F.lit(timeout_seconds)))
    )
    flagged = devices.withColumn("changed", F.coalesce(stale, F.lit(False)))
    return flagged.withColumn("is_online", F.when(F.col("changed"), F.lit(False)).otherwise(F.col("is_online")))


def online_sessions(hellos: DataFrame, timeout_seconds: int = config.BRIDGE_PRESENCE_TIMEOUT_SECONDS) -> DataFrame:
    """Spans during which each device counted as online under the hello timeout.

    A span starts at a device's first hello and again whenever the gap since
    the previous hello is the timeout or more. span_end = last hello + timeout.
    """
    tagged = sessions(hellos.select("device_id", "ts"), "device_id", "ts", timeout_seconds)
    spans = tagged.groupBy("device_id", "span_start").agg(
        F.max("ts").alias("last_hello"), F.count(F.lit(1)).alias("hellos"))
    return spans.select(
        "device_id", "span_start", "last_hello",
        (F.col("last_hello") + F.make_dt_interval(secs=F.lit(timeout_seconds))).alias("span_end"), "hellos")


def command_outbox(commands: DataFrame, hellos: DataFrame,
                   timeout_seconds: int = config.BRIDGE_PRESENCE_TIMEOUT_SECONDS) -> DataFrame:
    """Commands accepted only for devices online when issued, addressed to 'devices/{id}/commands'."""
    looked = latest_at_or_before(commands, hellos, "device_id", "issued_at", "ts", "last_hello")
    accepted = F.coalesce(
        _micros_between(F.col("issued_at"), F.col("last_hello")) < F.lit(timeout_seconds * 1_000_000), F.lit(False))
    return looked.select(
        "command_id", "device_id", "last_hello", accepted.alias("accepted"),
        F.when(accepted, F.concat(F.lit("devices/"), F.col("device_id"), F.lit("/commands"))).alias("topic"),
        F.col("command").alias("payload"),
    )


def command_outbox_ungated(commands: DataFrame) -> DataFrame:
    """Every command addressed to its device's command topic, without a presence check."""
    return commands.select(
        "command_id", F.concat(F.lit("devices/"), F.col("device_id"), F.lit("/commands")).alias("topic"),
        F.col("command").alias("payload"), "issued_at")


# Restatements in DuckDB SQL over the same tables, at the same fixed times, used to test them.
ONLINE_BY_SILO_SQL = """
SELECT s.id AS silo_id, count(d.id) AS online_count,
       coalesce(list_sort(list(d.id) FILTER (WHERE d.id IS NOT NULL)), []::VARCHAR[]) AS online_devices
FROM (SELECT DISTINCT id FROM silos WHERE id IS NOT NULL) s
LEFT JOIN devices d ON d.silo_id = s.id AND d.is_online
GROUP BY s.id
"""

COMMAND_OUTBOX_UNGATED_SQL = """
SELECT command_id, 'devices/' || device_id || '/commands' AS topic, command AS payload, issued_at
FROM commands
"""

MARK_OFFLINE_SQL = """
SELECT id,
       CASE WHEN is_online AND last_seen_at < TIMESTAMPTZ '2026-03-02 06:00:00+00' - INTERVAL 60 SECOND
            THEN false ELSE is_online END AS is_online,
       last_seen_at,
       coalesce(is_online AND last_seen_at < TIMESTAMPTZ '2026-03-02 06:00:00+00' - INTERVAL 60 SECOND, false)
           AS changed
FROM devices
"""

HELLOS_SQL = """
SELECT DISTINCT seq, string_split(topic, '/')[2] AS device_id, received_at AS ts
FROM device_messages
WHERE len(string_split(topic, '/')) >= 3 AND string_split(topic, '/')[3] = 'hello'
"""

ONLINE_DEVICES_SQL = f"""
WITH h AS ({HELLOS_SQL}),
last AS (
    SELECT device_id, max(ts) AS last_seen FROM h
    WHERE ts <= TIMESTAMPTZ '2026-03-02 10:00:00+00' GROUP BY device_id),
online AS (
    SELECT * FROM last
    WHERE epoch_us(TIMESTAMPTZ '2026-03-02 10:00:00+00') - epoch_us(last_seen) < 150000000)
SELECT device_id, last_seen, (SELECT count(*) FROM online) AS online_count FROM online
"""

APPLY_HEARTBEATS_SQL = f"""
WITH h AS ({HELLOS_SQL}),
last AS (
    SELECT device_id, max(ts) AS last_seen FROM h
    WHERE ts <= TIMESTAMPTZ '2026-03-02 10:00:00+00' GROUP BY device_id)
SELECT d.id, d.silo_id, d.name,
       CASE WHEN l.last_seen IS NOT NULL THEN true ELSE d.is_online END AS is_online,
       coalesce(l.last_seen, d.last_seen_at) AS last_seen_at,
       coalesce(l.last_seen, d.updated_at) AS updated_at
FROM devices d LEFT JOIN last l ON l.device_id = d.id
"""
