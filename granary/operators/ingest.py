"""Message routing, envelope building and envelope decoding.

These are the first jobs data meets: the MQTT bridge's routing and wrapping,
the older bridge's CO2 enrichment, and the consumer's decoding of the landed
envelope log into valid records and a quarantine of rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.functions import json as J
from granary.functions.numeric import co2_power


# ---------------------------------------------------------------- routing

def topic_parts(topic: Column) -> tuple[Column, Column, Column]:
    parts = F.split(topic, "/", -1)
    n = F.size(parts)
    device = F.get(parts, 1)
    kind = F.when(n >= 3, F.get(parts, 2)).otherwise(F.lit(""))
    return n, device, kind


def route_messages(messages: DataFrame) -> DataFrame:
    """Split raw device messages into data and hello kinds by topic.

    The device is topic segment 2 (possibly empty) and the kind segment 3
    ('' with only two segments); later segments are ignored. Only kinds
    exactly 'data' and 'hello' are kept; topics with fewer than two segments
    are ignored. Routing never looks at the payload. Landed copies of one
    message (same ``seq``) are collapsed.
    """
    n, device, kind = topic_parts(F.col("topic"))
    return (
        messages.dropDuplicates(["seq"])
        .select(
            "seq",
            device.alias("device_id"),
            kind.alias("kind"),
            "received_at",
            "payload",
            n.alias("_n"),
        )
        .where((F.col("_n") >= 2) & F.col("kind").isin("data", "hello"))
        .drop("_n")
    )


def hellos(messages: DataFrame) -> DataFrame:
    """Hello heartbeats as (device_id, ts, seq)."""
    return (
        route_messages(messages)
        .where(F.col("kind") == "hello")
        .select("device_id", F.col("received_at").alias("ts"), "seq")
    )


def _epoch_seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def _utf8_text(b: Column) -> Column:
    return F.when(F.is_valid_utf8(b.cast("string")), b.cast("string"))


def bridge_envelopes(messages: DataFrame) -> DataFrame:
    """Envelopes the deployed bridge publishes for data messages, keyed by device.

    A payload must be strict UTF-8 and one JSON value of any type; other
    messages are dropped. The envelope carries the parsed payload itself and
    the arrival time in whole epoch seconds.
    """
    routed = route_messages(messages).where(F.col("kind") == "data")
    parsed = routed.select(
        "seq", "device_id", _utf8_text(F.col("payload")).alias("_text"),
        _epoch_seconds(F.col("received_at")).alias("timestamp"),
    ).where(J.is_json_value(F.col("_text")))
    out = parsed.select("seq", "device_id", J.value_text(F.col("_text")).alias("payload"), "timestamp")
    value = F.concat(
        F.lit('{"device_id": '), J.string_literal(F.col("device_id")),
        F.lit(', "payload": '), F.col("payload"),
        F.lit(', "timestamp": '), F.col("timestamp").cast("string"), F.lit("}"),
    )
    return out.select(
        "seq", F.col("device_id").alias("key"), "device_id", "payload", "timestamp", value.alias("value"),
    )


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: non-zero number, NaN, non-empty string, true,
    non-empty array or object."""
    t = J.variant_type(v)
    s = F.try_variant_get(v, "$", "string")
    text = J.as_json_text(v)
    return (
        F.when(v.isNull(), F.lit(False))
        .when((t == "STRING") & s.startswith(J.NON_FINITE_MARK), F.lit(True))
        .when(J.is_number(v), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(s) > 0)
        .when(t.startswith("ARRAY"), text != "[]")
        .when(t.startswith("OBJECT"), text != "{}")
        .otherwise(F.lit(False))
    )


def legacy_bridge_envelopes(messages: DataFrame, r0: float = config.CO2_POWER_R0) -> DataFrame:
    """Envelopes of the older bridge: CO2-enriched payloads sent as JSON strings, unkeyed.

    A payload must be strict UTF-8 JSON whose top level is an object. When its
    mq_rs is truthy, key co2_ppm is set, replacing any earlier value: the
    power-law ppm for a positive number, NaN for NaN, else null. All other
    keys are kept.
    """
    routed = route_messages(messages).where(F.col("kind") == "data")
    base = routed.select(
        "seq", "device_id", _utf8_text(F.col("payload")).alias("_text"),
        _epoch_seconds(F.col("received_at")).alias("timestamp"),
    ).where(J.is_json_object(F.col("_text")))
    v = J.typed_json(F.col("_text"))
    obj_text = J.value_text(F.col("_text"))
    mq = J.field(v, "mq_rs")
    mq_num = F.try_variant_get(mq, "$", "double")
    mq_s = F.try_variant_get(mq, "$", "string")
    is_str = J.variant_type(mq) == "STRING"
    ppm = (
        F.when(is_str & (mq_s == F.lit(J.NON_FINITE_MARK + "NaN")), F.lit("NaN"))
        .when(is_str & (mq_s == F.lit(J.NON_FINITE_MARK + "Infinity")),
              co2_power(F.lit(float("inf")), r0).cast("string"))
        .when(J.is_number(mq) & (mq_num > 0), co2_power(mq_num, r0).cast("string"))
        .otherwise(F.lit("null"))
    )
    # Payloads that don't name the key yet only get it appended.
    body = F.regexp_replace(obj_text, r"\}\s*$", "")
    joiner = F.when(F.trim(body) == "{", F.lit("")).otherwise(F.lit(","))
    enriched = F.when(F.contains(obj_text, F.lit('"co2_ppm"')), J.edit_object(obj_text, ["co2_ppm"], {"co2_ppm": ppm})) \
        .otherwise(F.concat(body, joiner, F.lit('"co2_ppm":'), ppm, F.lit("}")))
    payload = F.when(_truthy(mq), enriched).otherwise(obj_text)
    out = base.select("seq", "device_id", payload.alias("payload"), "timestamp")
    value = F.to_json(F.struct("device_id", "payload", "timestamp"))
    return out.select("seq", "device_id", "payload", "timestamp", value.alias("value"))


# ---------------------------------------------------------------- decoding


#: What decoding adds to a record.
DECODED = ("device_id", "ts", "payload", "payload_kind", "payload_key")


def classify_records(records: DataFrame, keep_value: bool = True, fields: Sequence[str] = DECODED) -> DataFrame:
    """Decode every record, adding a ``reason`` (null when valid) and the decoded fields.

    Valid records are UTF-8 text holding one JSON object. The device is the
    envelope's device_id when it is a string, else 'unknown'; the time is its
    numeric timestamp in whole epoch seconds, else the broker time cut to the
    second; the payload is kept as its string, or as JSON text for any other
    value, and '{}' when missing.

    Two helper columns make payloads comparable: ``payload_kind`` ('string' or
    'json') keeps string and object payloads apart, and ``payload_key`` is a
    canonical text (sorted keys, normalised numbers) under which parsed-equal
    JSON payloads coincide. ``payload`` itself keeps the number text and key
    order of the record. ``fields`` names the decoded columns that the caller needs;
    the others are not computed.
    """
    text = _utf8_text(F.col("value"))
    staged = records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "value", text.alias("_text"),
    ).withColumn("_m", J.mark_non_finite(F.col("_text")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("_text").isNull(), F.lit("not_utf8"))
        .when(~J.is_json_value(F.col("_text"), F.col("_m")), F.lit("not_json"))
        .when(J.first_char(F.col("_text")) != "{", F.lit("not_object"))
    )
    staged = staged.withColumn("reason", reason)

    valid = F.col("reason").isNull()
    v, dev, ts_v, pay = F.col("_v"), F.col("_dev"), F.col("_ts"), F.col("_pay")
    # Values that are used more than once get a column of their own: inside conditions they would be computed at every use.
    # Where the variant has all that is asked for, the envelope is not read a second time.
    captures = valid if {"payload", "payload_key"} & set(fields) else valid & v.isNull()
    parsed = staged.withColumn("_v", F.when(valid, F.try_parse_json(F.col("_m")))).select(
        "*",
        F.when(captures, F.from_json(F.col("_m"), "device_id string, payload string, timestamp string",
                                  {"allowSingleQuotes": "false"})).alias("_c"),
    ).select("*", *[J.field(v, name).alias(column) for name, column in (("device_id", "_dev"), ("timestamp", "_ts"), ("payload", "_pay"))]) \
        .withColumn("_num", F.when(J.is_number(ts_v), F.try_variant_get(ts_v, "$", "double")))
    captured = F.col("_c.payload")
    # The variant tells an absent payload (SQL null) from a JSON null; without
    # a variant (repeated keys) a missing capture counts as absent.
    has_payload = F.when(v.isNotNull(), pay.isNotNull()).otherwise(captured.isNotNull())

    envelope_secs = F.when(F.col("_num") >= 0, F.floor("_num")).otherwise(F.ceil("_num")).cast("long")
    broker_secs = _epoch_seconds(F.col("broker_ts"))
    # Repeated keys defeat the variant parser; such envelopes use Jackson's
    # reading, where the last value of a key wins.
    fb_ts = F.col("_c.timestamp")
    fb_secs = F.when(fb_ts.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"), fb_ts.try_cast("double").cast("long"))

    device_id = F.when(
        v.isNotNull(),
        F.when(J.is_string(dev), F.try_variant_get(dev, "$", "string")).otherwise(F.lit("unknown")),
    ).otherwise(F.coalesce(F.col("_c.device_id"), F.lit("unknown")))
    sent = F.when(v.isNotNull(), envelope_secs).otherwise(fb_secs)
    parsed = parsed.select("*", sent.alias("_sent"), (v.isNotNull() & pay.isNotNull() & J.is_string(pay)).alias("_is_text"))
    # A time outside the years 1 to 9999 can't be stored; the record then counts at its broker time.
    secs = F.when(F.col("_sent").between(-62135596800, 253402300799), F.col("_sent")).otherwise(broker_secs)
    is_str_payload = F.coalesce("_is_text", F.lit(False))
    payload = (
        F.when(~has_payload, F.lit("{}"))
        .when(captured.isNull(), F.lit("null"))
        .when(is_str_payload, captured)
        .otherwise(J.restore_non_finite(captured, captured))
    )
    payload_key = (
        F.when(is_str_payload | v.isNull() | pay.isNull(), payload)
        .otherwise(J.as_json_text(pay, captured))
    )
    raw = ["value"] if keep_value else []
    columns = {
        "device_id": device_id, "ts": F.timestamp_seconds(secs), "payload": payload,
        "payload_kind": F.when(is_str_payload, F.lit("string")).otherwise(F.lit("json")), "payload_key": payload_key,
    }
    decoded = parsed.select(
        "topic", "partition", "offset", "reason", *raw, "broker_ts",
        *[F.when(valid, columns[name]).alias(name) for name in fields])
    return decoded_once(decoded)


def decoded_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so decoding runs once per record.

    Filters on decoded columns (validity, or the not-null key a join adds)
    would otherwise be rewritten in terms of the decoding expressions and
    pushed below them, evaluating the JSON parsing a second time. Columns
    produced by a generator are computed once and cannot be pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def valid_records(envelope_log: DataFrame) -> DataFrame:
    """Valid decoded records, landed copies not yet collapsed.

    For jobs that collapse records anyway (history entries, window
    statistics), skipping the per-record dedupe saves a shuffle; copies of a
    record are identical and collapse with its entry.
    """
    # The raw bytes are only needed for quarantine, so they are not carried.
    return classify_records(envelope_log, keep_value=False).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "device_id", "ts", "payload", "payload_kind", "payload_key", "broker_ts")


def distinct_decoded(classified: DataFrame) -> DataFrame:
    """One row per landed record, deduplicated on decoded columns rather than raw bytes."""
    return classified.dropDuplicates(["topic", "partition", "offset"])


def decode_envelopes(envelope_log: DataFrame) -> DataFrame:
    """Valid side of decoding: one row per distinct valid record.

    Columns: topic, partition, offset, device_id, ts, payload, payload_kind, payload_key, broker_ts.
    """
    return (
        distinct_decoded(valid_records(envelope_log))
    )


def envelope_rejects(envelope_log: DataFrame) -> DataFrame:
    """Quarantine side of decoding: one row per distinct record that cannot be decoded."""
    rejected = classify_records(envelope_log).where(F.col("reason").isNotNull()) \
        .select("topic", "partition", "offset", "reason", "value", "broker_ts")
    return rejected.dropDuplicates(["topic", "partition", "offset"])


def split_records(envelope_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of decoding from one classification pass: (valid, rejected)."""
    classified = classify_records(envelope_log)
    valid = distinct_decoded(classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "device_id", "ts", "payload", "payload_kind", "payload_key", "broker_ts"))
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value", "broker_ts").dropDuplicates(["topic", "partition", "offset"])
    return valid, rejected


# The routing restated in DuckDB SQL over the same tables, used to test it.
ROUTE_MESSAGES_SQL = """
SELECT DISTINCT seq, string_split(topic, '/')[2] AS device_id,
       CASE WHEN len(string_split(topic, '/')) >= 3 THEN string_split(topic, '/')[3] ELSE '' END AS kind,
       received_at, payload
FROM device_messages
WHERE len(string_split(topic, '/')) >= 2
  AND (CASE WHEN len(string_split(topic, '/')) >= 3 THEN string_split(topic, '/')[3] ELSE '' END) IN ('data', 'hello')
"""
