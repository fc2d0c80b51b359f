"""As-of lookups and sessions per key that do not put a whole key in one task.

A window ``partitionBy(device)`` running over all of a device's events sends
every event of that device to one task. Here events are also split by a time
bucket: the window runs per (key, bucket), and an event whose match lies in
an earlier bucket takes it from a small per-(key, bucket) summary table,
which is the only thing windowed per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def latest_at_or_before(probes: DataFrame, events: DataFrame, key: str, probe_ts: str, event_ts: str,
                        out: str, strict: bool = False, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out`` = the latest ``events.event_ts`` with the same key at or before ``probes.probe_ts``.

    With ``strict`` the event must be strictly earlier. Probes without such an
    event (or with a null key or time) get null. Every probe row is kept.
    """
    row_type = probes.select(F.struct(*probes.columns).alias("_row")).schema["_row"].dataType
    # At equal times events sort before probes when inclusive, after them when strict.
    probe_order, event_order = (0, 1) if strict else (1, 0)
    p_rows = probes.select(F.col(key).alias("_k"), F.col(probe_ts).alias("_t"), F.lit(probe_order).alias("_o"),
                           F.struct(*probes.columns).alias("_row"), F.lit(None).cast("timestamp").alias("_e"))
    e_rows = events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull()).select(
        F.col(key).alias("_k"), F.col(event_ts).alias("_t"), F.lit(event_order).alias("_o"),
        F.lit(None).cast(row_type).alias("_row"), F.col(event_ts).alias("_e"))
    both = p_rows.unionByName(e_rows).withColumn("_b", _bucket(F.col("_t"), bucket_seconds))

    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_o").rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_local", F.max("_e").over(in_bucket)).where(F.col("_row").isNotNull())

    per_bucket = e_rows.withColumn("_b", _bucket(F.col("_t"), bucket_seconds)).groupBy("_k", "_b") \
        .agg(F.max("_e").alias("_bmax"))
    # A probe whose bucket has no earlier event takes the latest event of earlier buckets.
    probe_buckets = local.select("_k", "_b").distinct()
    all_buckets = probe_buckets.join(per_bucket, ["_k", "_b"], "full")
    upto = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = all_buckets.withColumn("_prior", F.max("_bmax").over(upto)).select("_k", "_b", "_prior")

    valid_probe = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    matched = local.join(carry, ["_k", "_b"], "left")
    value = F.when(valid_probe, F.coalesce("_local", "_prior"))
    return matched.select("_row.*", value.alias(out))


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int,
             bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Split each key's events into spans: a new span starts when the gap since the previous
    event is ``gap_seconds`` or more. Adds ``span_start`` to every event."""
    prev = latest_at_or_before(events, events, key, ts, ts, "_prev", strict=True, bucket_seconds=bucket_seconds)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev"))
    starts = prev.where(F.col("_prev").isNull() | (gap >= F.lit(gap_seconds * 1_000_000))) \
        .select(key, F.col(ts).alias("_start")).distinct()
    return latest_at_or_before(prev.drop("_prev"), starts, key, ts, "_start", "span_start",
                               bucket_seconds=bucket_seconds)
