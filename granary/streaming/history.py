"""The consumer job as a stream: envelope log in, history, last state and quarantine out.

Each micro-batch is decoded once and written with key-based appends, so a
batch replayed after a failure, or records delivered twice, add nothing. The
stream's checkpoint records the source progress; the tables hold the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from granary import config
from granary.operators import history as H
from granary.operators import ingest
from granary.sources import sinks

ENTRY_KEY = ["device_id", "ts", "payload_kind", "payload_key"]


def _append_entries(entries: DataFrame, path: str) -> None:
    """Append entries not stored yet, comparing only against the hour partitions they touch."""
    spark = entries.sparkSession
    hours = [r[0] for r in entries.select("hour").distinct().collect()]
    if not hours:
        return
    stored = sinks.read_if_exists(spark, path, entries.schema)
    fresh = entries
    if stored is not None:
        keys = stored.where(F.col("hour").isin(hours)).select(*ENTRY_KEY)
        fresh = entries.join(keys, ENTRY_KEY, "left_anti")
    fresh.write.mode("append").partitionBy("hour").parquet(path)


def offset_runs(records: DataFrame) -> DataFrame:
    """Runs of consecutive offsets per topic, partition and broker hour: a row per run, not per record."""
    log = ["broker_hour", "topic", "partition"]
    place = F.row_number().over(Window.partitionBy(*log).orderBy("offset"))
    runs = records.select(*log, "offset").distinct().withColumn("run", F.col("offset") - place)
    return runs.groupBy(*log, "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("run")


def not_delivered(records: DataFrame, memory: str, batch_id: int) -> DataFrame:
    """``records`` in none of the runs that other batches left in ``memory``. Only the hours that they touch are looked up."""
    delivered = sinks.read_if_exists(records.sparkSession, memory)
    if delivered is None:
        return records
    hours = [r[0] for r in records.select("broker_hour").distinct().collect()]
    runs = delivered.where((F.col("batch_id") != batch_id) & F.col("broker_hour").isin(hours)).alias("d")
    same = [F.col(f"r.{c}") == F.col(f"d.{c}") for c in ("broker_hour", "topic", "partition")]
    return records.alias("r").join(runs, [*same, F.col("r.offset").between(F.col("d.first"), F.col("d.last"))], "left_anti")


def process_batch(batch: DataFrame, batch_id: int, out: str, as_of=None,
                  keep_seconds: int = config.RETENTION_SECONDS) -> None:
    """Ingest one micro-batch of landed envelope records into the tables under ``out``.

    Record counts and the offsets of all records go to folders of this batch, counts
    first, and records are only compared with those of other batches. So a batch
    that is repeated after a stop at any point leaves the same tables.
    """
    classified = ingest.distinct_decoded(ingest.classify_records(batch)) \
        .withColumn("broker_hour", H.hour_of(F.col("broker_ts"))).persist()
    try:
        # A replayed record carries its broker time, so only the hours it touches are compared.
        rejected = classified.where(F.col("reason").isNotNull()).select(
            "broker_hour", "topic", "partition", "offset", "reason", "value", "broker_ts")
        sinks.append_new_keys(rejected, f"{out}/quarantine", ["broker_hour", "topic", "partition", "offset"],
                              partition_by=["broker_hour"])

        valid = classified.where(F.col("reason").isNull()).select(
            "topic", "partition", "offset", "device_id", "ts", "payload", "payload_kind", "payload_key", "broker_ts",
            "broker_hour")
        # Records not seen before; replays of a record count once.
        seen = not_delivered(valid.select("broker_hour", "topic", "partition", "offset", "device_id"), f"{out}/records", batch_id)
        fresh_counts = seen.groupBy("device_id").agg(F.count(F.lit(1)).alias("new_records"))
        winners = H.last_state(valid).drop("records").join(fresh_counts, "device_id", "left") \
            .withColumn("new_records", F.coalesce("new_records", F.lit(0)))
        sinks.write_batch(winners, f"{out}/last_state", batch_id)
        sinks.write_batch(offset_runs(classified), f"{out}/records", batch_id, partition_by=["broker_hour"])

        entries = valid.groupBy(*ENTRY_KEY).agg(
            F.min("payload").alias("payload"), F.min("broker_ts").alias("first_broker_ts"))
        if as_of is not None:
            entries = H.apply_retention(entries, as_of, keep_seconds)
        _append_entries(entries.withColumn("hour", H.hour_of(F.col("ts"))), f"{out}/history")
    finally:
        classified.unpersist()


def start(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, as_of=None,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream over ``source`` (the envelope log read as a stream)."""
    writer = source.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out, as_of)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def history(spark: SparkSession, out: str, as_of=None, keep_seconds: int = config.RETENTION_SECONDS) -> DataFrame:
    """The stored history, trimmed to the retention window when ``as_of`` is given."""
    stored = spark.read.parquet(f"{out}/history")
    return stored if as_of is None else H.apply_retention(stored, as_of, keep_seconds)


def last_state(spark: SparkSession, out: str) -> DataFrame:
    """Fold the per-batch winners into one row per device: latest arrival, records summed."""
    log = spark.read.parquet(f"{out}/last_state").drop("batch_id")
    w = F.max_by(F.struct(*[c for c in log.columns if c != "new_records"]),
                 F.struct("broker_ts", "offset", "partition"))
    return log.groupBy("device_id").agg(w.alias("_w"), F.sum("new_records").alias("records")) \
        .select("_w.*", "records")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").drop("broker_hour")
