"""Window summaries and alerts produced incrementally from the envelope stream.

Plan of the stream:

* decode each record (stateless) and watermark it on its envelope time with
  the lateness bound;
* drop duplicate history entries with Spark's stateful ``dropDuplicates``
  (state expires with the watermark, and entries behind it are dropped as late);
* per micro-batch, summarise every window that the watermark has closed,
  appending summaries and their alerts with key-based writes, and hand the
  entries of windows that are still open on to the next batch.

Each window is emitted once, after it closes, and its entries are let go then:
what is stored covers the lateness bound, however long the stream runs.
``close_open_windows`` ends a finite run by emitting the windows still open
when the input ran out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from granary import config
from granary.operators import alerts as A
from granary.operators import ingest
from granary.operators.readings import readings_of
from granary.operators.windows import window_aggregates, window_start
from granary.plans import jobs
from granary.plans.summaries import SUMMARY_COLUMNS, device_dimension, scored_windows, summary_id
from granary.sources import sinks

ENTRY_KEY = ["device_id", "ts", "payload_kind", "payload_key"]
OPEN_ENTRY = "device_id string, ts timestamp, payload_kind string, payload string"


def entry_stream(source: DataFrame, lateness_seconds: int = config.STREAM_LATENESS_SECONDS,
                 decode_parallelism: int | None = None) -> DataFrame:
    """Deduplicated history entries of the stream, late ones dropped by the watermark.

    ``decode_parallelism`` spreads each micro-batch over that many tasks
    before decoding, for sources whose batches arrive in few partitions
    (a few landed files); a Kafka topic with enough partitions needs none.
    """
    if decode_parallelism:
        source = source.repartition(decode_parallelism)
    valid = ingest.classify_records(source).where(F.col("reason").isNull()).select(
        "device_id", "ts", "payload", "payload_kind", "payload_key", "broker_ts")
    return valid.withWatermark("ts", f"{lateness_seconds} seconds").dropDuplicates(ENTRY_KEY)


def _summaries_of(entries: DataFrame, dims: DataFrame) -> DataFrame:
    readings = readings_of(entries.join(dims, "device_id", "inner"))
    windows = window_aggregates(readings, keys=["device_id"])
    out = scored_windows(windows)
    return out.withColumn("id", summary_id(F.col("device_id"), F.col("period_start"))).select(*SUMMARY_COLUMNS)


def _emit(out: str, entries: DataFrame, dims: DataFrame, silos: DataFrame) -> None:
    # Alerts first: a batch that stops in between finds its summaries new again and repeats both.
    jobs.store_summaries(_summaries_of(entries, dims), f"{out}/summaries",
                         first=lambda fresh: jobs.store_alerts(A.threshold_alerts(fresh, silos), f"{out}/alerts"))


def open_entries(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """Entries that ``batch_id`` (by default the last batch) handed on, and one row without a device.

    The ts of that row is the greatest event time seen so far.
    """
    kept = sinks.read_if_exists(spark, f"{out}/open")
    if kept is None:
        return spark.createDataFrame([], OPEN_ENTRY)
    if batch_id is None:
        batch_id = kept.agg(F.max("batch_id")).first()[0]
    return kept.where(F.col("batch_id") == batch_id).drop("batch_id")


def process_batch(batch: DataFrame, batch_id: int, out: str, devices: DataFrame, silos: DataFrame,
                  lateness_seconds: int = config.STREAM_LATENESS_SECONDS) -> None:
    """Emit the windows that this batch closes and hand the other entries on.

    A batch that is repeated after a stop starts from the same entries, those that
    the batch before it handed on.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        dims = device_dimension(devices, silos, ready_only=True)
        before = open_entries(spark, out, batch_id - 1)
        # Epoch microseconds, so that no time zone is involved.
        seen = before.where("device_id IS NULL").agg(F.max(F.unix_micros("ts"))).first()[0]
        newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        latest = max((t for t in (seen, newest) if t is not None), default=None)
        if latest is None:
            return
        lateness = lateness_seconds * 1_000_000
        window_end = F.unix_micros(window_start(F.col("ts"))) + config.WINDOW_SECONDS * 1_000_000
        fresh = batch.join(dims.select("device_id"), "device_id", "left_semi").select(*before.columns)
        if seen is not None:
            # Earlier batches have emitted these windows.
            fresh = fresh.where(window_end > seen - lateness)
        entries = before.where("device_id IS NOT NULL").unionByName(fresh)
        closed = window_end <= latest - lateness
        _emit(out, entries.where(closed), dims, silos)
        clock = spark.range(1).select(F.timestamp_micros(F.lit(latest)).alias("ts"))
        sinks.write_batch(entries.where(~closed).unionByName(clock, allowMissingColumns=True), f"{out}/open", batch_id)
    finally:
        batch.unpersist()


def start(spark: SparkSession, source: DataFrame, devices: DataFrame, silos: DataFrame, out: str,
          checkpoint: str, lateness_seconds: int = config.STREAM_LATENESS_SECONDS,
          available_now: bool = True, processing_time: str | None = None,
          decode_parallelism: int | None = None) -> StreamingQuery:
    """Start the summaries stream; devices and silos are static tables joined to each batch."""
    entries = entry_stream(source, lateness_seconds, decode_parallelism)
    written: set[int] = set()

    def step(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, out, devices, silos, lateness_seconds)
        written.add(batch_id)
        # The batch before this one is needed until this one is committed, earlier ones aren't.
        if batch_id - 2 in written:
            sinks.remove_batch(spark, f"{out}/open", batch_id - 2)
            written.remove(batch_id - 2)

    writer = entries.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def close_open_windows(spark: SparkSession, out: str, devices: DataFrame, silos: DataFrame) -> None:
    """End of input: emit every window still open, from the entries the stream accepted."""
    left = open_entries(spark, out).where("device_id IS NOT NULL")
    _emit(out, left, device_dimension(devices, silos, ready_only=True), silos)


def summaries(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/summaries").drop("period_day")


def alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/alerts").drop("period_day")
