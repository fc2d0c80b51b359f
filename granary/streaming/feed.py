"""The live device feed: every valid envelope published to its device's channel.

Landing replays of a record (same topic, partition and offset) are dropped, while
producer retries (new offsets) are published, as the consumer relays them. What was
delivered is remembered without a time limit, so a record is never dropped for landing
late, but as runs of consecutive offsets: the memory grows with the gaps in the log,
not with its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from granary.operators import history as H
from granary.operators import ingest
from granary.sources import sinks
from granary.streaming.history import not_delivered, offset_runs

RECORD = ["topic", "partition", "offset"]


def feed_messages(records: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """Channel messages of landed envelope records, each record once."""
    decoded = ingest.classify_records(records.dropDuplicates(RECORD), fields=["device_id"])
    valid = decoded.where(F.col("reason").isNull())
    return H.device_feed(valid, devices)


def start(spark: SparkSession, source: DataFrame, out: str, checkpoint: str,
          devices: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish to a parquet outbox keyed by channel; each record once, also across restarts.

    A replayed batch rewrites its own folder. The runs of delivered offsets lie with the
    checkpoint, under ``delivered``, and are written after the messages.
    """
    memory = f"{checkpoint}/delivered"

    def sink(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("broker_hour", H.hour_of(F.col("timestamp")))
        messages = feed_messages(not_delivered(records, memory, batch_id).drop("broker_hour"), devices)
        sinks.write_batch(messages.withColumn("key", F.col("channel")), out, batch_id)
        sinks.write_batch(offset_runs(records), memory, batch_id, partition_by=["broker_hour"])

    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
