"""Writers for job outputs: snapshots, idempotent appends and keyed outboxes.

Parquet has no transactions, so each writer is designed to be safe to rerun:
snapshots go to a new folder, and appends first remove keys already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import reliable_checkpoint


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # forces the listing, so a missing path fails here
        return df
    except AnalysisException:
        return None


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a full table to ``path`` (a new folder per snapshot) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str],
                    partition_by: Sequence[str] = (), keep: bool = False, sort_by: Sequence[str] = (),
                    first: Callable[[DataFrame], None] | None = None) -> DataFrame | None:
    """Append the rows of ``df`` whose key is not stored at ``path`` yet.

    Rerunning with the same input appends nothing. Keys compare with plain
    equality, so a null key part never matches a stored row. With
    ``partition_by`` (whose first column must be determined by the key) the
    store is partitioned on disk and only the partitions the new rows touch
    are read for the comparison, so the cost follows the batch, not the store.
    With ``keep`` the appended rows are checkpointed first and returned;
    they stay the rows of this call even after the target has grown. ``first``
    gets these rows before they are stored: what follows from them is then never
    lost, since a run that stops in between finds the same rows new again. Files are
    sorted by ``sort_by``, so that reads with filters on these columns skip most of them.
    """
    spark = df.sparkSession
    stored = read_if_exists(spark, path, df.schema)
    candidates = df
    if stored is not None and partition_by:
        # Materialise the candidates once: they give the partitions to read and are written below.
        candidates = reliable_checkpoint(df)
        touched = [r[0] for r in candidates.select(partition_by[0]).distinct().collect()]
        stored = stored.where(F.col(partition_by[0]).isin(touched))
    fresh = candidates if stored is None else candidates.join(stored.select(*keys), list(keys), "left_anti")
    if keep or first:
        fresh = reliable_checkpoint(fresh)
    if first:
        first(fresh)
    writer = (fresh.sortWithinPartitions(*partition_by, *sort_by) if sort_by else fresh).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return fresh if keep else None


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Plain append of ``df`` to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch to its own ``batch_id=N`` folder under ``path``.

    A batch replayed after a failure overwrites its own folder, so each
    batch's rows land once without comparing against earlier output.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def remove_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Remove the folder of a micro-batch that the caller itself wrote with ``write_batch`` in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch_id={batch_id}")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_keyed_outbox(df: DataFrame, path: str, key_col: str) -> DataFrame:
    """Write messages to an outbox folder partitioned by routing key (channel, room, topic)."""
    df.write.mode("append").partitionBy(key_col).parquet(path)
    return df


def to_kafka(df: DataFrame, servers: str, topic: str, key_col: str, value_col: str) -> None:
    """Publish ``df`` to Kafka with the given key and value columns (needs the connector)."""
    (df.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
