"""Readers for the landed tables, always with a declared schema.

Tables are Parquet folders or files named ``<base>/<name>.parquet``. The
envelope log and raw device messages can also be read as streams, in which
case the file source delivers new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary import schemas

LOGS = ("envelope_log", "device_messages")
LOG_TASKS = "spark.granary.log.tasks"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a landed table's folder with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_envelopes(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "latest") -> DataFrame:
    """Live envelope topic from Kafka, with the same columns as the landed log.

    A new consumer starts at the latest offset, as a live consumer does.
    Needs the Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )


class Tables:
    """Lazy access to the tables under one base folder, each read once per use.

    A log that landed as one file is read by one task. Where that is so, the session
    setting ``spark.granary.log.tasks`` names how many tasks its records are dealt to before
    they are decoded; logs of many files need no dealing, which costs a shuffle.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            table = read_table(self.spark, self.base, name)
            tasks = self.spark.conf.get(LOG_TASKS, None) if name in LOGS else None
            return table.repartition(int(tasks)) if tasks else table
        raise AttributeError(name)
