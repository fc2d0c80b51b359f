"""Stored history that lets go of expired entries.

Entries lie in one folder per hour. Compaction rewrites only the files that hold an
expired entry: what is left of them is appended first, then the files go. A run that
stops in between loses nothing; the next one leaves out what was appended already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary import config
from granary.operators import history as H
from granary.session import reliable_checkpoint, run_folder

ENTRY_KEY = ["device_id", "ts", "payload_kind", "payload_key"]


class HistoryStore:
    """History in a folder of its own, made here; files are only ever removed from this folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.path = f"{self.folder}/history"

    def entries(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def compact(self, as_of, keep_seconds: int = config.RETENTION_SECONDS) -> DataFrame:
        """Remove entries at or before ``as_of`` less ``keep_seconds``, and report the rows and files of every hour."""
        cutoff = H._ts_literal(as_of) - F.make_dt_interval(secs=F.lit(keep_seconds))
        stored = self.entries().withColumn("file", F.col("_metadata.file_path"))
        files = reliable_checkpoint(stored.groupBy("hour", "file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ts") <= cutoff).alias("expired")))
        old = files.where("expired > 0")
        touched = [r["hour"] for r in old.select("hour").distinct().collect()]
        if touched:
            # Only hours with expired entries are read again.
            near = stored.where(F.col("hour").isin(touched))
            staying = near.join(old.select("file"), "file", "left_anti")
            left = near.join(old.select("file"), "file", "left_semi").where(F.col("ts") > cutoff) \
                .join(staying.select(*ENTRY_KEY), ENTRY_KEY, "left_anti").dropDuplicates(ENTRY_KEY).drop("file")
            reliable_checkpoint(left).sortWithinPartitions("hour", "device_id", "ts").write.mode("append").partitionBy("hour").parquet(self.path)
            self._remove([r["file"] for r in old.select("file").collect()])
        return files.groupBy("hour").agg(
            F.sum("rows").alias("rows_before"), F.sum("expired").alias("rows_removed"),
            F.sum(F.col("rows") - F.col("expired")).alias("rows_kept"), F.count_if(F.col("expired") > 0).alias("files_removed"))

    def _remove(self, files: list[str]) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        own = jvm.org.apache.hadoop.fs.Path(self.path)
        system = own.getFileSystem(conf)
        inside = system.makeQualified(own).toUri().getPath() + "/"
        for file in files:
            path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
            if not path.toUri().getPath().startswith(inside):
                raise ValueError(f"{file} is not in {self.path}")
            system.delete(path, False)
