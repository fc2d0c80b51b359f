"""Exact deduplication as a stream that remembers every text it has seen.

Rows arrive as small records: the digest of the text, its doc_id and where its
content lies (file and row). A streaming aggregation keeps one state entry per
digest, without expiry and in RocksDB on disk, with the best identifier so far,
its content locator and the number of arrivals. A stream restarted from its
state folder takes only what has landed since. Rows whose digest was met before
are hits: their full contents are compared, and should different texts ever
share a digest, they are told apart by their bytes.

Texts are equal when they are identical after lower-casing A-Z; null counts as
empty. Of equal texts the row with the largest doc_id stays; among repeated rows
with that doc_id, one. A null doc_id ranks below all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.tables import saved, sent
from granary.session import run_folder

FILES_PER_BATCH = 10_000
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A store is closed with its batch; open ones would hold disk for every partition.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
LOCATOR = ["_file", "_row"]


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def located(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, which must be read from files, with the place of each row."""
    return docs.select(*[docs[c] for c in columns], F.xxhash64("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))


def digests(docs: DataFrame, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """The digest of every row's normalised text, with doc_id and locator."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digest((t.as_py() or "").encode().lower()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column(0), batch.column(2), batch.column(3)],
                ["digest", "doc_id", *LOCATOR])

    return located(docs.withColumn("text", F.col("text").cast("string")), "doc_id", "text").mapInArrow(
        run, f"digest binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}, _file long, _row long")


def remember(arrivals: DataFrame, state: str, out: str) -> None:
    """Run the stream of ``arrivals`` to its end; each batch writes the entries that it changed.

    A batch that is replayed after a failure overwrites its own folder.
    """
    spark = arrivals.sparkSession

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    entries = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", *LOCATOR)).alias("best"), F.count(F.lit(1)).alias("arrivals"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        entries.writeStream.outputMode("update").option("checkpointLocation", state) \
            .trigger(availableNow=True).foreachBatch(save).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _with_content(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the normalised text that their locators point to."""
    contents = located(docs.withColumn("text", F.col("text").cast("string")), "text")
    found = contents.join(sent(rows), LOCATOR)
    kinds = dict(found.dtypes)

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([(t.as_py() or "").encode().lower() for t in batch.column(at)], pa.binary())
            yield batch.set_column(at, "text", texts)

    return found.mapInArrow(lower, ", ".join(f"{c} {'binary' if c == 'text' else kinds[c]}" for c in found.columns))


def find_duplicates(docs: DataFrame, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """Per row of ``docs``: doc_id, locator, digest, keep_id, group_size and whether the row stays."""
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-dedup")
    landed = digests(docs, digest)
    landed.write.parquet(f"{folder}/landed")
    arrivals = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", FILES_PER_BATCH) \
        .parquet(f"{folder}/landed")
    remember(arrivals, f"{folder}/state", f"{folder}/entries")
    entries = spark.read.schema(
        f"digest binary, best struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, _file: long, _row: long>, "
        "arrivals long, batch long").parquet(f"{folder}/entries")
    latest = entries.groupBy("digest").agg(F.max("best").alias("best"), F.max("arrivals").alias("group_size"))
    rows = spark.read.schema(landed.schema).parquet(f"{folder}/landed").join(latest, "digest")
    rows = saved(rows, f"{folder}/rows")

    # Hits are checked on their full bytes; a group holds different texts only if digests collide.
    hits = rows.where("group_size > 1").select("digest", "doc_id", *LOCATOR)
    unlike = _with_content(docs, hits.select("digest", *LOCATOR)).groupBy("digest") \
        .agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("digest")
    unlike = saved(unlike, f"{folder}/unlike")
    if not unlike.isEmpty():
        apart = _with_content(docs, hits.join(unlike, "digest", "left_semi"))
        groups = apart.groupBy("digest", "text").agg(
            F.max(F.struct("doc_id", *LOCATOR)).alias("best"), F.count(F.lit(1)).alias("group_size"))
        told = apart.join(groups, ["digest", "text"]).select(*rows.columns)
        rows = rows.join(unlike, "digest", "left_anti").unionByName(told)
    return rows.select("doc_id", *LOCATOR, "digest", F.col("best.doc_id").alias("keep_id"), "group_size",
                       ((F.col("_file") == F.col("best._file")) & (F.col("_row") == F.col("best._row"))).alias("kept"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row keeps."""
    gone = find_duplicates(docs).where(~F.col("kept")).select(*LOCATOR)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    return whole.join(sent(gone), LOCATOR, "left_anti").select("doc.*")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the document that stays for its text, and the text's digest."""
    found = find_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
