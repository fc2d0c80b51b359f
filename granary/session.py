"""Session construction and the shared storage root of job outputs.

Jobs write their tables (history, last state, summaries, outboxes, models)
under the cluster's shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local session
without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Where a local session without a checkpoint folder keeps its scratch root.
SCRATCH_KEY = "granary.scratch.root"


def build_session(app_name: str = "granary", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``checkpoint_dir`` names the shared folder for job outputs and checkpoints;
    Spark reads it only when the session starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Streaming state (entry dedupe, presence) lives in RocksDB rather than on the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``.

    A local session started without the setting gets a private scratch
    folder, also registered as its checkpoint folder. A cluster session
    without it is a configuration error: executors could not see a
    driver-local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    scratch = spark.conf.get(SCRATCH_KEY, None)
    if scratch:
        return scratch
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster")
    scratch = tempfile.mkdtemp(prefix="granary-")
    spark.conf.set(SCRATCH_KEY, scratch)
    spark.sparkContext.setCheckpointDir(scratch + "/rdd-checkpoints")
    return scratch


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared storage root."""
    return f"{storage_root(spark)}/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Checkpoint ``df`` eagerly into the shared storage root, cutting its lineage.

    The checkpoint folder is registered from ``spark.checkpoint.dir`` when the
    session was started without it (the setting is read only at start-up).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(storage_root(spark) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)
