"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables
put them under the folder the cluster names in ``spark.checkpoint.dir``, which
must be a shared file system on a cluster.  The library never invents a
machine-local folder; a caller without that setting must set it first.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for a large cluster reading many terabytes.  Shuffles start wide and
# adaptive execution coalesces them to ~256 MB partitions, splits skewed join
# partitions (one upload, user or sku may hold a third of the rows) and turns
# joins with a small measured side into broadcasts up to 64 MB; scans split
# files into 256 MB tasks; streaming state lives in RocksDB off the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """How many tasks can run at once: the context's default parallelism, else
    the session's shuffle partition count."""
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the ``spark.checkpoint.dir`` setting (installing it on the
    SparkContext when the context has none), else the context's checkpoint
    directory.
    """
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc is not None and current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs "
        "that checkpoint or write intermediate tables")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, name: str, *identity: str) -> str:
    """A folder that is the same on every run over the same inputs.

    Used by jobs that must be idempotent across reruns (the raw-file
    archive, streaming sinks): the identity strings, typically input paths, pick
    the folder.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/ledgerlens/{name}/{digest}"
