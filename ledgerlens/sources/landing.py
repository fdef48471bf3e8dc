"""Content-addressed archive of landed upload files, idempotent across runs.

Every landed file gets an archive key
``uploads/<user>/<epoch seconds>_<sha256>_<file name>``.  Only the first
arrival of each (user, content) -- by landing time, then upload id -- is
archived; later copies reuse its key.  The archive is a Parquet table
partitioned by user whose rows hold each file's bytes unchanged under its key,
plus a manifest table.  Files archived by an earlier run count as earlier
arrivals, so rerunning over the same input returns the same manifest and
writes nothing.  Writes go archive first, manifest second, each filtered
against what is already there, so a run stopped at any point can be rerun
without writing any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST_COLUMNS = ["upload_id", "user_ref", "file_name", "sha256", "archive_key", "length", "is_new",
                    "received_at"]


def epoch_seconds(ts: str):
    """Whole seconds since 1970-01-01 of a zone-free timestamp read as UTC."""
    c = F.col(ts)
    day = F.date_diff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return day * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("bigint")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def manifest_of(files: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The landing manifest of ``files``; ``earlier`` holds manifest rows of earlier runs.

    The first arrival per (user_ref, sha256) is a grouped minimum (partial in
    every task), joined back to the rows, so a content landed very many times
    is not gathered on one task.
    """
    rows = files.select(
        "upload_id", "user_ref", "file_name", "received_at",
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.length("content").cast("bigint").alias("length"),
    ).withColumn("own_key", F.concat(F.lit("uploads/"), F.col("user_ref"), F.lit("/"),
                                     epoch_seconds("received_at").cast("string"), F.lit("_"),
                                     F.col("sha256"), F.lit("_"), F.col("file_name")))
    # Earlier runs come first whatever the times say: their files are archived already.
    arrivals = rows.select("user_ref", "sha256", F.lit(1).alias("run"), "received_at", "upload_id",
                           F.col("own_key").alias("key"))
    if earlier is not None:
        arrivals = arrivals.unionByName(
            earlier.where("is_new").select("user_ref", "sha256", F.lit(0).alias("run"), "received_at", "upload_id",
                                           F.col("archive_key").alias("key")))
    first = arrivals.groupBy("user_ref", "sha256").agg(
        F.min(F.struct("run", "received_at", "upload_id", "key")).alias("_first"))
    return (rows.join(first, ["user_ref", "sha256"])
            .select("upload_id", "user_ref", "file_name", "sha256",
                    F.col("_first.key").alias("archive_key"), "length",
                    (F.col("_first.upload_id") == F.col("upload_id")).alias("is_new"),
                    "received_at"))


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Archive the new files of ``files`` under ``root`` and return their manifest.

    ``root/archive`` is partitioned by user_ref with (archive_key, sha256,
    content); ``root/manifest`` holds one row per landed upload id.
    """
    spark = files.sparkSession
    archive_path, manifest_path = f"{root}/archive", f"{root}/manifest"
    earlier = _read_or_none(spark, manifest_path)
    manifest = manifest_of(files, earlier)
    if earlier is not None:
        # Rows of upload ids landed before keep their recorded manifest entry.
        manifest = manifest.join(earlier.select("upload_id"), "upload_id", "left_anti").unionByName(
            earlier.join(files.select("upload_id"), "upload_id", "left_semi").select(*MANIFEST_COLUMNS))
    # Fixed before anything is written, so the returned manifest does not see this run's writes.
    manifest = manifest.checkpoint(eager=True)

    archived = _read_or_none(spark, archive_path)
    new_files = (manifest.where("is_new").select("upload_id", "archive_key", "sha256", "user_ref")
                 .join(files.select("upload_id", "content"), "upload_id"))
    if archived is not None:
        new_files = new_files.join(archived.select("archive_key"), "archive_key", "left_anti")
    # A user's files meet in one task, as each task opens a file for every user it has; users with much data are split.
    (new_files.select("user_ref", "archive_key", "sha256", "content").hint("rebalance", "user_ref")
     .write.mode("append").partitionBy("user_ref").parquet(archive_path))

    recorded = manifest
    if earlier is not None:
        recorded = manifest.join(earlier.select("upload_id"), "upload_id", "left_anti")
    recorded.select(*MANIFEST_COLUMNS).write.mode("append").parquet(manifest_path)
    return manifest.select(*MANIFEST_COLUMNS)
