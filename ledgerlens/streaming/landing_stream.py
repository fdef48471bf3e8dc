"""Landing upload files continuously: each micro-batch runs the archive job.

The archive job is idempotent (it filters against the manifest and archive
already stored), so a replayed batch writes nothing twice, and a copy
arriving in a later batch than its original finds the original's manifest
entry and is not new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import landing


def start_landing(files: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the archive job on every micro-batch of arriving files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The archive job reads the batch more than once (hashing, then new files' bytes).
        files = batch.persist()
        try:
            landing.land_files(files, root)
        finally:
            files.unpersist()

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The landing manifest recorded so far."""
    return spark.read.parquet(f"{root}/manifest").select(*landing.MANIFEST_COLUMNS)
