"""Streaming KPIs and daily value over arriving order lines.

No watermark is set: a line loaded a year after its order still counts, so
the daily state keeps one row per calendar date, which stays small (a few
thousand dates) whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.values import nan_as_null
from ledgerlens.operators import timeseries
from ledgerlens.streaming.sinks import write_batch_partition


KPI_SCHEMA = "revenue double, total_orders bigint, distinct_orders bigint, avg_order_value double"


def start_order_kpis(lines: DataFrame, state_root: str, checkpoint: str, ts: str = "order_ts",
                     value: str = "sales", order_key: str = "order_ref",
                     available_now: bool = True) -> list[StreamingQuery]:
    """Maintain the headline KPIs with two stateful streaming queries.

    * running totals: one global aggregation (value sum, line count) whose
      state is a single row; every batch writes the new totals into its own
      partition of ``state_root/totals``;
    * distinct orders: ``dropDuplicates`` on the order key keeps the keys seen
      so far in the state store, so a batch only looks up its own keys and
      ``state_root/orders`` receives each order key once.

    Both checkpoint under ``checkpoint``; replayed batches overwrite their own
    partitions, so a restart neither loses nor double-counts rows.
    """
    dated = lines.where(F.col(ts).isNotNull())
    totals = dated.agg(F.sum(nan_as_null(value)).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    keys = dated.where(F.col(order_key).isNotNull()).select(order_key).dropDuplicates([order_key])

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{state_root}/totals", batch_id)

    def write_keys(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{state_root}/orders", batch_id)

    def start(df: DataFrame, handler, mode: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    return [start(totals, write_totals, "update", "totals"), start(keys, write_keys, "append", "orders")]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when no batch has written it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_order_kpis(spark: SparkSession, state_root: str) -> DataFrame:
    """Current KPIs: revenue, total_orders (lines), distinct_orders and average order value.

    Before any batch has run, revenue and counts are 0 and the average is NULL.
    """
    totals = _stored(spark, f"{state_root}/totals")
    if totals is None:
        return spark.createDataFrame([(0.0, 0, 0, None)], KPI_SCHEMA)
    latest = totals.where(F.col("batch_id") == totals.agg(F.max("batch_id")).scalar())
    orders = _stored(spark, f"{state_root}/orders")
    distinct = orders.agg(F.count(F.lit(1))).scalar() if orders is not None else F.lit(0).cast("bigint")
    return latest.select(
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.col("lines").cast("bigint").alias("total_orders"),
        distinct.alias("distinct_orders"),
        F.try_divide(F.col("revenue"), distinct).alias("avg_order_value"))


def start_daily_value(lines: DataFrame, state_root: str, checkpoint: str, ts: str = "order_ts",
                      value: str = "sales", available_now: bool = True) -> StreamingQuery:
    """Running value sum per order date, kept in the stream's state store.

    Update mode emits, per batch, the dates whose totals changed; each batch's
    changes land in its own partition of ``state_root/changes`` and the latest
    total per date wins on read, so the table is updated in place as rows
    for old dates arrive.
    """
    changes = f"{state_root}/changes"
    running = (lines.where(F.col(ts).isNotNull())
               .groupBy(F.col(ts).cast("date").alias("ds"))
               .agg(F.sum(nan_as_null(value)).alias("y")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, changes, batch_id)

    writer = (running.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily_value(spark: SparkSession, state_root: str) -> DataFrame:
    """The daily series: the latest total per date, zero-filled from the first to the last date
    (no rows before any dated line has arrived)."""
    changes = _stored(spark, f"{state_root}/changes")
    if changes is None:
        return spark.createDataFrame([], "ds date, y double")
    latest = changes.groupBy("ds").agg(F.max_by("y", "batch_id").alias("y"))
    latest = latest.select("ds", F.coalesce(F.col("y"), F.lit(0.0)).alias("y"))
    return timeseries.fill_calendar(latest, [], "INTERVAL 1 DAY")
