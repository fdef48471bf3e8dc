"""Batch reports: the sales report, the inventory report and the dead-stock report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import customers, forecasting, histogram, inventory, ranking, timeseries
from ledgerlens.plans.forecasts import REPORT_GRAINS, stack_grains
from ledgerlens.plans.orders import CUSTOMER, PROFIT, QTY, REGION, SKU, TS, VALUE, dated, order_lines
from ledgerlens.session import run_folder
from ledgerlens.sources import csv_files

# Money is summed as exact decimals and shown as double.
MONEY = "decimal(38,10)"


def sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row over every order line; the report's sections are written as tables.

    Sections: daily revenue, region revenue, product performance, customer RFM,
    the Pareto table and the month, quarter, half-year and year forecasts.
    """
    folder = run_folder(spark, "sales_report")
    rows = (order_lines(spark, base_dir)
            .select(TS, SKU, REGION, CUSTOMER, QTY,
                    F.coalesce(F.nanvl(VALUE, F.lit(None).cast("double")), F.lit(0.0)).cast(MONEY).alias("revenue"),
                    F.coalesce(F.nanvl(PROFIT, F.lit(None).cast("double")), F.lit(0.0)).cast(MONEY).alias("profit")))

    # One pass adds up the rows of every sku, region and day; all but the customers' scores is made from these sums.
    per = F.when(F.grouping(SKU) == 0, SKU).when(F.grouping(REGION) == 0, REGION).otherwise("day")
    added = (rows.withColumn("day", F.col(TS).cast("date")).groupingSets([[SKU], [REGION], ["day"]], SKU, REGION, "day")
             .agg(per.alias("per"), F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"),
                  F.sum("profit").alias("profit")))
    added.write.partitionBy("per").parquet(f"{folder}/sums")
    sums = spark.read.schema(added.schema).parquet(f"{folder}/sums")
    every_sku = sums.where(F.col("per") == SKU)
    products = every_sku.where(F.col(SKU).isNotNull()).select(SKU, "revenue", "profit")
    regions = sums.where((F.col("per") == REGION) & F.col(REGION).isNotNull()).select(REGION, "revenue")
    as_double = {"revenue": F.col("revenue").cast("double"), "profit": F.col("profit").cast("double")}

    days = sums.where((F.col("per") == "day") & F.col("day").isNotNull()).withColumn("revenue", as_double["revenue"])
    timeseries.resample(days, "day", "revenue", "D").withColumnRenamed("y", "revenue") \
        .write.parquet(f"{folder}/daily_revenue")
    regions.withColumns({"revenue": as_double["revenue"]}).orderBy(F.col("revenue").desc(), REGION) \
        .write.parquet(f"{folder}/region_revenue")
    product_table = products.withColumns(as_double)
    product_table.orderBy(F.col("revenue").desc(), SKU).write.parquet(f"{folder}/product_performance")
    customers.rfm(rows.withColumn("revenue", as_double["revenue"]), CUSTOMER, TS, "revenue") \
        .write.parquet(f"{folder}/rfm")
    ranking.pareto_full(product_table.select(SKU, "revenue"), SKU, "revenue").write.parquet(f"{folder}/pareto")
    timeseries.monthly_sums(days, "day", "revenue").write.parquet(f"{folder}/month_sums")
    stacked = stack_grains(spark.read.parquet(f"{folder}/month_sums"))
    forecasting.multi_grain_forecast(stacked, "grain", REPORT_GRAINS).write.parquet(f"{folder}/forecasts")

    totals = every_sku.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("revenue").alias("total_revenue"),
                           F.sum("profit").alias("total_profit"))
    best_sku = ranking.best_by(products, SKU, "revenue", ["profit"]).select(
        F.struct(F.col(SKU).alias("sku"), "revenue", "profit")).scalar()
    best_region = ranking.best_by(regions, REGION, "revenue").select(
        F.struct(F.col(REGION).alias("region"), "revenue")).scalar()
    summary = totals.select(
        "*", best_sku["sku"].alias("best_sku"), best_sku["revenue"].alias("best_sku_revenue"),
        best_sku["profit"].alias("best_sku_profit"), best_region["region"].alias("best_region"),
        best_region["revenue"].alias("best_region_revenue"))
    return summary.select(
        "rows", F.coalesce(F.col("total_revenue"), F.lit(0)).cast("double").alias("total_revenue"),
        F.coalesce(F.col("total_profit"), F.lit(0)).cast("double").alias("total_profit"),
        "best_sku", F.col("best_sku_revenue").cast("double"), F.col("best_sku_profit").cast("double"),
        "best_region", F.col("best_region_revenue").cast("double"))


def inventory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order quantity and reorder point per sku, largest demand first, exported as CSV,
    with the 30-bin EOQ histogram written beside it."""
    policy = inventory.inventory_policy(order_lines(spark, base_dir), TS, SKU, QTY)
    folder = run_folder(spark, "inventory_report")
    policy.write.parquet(f"{folder}/policy")
    stored = spark.read.parquet(f"{folder}/policy")
    ordered = stored.orderBy(F.col("annual_d").desc(), F.col(SKU).asc())
    csv_files.write_csv(ordered, f"{folder}/csv")
    histogram.equal_width_histogram(stored, "eoq", 30).write.parquet(f"{folder}/eoq_histogram")
    return ordered


def inventory_policy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order quantities and reorder points known at the end of 2023, tried on the demand of each day of 2024."""
    lines = order_lines(spark, base_dir)
    first = date(2024, 1, 1)
    policy = inventory.inventory_policy(lines.where(F.col(TS) < F.lit(first)), TS, SKU, QTY)
    return inventory.policy_backtest(policy, lines, TS, SKU, QTY, first, date(2024, 12, 31))


def dead_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skus with no net quantity in the last six months, exported as CSV, with SKU health written."""
    recent = inventory.recent_demand(dated(spark, base_dir), TS, SKU, QTY, months=6)
    folder = run_folder(spark, "dead_stock_report")
    recent.write.parquet(f"{folder}/recent")
    stored = spark.read.parquet(f"{folder}/recent")
    dead = inventory.dead_stock(stored)
    csv_files.write_csv(dead, f"{folder}/csv")
    inventory.sku_health(stored).write.parquet(f"{folder}/health")
    return dead
