"""Exploration jobs over the order lines: column profiling, value lists,
ad hoc SQL, table description, export and the dashboard overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import dashboard, profiling, slicing, sql
from ledgerlens.plans.orders import ORDER, PROFIT, REGION, SKU, TS, VALUE, dated, order_lines
from ledgerlens.session import run_folder
from ledgerlens.sources import csv_files

EXPLORER_QUERY = """
SELECT region, count(*) AS lines, count(DISTINCT order_ref) AS orders, sum(value_numeric) AS revenue
FROM data
WHERE region IS NOT NULL
GROUP BY region
ORDER BY revenue DESC, region;
"""


def product_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-like columns of the order lines (other than the date and value roles) with exact distinct counts."""
    return profiling.product_columns(order_lines(spark, base_dir), exclude=[TS, VALUE])


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1000 product names in code-point order with the column's exact distinct count: filter choices."""
    return profiling.distinct_values(order_lines(spark, base_dir), "product_name", cap=1000)


def column_cardinality_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every order-line column in one cheap pass, to shortlist candidates."""
    return profiling.cardinality_estimate(order_lines(spark, base_dir))


def describe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order lines described as SQL table data: position, name, type and nullability per column."""
    return sql.describe(order_lines(spark, base_dir))


def export_slice(spark: SparkSession, base_dir: str, start: str, end: str,
                 regions: list[str] | None, skus: list[str] | None) -> tuple[DataFrame, str]:
    """Write a dashboard slice as CSV under a fresh run folder; returns the slice and the folder."""
    df = order_lines(spark, base_dir)
    sliced = slicing.sales_slice(df, TS, VALUE, start, end, product=SKU, products=skus,
                                 region=REGION, regions=regions)
    path = run_folder(spark, "slice_export")
    csv_files.write_csv(sliced, path)
    return sliced, path


def filtered_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2023 slice of East and West, written as CSV and read back with its schema.

    A one-row quality table (numeric share of sales, warning below 70%) is written beside it.
    """
    sliced, path = export_slice(spark, base_dir, "2023-01-01", "2023-12-31", ["East", "West"], None)
    profiling.numeric_quality(sliced.withColumn("_v", F.col("value_numeric").cast("string")), "_v") \
        .write.parquet(path + "_quality")
    return csv_files.read_csv(spark, path, schema=sliced.schema)


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """All order lines written as CSV with a header and read back with the same schema."""
    df = order_lines(spark, base_dir)
    path = run_folder(spark, "order_lines_csv")
    csv_files.write_csv(df, path)
    return csv_files.read_csv(spark, path, schema=df.schema)


def sql_explorer(spark: SparkSession, base_dir: str, query: str = EXPLORER_QUERY) -> DataFrame:
    """A read-only query over all dated rows as table ``data``; its row count and CSV are written.

    The result keeps the order that the query asks for, however many files it is stored in.
    """
    data = slicing.with_value(slicing.with_dates(order_lines(spark, base_dir), TS), VALUE)
    result = sql.run_sql(spark, data, query)
    path = run_folder(spark, "sql_result")
    # The ids rise along the sorted partitions.
    result.withColumn("_position", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).orderBy("_position").drop("_position")
    sql.result_summary(stored).write.parquet(path + "_summary")
    csv_files.write_csv(stored, path + "_csv")
    return stored


DASHBOARD_ROLES = dashboard.Roles(date=TS, value=VALUE, product=SKU, region=REGION, profit=PROFIT, order_key=ORDER)
DASHBOARD_SKUS = [f"SKU-{i:06d}" for i in range(12)]


def stored_sums(spark: SparkSession, slice_df: DataFrame) -> DataFrame:
    """The sums behind the dashboard's panels, stored: one row per day and product of the slice."""
    path = run_folder(spark, "dashboard_sums")
    dashboard.slice_sums(slice_df, DASHBOARD_ROLES).write.parquet(path)
    return spark.read.parquet(path)


def dashboard_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every overview panel for the default slice, all dated rows, from one read of the order lines."""
    return dashboard.overview(stored_sums(spark, dated(spark, base_dir)), DASHBOARD_ROLES)


def filtered_dashboard(spark: SparkSession, base_dir: str, start: str = "2023-07-01", end: str = "2024-06-30",
                       skus: list[str] | None = DASHBOARD_SKUS, regions: list[str] | None = ("East", "West", "Central")) -> DataFrame:
    """Every number of every overview panel for chosen dates, products and regions, from one read of the order lines.

    Both dates belong to the slice; an empty list of products or regions is no filter.
    """
    chosen = slicing.sales_slice(order_lines(spark, base_dir), TS, VALUE, start, end, product=SKU, products=skus, region=REGION, regions=regions)
    return dashboard.numbers(stored_sums(spark, chosen), DASHBOARD_ROLES)
