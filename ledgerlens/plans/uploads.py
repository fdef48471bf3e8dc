"""Jobs over raw uploads: text uploads (``upload_rows``), landed files
(``upload_files``) and tables found in PDF pages (``pdf_pages``).

Text uploads keep every cell as text.  Each upload is profiled, typed and
summarised on its own (the upload id is a grouping key everywhere), so many
uploads are handled by one job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import cells
from ledgerlens.functions.values import nan_as_null
from ledgerlens.operators import forecasting, full_report, profiling, table_sales, timeseries, upload_report, uploads
from ledgerlens.plans.forecasts import REPORT_GRAINS, stack_grains
from ledgerlens.session import run_folder, stable_folder
from ledgerlens.sources import csv_bytes, landing, pdf_tables
from ledgerlens.sources.tables import ORDER_LINES, PDF_PAGES, UPLOAD_FILES, UPLOAD_ROWS, read_table, table_path

KEY = ["upload_id"]
TEXT_COLUMNS = ["order_id", "order_date", "customer_id", "product", "region", "qty", "amount",
                "profit", "discounts", "remarks"]
SAMPLE_FRACTION = 0.3
SAMPLE_SEED = 20240115
# From this many rows on, a sample's date rate is within 0.05 of the upload's in all but 1 of 10,000 columns.
WHOLE_BELOW = 5000


def upload_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text uploads of a data folder."""
    return read_table(spark, base_dir, UPLOAD_ROWS)


# --- Profiling --------------------------------------------------------------

def upload_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload and text column: position, rows, filled, date and number cells, flags."""
    return profiling.column_profile(upload_rows(spark, base_dir), TEXT_COLUMNS, KEY)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload and text column: fill, date and number counts and name-based flags."""
    return upload_profile(spark, base_dir).drop("position")


def date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each upload where at least 60% of rows hold a date."""
    return profiling.date_columns(upload_profile(spark, base_dir), KEY)


def numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each upload where at least 60% of rows hold a number."""
    return profiling.numeric_columns(upload_profile(spark, base_dir), KEY)


def date_columns_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date columns estimated from about 30% of the rows of each large upload.

    Rows are chosen by a hash of their number, so the sample does not depend on how
    the table is stored.  Uploads too small for a sample to decide are read whole.
    """
    rows = upload_rows(spark, base_dir)
    sizes = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    chosen = F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), *KEY, "row_no"), F.lit(1000)) < int(1000 * SAMPLE_FRACTION)
    sample = rows.join(sizes, KEY).where((F.col("_n") < WHOLE_BELOW) | chosen)
    profile = profiling.column_profile(sample, TEXT_COLUMNS, KEY)
    return profiling.date_columns(profile, KEY).withColumnRenamed("date_rate", "est_rate")


def upload_role_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles per upload; the per-column profile is written alongside."""
    profile_path = run_folder(spark, "upload_profile")
    upload_profile(spark, base_dir).write.parquet(profile_path)
    profile = spark.read.parquet(profile_path)
    return profiling.column_roles(profile, KEY)


def numeric_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload, the share of numeric amount cells, with a warning below 70%."""
    return profiling.numeric_quality(upload_rows(spark, base_dir), "amount", KEY)


# --- Typing -----------------------------------------------------------------

def coerce_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each upload's order dates parsed under the layout that fits most of its cells."""
    typed = uploads.coerce_timestamp(upload_rows(spark, base_dir), "order_date", KEY)
    return typed.select("upload_id", "row_no", "order_date", "order_ts")


def coerce_timestamp_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload validation; rows of rejected uploads are written to a quarantine table."""
    rows = upload_rows(spark, base_dir)
    status = uploads.timestamp_validation(rows, "order_date", KEY)
    status_path = run_folder(spark, "date_validation")
    status.write.parquet(status_path)
    status = spark.read.parquet(status_path)
    rejected = status.where(F.col("status") == "rejected").select(*KEY)
    rows.join(rejected, KEY, "left_semi").write.parquet(run_folder(spark, "date_quarantine"))
    return status


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The amount text of every uploaded row as a number, NULL when it is not one."""
    rows = upload_rows(spark, base_dir)
    return rows.select("upload_id", "row_no", "amount", cells.to_number("amount").alias("amount_num"))


def typed_upload_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text uploads as typed sales rows: parsed order date, numeric amount and profit."""
    typed = uploads.typed_rows(upload_rows(spark, base_dir), KEY, "order_date",
                               {"amount_num": "amount", "profit_num": "profit"})
    return typed.select("upload_id", "row_no", "order_id", "order_ts", "customer_id", "product",
                        "region", "amount_num", "profit_num")


def upload_to_typed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows, written as a table, with uploads under 70% numeric amounts flagged."""
    path = run_folder(spark, "typed_upload_rows")
    typed_upload_rows(spark, base_dir).write.parquet(path)
    flags = profiling.numeric_quality(upload_rows(spark, base_dir), "amount", KEY)
    flags.where("warn").write.parquet(run_folder(spark, "low_numeric_uploads"))
    return spark.read.parquet(path)


def upload_quality(spark: SparkSession, base_dir: str, warn_above: float = 0.3) -> DataFrame:
    """Per text upload: rows, repeated rows, the share of dates that do not parse
    under its chosen layout and of amounts that are not numbers, and a warning
    when either share exceeds ``warn_above`` -- the uploads to review before
    their rows feed the dashboard.

    Rows with the same (upload_id, row_no) are copies of one data row.
    """
    rows = upload_rows(spark, base_dir)
    dates = uploads.timestamp_validation(rows, "order_date", KEY)
    counts = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("row_no")).alias("repeated_rows"),
        F.count_if(~cells.is_number("amount")).alias("_bad_amounts"))
    bad_dates = (F.col("n_rows") - F.col("non_null") + F.col("failed")) / F.col("n_rows")
    bad_amounts = F.col("_bad_amounts") / F.col("n_rows")
    return counts.join(dates, KEY).select(
        *KEY, "n_rows", "repeated_rows", bad_dates.alias("bad_date_share"),
        bad_amounts.alias("bad_amount_share"),
        ((bad_dates > warn_above) | (bad_amounts > warn_above)).alias("warn"))


def upload_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text upload, the dashboard's headline KPIs over its rows with a parsed date:
    amount sum, lines, distinct order ids and average order value (NULL without orders)."""
    typed = typed_upload_rows(spark, base_dir).where(F.col("order_ts").isNotNull())
    return typed.groupBy(*KEY).agg(
        F.coalesce(F.sum("amount_num"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
    ).withColumn("avg_order_value", F.try_divide(F.col("revenue"), F.col("distinct_orders")))


def text_upload_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text upload, monthly revenue after typing its dates and amounts, zero-filled."""
    typed = typed_upload_rows(spark, base_dir)
    return timeseries.resample(typed, "order_ts", "amount_num", "MS", keys=KEY)


# --- Landed files -----------------------------------------------------------

def upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed files of a data folder, bytes unchanged."""
    return read_table(spark, base_dir, UPLOAD_FILES)


def csv_upload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every CSV upload, written as a table; files without a data record are listed."""
    files = upload_files(spark, base_dir)
    path = run_folder(spark, "csv_cells")
    csv_bytes.csv_cells(files).write.parquet(path)
    parsed = spark.read.parquet(path)
    csv_bytes.files_without_records(files, parsed).write.parquet(run_folder(spark, "csv_without_records"))
    return parsed


def csv_upload_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CSV upload, monthly revenue over its dated records, zero-filled between its first and last month.

    Columns and revenue follow the upload report: files without a revenue column take price x quantity, and files
    whose filled date cells are all dates stay, however few they are.  Files landed twice count under each upload id.
    """
    lines = upload_report.dated_lines(*csv_file_columns(upload_files(spark, base_dir)))
    return timeseries.resample(lines, "order_date", "revenue", "MS", keys=KEY)


def csv_file_columns(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells of all CSV files among ``files``, parsed once and stored, and each file's columns by role."""
    spark = files.sparkSession
    path = run_folder(spark, "csv_cells")
    csv_bytes.csv_cells(files).write.parquet(path)
    parsed = spark.read.parquet(path)
    columns = upload_report.file_columns(csv_bytes.csv_headers(files), parsed)
    columns.write.parquet(path + "_columns")
    return parsed, spark.read.parquet(path + "_columns")


def csv_upload_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which column of each CSV upload holds dates, revenue, prices, quantities, costs, products, customers and regions."""
    return upload_report.roles_table(csv_file_columns(upload_files(spark, base_dir))[1])


def csv_upload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales report of every CSV upload: total, products and regions with revenue and profit, best first."""
    parsed, columns = csv_file_columns(upload_files(spark, base_dir))
    return upload_report.report(upload_report.sales_lines(parsed, columns), columns)


def raw_file_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the landed files; the archive folder is fixed per input table, so reruns add nothing."""
    source = table_path(base_dir, UPLOAD_FILES)
    if "://" not in source:
        source = os.path.abspath(source)
    root = stable_folder(spark, "landing", source)
    manifest = landing.land_files(upload_files(spark, base_dir), root)
    return manifest.select("upload_id", "user_ref", "file_name", "sha256", "archive_key", "length", "is_new")


# --- PDF tables -------------------------------------------------------------

def pdf_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tables found on the pages of uploaded PDFs."""
    return read_table(spark, base_dir, PDF_PAGES)


def pdf_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of every usable table of every uploaded PDF, under their headers."""
    return pdf_tables.table_rows(pdf_tables.usable_tables(pdf_pages(spark, base_dir)))


def pdf_table_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each file's first usable table, written as a table; files without one are listed."""
    pages = pdf_pages(spark, base_dir)
    tables = pdf_tables.usable_tables(pages)
    path = run_folder(spark, "pdf_first_tables")
    pdf_tables.table_rows(pdf_tables.first_tables(tables)).write.parquet(path)
    pdf_tables.files_without_tables(pages, tables).write.parquet(run_folder(spark, "pdf_without_tables"))
    return spark.read.parquet(path).select("upload_id", "path", "page", "table_no", "row_no", "header", "cells")


def pdf_sales(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The first usable table of every PDF with its columns by role, stored, and the folder's PDF pages."""
    pages = pdf_pages(spark, base_dir)
    path = run_folder(spark, "pdf_sales_tables")
    table_sales.table_columns(pdf_tables.first_tables(pdf_tables.usable_tables(pages))).write.parquet(path)
    return spark.read.parquet(path), pages


def pdf_table_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per PDF, monthly revenue of its first usable table, zero-filled between its first and last month.

    Files in which no table has a data row and files whose table has no dates are written as tables.
    """
    tables, pages = pdf_sales(spark, base_dir)
    pdf_tables.files_without_tables(pages, tables).write.parquet(run_folder(spark, "pdf_without_tables"))
    tables.where("date IS NULL").select(*KEY).write.parquet(run_folder(spark, "pdf_without_dates"))
    return timeseries.resample(table_sales.table_lines(tables.where("date IS NOT NULL")), "order_date", "revenue", "MS", keys=KEY)


# --- One report over whatever was uploaded ------------------------------------

def upload_full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, products, regions, daily revenue and customer scores of every uploaded CSV and PDF file, one row per number.

    Each file's month, quarter, half-year and year forecasts are written as a table, with a status where a series is too short or its fit fails.
    """
    parsed, columns = csv_file_columns(upload_files(spark, base_dir))
    tables, _ = pdf_sales(spark, base_dir)
    csv, pdf = F.lit("csv").alias("source"), F.lit("pdf").alias("source")
    lines = upload_report.sales_lines(parsed, columns).select(csv, "*").unionByName(table_sales.report_lines(tables).select(pdf, "*"))
    folder = run_folder(spark, "upload_full_report")
    full_report.member_sums(lines).write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")

    months = (full_report.daily_revenue(sums).groupBy(*full_report.FILE, F.trunc("ds", "month").alias("ds"))
              .agg(F.sum("y").alias("y")))
    forecasting.multi_grain_forecast(stack_grains(months, full_report.FILE), "grain", REPORT_GRAINS, keys=full_report.FILE) \
        .write.parquet(f"{folder}/forecasts")
    files = columns.select(csv, "upload_id").unionByName(tables.select(pdf, "upload_id"))
    return full_report.report(files, sums)


# --- One table of all sales ---------------------------------------------------

CURATED = "source string, upload_id bigint, order_date date, product string, region string, revenue double"


def first_copies(files: DataFrame) -> DataFrame:
    """Of each user's files with equal bytes the one that landed first, ties to the smaller upload id."""
    first = (files.groupBy("user_ref", F.sha2("content", 256).alias("_digest"))
             .agg(F.min(F.struct("received_at", "upload_id"))["upload_id"].alias("upload_id")))
    return files.join(first.select("upload_id"), "upload_id", "left_semi")


def curated_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """All uploaded sales, typed, text, CSV and PDF, as one table of lines with a date and revenue.

    Repeated rows of a table and repeated CSV files of a user count once.  The lines are written once, by ``status`` and
    month: 'clean' lines are the result, the others are set aside as 'no date' or 'no revenue'.
    """
    # Lines that agree in their order and line number, or in upload and row number, are copies of each other.
    typed = (read_table(spark, base_dir, ORDER_LINES)
             .select("order_ref", "line_no", "upload_id", "order_ts", "sku", "region", "sales").distinct()
             .select("upload_id", F.col("order_ts").cast("date").alias("order_date"), F.col("sku").alias("product"), "region",
                     nan_as_null("sales").alias("revenue")))
    text = (typed_upload_rows(spark, base_dir).select("upload_id", "row_no", "order_ts", "product", "region", "amount_num").distinct()
            .select("upload_id", F.col("order_ts").cast("date").alias("order_date"), "product", "region",
                    F.col("amount_num").alias("revenue")))
    csv_lines = upload_report.dated_lines(*csv_file_columns(first_copies(upload_files(spark, base_dir).where(csv_bytes.is_csv_name()))))
    pdf_lines = table_sales.table_lines(pdf_sales(spark, base_dir)[0])

    lines = None
    for source, part in {"typed": typed, "text": text, "csv": csv_lines, "pdf": pdf_lines}.items():
        part = part.select(F.lit(source).alias("source"), "upload_id", "order_date", "product", "region", "revenue")
        lines = part if lines is None else lines.unionByName(part)
    status = F.when(F.col("order_date").isNull(), "no date").when(F.col("revenue").isNull(), "no revenue").otherwise("clean")
    path = run_folder(spark, "curated_sales")
    # Rebalancing gives each month few files and splits large months.
    (lines.select("*", status.alias("status"), F.date_format("order_date", "yyyy-MM").alias("month"))
     .hint("rebalance", "status", "month").write.partitionBy("status", "month").parquet(path))
    stored = spark.read.schema(f"{CURATED}, status string, month string").parquet(path)
    return stored.where("status = 'clean'").drop("status", "month")
