"""Reading the sales tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
UPLOAD_ROWS = "upload_rows"
UPLOAD_FILES = "upload_files"
PDF_PAGES = "pdf_pages"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table in a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))
