"""Tables found in PDF pages (``pdf_pages.tables``): shaping into rows.

Each page row holds its tables in page order, each a list of rows of cells
with the header first.  Tables with fewer than two rows are skipped.  Cells
stay text exactly as stored: nulls stay null, nothing is trimmed, and a ragged
row keeps its own length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_KEY = ["upload_id", "path", "page", "table_no"]


def usable_tables(pages: DataFrame) -> DataFrame:
    """One row per table with at least two rows: (upload_id, path, page, table_no, rows)."""
    exploded = pages.select("upload_id", "path", "page",
                            F.posexplode("tables").alias("_pos", "rows"))
    return (exploded.where(F.size("rows") >= 2)
            .select("upload_id", "path", "page", (F.col("_pos") + 1).cast("int").alias("table_no"), "rows"))


def table_rows(tables: DataFrame) -> DataFrame:
    """Data rows (every row after the header) of each table, row_no from 1."""
    return tables.select(
        *TABLE_KEY, F.col("rows")[0].alias("header"),
        F.posexplode(F.slice("rows", 2, F.size("rows") - 1)).alias("_pos", "cells"),
    ).select(*TABLE_KEY, (F.col("_pos") + 1).cast("int").alias("row_no"), "header", "cells")


def first_tables(tables: DataFrame) -> DataFrame:
    """The first usable table of each file, by page then position on the page.

    The choice is an aggregation (a partial minimum in every task), not a
    window, so a file with very many tables is not collected on one task.
    """
    first = tables.groupBy("upload_id").agg(F.min(F.struct("page", "table_no")).alias("_first"))
    return (tables.join(first, "upload_id")
            .where((F.col("page") == F.col("_first.page")) & (F.col("table_no") == F.col("_first.table_no")))
            .drop("_first"))


def files_without_tables(pages: DataFrame, tables: DataFrame) -> DataFrame:
    """Files in which no table has two rows."""
    files = pages.select("upload_id", "path").distinct()
    return files.join(tables.select("upload_id").distinct(), "upload_id", "left_anti")
