"""The sales report for each uploaded file on its own.

Every upload has its own header, so the columns that hold dates, revenue,
products and so on are found per file by their names; revenue and profit are
derived where no column has them.  Files are given as cells: ``upload_id``,
``record_no``, ``col_no``, ``column_name``, ``value``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import cells
from ledgerlens.functions.values import exact_sum
from ledgerlens.operators.uploads import choose_date_format

# A column takes a role when its lower-cased name contains one of these.
ROLE_TOKENS = {
    "date": ["date", "ts"],
    "revenue": ["revenue", "sales", "amount", "total", "gross"],
    "price": ["price"],
    "quantity": ["qty", "quantity", "units"],
    "cost": ["cost"],
    "product": ["product", "item", "sku"],
    "customer": ["customer", "client"],
    "region": ["region", "state", "city", "country"],
}
MEASURES = ("revenue", "price", "quantity", "cost", "profit")
LABELS = ("date", "product", "region", "customer")


def named_for(role: str, name: str | Column = "column_name", more: tuple[str, ...] = ()) -> Column:
    """Whether a column's name holds one of the role's tokens, or of ``more``; a NULL name holds none."""
    return F.coalesce(F.lower(name).rlike("|".join([*ROLE_TOKENS[role], *more])), F.lit(False))


def file_columns(headers: DataFrame, cells_df: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Per file, the first fitting column of every role as ``<role>`` (col_no, column_name), else NULL.

    ``headers`` has one row per column of every file; a file without columns has one
    row with NULLs.  A date column must also hold dates: under its best layout all its filled cells parse, or
    ``threshold`` of all; that layout's place in the list is its ``format_index``.
    ``profit`` is the first column of just that name.
    """
    key = ["upload_id", "col_no"]
    dated = cells_df.where(named_for("date"))
    layouts = choose_date_format(dated, "value", key).join(dated.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), key)
    whole = (F.col("non_null") > 0) & (F.col("parsed") == F.col("non_null"))
    dates = layouts.where(whole | (F.col("parsed") >= threshold * F.col("n"))).select(*key, "format_index")
    column = F.struct("col_no", "column_name")
    fits = {role: named_for(role) for role in ROLE_TOKENS}
    fits["date"] = fits["date"] & F.col("format_index").isNotNull()
    fits["profit"] = F.lower("column_name") == "profit"
    return headers.join(dates, key, "left").groupBy("upload_id").agg(
        *[F.min(F.when(fit, F.struct("col_no", "column_name", "format_index") if role == "date" else column)).alias(role)
          for role, fit in fits.items()])


def roles_table(columns: DataFrame) -> DataFrame:
    """One row per file and role: ``upload_id``, ``role``, ``col_no``, ``column_name``."""
    rows = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}.col_no"), F.col(f"{r}.column_name")) for r in ROLE_TOKENS])
    return columns.select("upload_id", F.inline(rows))


def role_cells(cells_df: DataFrame, columns: DataFrame, roles: list[str]) -> DataFrame:
    """One row per record with the cell of each of ``roles`` and ``has_<role>``: whether the file has such a column."""
    places = columns.select("upload_id", *[F.col(f"{r}.col_no").alias(f"{r}_at") for r in roles])
    return cells_df.join(places, "upload_id").groupBy("upload_id", "record_no").agg(
        *[F.max(F.when(F.col("col_no") == F.col(f"{r}_at"), F.col("value"))).alias(r) for r in roles],
        *[F.first(f"{r}_at").isNotNull().alias(f"has_{r}") for r in roles])


def revenue_and_profit(records: DataFrame, to_number: Callable[[str], Column] = cells.to_number) -> DataFrame:
    """``records`` of :func:`role_cells` with the report's ``revenue`` and ``profit`` as numbers.

    Without a revenue column revenue is price x quantity, else 0; without a profit
    column profit is (price - cost) x quantity, else a fifth of revenue.  Cells
    that are no numbers count as 0, but as a quantity of 1 in the profit.
    """

    def number(role: str, missing: float = 0.0) -> Column:
        return F.coalesce(to_number(role), F.lit(missing))

    revenue = (F.when(F.col("has_revenue"), number("revenue"))
               .when(F.col("has_price") & F.col("has_quantity"), number("price") * number("quantity")).otherwise(0.0))
    profit = (F.when(F.col("has_profit"), number("profit"))
              .when(F.col("has_price") & F.col("has_cost"), (number("price") - number("cost")) * number("quantity", 1.0))
              .otherwise(revenue * 0.2))
    return records.withColumns({"revenue": revenue, "profit": profit})


def sales_lines(cells_df: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per record: ``upload_id``, ``order_ts``, ``product``, ``region``, ``customer``, ``revenue`` and ``profit``."""
    records = revenue_and_profit(role_cells(cells_df, columns, list(MEASURES + LABELS)))
    layouts = columns.select("upload_id", F.col("date.format_index").alias("format_index"))
    parsed = cells.parse_with_chosen_format("date", F.col("format_index"))
    return records.join(layouts, "upload_id").select("upload_id", parsed.alias("order_ts"), "product", "region", "customer", "revenue", "profit")


def dated_lines(cells_df: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per record: ``upload_id``, ``order_date``, ``product``, ``region`` and ``revenue``.

    Revenue is the revenue column, or price x quantity in files without one.  Cells that do not fit, and columns that a file lacks, are NULL.
    """
    records = role_cells(cells_df, columns, ["date", "revenue", "price", "quantity", "product", "region"])
    revenue = (F.when(F.col("has_revenue"), cells.to_number("revenue"))
               .otherwise(cells.to_number("price") * cells.to_number("quantity")))
    layouts = columns.select("upload_id", F.col("date.format_index").alias("format_index"))
    parsed = cells.parse_with_chosen_format("date", F.col("format_index")).cast("date")
    return records.join(layouts, "upload_id").select("upload_id", parsed.alias("order_date"), "product", "region", revenue.alias("revenue"))


def report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Totals, products and regions of every file of ``files``, ranked by revenue within each section."""
    sections = F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), m.alias("member"))
        for s, m in (("total", F.lit(None).cast("string")), ("product", F.col("product")), ("region", F.col("region")))]))
    sums = (lines.select("upload_id", "revenue", "profit", sections.alias("s")).select("upload_id", "s.*", "revenue", "profit")
            .where("section = 'total' OR member IS NOT NULL"))
    # Every file has a total, also without records.
    nothing = files.select("upload_id", F.lit("total").alias("section"), F.lit(None).cast("string").alias("member"),
                           F.lit(0.0).alias("revenue"), F.lit(0.0).alias("profit"))
    totals = sums.unionByName(nothing).groupBy("upload_id", "section", "member").agg(
        exact_sum("revenue").alias("revenue"), exact_sum("profit").alias("profit"))
    order = Window.partitionBy("upload_id", "section").orderBy(F.col("revenue").desc(), F.col("member").asc())
    return totals.select("upload_id", "section", F.row_number().over(order).alias("rank"), "member",
                         F.col("revenue").cast("double"), F.col("profit").cast("double"))
