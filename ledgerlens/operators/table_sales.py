"""Sales lines of tables that are held whole, as rows of cells with the header first.

The columns are found and the dates' layout is chosen within the nested rows, so a table
stays one value until its lines are known; it is never spread out into single cells.
Column names and revenue follow the upload report's rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import cells
from ledgerlens.operators.upload_report import LABELS, MEASURES, named_for, revenue_and_profit

MONTH_LAYOUT = r"^[0-9]{4}-[0-9]{2}$"
# Thousands in groups of three: 1,200 or 12,345,678.90.
GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
N_LAYOUTS = len(cells.FORMAT_NAMES) + 1


def parse_date(cell: Column, layout: int) -> Column:
    """The cell's time under one of the upload date layouts, or as a month, the last layout."""
    if layout < len(cells.FORMAT_NAMES):
        return cells.parse_with_format(cell, cells.FORMAT_NAMES[layout])
    month = F.trim(cell)
    return F.when(month.rlike(MONTH_LAYOUT), F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd").cast("timestamp_ntz"))


def to_number(cell: Column) -> Column:
    """The cell as a number, with commas between groups of thousands allowed, else NULL."""
    trimmed = F.trim(cell)
    return cells.to_number(F.when(trimmed.rlike(GROUPED_NUMBER), F.replace(trimmed, F.lit(","), F.lit(""))).otherwise(trimmed))


def _places(header: Column, role: str, more: tuple[str, ...] = ()) -> Column:
    """Positions of the header cells that name ``role``, from 0."""
    return F.array_compact(F.transform(header, lambda name, i: F.when(named_for(role, name, more), i)))


def _date_column(header: Column, data: Column, threshold: float) -> Column:
    """``at`` and ``layout`` of the first column named for dates that also holds them, else NULL."""
    def is_date(layout: int) -> Callable[[Column], Column]:
        return lambda cell: parse_date(cell, layout).isNotNull()

    def judged(at: Column) -> Column:
        values = F.transform(data, lambda row: F.get(row, at))
        filled = F.size(F.array_compact(values))
        parsed = F.array(*[F.struct(F.size(F.filter(values, is_date(k))).alias("n"), F.lit(-k).alias("k"))
                           for k in range(N_LAYOUTS)])
        best = F.array_max(parsed)
        fits = (best["n"] > 0) & ((best["n"] == filled) | (best["n"] >= threshold * F.size(data)))
        return F.struct(at.alias("at"), (-best["k"]).alias("layout"), fits.alias("fits"))

    return F.get(F.filter(F.transform(_places(header, "date", ("month",)), judged), lambda c: c["fits"]), F.lit(0))


def table_columns(tables: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Each table of ``upload_id`` and ``rows`` with the places of its columns by role, NULL where it has none."""
    header, data = F.col("rows")[0], F.slice("rows", 2, F.size("rows"))
    places = {role: _places(header, role) for role in MEASURES + LABELS if role not in ("date", "profit")}
    places["profit"] = F.array_compact(F.transform(header, lambda name, i: F.when(F.lower(name) == "profit", i)))
    return tables.select("upload_id", data.alias("data"), _date_column(header, data, threshold).alias("date"),
                         *[F.get(place, F.lit(0)).alias(role) for role, place in places.items()])


def _order_time(row: Column) -> Column:
    layout = F.col("date.layout")
    return F.coalesce(*[F.when(layout == k, parse_date(F.get(row, F.col("date.at")), k)) for k in range(N_LAYOUTS)])


def report_lines(columns: DataFrame) -> DataFrame:
    """One row per data row as :func:`upload_report.sales_lines` gives them for other files."""
    rows = columns.select("*", F.explode("data").alias("row"))
    roles = [r for r in MEASURES + LABELS if r != "date"]
    records = rows.select("upload_id", _order_time(F.col("row")).alias("order_ts"), *[F.get("row", F.col(r)).alias(r) for r in roles],
                          *[F.col(r).isNotNull().alias(f"has_{r}") for r in roles])
    return revenue_and_profit(records, lambda role: to_number(F.col(role))).select(
        "upload_id", "order_ts", "product", "region", "customer", "revenue", "profit")


def table_lines(columns: DataFrame) -> DataFrame:
    """One row per data row: ``upload_id``, ``order_date``, ``product``, ``region`` and ``revenue``.

    Revenue is the revenue column, or price x quantity in tables without one.  Cells that do not fit, that a short row
    lacks or whose column the table lacks are NULL; cells beyond the header are ignored.
    """
    rows = columns.select("*", F.explode("data").alias("row"))

    def cell(role: str) -> Column:
        return F.get(F.col("row"), F.col(role))

    revenue = F.when(F.col("revenue").isNotNull(), to_number(cell("revenue"))).otherwise(to_number(cell("price")) * to_number(cell("quantity")))
    return rows.select("upload_id", _order_time(F.col("row")).cast("date").alias("order_date"), cell("product").alias("product"), cell("region").alias("region"),
                       revenue.alias("revenue"))
