"""The dashboard's overview panels for one slice.

Every panel is a small aggregate of the slice: headline KPIs, the monthly
trend, the 7-day moving average of the last 91 days, month-on-month growth,
weekday totals, the top-10 Pareto and the sales-versus-profit scatter.  One pass over the rows
sums them by day, by product and by order at once; all panels come from these sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.values import null_skipping_sum, value_sum
from ledgerlens.operators import ranking, timeseries


@dataclass(frozen=True)
class Roles:
    """Column names of the slice's roles."""

    date: str
    value: str
    product: str | None = None
    region: str | None = None
    profit: str | None = None
    order_key: str | None = None


def slice_sums(slice_df: DataFrame, roles: Roles) -> DataFrame:
    """Sums of the slice per day, per product and, in one row, the number of orders.

    ``by`` says which: 'day', 'member' or 'order'.  Without a product role members are regions.
    """
    def role(name: str | None, kind: str) -> Column:
        return F.col(name) if name else F.lit(None).cast(kind)

    rows = slice_df.select(
        role(roles.date, "timestamp_ntz").cast("date").alias("day"), role(roles.product or roles.region, "string").alias("member"),
        role(roles.order_key, "string").alias("order"), F.col(roles.value).try_cast("double").alias("value"),
        role(roles.profit, "double").try_cast("double").alias("profit"))
    sets = [["day"], ["member"], ["order"]]
    each = rows.groupingSets([[F.col(c) for c in s] for s in sets], "day", "member", "order").agg(
        F.grouping_id().alias("set"), value_sum("value").alias("y"), null_skipping_sum("profit").alias("profit"), F.count(F.lit(1)).alias("lines"),
        F.count(F.nanvl("value", F.lit(None).cast("double"))).alias("values"))
    # A set's bits stand for the columns that it leaves out.
    by = F.when(F.col("set") == 0b011, "day").when(F.col("set") == 0b101, "member").otherwise("order")
    return each.groupBy(by.alias("by"), "day", "member").agg(
        F.sum("y").alias("y"), F.sum("profit").alias("profit"), F.sum("lines").alias("lines"), F.sum("values").alias("values"),
        F.count("order").alias("orders"))


def panels(sums: DataFrame, roles: Roles, top_n: int = 10, ma_window: int = 7) -> dict[str, DataFrame]:
    """The tables behind the panels, from stored :func:`slice_sums`."""
    days = sums.where("by = 'day'").select(F.col("day").alias("ds"), "y", "lines")
    members = sums.where("by = 'member' AND member IS NOT NULL")
    of_days = {c: F.coalesce(F.sum(F.when(F.col("by") == "day", F.col(c))), F.lit(0)) for c in ("y", "profit", "lines", "values")}
    orders = F.sum(F.when(F.col("by") == "order", F.col("orders"))) if roles.order_key else F.lit(None).cast("bigint")
    totals = sums.agg(*[total.alias(c) for c, total in of_days.items()], orders.alias("orders"))
    sales = totals.select(
        F.col("y").alias("revenue"), F.col("lines").alias("total_orders"), F.col("orders").alias("distinct_orders"),
        F.try_divide("y", "orders" if roles.order_key else "values").alias("avg_order_value"))
    dated = days.where("ds IS NOT NULL").select("ds", "y")
    monthly = timeseries.resample(dated, "ds", "y", "MS")
    daily = timeseries.trailing_days(timeseries.fill_calendar(dated, [], "INTERVAL 1 DAY"), days=90)
    out = {"sales_kpis": sales, "resample_monthly": monthly, "period_growth": timeseries.period_growth(monthly),
           "moving_average": timeseries.moving_average(daily, window=ma_window),
           "weekday_sales": timeseries.weekday_sales(dated, "ds", "y")}
    if roles.profit:
        margin = F.when(F.col("y") != 0, F.lit(100.0) * F.col("profit") / F.col("y")).otherwise(0.0)
        out["profit_kpis"] = totals.select(F.col("y").alias("revenue"), "profit", margin.alias("margin_pct"))
    if roles.product:
        out["pareto_top_n"] = ranking.pareto_top_n(members.select("member", F.col("y").alias("value")), "member", "value", top_n)
    if roles.profit and (roles.product or roles.region):
        out["sales_vs_profit"] = members.select("member", F.col("y").alias("sales_sum"), F.col("profit").alias("profit_sum"))
    return out


# What each panel shows: the column that its numbers belong to, and the columns holding them.
PANEL_NUMBERS = {
    "sales_kpis": (None, ["revenue", "total_orders", "distinct_orders", "avg_order_value"]),
    "profit_kpis": (None, ["revenue", "profit", "margin_pct"]),
    "moving_average": ("ds", ["y", "y_ma"]),
    "resample_monthly": ("ds", ["y"]),
    "period_growth": (None, ["last_value", "prev_value", "growth_pct"]),
    "weekday_sales": ("day_name", ["revenue"]),
    "pareto_top_n": ("member", ["rank", "value", "cum_value", "cum_pct"]),
    "sales_vs_profit": ("member", ["sales_sum", "profit_sum"]),
}


def numbers(sums: DataFrame, roles: Roles) -> DataFrame:
    """Every number of every panel as ``panel``, ``item``, ``measure`` and ``value``; nothing for an empty slice.

    ``item`` is the ISO date, day name or product that a number belongs to, or 'all'.
    """
    out = None
    for name, panel in panels(sums, roles).items():
        item, measures = PANEL_NUMBERS[name]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        rows = panel.select((F.col(item).cast("string") if item else F.lit("all")).alias("item"), F.inline(values)) \
            .select(F.lit(name).alias("panel"), "item", "measure", "value")
        out = rows if out is None else out.unionByName(rows)
    return out.where(sums.agg(F.count(F.lit(1))).scalar() > 0)


def overview(sums: DataFrame, roles: Roles) -> DataFrame:
    """The numbers that the charts show, as (panel, item, ds, value) rows."""
    found = panels(sums, roles)

    def rows(name: str, panel: str, value: str, item: str | None = None, ds: str | None = None) -> DataFrame:
        return found[name].select(
            F.lit(panel).alias("panel"), (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
            (F.col(ds) if ds else F.lit(None)).cast("date").alias("ds"), F.col(value).cast("double").alias("value"))

    def kpis(name: str, measures: list[str]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(m).alias("item"), F.col(m).cast("double").alias("value")) for m in measures])
        return found[name].select(F.inline(values)).select(
            F.lit("kpi").alias("panel"), "item", F.lit(None).cast("date").alias("ds"), "value")

    parts = [kpis("sales_kpis", PANEL_NUMBERS["sales_kpis"][1]), rows("resample_monthly", "trend", "y", ds="ds"),
             rows("period_growth", "growth", "growth_pct", ds="last_month"), rows("moving_average", "moving_average", "y_ma", ds="ds"),
             rows("weekday_sales", "weekday", "revenue", item="day_name")]
    if "profit_kpis" in found:
        parts.append(kpis("profit_kpis", ["profit", "margin_pct"]))
    if "pareto_top_n" in found:
        parts.append(rows("pareto_top_n", "pareto_cum_pct", "cum_pct", item="member"))
    if "sales_vs_profit" in found:
        parts += [rows("sales_vs_profit", "scatter_sales", "sales_sum", item="member"),
                  rows("sales_vs_profit", "scatter_profit", "profit_sum", item="member")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
