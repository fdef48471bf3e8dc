"""Inventory policy: monthly demand, order quantity, reorder point and dead stock.

Demand is averaged over a product's *active* months (months with rows), and
the reorder point's buffer is one month of demand rather than a statistical
safety stock.  Everything is two levels of ``groupBy``
(product and month, then product) plus column arithmetic; the cutoff for
recent demand is a scalar subquery computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.values import exact_sum, round_half_even, value_sum


@dataclass(frozen=True)
class InventoryCosts:
    """Cost parameters of the order-quantity model."""

    lead_time_days: float = 7.0
    ordering_cost: float = 50.0
    holding_rate: float = 0.2
    unit_cost: float = 10.0

    @property
    def holding_cost(self) -> float:
        return self.unit_cost * self.holding_rate


def _dated_products(df: DataFrame, ts: str, product: str) -> DataFrame:
    return df.where(F.col(ts).isNotNull() & F.col(product).isNotNull())


def monthly_demand(df: DataFrame, ts: str, product: str, quantity: str) -> DataFrame:
    """Quantity per product and month start; only months with rows (no zero-fill)."""
    return (_dated_products(df, ts, product)
            .groupBy(product, F.trunc(F.col(ts).cast("date"), "month").alias("month"))
            .agg(value_sum(quantity).alias("qty")))


def cutoff(df: DataFrame, ts: str, months: int = 6) -> Column:
    """The latest timestamp minus ``months`` calendar months, time of day kept,
    as a scalar subquery computed once.

    Timestamp minus a month interval keeps the time and moves a day past the
    month end to the month end (31 Aug minus 6 months is 29 Feb).
    """
    return df.agg(F.max(ts) - F.expr(f"INTERVAL {months} MONTHS")).scalar()


def demand_by_product(df: DataFrame, ts: str, product: str, quantity: str,
                      months: int = 6) -> DataFrame:
    """Per product: mean active-month demand ``m`` and ``recent_qty`` after the cutoff.

    One pass over the rows: the (product, month) aggregate carries both the
    month's quantity and its quantity after the cutoff, and the product level
    sums and averages those.
    """
    rows = _dated_products(df, ts, product)
    recent = F.when(F.col(ts) > cutoff(df, ts, months), F.col(quantity))
    by_month = rows.groupBy(product, F.trunc(F.col(ts).cast("date"), "month").alias("month")).agg(
        value_sum(quantity).alias("qty"), F.sum(recent).alias("_recent"))
    return by_month.groupBy(product).agg(
        F.avg("qty").alias("m"),
        F.coalesce(F.sum("_recent"), F.lit(0.0)).alias("recent_qty"))


def with_policy(demand: DataFrame, costs: InventoryCosts = InventoryCosts()) -> DataFrame:
    """Add annual_d = 12 m, eoq = sqrt(2 annual_d S / H) and rop = annual_d / 365 x lead + m.

    eoq and rop are NULL when annual_d <= 0 (and eoq when H <= 0); all three
    are rounded half to even to 2 places after computing from unrounded values.
    """
    annual = F.col("m") * F.lit(12.0)
    positive = annual > 0
    h = costs.holding_cost
    eoq = F.sqrt(F.lit(2.0 * costs.ordering_cost) * annual / F.lit(h)) if h > 0 else F.lit(None)
    rop = annual / F.lit(365.0) * F.lit(costs.lead_time_days) + F.col("m")
    return (demand.withColumn("annual_d", round_half_even(annual))
            .withColumn("eoq", F.when(positive, round_half_even(eoq)).cast("double"))
            .withColumn("rop", F.when(positive, round_half_even(rop)).cast("double")))


def inventory_policy(df: DataFrame, ts: str, product: str, quantity: str,
                     costs: InventoryCosts = InventoryCosts()) -> DataFrame:
    """Per product (annual_d, eoq, rop), products with annual_d <= 0 or NaN left out."""
    monthly = monthly_demand(df, ts, product, quantity)
    demand = monthly.groupBy(product).agg(F.avg("qty").alias("m"))
    return (with_policy(demand.where(F.col("m") > 0), costs)
            .select(product, "annual_d", "eoq", "rop"))


def recent_demand(df: DataFrame, ts: str, product: str, quantity: str, months: int = 6) -> DataFrame:
    """Every product with its quantity after the cutoff (strictly later), 0 when none."""
    rows = _dated_products(df, ts, product)
    recent = F.when(F.col(ts) > cutoff(df, ts, months), F.col(quantity))
    return rows.groupBy(product).agg(F.coalesce(F.sum(recent), F.lit(0.0)).alias("recent_qty"))


def dead_stock(recent: DataFrame) -> DataFrame:
    """Products whose recent quantity is exactly 0 (returns cancelling sales count as dead)."""
    return recent.where(F.col("recent_qty") == 0)


def sku_health(recent: DataFrame) -> DataFrame:
    """One row: total, dead and active product counts."""
    return recent.agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.count_if(F.col("recent_qty") == 0).alias("dead_skus"),
    ).withColumn("active_skus", F.col("total_skus") - F.col("dead_skus"))


def policy_backtest(policy: DataFrame, df: DataFrame, ts: str, product: str, quantity: str, first: date, last: date,
                    lead_days: int = 7) -> DataFrame:
    """How each product of ``policy`` would have fared from ``first`` to ``last`` with its ``eoq`` and ``rop``, in whole units.

    Stock starts at both together.  Each day what was ordered ``lead_days`` (1 or more) before arrives, the day's quantity is sold
    as far as stock goes and the rest is lost; once stock and open orders are at most ``rop``, ``eoq`` units are ordered.  Days
    with a negative quantity sell nothing.  A product is one row with an array of its days, which are gone through in order.
    """
    day = F.col(ts).cast("date")
    sold = (df.where(F.col(product).isNotNull() & day.between(F.lit(first), F.lit(last))).groupBy(product, day.alias("day"))
            .agg(F.ceil(exact_sum(quantity)).cast("bigint").alias("units")).where("units > 0")
            .groupBy(product).agg(F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("sold")))
    days = F.sequence(F.lit(first), F.lit(last))
    units = F.transform(days, lambda d: F.coalesce(F.try_element_at("sold", d), F.lit(0).cast("bigint")))
    whole = policy.select(product, F.ceil("eoq").cast("bigint").alias("eoq"), F.ceil("rop").cast("bigint").alias("rop"))
    zero = F.lit(0).cast("bigint")
    start = F.struct((F.col("eoq") + F.col("rop")).alias("stock"), F.array_repeat(zero, lead_days).alias("coming"),
                     zero.alias("lost"), zero.alias("orders"), zero.alias("stockouts"))

    def next_day(state: Column, demand: Column) -> Column:
        available = state["stock"] + state["coming"][0]
        stock = F.greatest(available - demand, zero)
        missing = F.greatest(demand - available, zero)
        open_units = F.aggregate(F.slice(state["coming"], 2, lead_days), zero, lambda a, b: a + b)
        orders = stock + open_units <= F.col("rop")
        return F.struct(stock.alias("stock"),
                        F.concat(F.slice(state["coming"], 2, lead_days), F.array(F.when(orders, F.col("eoq")).otherwise(zero))).alias("coming"),
                        (state["lost"] + missing).alias("lost"), (state["orders"] + orders.cast("bigint")).alias("orders"),
                        (state["stockouts"] + (missing > 0).cast("bigint")).alias("stockouts"))

    demand = F.aggregate("units", zero, lambda a, b: a + b)
    run = (whole.join(sold, product, "left").withColumn("units", units)
           .select(product, "eoq", "rop", demand.alias("demand"), F.aggregate("units", start, next_day).alias("end")))
    return run.select(product, "eoq", "rop", "demand", F.col("end.lost").alias("lost"), F.col("end.orders").alias("orders_placed"),
                      F.col("end.stockouts").alias("stockout_days"), F.col("end.stock").alias("end_stock"),
                      F.when(F.col("demand") > 0, 1 - F.col("end.lost") / F.col("demand")).alias("fill_rate"))
