"""Headline KPIs and per-key totals of a slice.

All are single aggregations: Spark runs them as a partial aggregate in every
task and one small final aggregate, so a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.values import null_skipping_sum, value_sum


def sales_kpis(df: DataFrame, value: str, order_key: str | None = "Order ID") -> DataFrame:
    """Revenue, line count ("total orders" as the dashboard labels it),
    distinct orders and average order value.

    With an order key column the average is revenue / distinct orders (NULL
    when there are no orders); without one, distinct_orders is NULL and the
    average is the mean non-missing value.
    """
    if order_key is not None and order_key in df.columns:
        distinct = F.count_distinct(F.col(order_key))
        average = F.try_divide(F.col("revenue"), F.col("distinct_orders"))
    else:
        distinct = F.lit(None).cast("bigint")
        average = F.col("_mean_value")
    agg = df.agg(
        value_sum(value).alias("revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        distinct.alias("distinct_orders"),
        F.avg(F.nanvl(F.col(value), F.lit(None).cast("double"))).alias("_mean_value"),
    )
    return agg.select("revenue", "total_orders", F.col("distinct_orders").cast("bigint"),
                      average.cast("double").alias("avg_order_value"))


def profit_kpis(df: DataFrame, value: str, profit: str) -> DataFrame:
    """Revenue, profit and margin percent (0 when revenue is 0)."""
    agg = df.agg(value_sum(value).alias("revenue"),
                 null_skipping_sum(F.col(profit).try_cast("double")).alias("profit"))
    return agg.select(
        "revenue", "profit",
        F.when(F.col("revenue") != 0, F.lit(100.0) * F.col("profit") / F.col("revenue"))
        .otherwise(F.lit(0.0)).alias("margin_pct"))


def sales_vs_profit(df: DataFrame, key: str, value: str, profit: str) -> DataFrame:
    """Value and profit sums per key (product, or region when no product is chosen).

    Null keys are left out; profit is coerced to a number first.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(value_sum(value).alias("sales_sum"),
                 null_skipping_sum(F.col(profit).try_cast("double")).alias("profit_sum")))


def totals_by_key(df: DataFrame, key: str, measures: dict[str, str]) -> DataFrame:
    """Sums of already-cleaned measure columns per non-null key."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.sum(src).alias(name) for name, src in measures.items()]))


def value_totals(df: DataFrame, keys: list[str], value: str, out: str = "value") -> DataFrame:
    """Value sums (NaN and NULL skipped, all-missing 0) per non-null key combination."""
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(value_sum(value).alias(out))
