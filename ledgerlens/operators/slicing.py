"""Slices of the fact table and derived line measures.

The dashboard works on a *slice*: order lines in a date range, optionally
restricted to chosen products and regions, with the value column coerced to a
number.  Filters are plain ``where`` clauses so Catalyst pushes them into the
Parquet scan (the date test reaches it through the date cast).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.values import as_col, nan_as_null


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def with_dates(df: DataFrame, ts: str) -> DataFrame:
    """Rows whose timestamp is set: the base of every dashboard panel."""
    return df.where(F.col(ts).isNotNull())


def with_value(df: DataFrame, value: str, value_out: str = "value_numeric") -> DataFrame:
    """Add the value column as a double, with NaN and what is no number as NULL."""
    return df.withColumn(value_out, nan_as_null(F.col(value).try_cast("double")))


def filter_date_range(df: DataFrame, ts: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose timestamp's calendar date lies in [start, end], both ends inclusive.

    Null timestamps fail the test, so they never reach the dashboard.
    """
    day = F.col(ts).cast("date")
    return df.where(day.between(_as_date(start), _as_date(end)))


def filter_members(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Rows whose column, compared as an exact string, is one of ``values``.

    An empty or missing list means no filter.  Nulls never match.
    """
    return df.where(F.col(column).cast("string").isin(list(values))) if values else df


def sales_slice(df: DataFrame, ts: str, value: str, start: str | dt.date, end: str | dt.date,
                product: str | None = None, products: Sequence[str] | None = None,
                region: str | None = None, regions: Sequence[str] | None = None,
                value_out: str = "value_numeric") -> DataFrame:
    """The dashboard slice: date range, product and region filters, plus the coerced value.

    ``value_out`` is the value column as a double with NaN as NULL.  An empty
    slice is an empty DataFrame.
    """
    out = filter_date_range(df, ts, start, end)
    if product is not None:
        out = filter_members(out, product, products)
    if region is not None:
        out = filter_members(out, region, regions)
    return with_value(out, value, value_out)


def derive_revenue(df: DataFrame, value: str | None = None, price: str | None = None,
                   quantity: str | None = None) -> Column:
    """Line revenue: the value column if chosen, else price x quantity, else 0.

    A null operand counts as 0.
    """
    if value is not None:
        return F.coalesce(nan_as_null(value), F.lit(0.0))
    if price is not None and quantity is not None:
        return F.coalesce(as_col(price), F.lit(0.0)) * F.coalesce(as_col(quantity), F.lit(0.0))
    return F.lit(0.0)


def derive_profit(df: DataFrame, revenue: Column, profit: str | None = None,
                  price: str | None = None, cost: str | None = None,
                  quantity: str | None = None) -> Column:
    """Line profit: the profit column if offered (null as 0); else
    (price - cost) x quantity with null price or cost as 0 and a null or absent
    quantity as 1; else 20% of revenue.
    """
    if profit is not None:
        return F.coalesce(nan_as_null(profit), F.lit(0.0))
    if price is not None and cost is not None:
        qty = F.coalesce(as_col(quantity), F.lit(1.0)) if quantity is not None else F.lit(1.0)
        return (F.coalesce(as_col(price), F.lit(0.0)) - F.coalesce(as_col(cost), F.lit(0.0))) * qty
    return revenue * F.lit(0.2)
