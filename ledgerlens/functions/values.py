"""Measures: missing values, money sums and rounding.

NaN in a measure means missing, as it does in the sales files: Spark's ``sum``
would propagate NaN, so measures pass through :func:`nan_as_null` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: str | Column) -> Column:
    """The measure with NaN turned into NULL."""
    return F.nanvl(as_col(c), F.lit(None).cast("double"))


def zero_if_missing(c: str | Column) -> Column:
    """The measure with NaN and NULL turned into 0 (the batch report's revenue)."""
    return F.coalesce(nan_as_null(c), F.lit(0.0))


def value_sum(c: str | Column) -> Column:
    """Sum skipping NaN and NULL; an all-missing (or empty) sum is 0."""
    return F.coalesce(F.sum(nan_as_null(c)), F.lit(0.0))


def exact_sum(c: str | Column) -> Column:
    """Sum of money as decimals, so that equal totals are equal whatever order they are added in."""
    return F.sum(as_col(c).try_cast("decimal(38,10)"))


def null_skipping_sum(c: str | Column) -> Column:
    """Sum skipping NULL; an all-null sum is 0 (NaN is kept as a value)."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0.0))


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, on the scaled double.

    ``rint(x * 100) / 100`` gives 1.01 for 1.015, like NumPy's ``round``;
    Spark's ``round`` and ``bround`` work on the decimal value and give 1.02.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def guarded_ratio(num: Column, den: Column, when_zero: Column | None = None) -> Column:
    """num / den, or ``when_zero`` (default NULL) when den is 0 or NULL."""
    fallback = when_zero if when_zero is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(num / den)
