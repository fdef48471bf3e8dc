"""Calendar buckets for time series.

Every label is a ``DATE`` computed from the calendar date of a (zone-free)
timestamp, so results do not depend on the session time zone.

Frequencies:

* ``D``  -- the day
* ``W``  -- the Sunday that ends a Monday-to-Sunday week (a Sunday keeps its date)
* ``MS``, ``QS``, ``YS`` -- first day of the month, quarter, year
* ``M``, ``Q``, ``Y``   -- last day of the month, quarter, year
* ``6M`` -- half-years anchored on the first month with data (see :func:`half_year_label`)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.values import as_col

START_FREQS = ("D", "W", "MS", "QS", "YS")
END_FREQS = ("M", "Q", "Y")

# Step of each frequency's calendar, as a Spark interval literal.
STEP = {
    "D": "INTERVAL 1 DAY",
    "W": "INTERVAL 7 DAYS",
    "MS": "INTERVAL 1 MONTH",
    "QS": "INTERVAL 3 MONTHS",
    "YS": "INTERVAL 1 YEAR",
}

# Months in one bucket of the month-end frequencies.
END_MONTHS = {"M": 1, "Q": 3, "Y": 12}

# English day names, Monday first; day_no 1..7 indexes this list.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp as stored."""
    return as_col(ts).cast("date")


def week_ending_sunday(d: Column) -> Column:
    """The Sunday ending the Monday-to-Sunday week of date ``d``.

    ``weekday`` is 0 for Monday, so Sunday (6) maps to itself.  ``next_day``
    would skip a week on Sundays and ``date_trunc('week')`` gives the Monday.
    """
    return F.date_add(d, F.lit(6) - F.weekday(d))


def period_start(ts: str | Column, freq: str) -> Column:
    """Start-labelled bucket (``D``, ``W``, ``MS``, ``QS``, ``YS``) of a timestamp."""
    d = day_of(ts)
    if freq == "D":
        return d
    if freq == "W":
        return week_ending_sunday(d)
    if freq == "MS":
        return F.trunc(d, "month")
    if freq == "QS":
        return F.trunc(d, "quarter")
    if freq == "YS":
        return F.trunc(d, "year")
    raise ValueError(f"unknown start frequency {freq!r}")


def period_end_month_start(ts: str | Column, freq: str) -> Column:
    """First day of the last month of the ``M``/``Q``/``Y`` bucket of a timestamp.

    Calendars of month-end labels are built from month starts and turned into
    month ends with ``last_day`` afterwards: a sequence that starts on
    28 February would otherwise stay on the 28th.
    """
    d = day_of(ts)
    if freq == "M":
        return F.trunc(d, "month")
    if freq == "Q":
        return F.add_months(F.trunc(d, "quarter"), 2)
    if freq == "Y":
        return F.add_months(F.trunc(d, "year"), 11)
    raise ValueError(f"unknown end frequency {freq!r}")


def half_year_month_start(ts: str | Column, first_month: Column) -> Column:
    """First day of the last month of the data-anchored half-year of ``ts``.

    With ``m0`` the first month with data, the first bucket holds only ``m0``
    and each later bucket the next six months: the month ``k`` months after
    ``m0`` falls in the bucket ending ``ceil(k / 6) * 6`` months after ``m0``.
    """
    k = F.months_between(F.trunc(day_of(ts), "month"), first_month).cast("int")
    return F.add_months(first_month, (F.ceil(k / F.lit(6)) * 6).cast("int"))
