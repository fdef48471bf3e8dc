"""Calendar series: resampling with zero-fill, trailing windows, growth, weekdays, lags.

A series is ``(*keys, ds DATE, y DOUBLE)``.  Aggregation happens first (partial
aggregates in every task), then the calendar of each key -- one row per bucket
between its first and last observed bucket -- is generated from the gaps
between neighbouring buckets.  Windows are
partitioned by the series keys and run over aggregated buckets, never raw rows,
so an unkeyed window holds at most one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar as cal
from ledgerlens.functions.values import as_col, value_sum

DEFAULT_FREQ = "MS"


def _keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def fill_calendar(sums: DataFrame, keys: Sequence[str], step: str, y: str = "y",
                  ds: str = "ds") -> DataFrame:
    """Zero-fill a bucketed series: every bucket from each key's first to last, ``step`` apart.

    Each bucket brings the empty ones between it and the next, so the sums are read once and
    the cost grows with the calendar.
    """
    following = F.lead(ds).over(Window.partitionBy(*keys).orderBy(ds))
    until = F.coalesce((following - F.expr(step)).cast("date"), F.col(ds))
    spans = sums.select(*keys, F.col(ds).alias("_at"), F.col(y).alias("_value"), until.alias("_until"))
    calendar = spans.select(*keys, "_at", "_value", F.explode(F.sequence("_at", "_until", F.expr(step))).alias(ds))
    value = F.when(F.col(ds) == F.col("_at"), F.col("_value"))
    return calendar.select(*keys, ds, F.coalesce(value, F.lit(0.0)).alias(y))


def bucket_sums(df: DataFrame, ts: str, value: str | Column, label: Column,
                keys: Sequence[str] = (), y: str = "y") -> DataFrame:
    """Value sums per (keys, bucket label), only buckets with rows (no zero-fill)."""
    rows = _keys_present(df.where(F.col(ts).isNotNull()), keys)
    return rows.groupBy(*keys, label.alias("ds")).agg(value_sum(value).alias(y))


def resample(df: DataFrame, ts: str, value: str | Column, freq: str = DEFAULT_FREQ,
             keys: Sequence[str] = (), y: str = "y") -> DataFrame:
    """Zero-filled series of value sums per bucket of ``freq`` (see :mod:`calendar`).

    Null timestamps and null keys are left out; NaN and NULL values are skipped.
    The total over ``y`` equals the value sum of the rows kept.
    """
    if freq in cal.START_FREQS:
        sums = bucket_sums(df, ts, value, cal.period_start(ts, freq), keys, y)
        return fill_calendar(sums, keys, cal.STEP[freq], y)
    if freq in cal.END_FREQS:
        sums = bucket_sums(df, ts, value, cal.period_end_month_start(ts, freq), keys, y)
        step = f"INTERVAL {cal.END_MONTHS[freq]} MONTHS"
        filled = fill_calendar(sums, keys, step, y)
        return filled.withColumn("ds", F.last_day("ds"))
    if freq == "6M":
        # Anchored on each key's first month: read the rows once, by month, and
        # take the anchor from those sums.
        return rebucket_months(monthly_sums(df, ts, value, keys, y), "6M", keys, y)
    raise ValueError(f"unknown frequency {freq!r}")


def monthly_sums(df: DataFrame, ts: str, value: str | Column, keys: Sequence[str] = (),
                 y: str = "y") -> DataFrame:
    """Value sums per (keys, month start), months with rows only: the one
    aggregation from which every month-based frequency can be derived."""
    return bucket_sums(df, ts, value, cal.period_start(ts, "MS"), keys, y)


def rebucket_months(sums: DataFrame, freq: str, keys: Sequence[str] = (), y: str = "y") -> DataFrame:
    """A zero-filled month-based series (MS, QS, YS, M, Q, Y or 6M) from
    :func:`monthly_sums`, without reading the rows again.

    Sums of month sums equal sums of rows, so this equals :func:`resample` of
    the same rows at ``freq``.
    """
    month = F.col("ds")
    if freq == "MS":
        return fill_calendar(sums, keys, cal.STEP["MS"], y)
    if freq in ("QS", "YS"):
        label = F.trunc(month, "quarter" if freq == "QS" else "year")
        regrouped = sums.groupBy(*keys, label.alias("ds")).agg(F.sum(y).alias(y))
        return fill_calendar(regrouped, keys, cal.STEP[freq], y)
    if freq in cal.END_FREQS:
        regrouped = sums.groupBy(*keys, cal.period_end_month_start(month, freq).alias("ds")).agg(F.sum(y).alias(y))
        filled = fill_calendar(regrouped, keys, f"INTERVAL {cal.END_MONTHS[freq]} MONTHS", y)
        return filled.withColumn("ds", F.last_day("ds"))
    if freq == "6M":
        anchored = sums.withColumn("_m0", F.min("ds").over(Window.partitionBy(*keys)))
        regrouped = (anchored.groupBy(*keys, cal.half_year_month_start(month, F.col("_m0")).alias("ds"))
                     .agg(F.sum(y).alias(y)))
        return fill_calendar(regrouped, keys, "INTERVAL 6 MONTHS", y).withColumn("ds", F.last_day("ds"))
    raise ValueError(f"frequency {freq!r} is not month-based")


def trailing_days(series: DataFrame, keys: Sequence[str] = (), days: int = 90) -> DataFrame:
    """Buckets with ``ds >= last ds - days`` per key: up to ``days + 1`` daily rows."""
    return (series.withColumn("_last", F.max("ds").over(Window.partitionBy(*keys)))
            .where(F.col("ds") >= F.date_sub(F.col("_last"), days))
            .drop("_last"))


def moving_average(series: DataFrame, keys: Sequence[str] = (), window: int = 7,
                   y: str = "y", out: str = "y_ma") -> DataFrame:
    """Trailing mean over the bucket and up to ``window - 1`` preceding ones (partial frames allowed)."""
    w = Window.partitionBy(*keys).orderBy("ds").rowsBetween(1 - window, Window.currentRow)
    return series.withColumn(out, F.avg(y).over(w))


def growth_pct(y: Column, prev: Column) -> Column:
    """100 x (y - prev) / prev; 0 when prev is 0; NULL without a previous bucket."""
    return (F.when(prev.isNull(), F.lit(None).cast("double"))
            .when(prev == 0, F.lit(0.0))
            .otherwise(F.lit(100.0) * (y - prev) / prev))


def with_growth(series: DataFrame, keys: Sequence[str] = (), y: str = "y",
                out: str = "growth_pct") -> DataFrame:
    """Bucket-on-bucket growth per key (NULL for each key's first bucket)."""
    prev = F.lag(y).over(Window.partitionBy(*keys).orderBy("ds"))
    return series.withColumn(out, growth_pct(F.col(y), prev))


def period_growth(monthly: DataFrame, keys: Sequence[str] = (), y: str = "y") -> DataFrame:
    """Growth of each key's last bucket over the one before; no row with a single bucket."""
    w = Window.partitionBy(*keys).orderBy("ds")
    lagged = (monthly.withColumn("prev_month", F.lag("ds").over(w))
              .withColumn("prev_value", F.lag(y).over(w)))
    latest = (lagged.withColumn("_last", F.max("ds").over(Window.partitionBy(*keys)))
              .where(F.col("ds") == F.col("_last")))
    return (latest.where(F.col("prev_month").isNotNull())
            .select(*keys, F.col("ds").alias("last_month"), "prev_month",
                    F.col(y).alias("last_value"), "prev_value",
                    F.when(F.col("prev_value") == 0, F.lit(0.0))
                    .otherwise(F.lit(100.0) * (F.col(y) - F.col("prev_value")) / F.col("prev_value"))
                    .alias("growth_pct")))


def weekday_sales(df: DataFrame, ts: str, value: str | Column, keys: Sequence[str] = (),
                  out: str = "revenue") -> DataFrame:
    """Value per day of the week: exactly seven rows per key, Monday first, 0 when empty.

    One sum per day of the week, turned into rows afterwards, reads the rows once.
    """
    rows = _keys_present(df.where(F.col(ts).isNotNull()), keys)
    day = F.weekday(F.col(ts).cast("date"))
    sums = rows.groupBy(*keys).agg(*[value_sum(F.when(day == i, as_col(value))).alias(f"_day{i}") for i in range(7)])
    days = F.array(*[F.struct(F.lit(i + 1).alias("day_no"), F.lit(name).alias("day_name"),
                              F.coalesce(f"_day{i}", F.lit(0.0)).alias(out)) for i, name in enumerate(cal.DAY_NAMES)])
    return sums.select(*keys, F.inline(days))


def lag_features(series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = (1, 7, 14),
                 y: str = "y", order: Sequence[str] = ("ds",)) -> DataFrame:
    """Add ``lag_k`` = y from ``k`` rows earlier per key (rows, not days), then
    drop rows where any lag is NULL."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = series
    for k in lags:
        out = out.withColumn(f"lag_{k}", F.lag(y, k).over(w))
    return out.dropna(subset=[f"lag_{k}" for k in lags])


def future_buckets(series: DataFrame, keys: Sequence[str], freq: str, periods: int) -> DataFrame:
    """The next ``periods`` bucket labels after each key's last one: (*keys, step, ds)."""
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int"), next_label(F.col("_last"), freq, F.col("step")).alias("ds"))


def next_label(last: Column, freq: str, step: Column) -> Column:
    """The label ``step`` buckets after ``last`` for frequency ``freq``."""
    if freq == "D":
        return F.date_add(last, step)
    if freq == "W":
        return F.date_add(last, step * 7)
    months = {"MS": 1, "QS": 3, "YS": 12}
    if freq in months:
        return F.add_months(last, step * months[freq])
    ends = {"M": 1, "Q": 3, "Y": 12, "6M": 6}
    if freq in ends:
        return F.last_day(F.add_months(F.trunc(last, "month"), step * ends[freq]))
    raise ValueError(f"unknown frequency {freq!r}")


def daily_quantity(df: DataFrame, ts: str, quantity: str | Column, keys: Sequence[str]) -> DataFrame:
    """Quantity sum per key and order date with rows (no zero-fill)."""
    return bucket_sums(df, ts, as_col(quantity), cal.day_of(ts), keys)
