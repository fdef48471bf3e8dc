"""Forecasts of many series at once.

Series are aggregated in the JVM first (see :mod:`timeseries`), so each group
handed to Python is one key's calendar -- a few hundred buckets at most --
whatever the size of the fact table.  Tasks read their series in order, a batch at a
time; a failing fit yields rows with a
status and NULL forecasts and never fails the job or another series.

The raw-observation model (:func:`seasonal_regression`) cannot be reduced to
a short series, so it is fitted as a distributed regression: features are
Spark columns, MLlib's normal-equation solver sums X'WX in every task and
solves the small system on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar as cal
from ledgerlens.functions.values import value_sum
from ledgerlens.operators import forecast_models as fm
from ledgerlens.operators import timeseries
from ledgerlens.session import parallelism, run_folder

SERIES_KEY = "_series"


def _key_schema(series: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {series.schema[k].dataType.simpleString()}" for k in keys)


def _fit_series(series: DataFrame, keys: Sequence[str], fit, schema: str) -> DataFrame:
    """``fit`` applied to the series of all ``keys``, several in each call.

    ``fit`` makes a function from the names of the key columns; that takes a pandas frame of whole series.
    The series are spread over every core and reach Python in order, so a task holds one Arrow batch of them and the
    series that goes on in the next, however many there are.
    """
    columns = series.select(*keys, "ds", "y")
    if not keys:
        return (columns.withColumn(SERIES_KEY, F.lit(0)).groupBy(SERIES_KEY)
                .applyInPandas(fit([SERIES_KEY]), f"{SERIES_KEY} int, {schema}").drop(SERIES_KEY))
    dealt = columns.repartition(parallelism(series.sparkSession), *keys).sortWithinPartitions(*keys, "ds")
    return dealt.mapInPandas(fm.whole_series(fit(list(keys)), list(keys)), f"{_key_schema(series, keys)}, {schema}")


def arima_forecast(series: DataFrame, keys: Sequence[str], freq: str, horizon: int = 6) -> DataFrame:
    """ARIMA(1,1,1) point forecasts for the next ``horizon`` buckets of every series.

    Output: (*keys, ds, yhat, status); status is 'ok' or 'failed' (NULL yhat).
    """
    return _fit_series(series, keys, lambda names: fm.arima_group(names, freq, horizon), "ds date, yhat double, status string")


def additive_forecast(series: DataFrame, keys: Sequence[str], freq: str, horizon: int = 6,
                      yearly: bool | None = None, weekly: bool | None = None) -> DataFrame:
    """Trend plus seasonality fit of every series, history and ``horizon`` future buckets.

    Output: (*keys, ds, is_future, yhat, yhat_lower, yhat_upper, status) with
    an 80% interval.  ``yearly``/``weekly`` None choose automatically.
    """
    return _fit_series(
        series, keys, lambda names: fm.per_series(fm.additive_group(names, {None: (freq, horizon)}, yearly, weekly), names),
        "ds date, is_future boolean, yhat double, yhat_lower double, yhat_upper double, status string")


def multi_grain_forecast(series: DataFrame, grain: str, plans: dict[str, tuple[str, int]],
                         yearly: bool | None = True, weekly: bool | None = False, keys: Sequence[str] = ()) -> DataFrame:
    """Additive forecasts of several grains at once: ``series`` is (*keys, grain, ds, y)
    and ``plans`` maps each grain to (frequency, horizon).  A grain with fewer
    than two buckets gives one 'too_short' row with NULL ds."""
    if keys:
        return _fit_series(series, [*keys, grain], lambda names: fm.per_series(
            fm.additive_group(names, plans, yearly, weekly, plan_key=grain, short_row=True), names),
            "ds date, is_future boolean, yhat double, yhat_lower double, yhat_upper double, status string")
    schema = (f"`{grain}` string, ds date, is_future boolean, yhat double, yhat_lower double, "
              "yhat_upper double, status string")
    fn = fm.additive_group([grain], plans, yearly, weekly, plan_key=grain, short_row=True)
    return series.select(grain, "ds", "y").groupBy(grain).applyInPandas(fn, schema)


ENGINES = ("auto", "arima", "additive")


def forecast(series: DataFrame, keys: Sequence[str], freq: str, horizon: int = 6,
             engine: str = "auto") -> DataFrame:
    """The dashboard's forecast switch: ``auto`` and ``arima`` run ARIMA(1,1,1)
    (future rows only); ``additive`` runs the trend-and-seasonality model
    (history and future rows with bounds)."""
    if engine not in ENGINES:
        raise ValueError(f"engine must be one of {ENGINES}")
    if engine == "additive":
        return additive_forecast(series, keys, freq, horizon)
    return arima_forecast(series, keys, freq, horizon)


class ForecastRequest(NamedTuple):
    """``horizon`` further buckets of ``freq`` for each member of the column ``per``, or for all rows together without one."""

    per: str | None
    freq: str
    horizon: int
    engine: str = "auto"


def requested_forecasts(df: DataFrame, ts: str, value: str, requests: Sequence[ForecastRequest]) -> DataFrame:
    """Answers to all ``requests``, numbered from 1, from one pass over the rows.

    The pass adds up the buckets of every request; they are stored, and each request is fitted from its own.  Returns
    ``request``, ``member`` ('all' without a column), ``ds``, ``engine``, ``yhat``, ``yhat_lower``, ``yhat_upper`` and ``status``: 'ok',
    'too_short' for series of fewer than two buckets, or 'failed'; the last two have no values.  ARIMA gives no bounds.
    """
    spark = df.sparkSession
    wanted = F.array(*[
        F.struct(F.lit(number).alias("request"), (F.col(r.per).cast("string") if r.per else F.lit("all")).alias("member"),
                 cal.period_start(ts, r.freq).alias("ds")) for number, r in enumerate(requests, 1)])
    path = run_folder(spark, "requested_series")
    (df.where(F.col(ts).isNotNull()).select(F.col(value).alias("value"), F.inline(wanted)).where("member IS NOT NULL")
     .groupBy("request", "member", "ds").agg(value_sum("value").alias("y")).write.partitionBy("request").parquet(path))
    stored = spark.read.schema("member string, ds date, y double, request int").parquet(path)

    answers = None
    for number, r in enumerate(requests, 1):
        sums = stored.where(F.col("request") == number).drop("request")
        fits = forecast(timeseries.fill_calendar(sums, ["member"], cal.STEP[r.freq]), ["member"], r.freq, r.horizon, r.engine)
        if r.engine == "additive":
            fits = fits.where("is_future").drop("is_future")
        else:
            fits = fits.withColumns({bound: F.lit(None).cast("double") for bound in ("yhat_lower", "yhat_upper")})
        short = sums.groupBy("member").agg((F.min("ds") == F.max("ds")).alias("short"))
        asked = timeseries.future_buckets(sums, ["member"], r.freq, r.horizon).join(short, "member")
        status = F.when(F.col("short"), "too_short").when((F.col("status") == "ok") & F.col("yhat").isNotNull(), "ok").otherwise("failed")
        answer = asked.join(fits, ["member", "ds"], "left").withColumn("status", status).select(
            F.lit(number).alias("request"), "member", "ds", F.lit("arima" if r.engine == "auto" else r.engine).alias("engine"),
            *[F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")], "status")
        answers = answer if answers is None else answers.unionByName(answer)
    return answers


def held_out_forecasts(series: DataFrame, key: str, freq: str = "MS", horizon: int = 6) -> DataFrame:
    """Both models' forecasts of the last ``horizon`` buckets of each series, from the buckets before.

    ``series`` is a zero-filled (key, ds, y).  Returns ``key``, ``model``, ``ds``, ``actual``, ``yhat`` and ``status``: 'ok',
    'too_short' when fewer than two earlier buckets remain, or 'failed'; the last two have no ``yhat``.
    """
    latest = Window.partitionBy(key).orderBy(F.col("ds").desc())
    # Read twice by each model, so it is stored; a series has one row per bucket.
    path = run_folder(series.sparkSession, "held_out_series")
    (series.withColumn("_back", F.row_number().over(latest))
     .withColumn("_earlier", F.count(F.lit(1)).over(Window.partitionBy(key)) - horizon).write.parquet(path))
    placed = series.sparkSession.read.parquet(path)
    earlier = placed.where((F.col("_back") > horizon) & (F.col("_earlier") >= 2)).select(key, "ds", "y")
    forecasts = arima_forecast(earlier, [key], freq, horizon).withColumn("model", F.lit("arima")).unionByName(
        additive_forecast(earlier, [key], freq, horizon).where("is_future").select(key, "ds", "yhat", "status", F.lit("additive").alias("model")))
    held_out = placed.where(F.col("_back") <= horizon).withColumn("model", F.explode(F.array(F.lit("arima"), F.lit("additive"))))
    return held_out.join(forecasts, [key, "model", "ds"], "left").select(
        key, "model", "ds", F.col("y").alias("actual"), "yhat",
        F.when(F.col("_earlier") < 2, "too_short").otherwise(F.coalesce("status", F.lit("failed"))).alias("status"))


# --- Raw-observation model --------------------------------------------------

def _epoch_days(ts: Column) -> Column:
    day = F.date_diff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("double")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return day + secs.cast("double") / 86400.0


def _fourier_columns(days: Column, period: float, order: int, prefix: str, weight: float) -> list[Column]:
    cols = []
    for k in range(1, order + 1):
        angle = days * (2.0 * math.pi * k / period)
        cols.append((F.sin(angle) * weight).alias(f"{prefix}_sin{k}"))
        cols.append((F.cos(angle) * weight).alias(f"{prefix}_cos{k}"))
    return cols


def seasonal_regression(obs: DataFrame, ts: str, value: str, horizon_days: int = 30,
                        n_changepoints: int = 25, changepoint_range: float = 0.8,
                        yearly_order: int = 10, weekly_order: int = 3,
                        reg_param: float = 1e-3, changepoint_weight: float = 0.05):
    """Trend with weekly and yearly seasonality fitted to raw observations.

    Observations sharing a timestamp are pre-aggregated to (count, mean,
    variance), which keeps the weighted least squares identical to the fit on
    every row.  Feature scaling sets the ridge penalty per term: trend and
    seasonal terms are barely penalised, changepoints more strongly.

    Returns (forecast, coefficients): forecast has one row per distinct
    history timestamp and per each of ``horizon_days`` days after the last
    (same time of day), with an 80% interval; coefficients has one row per term.
    """
    spark = obs.sparkSession
    per_ts = (obs.groupBy(F.col(ts).alias("ds"))
              .agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg(value).alias("mean_y"),
                   F.var_pop(value).alias("var_y")))
    per_ts = per_ts.checkpoint(eager=True)
    stats = per_ts.agg(F.min("ds").alias("_t0"), F.max("ds").alias("_t1"),
                       F.max(F.abs("mean_y")).alias("_scale")).first()
    t0 = stats["_t0"]
    t1 = stats["_t1"]
    scale = float(stats["_scale"] or 1.0) or 1.0
    d0 = _days_of_python(t0)
    span = max(_days_of_python(t1) - d0, 1.0)
    cps = [changepoint_range * (i + 1) / (n_changepoints + 1) for i in range(n_changepoints)]

    def features(df: DataFrame) -> DataFrame:
        days = _epoch_days(F.col("ds"))
        s = (days - F.lit(d0)) / F.lit(span)
        cols = [s.alias("trend")]
        cols += [(F.greatest(s - F.lit(c), F.lit(0.0)) * changepoint_weight).alias(f"cp{i}")
                 for i, c in enumerate(cps)]
        cols += _fourier_columns(days, 365.25, yearly_order, "yearly", 1.0)
        cols += _fourier_columns(days, 7.0, weekly_order, "weekly", 1.0)
        return df.select("*", *cols)

    term_names = (["trend"] + [f"cp{i}" for i in range(len(cps))]
                  + [f"yearly_{f}{k}" for k in range(1, yearly_order + 1) for f in ("sin", "cos")]
                  + [f"weekly_{f}{k}" for k in range(1, weekly_order + 1) for f in ("sin", "cos")])
    assembler = VectorAssembler(inputCols=term_names, outputCol="features")
    train = assembler.transform(features(per_ts)).withColumn("label", F.col("mean_y") / scale)
    model = LinearRegression(featuresCol="features", labelCol="label", weightCol="n",
                             regParam=reg_param, elasticNetParam=0.0, standardization=False,
                             solver="normal", fitIntercept=True).fit(train)

    scored = model.transform(train).withColumn("yhat", F.col("prediction") * scale)
    spread = scored.agg((F.sum(F.col("n") * (F.coalesce("var_y", F.lit(0.0))
                                                + (F.col("mean_y") - F.col("yhat")) ** 2))
                         / F.sum("n")).alias("_mse")).first()["_mse"]
    sigma = math.sqrt(max(spread or 0.0, 0.0))

    future = (spark.range(1, horizon_days + 1)
              .select((F.lit(t1.isoformat(sep=" ")).cast("timestamp_ntz")
                       + F.make_dt_interval(F.col("id").cast("int")))
                      .alias("ds")))
    future_scored = model.transform(assembler.transform(features(future))).withColumn(
        "yhat", F.col("prediction") * scale)
    hist = scored.select("ds", F.lit(False).alias("is_future"), "yhat")
    fut = future_scored.select("ds", F.lit(True).alias("is_future"), "yhat")
    ahead = F.greatest((_epoch_days(F.col("ds")) - F.lit(_days_of_python(t1))) / F.lit(span), F.lit(0.0))
    half = F.lit(fm.Z80 * sigma) * F.sqrt(F.lit(1.0) + ahead)
    forecast = hist.unionByName(fut).select(
        "ds", "is_future", "yhat", (F.col("yhat") - half).alias("yhat_lower"),
        (F.col("yhat") + half).alias("yhat_upper"))

    coefs = [("intercept", float(model.intercept) * scale)]
    for name, c in zip(term_names, model.coefficients.toArray()):
        weight = changepoint_weight if name.startswith("cp") else 1.0
        coefs.append((name, float(c) * weight * scale))
    coefficients = spark.createDataFrame(coefs + [("sigma", sigma)], "term string, coefficient double")
    return forecast, coefficients


def _days_of_python(ts) -> float:
    import datetime as dt

    delta = ts - dt.datetime(1970, 1, 1)
    return delta.total_seconds() / 86400.0
