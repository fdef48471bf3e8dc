"""One demand model for all products: boosted trees over each product's last weeks and the calendar.

A product is one row with an array of its weekly quantities, from its first week to the latest week
of all, so its features are cut out of that array and forecasts are appended to it.  Nothing is
joined or sorted from one week to the next.  Quantities are told and forecast as multiples of the product's
own recent mean, so that products that sell thousands a week and products that sell one share what is learnt.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import calendar as cal
from ledgerlens.operators import ml, timeseries
from ledgerlens.session import run_folder

HELD_OUT = 4  # weeks, and as many are forecast
MEMORY = 12  # weeks before the forecast one that the model is told of
FEATURES = ["last", "second_last", "third_last", "fourth_last", "mean_4", "mean_12", "level", "season_sin", "season_cos"]


def weekly_history(df: DataFrame, ts: str, product: str, quantity: str) -> tuple[DataFrame, date | None]:
    """Per product its ``first`` week and ``weeks``, the quantities from then to the latest week of all, 0 in weeks without rows.

    Stored, and returned with the Sunday of that latest week.
    """
    spark = df.sparkSession
    latest = df.agg(F.max(cal.period_start(ts, "W"))).first()[0]
    sums = timeseries.bucket_sums(df, ts, quantity, cal.period_start(ts, "W"), [product])
    found = sums.groupBy(product).agg(F.min("ds").alias("first"), F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("found"))
    weeks = F.transform(F.sequence("first", F.lit(latest).cast("date"), F.expr("INTERVAL 7 DAYS")),
                        lambda week: F.coalesce(F.try_element_at("found", week), F.lit(0.0)))
    path = run_folder(spark, "weekly_history")
    found.select(product, "first", weeks.alias("weeks")).write.parquet(path)
    return spark.read.parquet(path), latest


def _level(recent: Column) -> Column:
    """The mean size of the ``recent`` quantities, 1 where there was none."""
    mean = F.aggregate(recent, F.lit(0.0), lambda a, b: a + F.abs(b)) / F.greatest(F.size(recent), F.lit(1))
    return F.when(mean > 0, mean).otherwise(1.0)


def _features(recent: Column, week: Column) -> dict[str, Column]:
    """What the model is told for ``week``; ``recent`` are up to ``MEMORY`` quantities before it, latest first."""
    level = _level(recent)

    def back(k: int) -> Column:
        return F.coalesce(F.get(recent, F.lit(k)), F.lit(0.0)) / level

    def mean(n: int) -> Column:
        some = F.slice(recent, 1, n)
        return F.aggregate(some, F.lit(0.0), lambda a, b: a + b) / F.greatest(F.size(some), F.lit(1)) / level

    season = F.dayofyear(week) * (2 * math.pi / 365.25)
    return dict(zip(FEATURES, [back(0), back(1), back(2), back(3), mean(4), mean(MEMORY), F.log1p(level), F.sin(season), F.cos(season)]))


def _latest_first(weeks: Column, n: Column) -> Column:
    """The last ``MEMORY`` of the first ``n`` weeks, latest first."""
    start = F.greatest(n - MEMORY, F.lit(0))
    return F.reverse(F.slice(weeks, start + 1, n - start))


def train(history: DataFrame, held_out: int) -> PipelineModel:
    """A model of every week that has one before it, the last ``held_out`` weeks of all left out."""
    known = F.greatest(F.size("weeks") - held_out, F.lit(0))
    rows = history.select("first", "weeks", F.posexplode(F.slice("weeks", 1, known)).alias("at", "y")).where("at > 0")
    recent = rows.select("y", F.date_add("first", F.col("at") * 7).alias("ds"), _latest_first(F.col("weeks"), F.col("at")).alias("recent"))
    path = run_folder(history.sparkSession, "demand_training_rows")
    level = _level(F.col("recent"))
    recent.select((F.col("y") / level).alias("y"), level.alias("weight"), *[c.alias(name) for name, c in _features(F.col("recent"), F.col("ds")).items()]).write.parquet(path)
    return ml.train_gbt(history.sparkSession.read.parquet(path), FEATURES, "y", weightCol="weight", maxIter=10, seed=1)


def forecast(model: PipelineModel, history: DataFrame, product: str, latest: date | None, held_out: int) -> DataFrame:
    """``product``, ``ds``, ``actual`` and ``yhat`` for ``HELD_OUT`` weeks, as seen before the last ``held_out`` weeks.

    Later weeks build on the forecasts of earlier ones.  A product without a week before them has no ``yhat``; weeks to come have no ``actual``.
    """
    known = F.size("weeks") - held_out
    state = history.select(product, "weeks", known.alias("known"),
                           F.when(known > 0, _latest_first(F.col("weeks"), known)).otherwise(F.array().cast("array<double>")).alias("recent"))
    answers = []
    for step in range(HELD_OUT):
        week = F.date_add(F.lit(latest).cast("date"), 7 * (step + 1 - held_out))
        told = state.withColumns(_features(F.col("recent"), week))
        state = (model.transform(told).withColumn(f"week_{step}", F.col("prediction") * _level(F.col("recent")))
                 .drop("features", "prediction", *FEATURES)
                 .withColumn("recent", F.slice(F.concat(F.array(f"week_{step}"), "recent"), 1, MEMORY)))
        # A product that began within the held-out weeks sold nothing in those before.
        actual = F.coalesce(F.get("weeks", F.when(F.col("known") + step >= 0, F.col("known") + step)), F.lit(0.0)) if step < held_out else F.lit(None).cast("double")
        answers.append(F.struct(week.alias("ds"), actual.alias("actual"), F.when(F.col("known") > 0, F.col(f"week_{step}")).alias("yhat")))
    return state.select(product, F.inline(F.array(*answers)))
