"""Forecasting and model-training jobs over the order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.values import nan_as_null
from ledgerlens.operators import demand_model, forecasting, ml, timeseries
from ledgerlens.operators.forecasting import ForecastRequest
from ledgerlens.plans.orders import CATEGORY, QTY, REGION, SKU, TS, VALUE, dated, lag_features, order_lines
from ledgerlens.session import run_folder

HORIZON = 6
# Batch report grains: (frequency, periods ahead), yearly seasonality only.
REPORT_GRAINS = {"month": ("M", 3), "quarter": ("Q", 4), "half_year": ("6M", 2), "year": ("Y", 3)}
# What the planners ask for each time: grouping, frequency, periods ahead and model.
STANDING_REQUESTS = [ForecastRequest(None, "D", 30, "additive"), ForecastRequest(REGION, "W", 12, "arima"),
                     ForecastRequest(CATEGORY, "MS", 6, "auto"), ForecastRequest(SKU, "QS", 4, "arima"),
                     ForecastRequest(None, "YS", 2, "additive")]


def forecast_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next six weeks of weekly value, ARIMA(1,1,1)."""
    weekly = timeseries.resample(dated(spark, base_dir), TS, VALUE, "W")
    return forecasting.arima_forecast(weekly, [], "W", HORIZON)


def forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's monthly ARIMA forecast; history and forecast are written as tables."""
    monthly = timeseries.resample(dated(spark, base_dir), TS, VALUE, "MS")
    history_path = run_folder(spark, "forecast_history")
    monthly.write.parquet(history_path)
    forecast = forecasting.arima_forecast(spark.read.parquet(history_path), [], "MS", HORIZON)
    forecast_path = run_folder(spark, "forecast_future")
    forecast.write.parquet(forecast_path)
    return spark.read.parquet(forecast_path)


def sku_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly quantity of every sku, six months ahead, one ARIMA per sku."""
    monthly = timeseries.resample(dated(spark, base_dir), TS, QTY, "MS", keys=[SKU])
    return forecasting.arima_forecast(monthly, [SKU], "MS", HORIZON)


def forecast_additive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly value with six future months from the trend-and-seasonality model, with 80% bounds."""
    monthly = timeseries.resample(dated(spark, base_dir), TS, VALUE, "MS")
    return forecasting.additive_forecast(monthly, [], "MS", HORIZON)


def region_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, monthly value and six future months from the trend-and-seasonality model."""
    monthly = timeseries.resample(dated(spark, base_dir), TS, VALUE, "MS", keys=[REGION])
    return forecasting.additive_forecast(monthly, [REGION], "MS", HORIZON)


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, the last six months as both models forecast them from the months before, beside the actual values.

    The mean absolute error per region and model is written as a table.
    """
    monthly = timeseries.resample(dated(spark, base_dir), TS, VALUE, "MS", keys=[REGION])
    path = run_folder(spark, "forecast_vs_actual")
    forecasting.held_out_forecasts(monthly, REGION, "MS", HORIZON).write.parquet(path)
    compared = spark.read.parquet(path)
    compared.groupBy(REGION, "model").agg(F.avg(F.abs(F.col("actual") - F.col("yhat"))).alias("mean_abs_error")) \
        .write.parquet(path + "_errors")
    return compared


def requested_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standing requests for value forecasts, answered together."""
    return forecasting.requested_forecasts(order_lines(spark, base_dir), TS, VALUE, STANDING_REQUESTS)


def sku_demand_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model of all skus' weekly quantities, measured on the last four weeks, which it has not seen.

    That model is saved, and the four weeks to come are written as forecast by a second one trained on all weeks.
    """
    weeks, latest = demand_model.weekly_history(dated(spark, base_dir), TS, SKU, QTY)
    model = demand_model.train(weeks, demand_model.HELD_OUT)
    model.write().save(run_folder(spark, "sku_demand_model"))
    to_come = demand_model.forecast(demand_model.train(weeks, 0), weeks, SKU, latest, 0)
    to_come.select(SKU, "ds", "yhat").write.parquet(run_folder(spark, "sku_demand_to_come"))
    return demand_model.forecast(model, weeks, SKU, latest, demand_model.HELD_OUT)


def stack_grains(months: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The report's four period-end series from one table of month sums, stacked with a grain column."""
    parts = [timeseries.rebucket_months(months, freq, keys).withColumn("grain", F.lit(grain))
             for grain, (freq, _) in REPORT_GRAINS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_grain_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch report's four period-end revenue series; the facts are aggregated once, by month."""
    path = run_folder(spark, "month_sums")
    timeseries.monthly_sums(dated(spark, base_dir), TS, VALUE).write.parquet(path)
    return stack_grains(spark.read.parquet(path))


def forecast_multi_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue forecasts at month, quarter, half-year and year grains, yearly seasonality only."""
    return forecasting.multi_grain_forecast(report_grain_series(spark, base_dir), "grain", REPORT_GRAINS)


def forecast_seasonal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-observation seasonal fit, 30 days ahead; coefficients are written as a table."""
    obs = order_lines(spark, base_dir).select(TS, nan_as_null(VALUE).alias("y"))
    obs = obs.where(F.col(TS).isNotNull() & F.col("y").isNotNull())
    forecast, coefficients = forecasting.seasonal_regression(obs, TS, "y", horizon_days=30)
    coefficients.write.parquet(run_folder(spark, "seasonal_coefficients"))
    path = run_folder(spark, "seasonal_forecast")
    forecast.write.parquet(path)
    return spark.read.parquet(path)


def gbt_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees predicting daily sku quantity from its 1, 7 and 14 row lags; the model is saved."""
    features = ["lag_1", "lag_7", "lag_14"]
    train_path = run_folder(spark, "gbt_training_rows")
    lag_features(spark, base_dir).write.parquet(train_path)
    train = spark.read.parquet(train_path)
    model = ml.train_gbt(train, features, "y")
    model.write().save(run_folder(spark, "gbt_model"))
    rows_used = train.count()
    importances = ml.feature_importances(model, features)
    return spark.createDataFrame([(f, v, rows_used) for f, v in importances],
                                 "feature string, importance double, rows_used bigint")
