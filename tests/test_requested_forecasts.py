"""Forecast requests answered together, on made-up sales."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.forecasting import ForecastRequest, requested_forecasts

REQUESTS = [ForecastRequest(None, "D", 3, "additive"), ForecastRequest("region", "W", 2, "arima"), ForecastRequest("region", "MS", 2)]
START = dt.datetime(2024, 1, 1, 12)


def sales(spark, extra=()):
    rows = [("east", START + dt.timedelta(days=i), 10.0) for i in range(70)]
    rows += [("west", START, 5.0), (None, START, 1.0), ("east", None, 1e9), ("east", START, float("nan")), *extra]
    return spark.createDataFrame(rows, "region string, ts timestamp_ntz, value double")


def test_labels_follow_the_last_bucket_and_short_series_are_named(spark):
    found = requested_forecasts(sales(spark), "ts", "value", REQUESTS).collect()
    labels = {}
    for r in sorted(found, key=lambda r: r.ds):
        labels.setdefault((r.request, r.member, r.engine, r.status), []).append(r.ds.isoformat())
    assert labels == {
        (1, "all", "additive", "ok"): ["2024-03-11", "2024-03-12", "2024-03-13"],
        (2, "east", "arima", "ok"): ["2024-03-17", "2024-03-24"], (2, "west", "arima", "too_short"): ["2024-01-14", "2024-01-21"],
        (3, "east", "arima", "failed"): ["2024-04-01", "2024-05-01"], (3, "west", "arima", "too_short"): ["2024-02-01", "2024-03-01"]}
    for r in found:
        assert (r.yhat is not None) == (r.status == "ok")
        assert r.yhat_lower <= r.yhat <= r.yhat_upper if r.request == 1 else r.yhat_lower is None and r.yhat_upper is None
    assert all(abs(r.yhat - 70) < 1e-6 for r in found if r.request == 2 and r.member == "east")


def test_a_series_does_not_touch_the_others(spark):
    other = [("north", START + dt.timedelta(days=7 * i), 1e6 * (-1) ** i) for i in range(20)]
    east = [sorted(map(tuple, requested_forecasts(sales(spark, extra), "ts", "value", REQUESTS[1:]).where(F.col("member") == "east").collect()))
            for extra in ((), other)]
    assert east[0] == east[1]
