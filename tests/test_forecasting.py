"""Forecast models: accuracy against a naive forecast, bounds, keyed runs and failures.

Series are simulated with fixed seeds.
"""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import forecast_models as fm
from ledgerlens.operators import forecasting


def simulate_arima(seed: int, n: int, phi: float = 0.6, theta: float = 0.3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    w = np.zeros(n)
    for t in range(n):
        w[t] = (phi * w[t - 1] if t else 0.0) + e[t + 1] + theta * e[t]
    return 100.0 + np.cumsum(w)


def test_arima_recovers_parameters():
    y = simulate_arima(7, 2000)
    phi, theta = fm.fit_arma11(np.diff(y))
    assert abs(phi - 0.6) < 0.08 and abs(theta - 0.3) < 0.1


def test_arima_beats_naive_on_held_out_tail():
    model_err, naive_err = [], []
    for seed in range(40):
        y = simulate_arima(seed, 80)
        train, test = y[:-6], y[-6:]
        yhat, status = fm.arima_111(train, 6)
        assert status == "ok"
        model_err.append(np.mean(np.abs(yhat - test)))
        naive_err.append(np.mean(np.abs(train[-1] - test)))
    assert np.mean(model_err) <= np.mean(naive_err)


def test_short_series_fails_without_raising():
    assert fm.arima_111(np.array([1.0, 2.0]), 3) == (None, "failed")
    flat, status = fm.arima_111(np.full(10, 5.0), 3)
    assert status == "ok" and list(flat) == [5.0, 5.0, 5.0]


def monthly_rows(key: str, months: int, level: float, seed: int):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(months):
        ds = dt.date(2020 + i // 12, i % 12 + 1, 1)
        y = level + 2.0 * i + 10.0 * np.sin(2 * np.pi * i / 12) + rng.normal()
        out.append((key, ds, float(y)))
    return out


def test_keyed_arima_equals_separate_runs(spark):
    rows = monthly_rows("a", 40, 100, 1) + monthly_rows("b", 30, 50, 2) + [("c", dt.date(2020, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "k string, ds date, y double")
    keyed = {(r.k, r.ds): (r.yhat, r.status) for r in forecasting.arima_forecast(df, ["k"], "MS", 6).collect()}
    for key in ("a", "b"):
        alone = forecasting.arima_forecast(df.where(F.col("k") == key).drop("k"), [], "MS", 6).collect()
        for r in alone:
            assert keyed[(key, r.ds)] == (r.yhat, r.status)
    assert {v[1] for k, v in keyed.items() if k[0] == "c"} == {"failed"}
    assert sorted(d for k, d in keyed if k == "a")[0] == dt.date(2023, 5, 1)


def test_additive_bounds_and_trend(spark):
    df = spark.createDataFrame(monthly_rows("a", 48, 100, 3), "k string, ds date, y double")
    out = forecasting.additive_forecast(df, ["k"], "MS", 6).orderBy("ds").collect()
    assert len(out) == 54 and sum(r.is_future for r in out) == 6
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in out)
    hist = [r for r in out if not r.is_future]
    assert np.mean([abs(r.yhat - y) for r, (_, _, y) in zip(hist, monthly_rows("a", 48, 100, 3))]) < 3.0
    future = [r.yhat for r in out if r.is_future]
    assert future[-1] > hist[-12].yhat


def test_multi_grain_too_short(spark):
    rows = [("month", dt.date(2020, 1, 31), 1.0), ("month", dt.date(2020, 2, 29), 2.0),
            ("month", dt.date(2020, 3, 31), 3.0), ("year", dt.date(2020, 12, 31), 5.0)]
    df = spark.createDataFrame(rows, "grain string, ds date, y double")
    out = forecasting.multi_grain_forecast(df, "grain", {"month": ("M", 3), "year": ("Y", 3)}).collect()
    year = [r for r in out if r.grain == "year"]
    assert len(year) == 1 and year[0].status == "too_short" and year[0].ds is None
    months = sorted(r.ds for r in out if r.grain == "month" and r.is_future)
    assert months == [dt.date(2020, 4, 30), dt.date(2020, 5, 31), dt.date(2020, 6, 30)]


def test_seasonal_regression_finds_weekly_shape(spark):
    rng = np.random.default_rng(5)
    rows = []
    start = dt.datetime(2022, 1, 3, 9, 0, 0)
    for i in range(900):
        ts = start + dt.timedelta(hours=17 * i)
        bump = 30.0 if ts.weekday() in (4, 5) else 0.0
        rows.append((ts, 100.0 + bump + rng.normal(scale=3.0)))
    obs = spark.createDataFrame(rows, "ts timestamp_ntz, y double")
    forecast, coefficients = forecasting.seasonal_regression(obs, "ts", "y", horizon_days=30)
    fut = forecast.where("is_future").orderBy("ds").collect()
    assert len(fut) == 30
    by_day = {}
    for r in fut:
        by_day.setdefault(r.ds.weekday(), []).append(r.yhat)
    weekend = np.mean(by_day[4] + by_day[5])
    others = np.mean([v for d, vs in by_day.items() if d not in (4, 5) for v in vs])
    assert weekend > others + 15
    assert coefficients.count() > 30


def test_likelihood_search_finds_the_global_maximum():
    rng = np.random.default_rng(11)
    series = [simulate_arima(3, 60), 50 + rng.normal(size=60), simulate_arima(4, 40, phi=-0.5, theta=0.7)]
    grid = np.arange(-0.995, 0.9951, 0.005)
    pp, tt = np.meshgrid(grid, grid, indexing="ij")
    for y in series:
        w = np.diff(y)[None, :]
        mask = np.ones_like(w, dtype=bool)
        phi, theta = fm.fit_arma11_many(w, mask)
        found = fm._arma11_profile_loglik(w, mask, phi[:, None], theta[:, None])[0, 0]
        brute = np.nanmax(fm._arma11_profile_loglik(w, mask, pp.ravel()[None, :], tt.ravel()[None, :]))
        assert found >= brute - 1e-3


def test_single_bucket_series_fails_with_its_rows(spark):
    rows = monthly_rows("a", 30, 100, 5) + [("b", dt.date(2021, 6, 1), 7.0)]
    df = spark.createDataFrame(rows, "k string, ds date, y double")
    out = forecasting.additive_forecast(df, ["k"], "MS", 6).collect()
    b = sorted((r.ds, r.is_future, r.status, r.yhat) for r in out if r.k == "b")
    assert [x[0] for x in b] == [dt.date(2021, m, 1) for m in range(6, 13)]
    assert {x[2] for x in b} == {"failed"} and {x[3] for x in b} == {None}
    assert {r.status for r in out if r.k == "a"} == {"ok"}


def test_additive_bounds_cover_about_eighty_percent():
    rng = np.random.default_rng(21)
    hits = []
    for _ in range(60):
        months = np.arange(54)
        days = months * 30.44
        y = 100 + rng.normal(1.5, 0.5) * months + rng.uniform(5, 15) * np.sin(2 * np.pi * months / 12) \
            + rng.normal(scale=rng.uniform(2, 6), size=len(months))
        _, yhat, lo, hi = fm.additive_model(days[:48], y[:48], days[48:])
        hits += list((lo[48:] <= y[48:]) & (y[48:] <= hi[48:]))
    assert 0.7 <= np.mean(hits) <= 0.95


def test_held_out_forecasts_see_earlier_buckets_only(spark):
    rows = monthly_rows("a", 40, 100, 1) + monthly_rows("b", 30, 50, 2) + monthly_rows("short", 7, 50, 3) + monthly_rows("tiny", 4, 50, 4)
    series = spark.createDataFrame(rows, "k string, ds date, y double").repartition(3)
    cut = {"a": dt.date(2022, 11, 1), "b": dt.date(2022, 1, 1), "short": dt.date(2020, 2, 1), "tiny": dt.date(2020, 1, 1)}
    changed = spark.createDataFrame([(k, ds, y * 3 + 7 if ds >= cut[k] else y) for k, ds, y in rows if k != "b"], "k string, ds date, y double")

    def run(df):
        return {(r.k, r.model, r.ds): r for r in forecasting.held_out_forecasts(df, "k").collect()}

    got, again = run(series), run(changed)
    assert len(got) == 2 * (6 + 6 + 6 + 4) and {k[0]: r.status for k, r in got.items()} == {"a": "ok", "b": "ok", "short": "too_short", "tiny": "too_short"}
    values = {(k, ds): y for k, ds, y in rows}
    for (k, model, ds), r in got.items():
        assert ds >= cut[k] and r.actual == values[k, ds] and (r.yhat is None) == (r.status != "ok")
        if k != "b":
            assert again[k, model, ds].yhat == r.yhat
    of_a = [r for key, r in got.items() if key[:2] == ("a", "additive")]
    last = values["a", dt.date(2022, 10, 1)]
    assert np.mean([abs(r.actual - r.yhat) for r in of_a]) < np.mean([abs(r.actual - last) for r in of_a])


def test_series_go_on_in_the_next_frame():
    import pandas as pd

    frame = pd.DataFrame(monthly_rows("a", 30, 100, 1) + monthly_rows("b", 25, 50, 2) + monthly_rows("c", 20, 70, 3), columns=["k", "ds", "y"])
    fit = fm.arima_group(["k"], "MS", 2)
    whole = fit(frame)
    for step in (1, 7, 31, 75):
        cut = fm.whole_series(fit, ["k"])(iter([frame[:0], *(frame[i:i + step] for i in range(0, 75, step))]))
        pd.testing.assert_frame_equal(pd.concat(cut, ignore_index=True), whole)
