"""The demand model of all products, on made-up weekly quantities."""

import datetime as dt

import pytest

from ledgerlens.operators import demand_model

SUNDAY = dt.date(2024, 1, 7)


def answers(spark, held_out_quantity: float):
    rows = []
    for k in range(12):
        for week in range(30):
            # Odd and even weeks differ, so repeating the last week is a poor forecast.
            quantity = (10.0 + k) * (1 + week % 2) if week < 26 else held_out_quantity
            rows.append((f"p{k:02}", dt.datetime.combine(SUNDAY + dt.timedelta(days=7 * week), dt.time(9)), quantity))
    rows += [("new", dt.datetime.combine(SUNDAY + dt.timedelta(days=7 * 27), dt.time(9)), 4.0), ("gone", dt.datetime(2024, 1, 3), 8.0)]
    df = spark.createDataFrame(rows, "sku string, ts timestamp_ntz, quantity double")
    weeks, latest = demand_model.weekly_history(df, "ts", "sku", "quantity")
    model = demand_model.train(weeks, demand_model.HELD_OUT)
    found = demand_model.forecast(model, weeks, "sku", latest, demand_model.HELD_OUT).collect()
    return {(r.sku, (r.ds - SUNDAY).days // 7): (r.actual, r.yhat) for r in found}


@pytest.fixture(scope="module")
def found(spark):
    return answers(spark, 500.0)


def test_every_product_has_every_held_out_week(found):
    assert set(found) == {(sku, week) for sku in ["new", "gone", *[f"p{k:02}" for k in range(12)]] for week in range(26, 30)}
    assert [found["new", week] for week in range(26, 30)] == [(0.0, None), (4.0, None), (0.0, None), (0.0, None)]
    assert all(found["gone", week][0] == 0 and found["gone", week][1] is not None for week in range(26, 30))


def test_forecasts_follow_the_pattern_and_ignore_held_out_weeks(spark, found):
    for k in range(12):
        for week in range(26, 30):
            assert abs(found[f"p{k:02}", week][1] - (10.0 + k) * (1 + week % 2)) < 5
    other = answers(spark, 1.0)
    assert {key: yhat for key, (_, yhat) in other.items()} == {key: yhat for key, (_, yhat) in found.items()}
