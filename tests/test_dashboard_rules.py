"""Dashboard overview panels and the column-role fallback rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import slicing
from ledgerlens.plans import explore, orders


@pytest.fixture(scope="module")
def panels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = explore.dashboard_overview(spark, base).collect()
    out = {}
    for r in rows:
        out.setdefault(r.panel, []).append(r)
    return base, out


def test_overview_agrees_with_the_single_jobs(spark, panels):
    base, p = panels
    kpi = {r.item: r.value for r in p["kpi"]}
    single = orders.sales_kpis(spark, base).first()
    assert kpi["revenue"] == pytest.approx(single.revenue)
    assert kpi["distinct_orders"] == single.distinct_orders
    assert kpi["margin_pct"] == pytest.approx(orders.profit_kpis(spark, base).first().margin_pct)
    assert len(p["weekday"]) == 7 and len(p["pareto_cum_pct"]) == 10
    trend = {r.ds: r.value for r in p["trend"]}
    assert trend == pytest.approx({r.ds: r.y for r in orders.resample_monthly(spark, base).collect()})
    assert len(p["moving_average"]) == 91
    assert p["growth"][0].value == pytest.approx(orders.period_growth(spark, base).first().growth_pct)


def test_derived_measures_cover_every_branch(spark):
    df = spark.createDataFrame([(10.0, 4.0, 2.0, None), (None, 4.0, None, 3.0), (5.0, None, 3.0, None)],
                               "price double, cost double, qty double, profit double")
    revenue = slicing.derive_revenue(df, None, "price", "qty")
    assert [r.v for r in df.select(revenue.alias("v")).collect()] == [20.0, 0.0, 15.0]
    with_cost = slicing.derive_profit(df, revenue, None, "price", "cost", "qty")
    assert [r.v for r in df.select(with_cost.alias("v")).collect()] == [12.0, -4.0, 15.0]
    no_qty = slicing.derive_profit(df, revenue, None, "price", "cost", None)
    assert [r.v for r in df.select(no_qty.alias("v")).collect()] == [6.0, -4.0, 5.0]
    given = slicing.derive_profit(df, revenue, "profit")
    assert [r.v for r in df.select(given.alias("v")).collect()] == [0.0, 3.0, 0.0]
    fallback = slicing.derive_profit(df, F.lit(50.0))
    assert [r.v for r in df.select(fallback.alias("v")).collect()] == [10.0, 10.0, 10.0]
    assert [r.v for r in df.select(slicing.derive_revenue(df).alias("v")).collect()] == [0.0, 0.0, 0.0]
