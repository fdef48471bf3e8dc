"""The chosen slice's panels against the operators of each panel, applied to the slice itself."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import kpis, ranking, slicing, timeseries
from ledgerlens.plans import explore
from ledgerlens.plans.orders import ORDER, PROFIT, REGION, SKU, TS, VALUE, order_lines


def panel_tables(chosen):
    monthly = timeseries.resample(chosen, TS, VALUE, "MS")
    daily = timeseries.trailing_days(timeseries.resample(chosen, TS, VALUE, "D"))
    return {
        "sales_kpis": (None, kpis.sales_kpis(chosen, VALUE, ORDER)), "profit_kpis": (None, kpis.profit_kpis(chosen, VALUE, PROFIT)),
        "moving_average": ("ds", timeseries.moving_average(daily)), "resample_monthly": ("ds", monthly),
        "period_growth": (None, timeseries.period_growth(monthly)), "weekday_sales": ("day_name", timeseries.weekday_sales(chosen, TS, VALUE)),
        "pareto_top_n": (SKU, ranking.pareto_top_n(kpis.value_totals(chosen, [SKU], VALUE), SKU, "value")),
        "sales_vs_profit": (SKU, kpis.sales_vs_profit(chosen, SKU, VALUE, PROFIT))}


@pytest.mark.parametrize("skus,regions", [(explore.DASHBOARD_SKUS, ["East", "West", "Central"]), ([], []), (["SKU-000007"], None)])
def test_every_number_of_every_panel(spark, skus, regions):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    chosen = slicing.sales_slice(order_lines(spark, base), TS, VALUE, "2023-07-01", "2024-06-30", SKU, skus, REGION, regions).cache()
    wanted = {}
    for name, (item, table) in panel_tables(chosen).items():
        for row in table.collect():
            for measure, value in row.asDict().items():
                if measure not in (item, "day_no", "ds", "last_month", "prev_month"):
                    wanted[name, str(row[item]) if item else "all", measure] = value
    rows = explore.filtered_dashboard(spark, base, skus=skus, regions=regions).collect()
    got = {(r.panel, r.item, r.measure): r.value for r in rows}
    assert len(got) == len(rows) and got.keys() == wanted.keys()
    assert got == {k: pytest.approx(v, rel=1e-9, abs=1e-6) for k, v in wanted.items()}


def test_nothing_chosen_gives_nothing(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert explore.filtered_dashboard(spark, base, regions=["Nowhere"]).count() == 0


def test_the_facts_are_read_once(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sums = explore.stored_sums(spark, order_lines(spark, base).where(F.col(TS).isNotNull()))
    days = order_lines(spark, base).select(F.col(TS).cast("date").alias("d"), SKU).agg(F.count_distinct("d"), F.count_distinct(SKU)).first()
    assert sums.count() <= days[0] + days[1] + 2
    plan = explore.filtered_dashboard(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "order_lines" not in plan
