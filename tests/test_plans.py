"""Plans: filters reach the Parquet scan, scans read only needed columns, and
jobs that need no Python run entirely in the JVM."""

import os

import pytest

from ledgerlens.plans import explore, orders, uploads

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_date_range_reaches_scan(spark, base, capsys):
    plan = plan_of(orders.filter_date_range(spark, base), capsys)
    assert "GreaterThanOrEqual(order_ts,2022-03-01" in plan
    assert "LessThan(order_ts,2022-07-01" in plan


def test_member_filters_reach_scan(spark, base, capsys):
    plan = plan_of(orders.filter_members(spark, base), capsys)
    assert "In(sku, [SKU-000001,SKU-000007,sku-000003])" in plan
    assert "In(region, [East,Südwest])" in plan


def test_kpis_read_three_columns(spark, base, capsys):
    plan = plan_of(orders.sales_kpis(spark, base), capsys)
    assert "ReadSchema: struct<order_ref:string,order_ts:timestamp_ntz,sales:double>" in plan


JVM_ONLY = [(orders, n) for n in ("sales_kpis", "region_monthly_trend", "regional_pareto", "stock_review",
                                  "weekday_sales_by_region", "lag_features", "resample_half_year", "pareto_top_n")] + \
           [(uploads, n) for n in ("column_profile", "coerce_timestamp", "pdf_all_tables")] + \
           [(explore, "column_cardinality_estimate")]


@pytest.mark.parametrize("module,job", JVM_ONLY, ids=[j for _, j in JVM_ONLY])
def test_no_python_stage(spark, base, capsys, module, job):
    plan = plan_of(getattr(module, job)(spark, base), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_n_is_taken_per_task(spark, base, capsys):
    plan = plan_of(orders.top_products(spark, base), capsys)
    assert "TakeOrderedAndProject" in plan
