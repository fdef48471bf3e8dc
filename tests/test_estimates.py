"""Estimates stay within their stated error of the exact figures."""

import os

from pyspark.sql import functions as F

from ledgerlens.plans import explore, uploads


def test_cardinality_within_ten_percent(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    est = {r.column_name: r.est_distinct for r in explore.column_cardinality_estimate(spark, base).collect()}
    df = spark.read.parquet(os.path.join(base, "order_lines.parquet"))
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
    for column, n in exact.items():
        assert abs(est[column] - n) <= 0.1 * n, column


def test_sampled_date_rates_close_to_exact(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    profile = uploads.upload_profile(spark, base)
    exact = {(r.upload_id, r.column_name): r.date_cells / r.n_rows
             for r in profile.where("n_rows >= 1000").collect()}
    flagged = {(r.upload_id, r.column_name): r.est_rate for r in uploads.date_columns_sampled(spark, base).collect()}
    for key, rate in exact.items():
        if abs(rate - 0.6) > 0.05:
            assert (key in flagged) == (rate >= 0.6), key
        if key in flagged:
            assert abs(flagged[key] - rate) <= 0.05, key
