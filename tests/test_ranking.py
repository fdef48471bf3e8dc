"""Global ranks and quartile cuts, independent of partitioning."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import ranking


def test_quartile_cut_of_six_rows(spark):
    df = spark.createDataFrame([(f"k{i}", float(i)) for i in range(6)], "k string, v double")
    got = [r.quartile for r in ranking.quartile_score(df, "k", "v").orderBy("r").collect()]
    assert got == [1, 1, 2, 3, 4, 4]


def test_single_row_is_first_quartile(spark):
    df = spark.createDataFrame([("only", 3.0)], "k string, v double")
    assert ranking.quartile_score(df, "k", "v").first().quartile == 1


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40),
       parts=st.integers(min_value=1, max_value=6))
def test_pareto_full_matches_sorting(spark, values, parts):
    rows = [(f"s{i:03d}", float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "sku string, revenue double").repartition(parts)
    got = [(r["rank"], r.sku, r.cum_revenue) for r in
           ranking.pareto_full(df, "sku", "revenue").orderBy("rank").collect()]
    expected, running = [], 0.0
    for i, (sku, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        running += v
        expected.append((i, sku, running))
    assert got == expected


def test_global_rank_with_many_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).cast("double").alias("v"),
                                    F.format_string("k%04d", "id").alias("k"))
    ranked = ranking.global_rank(df, [F.col("v").desc(), F.col("k").asc()], num_partitions=9)
    ranks = [r["rank"] for r in ranked.orderBy(F.col("v").desc(), "k").collect()]
    assert ranks == list(range(1, 501))


@pytest.mark.parametrize("n", [3, 5])
def test_grouped_pareto_limits_each_group(spark, n):
    rows = [(g, f"s{i}", float(i)) for g in ("a", "b") for i in range(8)]
    df = spark.createDataFrame(rows, "g string, sku string, value double")
    out = ranking.grouped_pareto(df, "g", "sku", "value", n).collect()
    assert len(out) == 2 * n
    assert all(r.cum_pct <= 100.0 + 1e-9 for r in out)


def test_global_rank_when_adaptive_execution_merges_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(0, 3000).select((F.col("id") * 7919 % 1000).cast("double").alias("v"),
                                         F.format_string("k%05d", "id").alias("k"))
        ranked = ranking.global_rank(df, [F.col("v").asc(), F.col("k").asc()], running={"cum": "v"})
        rows = ranked.orderBy("v", "k").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert [r["rank"] for r in rows] == list(range(1, 3001))
    running = 0.0
    for r in rows:
        running += r.v
        assert r.cum == running


def test_rank_only_path_with_merged_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        df = spark.range(0, 2500).select((F.col("id") * 31 % 97).cast("double").alias("v"),
                                         F.format_string("k%05d", "id").alias("k")).repartition(5)
        ranked = ranking.global_rank(df, [F.col("v").desc(), F.col("k").asc()])
        got = [(r["rank"], r.k) for r in ranked.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = sorted(((r.v, r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(i + 1, k) for i, (_, k) in enumerate(expected)]


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30), st.integers(-3, 6)),
                       min_size=1, max_size=60),
       n=st.integers(1, 6), parts=st.integers(1, 5))
def test_grouped_pareto_matches_plain_python(spark, values, n, parts):
    totals = {}
    for g, k, v in values:
        totals[(g, f"s{k:02d}")] = totals.get((g, f"s{k:02d}"), 0.0) + v
    df = spark.createDataFrame([(g, k, v) for (g, k), v in totals.items()],
                               "g string, sku string, value double").repartition(parts)
    got = sorted((r.g, r["rank"], r.sku, r.value, r.cum_value, r.cum_pct)
                 for r in ranking.grouped_pareto(df, "g", "sku", "value", n).collect())
    expected = []
    for g in sorted({g for g, _ in totals}):
        items = sorted(((k, v) for (gg, k), v in totals.items() if gg == g), key=lambda t: (-t[1], t[0]))
        total = sum(v for _, v in items)
        running = 0.0
        for rank, (k, v) in enumerate(items[:n], start=1):
            running += v
            expected.append((g, rank, k, v, running, 100.0 * running / total if total != 0 else None))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:5] == b[:5]
        assert (a[5] is None and b[5] is None) or abs(a[5] - b[5]) < 1e-9


@pytest.mark.parametrize("at_once", [3, 50, 10_000])
def test_quartiles_without_ranking_equal_those_of_ranks(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranking, "SELECT_AT_ONCE", at_once)
    monkeypatch.setattr(ranking, "SPLITTERS", 5)
    # Made up: nearly all values are tied, so the keys decide.
    for n in (1, 2, 3, 5, 6, 101):
        rows = [(f"k{i * 37 % n:03d}", float(i % 17 == 0) + (i == 5)) for i in range(n)]
        df = spark.createDataFrame(rows, "k string, v double").repartition(3).checkpoint()
        got = {r.k: r.q for r in df.select("k", ranking.quartiles(df, "v", "k", n).alias("q")).collect()}
        for rank, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1):
            assert got[k] == (max(1, math.ceil(4 * (rank - 1) / (n - 1))) if n > 1 else 1)
