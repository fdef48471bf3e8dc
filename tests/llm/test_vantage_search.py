import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import vantage_search


def by_brute_force(rows, step, k=10):
    usable = [(i, np.array(v, float)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    found = {}
    for q, vector in usable:
        if q % step == 0:
            near = sorted((float(np.sqrt(((vector - o) ** 2).sum())), i) for i, o in usable if i != q and len(o) == len(vector))
            found[q] = near[:k]
    return found


def check(vectors, step, **options):
    found = {}
    for r in vantage_search.nearest(vectors, F.col("vec_id") % step == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    wanted = {q: n for q, n in by_brute_force(vectors.select("vec_id", "embedding").collect(), step).items() if n}
    assert found.keys() == wanted.keys()
    for q, near in wanted.items():
        assert [i for _, i in found[q]] == [i for _, i in near]
        assert [s for s, _ in found[q]] == pytest.approx([s for s, _ in near], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("rows_per_shard", [100, 100_000])
def test_same_as_comparing_all(spark, rows_per_shard, monkeypatch):
    monkeypatch.setattr(vantage_search, "LEAF", 16)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet")
    check(spark.read.parquet(folder), 25, rows_per_shard=rows_per_shard)


def test_odd_vectors_ties_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]),
            (7, [inf, 1.0]), (8, [3.0, 4.0]), (9, [1.0, 2.0, 3.0]), (10, [1.0, 2.0, 4.0]), (None, [1.0, 1.0])]
    rows += [(100 + i, [2.0, 0.0]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("shard", F.lit("x"))
    check(vectors, 2, rows_per_shard=7)
    assert vantage_search.nearest(vectors.where("false"), F.lit(True)).count() == 0


def test_relaxed_search_keeps_most_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16)) * 4
    points = centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    exact, relaxed = ({(r.query_id, r.vec_id) for r in vantage_search.nearest(vectors, F.col("vec_id") % 50 == 0, relax=x).collect()}
                      for x in (1.0, 1.3))
    assert len(exact & relaxed) / len(exact) >= 0.9
