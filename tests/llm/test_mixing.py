import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop sources at their cap and share the rest again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


def check(docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = source[r.doc_id]
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 3 * r.size
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
    wanted = expected_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(wanted[s])
        assert taken[s] == round(wanted[s]) or abs(taken[s] - wanted[s]) <= 0.5
    assert {r.source_size for r in rows} == set(sizes.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_targets_are_met(spark, folder):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")))


def test_odd_rows_and_reruns(odd_documents, no_documents):
    check(odd_documents)
    assert mixing.mix_sources(no_documents).count() == 0
    again = [sorted(map(str, mixing.mix_sources(odd_documents.repartition(n)).collect())) for n in (1, 5)]
    assert again[0] == again[1]


def test_small_sources_go_round_and_stop_at_three_times(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i < 2 else "b") for i in range(100)], "doc_id int, text string, source string")
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    assert taken[0] == taken[1] == 30 and sum(taken.values()) == 1000
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'a'").count() == 6


def test_budgets_hold_without_ids_and_with_repeated_ones(spark):
    # Made up: a third of the rows has no id, and a third shares one.
    docs = spark.createDataFrame([(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"w{i} " * (i % 40 + 1), "abc"[i % 7 % 3]) for i in range(900)],
                                 "doc_id int, text string, source string").repartition(4)
    size = F.regexp_count("text", F.lit(r"\S+"))
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    wanted = expected_targets(sizes)
    mixed = mixing.mixed_documents(docs)
    for r in mixed.groupBy("source").agg(F.sum(size).alias("n")).collect():
        assert 0 <= r.n - round(wanted[r.source]) < 41
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mixed_documents(docs.repartition(2)).collect()))
