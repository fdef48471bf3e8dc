import math
import os
import re
from collections import Counter

import pytest

from ledgerlens.llm import signature_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, n=10):
    """Score every document for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    held = Counter(t for _, c in counted for t in c)
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    own = {}
    for i, text in items:
        own.setdefault(i, set()).update(terms(text))
    out = set()
    for item, wanted in own.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in wanted}
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out |= {(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:n], 1) if s[0] < 0}
    return out


def check(docs, items):
    got = signature_search.search(docs, items).collect()
    assert {tuple(r) for r in got} == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert len(got) == len({tuple(r) for r in got})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_same_as_scoring_everything(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))


def test_odd_rows(spark, odd_documents, no_documents, monkeypatch):
    items = spark.createDataFrame([(1, "The RIVER, the bridges"), (1, "café"), (2, None), (3, ""), (None, "漢字 quiet"), (5, "nothing-here zzz"),
                                   (6, "a aaaaaaaaaaaaaaa")], "item_id int, text string")
    check(odd_documents, items)
    assert signature_search.search(no_documents, items).count() == 0
    assert signature_search.search(odd_documents, items.where("false")).count() == 0
    monkeypatch.setattr(signature_search, "QUERIES_AT_ONCE", 2)
    check(odd_documents, items)


def test_few_bits_still_give_exact_results(spark, monkeypatch):
    monkeypatch.setattr(signature_search, "BITS_PER_TERM", 1)
    # Made up: words that repeat from once to 200 times.
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 20)) + " rare" * (i * i % 201)) for i in range(120)],
                                 "doc_id int, text string")
    check(docs, spark.createDataFrame([(0, "rare w5 w9"), (1, "w30 w31 w32"), (2, "rare")], "item_id int, text string"))
