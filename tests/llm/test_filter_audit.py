import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from ledgerlens.llm import filter_audit, jobs

WORD = r"[^\x20\x09-\x0D]+"


def fails(doc_id, text, rows):
    text = text or ""
    words = re.findall(WORD, text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)}


def expected(rows, marked):
    """Run all filters over plain lists, order by order."""
    failed = [(lang or "", fails(i, t, rows), marked.get(i, (0, 0))) for i, t, lang in rows]
    out, totals = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p for p, *_ in failed}:
            left = [r for r in failed if r[0] == part]
            for step, name in enumerate(order, 1):
                here = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                all_failing = [r for r in failed if r[0] == part and r[1][name]]
                out[part, "".join(order), step] = (
                    len(left), len(here), len(all_failing) - len(here), sum(sum(r[1].values()) == 1 for r in all_failing),
                    sum(r[2][0] == 1 for r in here), sum(r[2][1] == 1 for r in here))
                totals[part, name] += len(here)
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


# Made up for the test: texts that fail every mix of the checks, repeated and missing ids, one part without a language.
LONG = " ".join(f"w{i}" for i in range(220))
ROWS = [(1, LONG, "en"), (2, LONG, "en"), (3, LONG + " #", "en"), (4, "Aa " * 250, "en"), (5, None, None), (6, "", ""),
        (7, "ONE | TWO", "de"), (7, "ONE | TWO", "de"), (None, "ONE | TWO", "de"), (9, "ONE | TWO", "de"), (10, "é" * 40 + "A", "fr"),
        (11, " ".join(["x"] * 300) + " *", "en"), (12, LONG.upper(), "en"), (13, "AB" + "漢" * 70, None)]
LABELS = [(1, 1, 0), (3, 1, 1), (7, 0, 1), (11, 1, None), (4, None, 1), (99, 1, 1)]


def test_every_order_matches_running_the_filters(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string").withColumn("A", F.lit("x")).repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    got = jobs.audited_filters(docs, labels).collect()
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
             for r in got}
    assert len(got) == len(found) and found == expected(ROWS, {i: (q, t) for i, q, t in LABELS})


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert jobs.audited_filters(docs, labels).count() == 0


def test_lists_span_ranges(spark):
    rows = spark.range(200_000).select((F.col("id") % 3 == 0).alias("x"), (F.col("id") % 2 == 0).alias("y")).coalesce(1)
    got = {(r.filter_order, r.step): r for r in filter_audit.audit_orders(rows, F.lit("all"), ["x", "y"]).collect()}
    assert got["xy", 1].removed == 66_667 and got["xy", 2].removed == 66_666 and got["xy", 2].kept == 66_667
    assert got["yx", 2].redundant == got["xy", 2].redundant == 33_334
