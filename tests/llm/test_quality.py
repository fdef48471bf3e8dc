import os

from pyspark.sql import functions as F

from ledgerlens.llm import jobs, quality


def test_held_out_documents_are_judged_well(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    judged = jobs.document_quality(spark, base).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    bad, good = ([r for r in judged if r.quality == q] for q in (0, 1))
    ranks = [(g.score > b.score) + (g.score == b.score) / 2 for g in good for b in bad]
    assert sum(ranks) / len(ranks) > 0.95
    assert sum(r.predicted for r in good) / len(good) > 0.97
    assert sum(r.predicted for r in bad) / len(bad) < 0.2


def test_statistics_and_scores_of_odd_rows(odd_documents, no_documents):
    rows, names = quality.with_statistics(odd_documents.select("text"))
    assert all(v is not None for r in rows.select(*names).collect() for v in r)
    rule = (quality.Condition("log_words", True, 0.1),)
    model = quality.QualityModel(1.0, {rule: -3.0})
    scores = {r.doc_id: r.predicted for r in quality.score_quality(odd_documents, model).collect()}
    assert len(scores) == 13 and scores[4] == scores[5] == scores[6] == 0 and scores[1] == 1
    assert quality.score_quality(no_documents, model).count() == 0
    assert quality.keep_good(odd_documents, model).columns == odd_documents.columns


def test_one_label_or_none(spark, odd_documents):
    for label, wanted in ((1, 1), (0, 0), (5, 1)):
        labels = odd_documents.select("doc_id", F.lit(label).alias("label"))
        model = quality.train(odd_documents, labels)
        assert not model.rules
        assert {r.predicted for r in quality.score_quality(odd_documents, model).collect()} == {wanted}


def test_rules_are_the_paths_of_the_trees():
    # As Spark prints a forest of one tree.
    debug = """RandomForestClassificationModel: uid=x, numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 0.0
     Else (feature 1 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    a, b = quality.Condition("a", True, 0.5), quality.Condition("b", True, 2e-4)
    assert quality.tree_rules(debug, ["a", "b"]) == [
        (a,), (a, b), (a, quality.Condition("b", False, 2e-4)), (quality.Condition("a", False, 0.5),)]
