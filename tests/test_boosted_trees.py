"""Boosted trees learn a series that follows its own lag."""

from pyspark.sql import functions as F

from ledgerlens.operators import ml


def test_the_lag_that_matters_is_found(spark):
    # Made up: the target is twice the first lag; the second is noise. One row lacks a lag.
    x, noise = F.col("id") % 20, F.xxhash64("id") % 7
    rows = spark.range(2000).select(x.cast("double").alias("lag_1"), noise.cast("double").alias("lag_7"), (2.0 * x).alias("y"))
    lacking = spark.createDataFrame([(None, 1.0, 1e9)], rows.schema)
    model = ml.train_gbt(rows.unionByName(lacking), ["lag_1", "lag_7"], "y", maxIter=5, seed=1)
    importance = dict(ml.feature_importances(model, ["lag_1", "lag_7"]))
    assert importance["lag_1"] > 0.95 and abs(sum(importance.values()) - 1) < 1e-9
    error = model.transform(rows).agg(F.avg(F.abs(F.col("prediction") - F.col("y")))).first()[0]
    assert error < 2
