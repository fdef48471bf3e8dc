"""Boosted regression trees on lag features (MLlib)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from ledgerlens.session import parallelism


def train_gbt(df: DataFrame, features: Sequence[str], target: str, **params) -> PipelineModel:
    """Fit ``VectorAssembler -> GBTRegressor`` with MLlib's defaults unless overridden.

    Rows with a null feature or target are dropped first and the rows are
    spread over every core if they lie in fewer partitions: MLlib grows trees level by level with one pass
    over the (binned, cached) rows per level, so training parallelism is the
    number of input partitions.
    """
    clean = df.dropna(subset=[*features, target])
    cores = parallelism(df.sparkSession)
    if clean.rdd.getNumPartitions() < cores:
        clean = clean.repartition(cores)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=target, **params)
    return Pipeline(stages=[assembler, gbt]).fit(clean)


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the fitted trees; importances sum to 1."""
    values = model.stages[-1].featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, values)]
