"""Boosted-tree regression for all stations at once, and split-count input importances.

The model starts from the training mean: trees are fitted to ``label − mean`` and the mean is added
back by the last pipeline stage. The pipeline's ``VectorAssembler`` records the model's own input
list, so a saved model scores any table that has those columns, whatever else it carries.

Spark grows trees level by level, so the leaf bound is a depth bound: depth 4 gives at most 16
leaves, within the 31-leaf limit.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.columns import KEY, LABEL, TIME
from demandcast.operators.baselines import double_literal


@dataclass(frozen=True)
class TreeSettings:
    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 4
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    seed: int = 42

    def as_params(self) -> dict[str, str]:
        return {
            "n_estimators": str(self.trees),
            "learning_rate": str(self.learning_rate),
            "max_depth": str(self.max_depth),
            "min_rows_per_leaf": str(self.min_rows_per_leaf),
            "max_bins": str(self.max_bins),
            "seed": str(self.seed),
        }


def fit_trees(train: DataFrame, inputs: list[str], mean: float, settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit boosted trees with squared loss on the given inputs, starting from ``mean``.

    The boosting loop bins the assembled input vectors once and passes over its binned copy at every tree level, so
    the vectors are kept on disk and the memory is left to that copy; the loop checkpoints its state every 25 trees.
    Rows are dealt to tasks by station and hour, so a fit depends on the training rows alone and not on the files they
    were read from.
    """
    rows = train.repartition(train.sparkSession.sparkContext.defaultParallelism, KEY, TIME).sortWithinPartitions(KEY, TIME)
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="_inputs", handleInvalid="error")
    assembled = (
        assembler.transform(rows.withColumn("_residual", F.col(LABEL).cast("double") - F.lit(mean)))
        .select("_inputs", "_residual")
        .persist(StorageLevel.DISK_ONLY)
    )
    boosting = GBTRegressor(
        featuresCol="_inputs",
        labelCol="_residual",
        predictionCol="_tree_sum",
        lossType="squared",
        maxIter=settings.trees,
        stepSize=settings.learning_rate / 2,  # Spark fits each tree to twice the remaining error
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        maxBins=settings.max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=settings.seed,
        checkpointInterval=25,
    )
    try:
        fitted = boosting.fit(assembled)
    finally:
        assembled.unpersist()
    offset = SQLTransformer(statement=f"SELECT *, _tree_sum + {double_literal(mean)} AS prediction FROM __THIS__")
    return PipelineModel(stages=[assembler, fitted, offset])


def errors_by_tree_count(model: PipelineModel, rows: DataFrame, mean: float) -> list[float]:
    """Mean absolute error of a fitted model's first tree, first two trees and so on, in one pass over ``rows``."""
    assembler, fitted, _ = model.stages
    labelled = assembler.transform(rows).withColumn("_residual", F.col(LABEL).cast("double") - F.lit(mean))
    return fitted.evaluateEachIteration(labelled, "absolute")


def model_inputs_of(model: PipelineModel) -> list[str]:
    """The input list a saved or fitted model reads; empty for a baseline."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    return []


def _tree_data_path(model_path: str) -> str:
    """Node table of the tree stage of a saved pipeline (stage folders are ``<index>_<uid>``)."""
    model = PipelineModel.load(model_path)
    digits = len(str(len(model.stages)))
    for index, stage in enumerate(model.stages):
        if isinstance(stage, GBTRegressionModel):
            return os.path.join(model_path, "stages", f"{index:0{digits}d}_{stage.uid}", "data")
    raise FileNotFoundError(f"no boosted-tree stage under {model_path}")


def split_counts(spark: SparkSession, model_path: str, inputs: list[str]) -> DataFrame:
    """Internal nodes per input over all trees of a saved model, with a rank for each input.

    A saved tree ensemble stores one row per node; internal nodes have a left child. Inputs the trees
    never split on count 0. Ranks run from 1 by count descending, ties to the smaller input index.
    """
    nodes = spark.read.parquet(_tree_data_path(model_path))
    counts = (
        nodes.where(F.col("nodeData.leftChild") >= 0)
        .groupBy(F.col("nodeData.split.featureIndex").alias("feature_index"))
        .agg(F.count("*").alias("importance"))
    )
    names = spark.createDataFrame([(n, i) for i, n in enumerate(inputs)], "feature string, feature_index int")
    joined = names.join(counts, "feature_index", "left").select(
        "feature", "feature_index", F.coalesce("importance", F.lit(0)).cast("long").alias("importance")
    )
    order = Window.orderBy(F.desc("importance"), F.asc("feature_index"))
    return joined.withColumn("importance_rank", F.row_number().over(order).cast("int"))


def top_inputs(importances: DataFrame, k: int = 10) -> list[str]:
    rows = importances.where(F.col("importance_rank") <= k).orderBy("importance_rank").collect()
    return [r["feature"] for r in rows]
