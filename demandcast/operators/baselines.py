"""Baseline models, saved as ordinary Spark ML pipelines so they load and score like the trees.

A fitted baseline is a ``SQLTransformer`` holding its constants as double literals written in their
shortest round-trip form, so a saved and reloaded baseline predicts bit-for-bit the same values.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import LABEL


def double_literal(value: float) -> str:
    if value != value or value in (float("inf"), float("-inf")):
        raise ValueError("a baseline constant must be finite")
    return f"CAST({float(value)!r}D AS DOUBLE)"


def train_mean(train: DataFrame, label: str = LABEL) -> float:
    return train.agg(F.avg(label)).first()[0]


def mean_model(mean: float) -> PipelineModel:
    """Predicts the training mean for every row; it reads no input column."""
    statement = f"SELECT *, {double_literal(mean)} AS prediction FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def hour_means(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Training rows and mean count per hour of day, stations pooled; hours without rows are absent."""
    return (
        train.groupBy(F.hour("datetime").alias("hour"))
        .agg(F.count("*").alias("train_rows"), F.avg(label).alias("mean_ride_count"))
    )


def hour_mean_model(means: dict[int, float], fallback: float) -> PipelineModel:
    """Predicts the training mean of the row's hour of day, or ``fallback`` for an unseen hour.

    ``means`` has at most 24 entries, so the lookup lives inside the model as a CASE expression.
    """
    cases = " ".join(f"WHEN {int(h)} THEN {double_literal(m)}" for h, m in sorted(means.items()))
    expr = f"CASE hour {cases} ELSE {double_literal(fallback)} END" if cases else double_literal(fallback)
    statement = f"SELECT *, {expr} AS prediction FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def fit_hour_mean_model(train: DataFrame, fallback: float) -> tuple[PipelineModel, DataFrame]:
    table = hour_means(train)
    lookup = {row["hour"]: row["mean_ride_count"] for row in table.collect()}
    return hour_mean_model(lookup, fallback), table


def mae(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float:
    return scored.agg(F.avg(F.abs(F.col(label) - F.col(prediction)))).first()[0]
