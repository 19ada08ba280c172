"""The refresh: feature build, training and prediction as three separate stages.

Stages share nothing but files in one work folder: ``features`` (CSV folder), ``run_store`` (the
experiment store and saved models) and ``predictions`` (CSV folder). Each stage can run alone, for
example from ``python -m demandcast``, and reads only what the previous stage wrote; a failing stage
raises, so later stages never run on stale input and earlier outputs stay in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import DEFAULT_EXPERIMENT
from demandcast.operators.trees import TreeSettings
from demandcast.plans import modeling
from demandcast.plans.features import build_feature_file, read_feature_file
from demandcast.plans.prediction import predict_from_store, read_predictions
from demandcast.session import fresh_folder


def feature_stage(spark: SparkSession, tables_dir: str, work_dir: str, file_cap: int | None = None) -> str:
    """Build the feature table from raw trip lines and write it as the newest version of ``features``."""
    return build_feature_file(spark, tables_dir, work_dir, file_cap)


def training_stage(spark: SparkSession, work_dir: str, batch_id: str | None = None,
                   experiment: str = DEFAULT_EXPERIMENT, settings: TreeSettings = TreeSettings()) -> str:
    """Train and log the three models on the written feature table; returns the batch id."""
    features = read_feature_file(spark, os.path.join(work_dir, "features"))
    return modeling.run_training(spark, features, os.path.join(work_dir, "run_store"), batch_id, experiment,
                                 settings=settings)


def prediction_stage(spark: SparkSession, work_dir: str) -> DataFrame:
    """Score the latest rows of the written feature table with the newest batch's best run."""
    features = read_feature_file(spark, os.path.join(work_dir, "features"))
    return predict_from_store(spark, features, os.path.join(work_dir, "run_store"), os.path.join(work_dir, "predictions"))


def run_refresh(spark: SparkSession, tables_dir: str, work_dir: str,
                settings: TreeSettings = TreeSettings(), file_cap: int | None = None) -> DataFrame:
    feature_stage(spark, tables_dir, work_dir, file_cap)
    training_stage(spark, work_dir, settings=settings)
    prediction_stage(spark, work_dir)
    return read_predictions(spark, os.path.join(work_dir, "predictions"))


def end_to_end_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       file_cap: int | None = None, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Feature build, training and prediction in order; the predictions the last stage wrote."""
    return run_refresh(spark, tables_dir, work_dir or fresh_folder(spark, "refresh"), settings, file_cap)
