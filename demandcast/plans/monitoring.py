"""Monitoring jobs over an experiment store: final metrics, the flat run table, winners, leaderboard."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import DEFAULT_EXPERIMENT
from demandcast.operators import runs as run_ops
from demandcast.session import fresh_folder
from demandcast.sources.tables import read_table


def _store(spark: SparkSession, store_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, store_dir, name) for name in names]


def run_final_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    """One final value per run and metric key."""
    (metrics,) = _store(spark, store_dir, "run_metrics")
    return run_ops.final_metrics(metrics)


def run_table_flatten(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """The store's runs with names, batch, final MAE, parameters and inputs, written by experiment."""
    out_dir = out_dir or fresh_folder(spark, "run_table")
    path = os.path.join(out_dir, "runs")
    flat = run_ops.flatten_runs(*_store(spark, store_dir, "experiments", "runs", "run_metrics", "run_params", "run_tags"))
    flat.write.mode("errorifexists").partitionBy("experiment").parquet(path)
    return spark.read.parquet(path).select(*flat.columns)


def _candidates(spark: SparkSession, store_dir: str, experiment: str) -> DataFrame:
    experiments, runs, metrics, tags = _store(spark, store_dir, "experiments", "runs", "run_metrics", "run_tags")
    return run_ops.candidate_runs(experiments, runs, metrics, tags, experiment)


def best_run(spark: SparkSession, store_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The run with the lowest final MAE in the experiment's whole history; fails when there is none."""
    return run_ops.best_run(_candidates(spark, store_dir, experiment))


def serving_model_history(spark: SparkSession, store_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Which run a prediction would have used at any time in the past."""
    return run_ops.serving_history(_candidates(spark, store_dir, experiment), *_store(spark, store_dir, "runs"))


def best_run_per_batch(spark: SparkSession, store_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The best run within each training batch of the experiment."""
    candidates = _candidates(spark, store_dir, experiment).where("batch_id IS NOT NULL")
    return run_ops.best_of(candidates, ["batch_id"])


def experiment_run_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    experiments, runs, metrics = _store(spark, store_dir, "experiments", "runs", "run_metrics")
    return run_ops.experiment_summary(experiments, runs, metrics)


def model_leaderboard(spark: SparkSession, store_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    experiments, runs, metrics, tags = _store(spark, store_dir, "experiments", "runs", "run_metrics", "run_tags")
    return run_ops.leaderboard(experiments, runs, metrics, tags, experiment)


def baseline_improvement_report(spark: SparkSession, store_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """By how much the boosted trees of every training batch beat its mean baseline."""
    (params,) = _store(spark, store_dir, "run_params")
    return run_ops.baseline_gains(_candidates(spark, store_dir, experiment), params)


def run_param_drift(spark: SparkSession, store_dir: str) -> DataFrame:
    """The parameter values of every training batch, flagged where they differ from the batch before."""
    return run_ops.param_drift(*_store(spark, store_dir, "runs", "run_params", "run_tags"))
