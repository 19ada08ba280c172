"""The experiment store: experiments, runs, and each run's metrics, parameters and tags.

A store is a folder holding five Parquet tables (``experiments``, ``runs``, ``run_metrics``,
``run_params``, ``run_tags``) plus saved models under ``models/<run id>/model``. Jobs only ever
append. A run becomes visible when its ``runs`` row is written, which happens after its model,
metrics, parameters and tags, so readers never see a half-logged run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.sources.tables import table_path

STORE_TABLES = ("experiments", "runs", "run_metrics", "run_params", "run_tags")

SCHEMAS = {
    "experiments": T.StructType(
        [
            T.StructField("experiment_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("lifecycle_stage", T.StringType()),
            T.StructField("artifact_location", T.StringType()),
            T.StructField("creation_time", T.TimestampType()),
        ]
    ),
    "runs": T.StructType(
        [
            T.StructField("run_uuid", T.StringType()),
            T.StructField("experiment_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("start_time", T.TimestampType()),
            T.StructField("end_time", T.TimestampType()),
            T.StructField("lifecycle_stage", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("artifact_uri", T.StringType()),
        ]
    ),
    "run_metrics": T.StructType(
        [
            T.StructField("run_uuid", T.StringType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("step", T.LongType()),
        ]
    ),
    "run_params": T.StructType(
        [
            T.StructField("run_uuid", T.StringType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "run_tags": T.StructType(
        [
            T.StructField("run_uuid", T.StringType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
}


def read_store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A store table; a store that has not logged anything yet reads as an empty table."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(store, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], SCHEMAS[name])
        raise


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class RunRecord:
    """One evaluated model, ready to be appended to the store."""

    name: str
    mae: float | None
    params: dict[str, str]
    tags: dict[str, str] = field(default_factory=dict)
    model_path: str | None = None
    run_uuid: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: dt.datetime = field(default_factory=now)
    status: str = "FINISHED"
    user: str = "demandcast"


def model_location(store: str, run_uuid: str) -> tuple[str, str]:
    """(relative tag value, absolute path) where a run's model is saved."""
    relative = f"models/{run_uuid}/model"
    return relative, os.path.join(store, relative)


def experiment_id(spark: SparkSession, store: str, name: str) -> int:
    """Id of a named experiment, creating it (next free id) when the store does not have it yet."""
    experiments = read_store_table(spark, store, "experiments")
    found = experiments.where(F.col("name") == name).select("experiment_id").first()
    if found is not None:
        return int(found[0])
    top = experiments.agg(F.max("experiment_id")).first()[0]
    new_id = 0 if top is None else int(top) + 1
    row = [(new_id, name, "active", os.path.join(store, "artifacts", str(new_id)), now())]
    spark.createDataFrame(row, SCHEMAS["experiments"]).write.mode("append").parquet(table_path(store, "experiments"))
    return new_id


def append_runs(spark: SparkSession, store: str, experiment: str, records: list[RunRecord]) -> None:
    """Append runs with their metrics, parameters and tags; the ``runs`` rows are written last."""
    if not records:
        return
    exp_id = experiment_id(spark, store, experiment)
    metrics, params, tags, runs = [], [], [], []
    for r in records:
        if r.mae is not None:
            metrics.append((r.run_uuid, "mae", float(r.mae), r.start_time, 0))
        params += [(r.run_uuid, k, str(v)) for k, v in sorted(r.params.items())]
        all_tags = {"run_name": r.name, "user": r.user, "source": "demandcast", **r.tags}
        if r.model_path:
            all_tags["model_path"] = r.model_path
        tags += [(r.run_uuid, k, v) for k, v in sorted(all_tags.items())]
        runs.append(
            (r.run_uuid, exp_id, r.name, r.status, r.start_time, now(), "active", r.user,
             os.path.join(store, "artifacts", str(exp_id), r.run_uuid))
        )
    for name, rows in (("run_metrics", metrics), ("run_params", params), ("run_tags", tags), ("runs", runs)):
        if rows:
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(table_path(store, name))
