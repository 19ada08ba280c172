"""Queries over the experiment store: final metrics, the flat run table, winners and the leaderboard.

Every reduction here is an aggregate (``max`` or ``min_by`` over a struct) rather than a sort, so
partial aggregation applies and a batch or experiment with many runs never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import DEFAULT_EXPERIMENT

NAME_TAGS = ("run_name", "batch_id", "model_path")


class NoScoredRun(LookupError):
    """Raised when no candidate run has a usable MAE."""


def final_metrics(metrics: DataFrame) -> DataFrame:
    """One row per run and metric: the value of the greatest step, then latest time, then greatest value.

    Spark orders NaN above every number, which is the rule for picking among equal steps and times.
    """
    last = F.max(F.struct("step", "timestamp", "value")).alias("_last")
    return metrics.groupBy("run_uuid", "key").agg(last).select(
        "run_uuid", "key", "_last.value", "_last.step", "_last.timestamp"
    )


def run_tags_wide(tags: DataFrame, keys=NAME_TAGS) -> DataFrame:
    """One row per run with one column per requested tag (NULL when absent)."""
    return tags.where(F.col("key").isin(*keys)).groupBy("run_uuid").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(f"_tag_{k}") for k in keys]
    )


def final_mae(metrics: DataFrame) -> DataFrame:
    return final_metrics(metrics.where(F.col("key") == "mae")).select("run_uuid", F.col("value").alias("mae"))


def usable(mae_col) -> "F.Column":
    return mae_col.isNotNull() & ~F.isnan(mae_col)


def flatten_runs(experiments: DataFrame, runs: DataFrame, metrics: DataFrame, params: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per run, every experiment and stage: names, batch, final MAE, parameters and inputs."""
    param_maps = (
        params.dropDuplicates(["run_uuid", "key"])
        .groupBy("run_uuid")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("params"))
    )
    names = experiments.select("experiment_id", F.col("name").alias("experiment"))
    return (
        runs.join(names, "experiment_id", "left")
        .join(run_tags_wide(tags), "run_uuid", "left")
        .join(final_mae(metrics), "run_uuid", "left")
        .join(param_maps, "run_uuid", "left")
        .select(
            F.col("run_uuid").alias("run_id"),
            "experiment",
            F.col("_tag_batch_id").alias("batch_id"),
            F.coalesce(F.col("name"), F.col("_tag_run_name")).alias("run_name"),
            "status",
            "start_time",
            "mae",
            "params",
            F.when(F.col("params")["feature_cols"].isNotNull(), F.split(F.col("params")["feature_cols"], ",", -1)).alias(
                "feature_cols"
            ),
            F.col("_tag_model_path").alias("model_path"),
            (F.col("lifecycle_stage") == "deleted").alias("deleted"),
        )
    )


def candidate_runs(experiments: DataFrame, runs: DataFrame, metrics: DataFrame, tags: DataFrame, experiment: str) -> DataFrame:
    """Active runs of the named experiment whose final MAE exists and is not NaN."""
    exp_ids = experiments.where(F.col("name") == experiment).select("experiment_id")
    return (
        runs.join(exp_ids, "experiment_id", "left_semi")
        .where(F.col("lifecycle_stage") == "active")
        .join(final_mae(metrics), "run_uuid")
        .where(usable(F.col("mae")))
        .join(run_tags_wide(tags), "run_uuid", "left")
        .select(
            "run_uuid",
            F.coalesce(F.col("name"), F.col("_tag_run_name")).alias("run_name"),
            "mae",
            "start_time",
            F.col("_tag_model_path").alias("model_path"),
            F.col("_tag_batch_id").alias("batch_id"),
        )
    )


def _winner_order():
    """Lowest MAE, then later start, then smaller run id, as one struct to minimise."""
    return F.struct(F.col("mae"), (-F.unix_micros(F.col("start_time"))).alias("_late"), F.col("run_uuid"))


WINNER_COLUMNS = ["run_uuid", "run_name", "mae", "start_time", "model_path"]


def best_of(candidates: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The winning candidate overall, or per group of ``by`` columns, as an aggregate."""
    payload = F.struct(*WINNER_COLUMNS)
    grouped = candidates.groupBy(*by) if by else candidates.groupBy()
    won = grouped.agg(F.min_by(payload, _winner_order()).alias("_w"))
    return won.select(*(by or []), *[F.col(f"_w.{c}").alias(c) for c in WINNER_COLUMNS]).where(F.col("run_uuid").isNotNull())


def serving_history(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Periods with the same best run among those that had ended by then; ``runs`` gives their ``end_time``."""
    ended = candidates.join(runs.where("end_time is not null").select("run_uuid", "end_time").distinct(), "run_uuid")
    # One row for each instant at which runs ended, so a few thousand a year at most.
    instants = ended.groupBy("end_time").agg(F.min(F.struct(_winner_order().alias("order"), "run_name")).alias("_best"))
    in_time = Window.orderBy("end_time")
    changes = instants.withColumn("_best", F.min("_best").over(in_time)).withColumn("_before", F.lag("_best.order.run_uuid").over(in_time)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("_best.order.run_uuid")))
    return changes.select(
        F.col("end_time").alias("served_from"), F.lead("end_time").over(in_time).alias("served_until"),
        F.col("_best.order.run_uuid").alias("run_uuid"), F.col("_best.run_name").alias("run_name"), F.col("_best.order.mae").alias("mae"))


def best_run(candidates: DataFrame) -> DataFrame:
    """The single best run; raises ``NoScoredRun`` when there is no candidate."""
    won = best_of(candidates)
    if won.isEmpty():
        raise NoScoredRun("no run of the experiment has a final mae to compare")
    return won


def experiment_summary(experiments: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per experiment: runs, active, finished, with a usable MAE, best MAE and last start."""
    active = F.col("lifecycle_stage") == "active"
    scored = active & usable(F.col("mae"))
    per_exp = (
        runs.join(final_mae(metrics), "run_uuid", "left")
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("runs"),
            F.count(F.when(active, 1)).alias("active_runs"),
            F.count(F.when(active & (F.col("status") == "FINISHED"), 1)).alias("finished_runs"),
            F.count(F.when(scored, 1)).alias("with_mae"),
            F.min(F.when(scored, F.col("mae"))).alias("best_mae"),
            F.max("start_time").alias("last_start"),
        )
    )
    return experiments.select("experiment_id", "name").join(per_exp, "experiment_id", "left").select(
        "experiment_id",
        "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("runs", "active_runs", "finished_runs", "with_mae")],
        "best_mae",
        "last_start",
    )


def leaderboard(experiments: DataFrame, runs: DataFrame, metrics: DataFrame, tags: DataFrame,
                experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Active runs of one experiment, best MAE first, with the names the monitoring page shows.

    Unnamed runs are labelled ``Run i``, i counting from 0 over the experiment's active runs, newest
    first. One experiment's runs are few, so its two rankings are plain ordered windows.
    """
    exp_ids = experiments.where(F.col("name") == experiment).select("experiment_id")
    active = (
        runs.join(exp_ids, "experiment_id", "left_semi")
        .where(F.col("lifecycle_stage") == "active")
        .join(final_mae(metrics), "run_uuid", "left")
        .join(run_tags_wide(tags, ("run_name",)), "run_uuid", "left")
    )
    newest = Window.orderBy(F.desc("start_time"), F.asc("run_uuid"))
    labelled = active.withColumn("_i", F.row_number().over(newest) - 1).select(
        "run_uuid",
        F.coalesce(F.col("name"), F.col("_tag_run_name"), F.concat(F.lit("Run "), F.col("_i").cast("string"))).alias("Model"),
        F.when(usable(F.col("mae")), F.col("mae")).alias("MAE"),
    )
    board = Window.orderBy(F.asc_nulls_last("MAE"), F.asc("Model"), F.asc("run_uuid"))
    return labelled.select(F.row_number().over(board).cast("int").alias("position"), "Model", "MAE", "run_uuid")


def baseline_gains(candidates: DataFrame, params: DataFrame) -> DataFrame:
    """Per training batch: the best mean baseline, the best boosted trees, and by how much the trees are better.

    Runs without a batch and models of other types play no part; a side without a run is NULL.
    """
    kind = F.col("_model_type")
    kinds = params.where(F.col("key") == "model_type").groupBy("run_uuid").agg(F.max("value").alias("_model_type"))
    return (
        candidates.where(F.col("batch_id").isNotNull())
        .join(kinds.where(kind.isin("mean_baseline", "gbt")), "run_uuid")
        .groupBy("batch_id")
        .agg(F.min(F.when(kind == "mean_baseline", F.col("mae"))).alias("baseline_mae"),
             F.min(F.when(kind == "gbt", _winner_order())).alias("_tree"))
        .select("batch_id", "baseline_mae", F.col("_tree.mae").alias("tree_mae"),
                F.col("_tree.run_uuid").alias("tree_run_uuid"),
                (F.col("baseline_mae") - F.col("_tree.mae")).alias("mae_gain"))
    )


def param_drift(runs: DataFrame, params: DataFrame, tags: DataFrame) -> DataFrame:
    """Per experiment, training batch and parameter: the values its active runs used, and whether they changed.

    An experiment's batches are numbered by their first start. Every parameter that the experiment ever logged
    has a row in each batch, with an empty list where the batch did not log it.
    """
    batch = ["experiment_id", "batch_id"]
    tagged = (
        runs.where(F.col("lifecycle_stage") == "active")
        .join(run_tags_wide(tags, ("batch_id",)).where(F.col("_tag_batch_id").isNotNull()), "run_uuid")
        .select("run_uuid", "experiment_id", F.col("_tag_batch_id").alias("batch_id"), "start_time")
    )
    in_time = Window.partitionBy("experiment_id").orderBy("_first", "batch_id")
    batches = tagged.groupBy(*batch).agg(F.min("start_time").alias("_first")).select(
        *batch, F.row_number().over(in_time).cast("int").alias("batch_position"))
    logged = (
        tagged.join(params, "run_uuid").groupBy(*batch, F.col("key").alias("param_key"))
        .agg(F.array_sort(F.collect_set("value")).alias("param_values"))
    )
    keys = logged.select("experiment_id", "param_key").distinct()
    previous = F.lag("param_values").over(Window.partitionBy("experiment_id", "param_key").orderBy("batch_position"))
    return (
        batches.join(keys, "experiment_id").join(logged, [*batch, "param_key"], "left")
        .withColumn("param_values", F.coalesce("param_values", F.array().cast("array<string>")))
        .select("experiment_id", "param_key", "batch_id", "batch_position", "param_values",
                F.coalesce(F.col("param_values") != previous, F.lit(False)).alias("changed"))
    )
