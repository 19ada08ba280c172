"""Training jobs: the chronological split, baselines, boosted trees, importances and logged runs.

A training batch splits the feature rows once, writes the split to the shared folder (so every fit
reads a materialised table, not a long lineage), fits the mean baseline and the two tree models on
the training side, scores the test side, saves every model with its own input list and appends one
run per model to the experiment store.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass, field, replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import (
    DEFAULT_EXPERIMENT,
    DEFAULT_SPLIT_FRACTION,
    FEATURE_TABLE_COLUMNS,
    KEY,
    LABEL,
    TIME,
    model_input_names,
)
from demandcast.functions.times import year_month
from demandcast.operators import baselines, runs as run_ops, split as split_ops, station_models, trees
from demandcast.plans.features import clock_hour_feature_table, filled_hourly_counts, written_feature_table
from demandcast.sources.tables import materialise
from demandcast.session import fresh_folder
from demandcast.sources import run_store

MODEL_INPUTS = model_input_names(FEATURE_TABLE_COLUMNS)
ALL_MODELS = ("baseline_model", "gbt_all_features", "gbt_ten_features")
CLOCK_HOUR_EXPERIMENT = "demand_clock_hours"
TUNING_EXPERIMENT = "demand_tree_settings"


@dataclass
class FittedModel:
    run_name: str
    model_type: str
    inputs: list[str]
    model: PipelineModel
    mae: float
    params: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    tag_path: str | None = None
    run_uuid: str = field(default_factory=lambda: uuid.uuid4().hex)
    started: dt.datetime = field(default_factory=run_store.now)


@dataclass
class TrainingBatch:
    split: DataFrame
    train_rows: int
    test_rows: int
    train_mean: float
    fraction: float
    models: dict[str, FittedModel]
    importances: DataFrame | None = None

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def materialised_split(spark: SparkSession, features: DataFrame, folder: str,
                       fraction: float = DEFAULT_SPLIT_FRACTION) -> tuple[DataFrame, int, int]:
    """Split feature rows by time, write the split to ``folder`` and read it back with its side sizes."""
    path = os.path.join(folder, "split")
    split_ops.time_split(features, fraction).write.mode("errorifexists").parquet(path)
    split = spark.read.parquet(path)
    train_rows, test_rows = split_ops.side_counts(split)
    return split, train_rows, test_rows


def _save(fitted: FittedModel, location) -> FittedModel:
    if location is not None:
        fitted.tag_path, fitted.path = location(fitted)
        fitted.model.write().save(fitted.path)
    return fitted


def test_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Test rows with the model's prediction; ride_count unchanged."""
    return model.transform(test).select(KEY, TIME, LABEL, F.col("prediction").cast("double").alias("prediction"))


def train_batch(spark: SparkSession, features: DataFrame, folder: str, which=ALL_MODELS,
                settings: trees.TreeSettings = trees.TreeSettings(), fraction: float = DEFAULT_SPLIT_FRACTION,
                inputs: list[str] = MODEL_INPUTS, location=None) -> TrainingBatch:
    """Fit the requested models on one split. ``location(fitted)`` gives (tag, path) to save a model."""
    split, train_rows, test_rows = materialised_split(spark, features, folder, fraction)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    mean = baselines.train_mean(train)
    batch = TrainingBatch(split, train_rows, test_rows, mean, fraction, {})
    common = {"split_fraction": repr(fraction), "train_rows": str(train_rows), "test_rows": str(test_rows)}
    if "baseline_model" in which:
        model = baselines.mean_model(mean)
        batch.models["baseline_model"] = _save(FittedModel(
            "baseline_model", "mean_baseline", [], model, baselines.mae(model.transform(test)),
            {"model_type": "mean_baseline", **common}), location)
    if "gbt_all_features" in which or "gbt_ten_features" in which:
        tree_params = {"model_type": "gbt", **settings.as_params(), **common}
        started = run_store.now()
        model = trees.fit_trees(train, inputs, mean, settings)
        full = _save(FittedModel("gbt_all_features", "gbt", list(inputs), model, baselines.mae(model.transform(test)),
                                 {**tree_params, "feature_cols": ",".join(inputs)}, started=started), location)
        importance_path = full.path or os.path.join(folder, "gbt_all_features")
        if full.path is None:
            model.write().save(importance_path)
        batch.importances = trees.split_counts(spark, importance_path, list(inputs))
        if "gbt_all_features" in which:
            batch.models["gbt_all_features"] = full
        if "gbt_ten_features" in which:
            started = run_store.now()
            top = trees.top_inputs(batch.importances, 10)
            small = trees.fit_trees(train, top, mean, settings)
            batch.models["gbt_ten_features"] = _save(FittedModel(
                "gbt_ten_features", "gbt", top, small, baselines.mae(small.transform(test)),
                {**tree_params, "feature_cols": ",".join(top)}, started=started), location)
    return batch


def store_location(store: str):
    def location(fitted: FittedModel) -> tuple[str, str]:
        return run_store.model_location(store, fitted.run_uuid)
    return location


def folder_location(folder: str):
    def location(fitted: FittedModel) -> tuple[str, str]:
        path = os.path.join(folder, "models", fitted.run_name)
        return path, path
    return location


def logged_names(spark: SparkSession, store: str, batch_id: str) -> set[str]:
    """Names of the batch's runs that are completely logged; ``runs`` rows are written last."""
    return {r["run_name"] for r in flat_store(spark, store).where(F.col("batch_id") == batch_id).select("run_name").collect()}


def log_batch(spark: SparkSession, store: str, experiment: str, batch_id: str, models: list[FittedModel]) -> None:
    records = [
        run_store.RunRecord(
            name=m.run_name, mae=m.mae, params=m.params, tags={"batch_id": batch_id},
            model_path=m.tag_path, run_uuid=m.run_uuid, start_time=m.started,
        )
        for m in models
    ]
    run_store.append_runs(spark, store, experiment, records)


def flat_store(spark: SparkSession, store: str) -> DataFrame:
    tables = [run_store.read_store_table(spark, store, name) for name in run_store.STORE_TABLES]
    return run_ops.flatten_runs(*tables)


def batch_summary(spark: SparkSession, store: str, batch_id: str) -> DataFrame:
    """One row per run of a logged batch, read back from the store."""
    inputs = F.coalesce(F.col("feature_cols"), F.array().cast("array<string>"))
    return flat_store(spark, store).where(F.col("batch_id") == batch_id).select(
        "run_name",
        F.col("params")["model_type"].alias("model_type"),
        F.size(inputs).cast("int").alias("n_features"),
        inputs.alias("feature_cols"),
        F.col("params")["train_rows"].cast("long").alias("train_rows"),
        F.col("params")["test_rows"].cast("long").alias("test_rows"),
        "mae",
    )


def train_and_log(spark: SparkSession, features: DataFrame, store: str, batch_id: str,
                  experiment: str = DEFAULT_EXPERIMENT, which=ALL_MODELS,
                  settings: trees.TreeSettings = trees.TreeSettings(),
                  fraction: float = DEFAULT_SPLIT_FRACTION) -> TrainingBatch:
    """Train one batch, save each model under its run in the store and log the runs."""
    work = os.path.join(store, "batches", batch_id, uuid.uuid4().hex[:12])  # a stopped attempt may have left its own
    batch = train_batch(spark, features, work, which, settings, fraction, location=store_location(store))
    log_batch(spark, store, experiment, batch_id, [batch.models[name] for name in which if name in batch.models])
    return batch


def run_training(spark: SparkSession, features: DataFrame, store: str, batch_id: str | None = None,
                 experiment: str = DEFAULT_EXPERIMENT, which=ALL_MODELS,
                 settings: trees.TreeSettings = trees.TreeSettings(),
                 fraction: float = DEFAULT_SPLIT_FRACTION) -> str:
    """Train and log the runs of a batch that the store does not hold yet, so a stopped batch can be completed."""
    batch_id = batch_id or uuid.uuid4().hex[:16]
    logged = logged_names(spark, store, batch_id)
    missing = tuple(name for name in which if name not in logged)
    if missing:
        train_and_log(spark, features, store, batch_id, experiment, missing, settings, fraction)
    return batch_id


# Jobs -----------------------------------------------------------------------------------------

def time_split(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SPLIT_FRACTION,
               out_dir: str | None = None, file_cap: int | None = None) -> DataFrame:
    """Feature rows ordered by hour then station, the first floor(fraction × N) marked ``train``."""
    out_dir = out_dir or fresh_folder(spark, "time_split")
    split, _, _ = materialised_split(spark, written_feature_table(spark, tables_dir, out_dir, file_cap=file_cap), out_dir, fraction)
    return split.select(KEY, TIME, LABEL, "position", "split")


def split_rows(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SPLIT_FRACTION,
               label: str = "split", file_cap: int | None = None) -> DataFrame:
    """Feature rows with their split, computed once and written to a fresh folder."""
    folder = fresh_folder(spark, label)
    return materialised_split(spark, written_feature_table(spark, tables_dir, folder, file_cap=file_cap), folder, fraction)[0]


def mean_baseline_mae(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SPLIT_FRACTION,
                      file_cap: int | None = None) -> DataFrame:
    """Training mean and its MAE over the test rows, stations pooled."""
    split = split_rows(spark, tables_dir, fraction, file_cap=file_cap)
    is_train = F.col("split") == "train"
    stats = split.agg(
        F.count(F.when(is_train, 1)).alias("train_rows"),
        F.count(F.when(~is_train, 1)).alias("test_rows"),
        F.avg(F.when(is_train, F.col(LABEL))).alias("train_mean"),
    ).first()
    return split.where(~is_train).agg(
        F.lit(stats["train_rows"]).cast("long").alias("train_rows"),
        F.lit(stats["test_rows"]).cast("long").alias("test_rows"),
        F.lit(stats["train_mean"]).cast("double").alias("train_mean"),
        F.avg(F.abs(F.col(LABEL) - F.lit(stats["train_mean"]))).alias("mae"),
    )


def hour_of_day_means(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SPLIT_FRACTION,
                      out_dir: str | None = None, file_cap: int | None = None) -> DataFrame:
    """Mean training count per hour of day; the lookup is saved as a model that loads like the others."""
    out_dir = out_dir or fresh_folder(spark, "hour_of_day_means")
    split = split_rows(spark, tables_dir, fraction, file_cap=file_cap)
    train = split.where(F.col("split") == "train")
    model, table = baselines.fit_hour_mean_model(train, baselines.train_mean(train))
    model.write().save(os.path.join(out_dir, "hour_mean_baseline"))
    return table.select(F.col("hour").cast("int"), "train_rows", "mean_ride_count")


def _hour_mean_scores(split: DataFrame) -> tuple[DataFrame, float]:
    """Test rows scored by the hour-of-day means, with a flag for rows that used the training mean."""
    train = split.where(F.col("split") == "train")
    mean = baselines.train_mean(train)
    means = baselines.hour_means(train)
    scored = (
        split.where(F.col("split") == "test")
        .withColumn("hour", F.hour(TIME))
        .join(F.broadcast(means), "hour", "left")
        .withColumn("_fallback", F.col("mean_ride_count").isNull())
        .withColumn("prediction", F.coalesce(F.col("mean_ride_count"), F.lit(mean)))
    )
    return scored, mean


def hour_mean_baseline_mae(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SPLIT_FRACTION,
                           file_cap: int | None = None) -> DataFrame:
    """The hour-of-day baseline's MAE on the test rows, and how many fell back to the training mean."""
    scored, _ = _hour_mean_scores(split_rows(spark, tables_dir, fraction, file_cap=file_cap))
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.count(F.when(F.col("_fallback"), 1)).alias("fallback_rows"),
        F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae"),
    )


def baseline_error_by_station(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SPLIT_FRACTION,
                              file_cap: int | None = None) -> DataFrame:
    """Per station: test rows and both baselines' MAE over them."""
    scored, mean = _hour_mean_scores(split_rows(spark, tables_dir, fraction, file_cap=file_cap))
    return scored.groupBy(KEY).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col(LABEL) - F.lit(mean))).alias("mean_mae"),
        F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("hour_mean_mae"),
    )


def input_drift_report(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SPLIT_FRACTION) -> DataFrame:
    """How far every model input has moved between the training and the test rows."""
    folder = fresh_folder(spark, "input_drift_report")
    split, train_rows, test_rows = materialised_split(spark, written_feature_table(spark, tables_dir, folder), folder, fraction)
    return split_ops.input_drift(split, MODEL_INPUTS, train_rows, test_rows)


def _month_scores(features: DataFrame, month: str, settings: trees.TreeSettings) -> tuple | None:
    """(month, train rows, test rows, MAE of both baselines and of the trees), fitted on all earlier months."""
    row_month = year_month(F.col(TIME))
    train, test = features.where(row_month < month), features.where(row_month == month)
    train_rows = train.count()
    if not train_rows:
        return None
    mean = baselines.train_mean(train)
    models = {
        "baseline": baselines.mean_model(mean),
        "hour_mean": baselines.fit_hour_mean_model(train, mean)[0],
        "gbt": trees.fit_trees(train, MODEL_INPUTS, mean, settings),
    }
    scored = test
    for name, model in models.items():
        scored = model.transform(scored).withColumnRenamed("prediction", f"_{name}")
    errors = scored.agg(F.count("*"), *[F.avg(F.abs(F.col(LABEL) - F.col(f"_{name}"))) for name in models]).first()
    return month, train_rows, *errors


def walk_forward_evaluation(spark: SparkSession, tables_dir: str, settings: trees.TreeSettings = trees.TreeSettings(),
                            parallel_fits: int = 4) -> DataFrame:
    """Errors of every month's feature rows under models fitted on all months before it.

    The first month has nothing to learn from and gives no row. Months are independent, so several are
    fitted at a time.
    """
    features = written_feature_table(spark, tables_dir, fresh_folder(spark, "walk_forward_evaluation"))
    months = [r[0] for r in features.select(year_month(F.col(TIME)).alias("month")).distinct().orderBy("month").collect()]
    with ThreadPool(parallel_fits) as pool:
        rows = pool.map(inheritable_thread_target(spark)(lambda month: _month_scores(features, month, settings)), months)
    return spark.createDataFrame(
        [row for row in rows if row],
        "test_month string, train_rows long, test_rows long, baseline_mae double, hour_mean_mae double, gbt_mae double")


def _tree_batch(spark: SparkSession, tables_dir: str, which, out_dir: str | None, label: str,
                file_cap: int | None, settings: trees.TreeSettings) -> TrainingBatch:
    out_dir = out_dir or fresh_folder(spark, label)
    features = written_feature_table(spark, tables_dir, out_dir, file_cap=file_cap)
    return train_batch(spark, features, out_dir, which, settings, location=folder_location(out_dir))


def gbt_all_features_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         file_cap: int | None = None,
                         settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Boosted trees on all 35 inputs for all stations; predictions for the test rows."""
    batch = _tree_batch(spark, tables_dir, ("gbt_all_features",), out_dir, "gbt_all_features_fit", file_cap, settings)
    return test_predictions(batch.models["gbt_all_features"].model, batch.test)


def split_count_importances(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            file_cap: int | None = None,
                            settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Internal-node counts per input of the all-input tree model, ranked."""
    batch = _tree_batch(spark, tables_dir, ("gbt_all_features",), out_dir, "split_count_importances", file_cap, settings)
    return batch.importances


def ten_feature_refit(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      file_cap: int | None = None,
                      settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Trees refitted on the ten inputs with most splits; predictions for the test rows."""
    batch = _tree_batch(spark, tables_dir, ("gbt_ten_features",), out_dir, "ten_feature_refit", file_cap, settings)
    fitted = batch.models["gbt_ten_features"]
    loaded = PipelineModel.load(fitted.path)
    return test_predictions(loaded, batch.test.select(KEY, TIME, LABEL, *trees.model_inputs_of(loaded)))


def model_save_load_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              file_cap: int | None = None,
                              settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Each trained model scored in memory and after loading from storage; the largest difference.

    The batch is logged to a fresh experiment store, and each model is loaded back through its run's
    ``model_path`` tag alone.
    """
    out_dir = out_dir or fresh_folder(spark, "model_save_load_roundtrip")
    store = os.path.join(out_dir, "run_store")
    batch_id = uuid.uuid4().hex[:16]
    batch = train_and_log(spark, written_feature_table(spark, tables_dir, out_dir, file_cap=file_cap), store, batch_id,
                          settings=settings)
    stored = {r["run_name"]: r["model_path"] for r in flat_store(spark, store).where(F.col("batch_id") == batch_id).collect()}
    results = None
    for name in ALL_MODELS:
        fitted = batch.models[name]
        loaded = PipelineModel.load(os.path.join(store, stored[name]))
        rows = batch.test.select(KEY, TIME, LABEL, *fitted.inputs)
        before = fitted.model.transform(rows).select(KEY, TIME, F.col("prediction").alias("_a"))
        after = loaded.transform(batch.test.select(KEY, TIME, LABEL, *trees.model_inputs_of(loaded))).select(
            KEY, TIME, F.col("prediction").alias("_b"))
        one = before.join(after, [KEY, TIME]).agg(
            F.lit(name).alias("run_name"),
            F.lit(len(fitted.inputs)).cast("int").alias("n_inputs"),
            F.count("*").alias("test_rows"),
            F.max(F.abs(F.col("_a") - F.col("_b"))).cast("double").alias("max_abs_diff"),
        )
        results = one if results is None else results.unionByName(one)
    return results


def model_training_run(spark: SparkSession, tables_dir: str, store: str | None = None, batch_id: str | None = None,
                       experiment: str = DEFAULT_EXPERIMENT, file_cap: int | None = None,
                       settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Train the mean baseline and both tree models on one split and log one run each."""
    store = store or fresh_folder(spark, "run_store")
    features = written_feature_table(spark, tables_dir, fresh_folder(spark, "training_features"), file_cap=file_cap)
    batch_id = run_training(spark, features, store, batch_id, experiment, settings=settings)
    return batch_summary(spark, store, batch_id)


def hour_mean_baseline_run(spark: SparkSession, tables_dir: str, store: str | None = None,
                           batch_id: str | None = None, experiment: str = DEFAULT_EXPERIMENT, file_cap: int | None = None) -> DataFrame:
    """Fit the hour-of-day baseline, score it on the holdout and log it with the batch's other runs."""
    store = store or fresh_folder(spark, "run_store")
    batch_id = batch_id or newest_batch(spark, store, experiment) or uuid.uuid4().hex[:16]
    if "hour_mean_baseline" in logged_names(spark, store, batch_id):
        return batch_summary(spark, store, batch_id).where(F.col("run_name") == "hour_mean_baseline")
    work = os.path.join(store, "batches", batch_id, uuid.uuid4().hex[:12])
    split, train_rows, test_rows = materialised_split(
        spark, written_feature_table(spark, tables_dir, work, file_cap=file_cap), work)
    train = split.where(F.col("split") == "train")
    model, _ = baselines.fit_hour_mean_model(train, baselines.train_mean(train))
    mae = baselines.mae(model.transform(split.where(F.col("split") == "test").withColumn("hour", F.hour(TIME))))
    fitted = _save(FittedModel(
        "hour_mean_baseline", "hour_mean_baseline", ["hour"], model, mae,
        {"model_type": "hour_mean_baseline", "feature_cols": "hour", "split_fraction": repr(DEFAULT_SPLIT_FRACTION),
         "train_rows": str(train_rows), "test_rows": str(test_rows)}), store_location(store))
    log_batch(spark, store, experiment, batch_id, [fitted])
    return batch_summary(spark, store, batch_id).where(F.col("run_name") == "hour_mean_baseline")


def store_candidates(spark: SparkSession, store: str, experiment: str) -> DataFrame:
    """The store's runs that may win: active, of the named experiment, with a usable MAE."""
    experiments, runs, metrics, tags = (
        run_store.read_store_table(spark, store, name) for name in ("experiments", "runs", "run_metrics", "run_tags"))
    return run_ops.candidate_runs(experiments, runs, metrics, tags, experiment)


def newest_batch(spark: SparkSession, store: str, experiment: str = DEFAULT_EXPERIMENT) -> str | None:
    """The experiment's batch whose candidate runs started last, if there is any."""
    row = (
        store_candidates(spark, store, experiment).where(F.col("batch_id").isNotNull())
        .groupBy("batch_id").agg(F.max("start_time").alias("_t"))
        .orderBy(F.desc("_t"), F.desc("batch_id")).first()
    )
    return None if row is None else row["batch_id"]


def clock_hour_model_training(spark: SparkSession, tables_dir: str, store: str | None = None,
                              batch_id: str | None = None,
                              settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """The three models trained and logged on the clock-hour feature table."""
    store = store or fresh_folder(spark, "run_store")
    rows = materialise(clock_hour_feature_table(spark, tables_dir),
                       os.path.join(fresh_folder(spark, "clock_hour_features"), "feature_table"))
    batch_id = run_training(spark, rows, store, batch_id, CLOCK_HOUR_EXPERIMENT, settings=settings)
    return batch_summary(spark, store, batch_id)


def model_tuning_search(spark: SparkSession, tables_dir: str, tree_counts=(50, 100), learning_rates=(0.05, 0.1),
                        store: str | None = None, settings: trees.TreeSettings = trees.TreeSettings(),
                        fraction: float = DEFAULT_SPLIT_FRACTION, parallel_fits: int = 2) -> DataFrame:
    """Compare tree settings on held-out later rows, then refit the best and score it on rows the search never saw.

    The training side of the time split is split by time again: its later rows validate. A smaller number of trees
    is the beginning of a larger one, so each learning rate is fitted once, with the most trees. The lowest
    validation error wins, ties to fewer trees, then to the lower rate. Every setting is logged as a run with its
    validation error; the winner's run also holds the refitted model and its test error.
    """
    store = store or fresh_folder(spark, "run_store")
    folder = fresh_folder(spark, "model_tuning_search")
    split, _, _ = materialised_split(spark, written_feature_table(spark, tables_dir, folder), folder, fraction)
    train, test = split.where(F.col("split") == "train").drop("position", "split"), split.where(F.col("split") == "test")
    search, fit_rows, validation_rows = materialised_split(spark, train, os.path.join(folder, "search"), fraction)
    fit, validation = search.where(F.col("split") == "train"), search.where(F.col("split") == "test")
    fit_mean = baselines.train_mean(fit)

    def errors(rate: float) -> list[tuple]:
        started = run_store.now()
        model = trees.fit_trees(fit, MODEL_INPUTS, fit_mean, replace(settings, trees=max(tree_counts), learning_rate=rate))
        by_size = trees.errors_by_tree_count(model, validation, fit_mean)
        return [(by_size[count - 1], count, rate, started) for count in tree_counts]

    with ThreadPool(parallel_fits) as pool:
        tried = sorted(sum(pool.map(inheritable_thread_target(spark)(errors), learning_rates), []))
    _, count, rate, _ = tried[0]
    train_mean = baselines.train_mean(train)
    model = trees.fit_trees(train, MODEL_INPUTS, train_mean, replace(settings, trees=count, learning_rate=rate))
    test_mae = baselines.mae(model.transform(test))

    batch_id, records, rows = uuid.uuid4().hex[:16], [], []
    for place, (error, count, rate, started) in enumerate(tried):
        params = {"model_type": "gbt", **replace(settings, trees=count, learning_rate=rate).as_params(),
                  "feature_cols": ",".join(MODEL_INPUTS), "split_fraction": repr(fraction), "train_rows": str(fit_rows)}
        record = run_store.RunRecord(f"gbt_{count}_trees_rate_{rate}", error, params, {"batch_id": batch_id}, start_time=started)
        if place == 0:
            record.model_path, path = run_store.model_location(store, record.run_uuid)
            record.tags["test_mae"] = repr(test_mae)
            model.write().save(path)
        records.append(record)
        rows.append((count, rate, fit_rows, validation_rows, error, place == 0, test_mae if place == 0 else None))
    run_store.append_runs(spark, store, TUNING_EXPERIMENT, records)
    return spark.createDataFrame(rows, "trees int, learning_rate double, fit_rows long, validation_rows long, "
                                       "validation_mae double, chosen boolean, test_mae double")


def station_model_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which simple forecaster, fitted on a station alone, predicts that station's later hours best."""
    return station_models.station_model_choice(filled_hourly_counts(spark, tables_dir))
