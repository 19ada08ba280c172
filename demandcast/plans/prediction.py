"""Prediction jobs: score the latest rows with the winning run, dashboards' views, and forecasts."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import DEFAULT_EXPERIMENT, DEFAULT_LATEST_ROWS, KEY, LABEL, PREDICTION_SCHEMA, TIME
from demandcast.operators import baselines, features as feature_ops, forecast, runs as run_ops, scoring, trees
from demandcast.operators.counting import by_station, filled_hourly_counts as fill_hours
from demandcast.plans import modeling
from demandcast.plans.features import clock_hour_feature_table, feature_table, hourly_counts, written_feature_table
from demandcast.sources.tables import materialise
from demandcast.session import fresh_folder
from demandcast.sources import files, run_store
from demandcast.sources.csv_files import read_csv_folder, write_csv_folder
from demandcast.sources.versions import current, new_version, newest_version

DEFAULT_STATION = "5871.10"


def winning_run(spark: SparkSession, store: str, batch_id: str, candidates=None,
                experiment: str = DEFAULT_EXPERIMENT) -> dict:
    """The batch's run with the lowest MAE (later start, then smaller id, break ties), as a dict.

    Deleted runs and runs of other experiments never win. Raises ``NoScoredRun`` when no run is left.
    """
    usable = modeling.store_candidates(spark, store, experiment).where(F.col("batch_id") == batch_id)
    if candidates:
        usable = usable.where(F.col("run_name").isin(*candidates))
    return run_ops.best_run(usable).first().asDict()


def run_inputs(spark: SparkSession, store: str, run: dict) -> list[str]:
    """The columns a run's model reads, as its parameters list them; none for the mean baseline."""
    params = run_store.read_store_table(spark, store, "run_params")
    row = params.where((F.col("run_uuid") == run["run_uuid"]) & (F.col("key") == "feature_cols")).first()
    return row["value"].split(",") if row and row["value"] else []


def load_run_model(store: str, run: dict) -> PipelineModel:
    if not run.get("model_path"):
        raise FileNotFoundError(f"run {run['run_uuid']} has no saved model")
    return PipelineModel.load(os.path.join(store, run["model_path"]))


def score_latest(spark: SparkSession, features: DataFrame, store: str, batch_id: str, candidates=None,
                 n: int = DEFAULT_LATEST_ROWS, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each station's latest n feature rows scored by the batch winner's saved model."""
    run = winning_run(spark, store, batch_id, candidates, experiment)
    rows = scoring.latest_rows(features, n).select(KEY, TIME, *run_inputs(spark, store, run))
    return scoring.score(load_run_model(store, run), rows)


def write_predictions(predictions: DataFrame, folder: str) -> str:
    """Write predictions as the newest version of a prediction folder; returns the version path."""
    path = new_version(folder)
    write_csv_folder(predictions, path)
    return path


def read_predictions(spark: SparkSession, folder: str, missing_ok: bool = False) -> DataFrame:
    """The newest predictions in a folder; a missing folder gives an empty result when allowed."""
    if missing_ok and not files.exists(spark, folder):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return read_csv_folder(spark, current(spark, folder), PREDICTION_SCHEMA, missing_ok=missing_ok)


def predict_from_store(spark: SparkSession, features: DataFrame, store: str, out_path: str,
                       batch_id: str | None = None, candidates=None, n: int = DEFAULT_LATEST_ROWS,
                       experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The prediction job: pick the newest batch's winner, score, write (overwriting), read back."""
    batch_id = batch_id or modeling.newest_batch(spark, store, experiment)
    if batch_id is None:
        raise run_ops.NoScoredRun(f"the run store {store!r} holds no training batch")
    predictions = score_latest(spark, features, store, batch_id, candidates, n, experiment)
    write_predictions(predictions, out_path)
    return read_predictions(spark, out_path)


def _trained_store(spark: SparkSession, tables_dir: str, label: str, which, file_cap: int | None = None,
                   settings: trees.TreeSettings = trees.TreeSettings()) -> tuple[DataFrame, str, str]:
    """Write the feature table, train and log one batch; (features, work folder, batch id)."""
    folder = fresh_folder(spark, label)
    features = written_feature_table(spark, tables_dir, folder, file_cap=file_cap)
    batch_id = modeling.run_training(spark, features, os.path.join(folder, "run_store"), which=which, settings=settings)
    return features, folder, batch_id


def predict_latest(spark: SparkSession, tables_dir: str, file_cap: int | None = None,
                   settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Train a batch of the three models, then score each station's latest 48 rows with its winner."""
    features, folder, batch_id = _trained_store(spark, tables_dir, "predict_latest", modeling.ALL_MODELS, file_cap, settings)
    return predict_from_store(spark, features, os.path.join(folder, "run_store"),
                              os.path.join(folder, "predictions"), batch_id)


def mean_baseline_predictions(spark: SparkSession, tables_dir: str, file_cap: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(features, predictions) of the prediction job when the batch's only candidate is the mean baseline."""
    features, folder, batch_id = _trained_store(spark, tables_dir, "predict_mean_baseline", ("baseline_model",), file_cap=file_cap)
    predictions = predict_from_store(spark, features, os.path.join(folder, "run_store"),
                                     os.path.join(folder, "predictions"), batch_id, ("baseline_model",))
    return features, predictions


def predict_latest_mean_baseline(spark: SparkSession, tables_dir: str, file_cap: int | None = None) -> DataFrame:
    return mean_baseline_predictions(spark, tables_dir, file_cap=file_cap)[1]


def latest_feature_rows(spark: SparkSession, tables_dir: str, n: int = DEFAULT_LATEST_ROWS,
                        file_cap: int | None = None) -> DataFrame:
    rows = scoring.latest_rows(feature_table(spark, tables_dir, file_cap=file_cap), n)
    return rows.select(KEY, TIME, LABEL, F.col("recency").cast("int"))


def latest_rows_backtest(spark: SparkSession, tables_dir: str, file_cap: int | None = None) -> DataFrame:
    """Per station: how far the latest-row predictions are from the known counts of those rows."""
    features, predictions = mean_baseline_predictions(spark, tables_dir, file_cap=file_cap)
    return scoring.backtest(predictions, features)


def prediction_file_roundtrip(spark: SparkSession, tables_dir: str, file_cap: int | None = None) -> DataFrame:
    """Predictions written to a CSV folder (twice, overwriting) and read back under their schema."""
    _, predictions = mean_baseline_predictions(spark, tables_dir, file_cap=file_cap)
    path = os.path.join(fresh_folder(spark, "prediction_file_roundtrip"), "predictions")
    write_predictions(predictions, path)
    write_predictions(predictions, path)
    return read_predictions(spark, path)


def prediction_station_list(spark: SparkSession, predictions_dir: str) -> DataFrame:
    """The stations of the stored predictions, in text order and in numeric order."""
    return scoring.station_list(read_predictions(spark, predictions_dir, missing_ok=True))


def station_prediction_series(spark: SparkSession, predictions_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """One station's stored predictions in time order; none for a station that was not scored."""
    return scoring.station_series(read_predictions(spark, predictions_dir, missing_ok=True), station)


def stored_prediction_overview(spark: SparkSession, predictions_dir: str) -> DataFrame:
    """Hours, rides and peak hour of every station in the stored predictions; empty when none are stored."""
    return scoring.station_overview(read_predictions(spark, predictions_dir, missing_ok=True))


def forecast_48h_hour_mean(spark: SparkSession, tables_dir: str, horizon: int = 48, file_cap: int | None = None) -> DataFrame:
    """Next 48 hours of every station with 28 filled hours, from the hour-of-day baseline."""
    split = modeling.split_rows(spark, tables_dir, file_cap=file_cap)
    train = split.where(F.col("split") == "train")
    model, _ = baselines.fit_hour_mean_model(train, baselines.train_mean(train))
    histories = forecast.eligible_histories(fill_hours(hourly_counts(spark, tables_dir)))
    return forecast.direct_forecast(model, histories, horizon)


def fit_forecast_model(spark: SparkSession, tables_dir: str, folder: str,
                       settings: trees.TreeSettings = trees.TreeSettings()) -> str:
    """Fit trees on all clock-hour rows and save them under ``folder``; returns the model's path."""
    rows = materialise(clock_hour_feature_table(spark, tables_dir), os.path.join(folder, "training_rows"))
    model = trees.fit_trees(rows, modeling.MODEL_INPUTS, baselines.train_mean(rows), settings)
    model.write().save(os.path.join(folder, "model"))
    return os.path.join(folder, "model")


def forecast_48h(spark: SparkSession, tables_dir: str, horizon: int = 48,
                 settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Next 48 clock hours per station from trees fitted on all clock-hour rows, fed back recursively."""
    folder = fresh_folder(spark, "forecast_48h")
    model = PipelineModel.load(fit_forecast_model(spark, tables_dir, folder, settings))
    histories = forecast.eligible_histories(fill_hours(hourly_counts(spark, tables_dir)))
    out = os.path.join(folder, "forecasts")
    forecast.recursive_forecast(model, histories, horizon).write.parquet(new_version(out))
    return spark.read.parquet(newest_version(spark, out))


def forecast_from_store(spark: SparkSession, hourly: DataFrame, store: str, batch_id: str, out_path: str,
                        horizon: int = 48, experiment: str = modeling.CLOCK_HOUR_EXPERIMENT) -> DataFrame:
    """Forecast every station with the saved model of a batch's best run; write the forecasts and read them back."""
    run = winning_run(spark, store, batch_id, experiment=experiment)
    histories = forecast.eligible_histories(fill_hours(hourly))
    steps = forecast.recursive_forecast(load_run_model(store, run), histories, horizon)
    path = new_version(out_path)
    steps.withColumn("run_name", F.lit(run["run_name"])).write.parquet(path)
    return spark.read.parquet(path)


def best_model_forecast(spark: SparkSession, tables_dir: str, horizon: int = 48,
                        settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Train a batch on clock hours, then forecast the next 48 hours of every station with its winner."""
    folder = fresh_folder(spark, "best_model_forecast")
    store, batch_id = os.path.join(folder, "run_store"), uuid.uuid4().hex[:16]
    modeling.clock_hour_model_training(spark, tables_dir, store, batch_id, settings)
    return forecast_from_store(spark, hourly_counts(spark, tables_dir), store, batch_id, os.path.join(folder, "forecasts"), horizon)


def forecast_backtest(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None, horizon: int = 48,
                      settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """Forecast the hours after ``cutoff`` from what was known then, and compare them with the counts that followed.

    ``cutoff`` is an hour, by default ``horizon`` hours before the last one with trips. Model and histories see
    nothing later; a station needs 28 clock hours up to the cutoff. Hours without trips count 0.
    """
    folder = fresh_folder(spark, "forecast_backtest")
    hourly = materialise(hourly_counts(spark, tables_dir), os.path.join(folder, "hourly"))
    if cutoff is None:
        cutoff = hourly.agg(F.max(TIME)).first()[0] - dt.timedelta(hours=horizon)
    history = fill_hours(hourly.where(F.col(TIME) <= F.lit(cutoff).cast("timestamp_ntz")), until=cutoff)
    history = materialise(history, os.path.join(folder, "history"))
    rows = materialise(feature_ops.clock_hour_feature_table(by_station(history)), os.path.join(folder, "training_rows"))
    model = trees.fit_trees(rows, modeling.MODEL_INPUTS, baselines.train_mean(rows), settings)
    predicted = forecast.recursive_forecast(model, forecast.eligible_histories(history), horizon)
    return (
        predicted.join(hourly, [KEY, TIME], "left")
        .select(KEY, TIME, "step", "predicted_ride_count", F.coalesce(LABEL, F.lit(0).cast("long")).alias(LABEL))
        .withColumn("abs_error", F.abs(F.col(LABEL) - F.col("predicted_ride_count")))
    )


def forecast_intervals(spark: SparkSession, tables_dir: str, coverage: float = 0.9, out_dir: str | None = None,
                       settings: trees.TreeSettings = trees.TreeSettings()) -> DataFrame:
    """The next 48 hours of every station with a range that holds ``coverage`` of its own past forecast errors.

    A station's range reaches as far to either side as its ``ceil(coverage * (n + 1))``-th smallest of ``n``
    errors in the back-test. A station without a back-test has no range. Forecasts are the newest version of
    ``out_dir``.
    """
    out_dir = out_dir or fresh_folder(spark, "forecast_intervals")
    with ThreadPool(2) as pool:  # two models that do not depend on each other
        fit = inheritable_thread_target(spark)(lambda job: job(spark, tables_dir, settings=settings))
        backtest, forecasts = pool.map(fit, [forecast_backtest, forecast_48h])
    errors = backtest.groupBy(KEY).agg(F.sort_array(F.collect_list("abs_error")).alias("_errors"))
    rank = F.least(F.ceil(F.lit(coverage) * (F.size("_errors") + 1)), F.size("_errors")).cast("int")
    ranges = errors.select(KEY, F.element_at("_errors", rank).alias("_half"))
    found = forecasts.join(ranges, KEY, "left").select(
        KEY, TIME, "step", "predicted_ride_count", (F.col("predicted_ride_count") - F.col("_half")).alias("lower"),
        (F.col("predicted_ride_count") + F.col("_half")).alias("upper"))
    found.write.parquet(new_version(out_dir))
    return spark.read.parquet(newest_version(spark, out_dir))
