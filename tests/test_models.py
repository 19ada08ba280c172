import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from demandcast.operators import baselines, trees
from demandcast.operators.runs import NoScoredRun
from demandcast.plans import modeling, prediction
from demandcast.plans.features import feature_table, hourly_counts
from demandcast.sources import run_store
from demandcast.sources.tables import materialise
from tests.builders import trip_lines

FEW_TREES = trees.TreeSettings(trees=4)


@pytest.fixture(scope="module")
def small_features(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("features"))
    return materialise(feature_table(spark, sf0001), os.path.join(folder, "features"))


@pytest.fixture(scope="module")
def trained(spark, small_features, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("batch"))
    return modeling.train_batch(spark, small_features, folder, modeling.ALL_MODELS, FEW_TREES,
                                location=modeling.folder_location(folder))


def test_every_model_scores_the_same_after_loading(trained):
    for name, fitted in trained.models.items():
        loaded = PipelineModel.load(fitted.path)
        assert trees.model_inputs_of(loaded) == fitted.inputs
        rows = trained.test.select("start_station_id", "datetime", "ride_count", *fitted.inputs)
        a = fitted.model.transform(rows).select("start_station_id", "datetime", F.col("prediction").alias("a"))
        b = loaded.transform(rows).select("start_station_id", "datetime", F.col("prediction").alias("b"))
        joined = a.join(b, ["start_station_id", "datetime"])
        assert joined.count() == trained.test_rows
        assert joined.where(F.col("a") != F.col("b")).count() == 0, name


def test_input_lists_and_baseline_value(trained):
    assert len(trained.models["gbt_all_features"].inputs) == 35
    assert len(trained.models["gbt_ten_features"].inputs) == 10
    assert trained.models["baseline_model"].inputs == []
    preds = trained.models["baseline_model"].model.transform(trained.test).select("prediction").distinct().collect()
    assert [r[0] for r in preds] == [trained.train_mean]


def test_split_count_importances_add_up_to_internal_nodes(spark, trained):
    fitted = trained.models["gbt_all_features"]
    table = trained.importances.collect()
    assert sorted(r["importance_rank"] for r in table) == list(range(1, 36))
    gbt = [s for s in fitted.model.stages if hasattr(s, "trees")][0]
    internal = sum((t.numNodes - 1) // 2 for t in gbt.trees)
    assert sum(r["importance"] for r in table) == internal
    top = [r["feature"] for r in sorted(table, key=lambda r: r["importance_rank"])][:10]
    assert top == trained.models["gbt_ten_features"].inputs


def test_tree_fit_is_deterministic(spark, trained):
    train = trained.train
    a = trees.fit_trees(train, modeling.MODEL_INPUTS, trained.train_mean, FEW_TREES).transform(trained.test)
    b = trees.fit_trees(train, modeling.MODEL_INPUTS, trained.train_mean, FEW_TREES).transform(trained.test)
    left = a.select("start_station_id", "datetime", F.col("prediction").alias("x"))
    right = b.select("start_station_id", "datetime", F.col("prediction").alias("y"))
    assert left.join(right, ["start_station_id", "datetime"]).where("x != y").count() == 0


def test_tree_inputs_leave_the_memory_to_the_boosting_loop(trained, monkeypatch):
    levels, fit = [], trees.GBTRegressor.fit

    def watched(boosting, rows):
        levels.append(rows.storageLevel)
        return fit(boosting, rows)

    monkeypatch.setattr(trees.GBTRegressor, "fit", watched)
    trees.fit_trees(trained.train, modeling.MODEL_INPUTS, trained.train_mean, trees.TreeSettings(trees=1))
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]


def test_hour_mean_model_falls_back_to_training_mean(spark):
    model = baselines.hour_mean_model({8: 3.25}, 1.5)
    rows = spark.createDataFrame([(8,), (9,)], "hour int")
    assert [r["prediction"] for r in model.transform(rows).orderBy("hour").collect()] == [3.25, 1.5]


@pytest.mark.parametrize("winner", modeling.ALL_MODELS)
def test_every_winner_can_be_scored(spark, small_features, tmp_path, winner):
    store = str(tmp_path / "store")
    batch_id = modeling.run_training(spark, small_features, store, "b1", settings=FEW_TREES)
    flat = modeling.flat_store(spark, store).where(F.col("run_name") == winner).first()
    better = spark.createDataFrame([(flat["run_id"], "mae", -1.0, flat["start_time"], 5)], run_store.SCHEMAS["run_metrics"])
    better.write.mode("append").parquet(os.path.join(store, "run_metrics.parquet"))
    assert prediction.winning_run(spark, store, batch_id)["run_name"] == winner
    out = prediction.predict_from_store(spark, small_features, store, str(tmp_path / "predictions"), batch_id)
    assert out.count() > 0 and out.where(F.isnan("predicted_ride_count")).count() == 0


def test_logged_batch_is_not_logged_twice(spark, small_features, tmp_path):
    store = str(tmp_path / "store")
    modeling.run_training(spark, small_features, store, "same", which=("baseline_model",), settings=FEW_TREES)
    modeling.run_training(spark, small_features, store, "same", which=("baseline_model",), settings=FEW_TREES)
    assert run_store.read_store_table(spark, store, "runs").count() == 1
    summary = modeling.batch_summary(spark, store, "same").first()
    assert summary["model_type"] == "mean_baseline" and summary["n_features"] == 0 and summary["feature_cols"] == []


def test_prediction_without_scored_runs_fails_and_writes_nothing(spark, small_features, tmp_path):
    from demandcast.operators.runs import NoScoredRun
    store = str(tmp_path / "empty_store")
    with pytest.raises(NoScoredRun):
        prediction.predict_from_store(spark, small_features, store, str(tmp_path / "never"))
    assert not os.path.exists(tmp_path / "never")


def test_trees_beat_the_mean_on_held_out_squared_error(spark, sf001, tmp_path):
    features = materialise(feature_table(spark, sf001), str(tmp_path / "features"))
    batch = modeling.train_batch(spark, features, str(tmp_path / "batch"), ("baseline_model", "gbt_all_features"),
                                 trees.TreeSettings(trees=10))

    def held_out_mse(name):
        scored = batch.models[name].model.transform(batch.test)
        return scored.agg(F.avg((F.col("ride_count") - F.col("prediction")) ** 2)).first()[0]

    assert held_out_mse("gbt_all_features") < held_out_mse("baseline_model")


def test_tree_forecast_laws(spark, sf0001):
    from demandcast.operators.counting import filled_hourly_counts
    from demandcast.plans.features import hourly_counts
    out = prediction.forecast_48h(spark, sf0001, settings=FEW_TREES)
    filled = filled_hourly_counts(hourly_counts(spark, sf0001))
    eligible = filled.groupBy("start_station_id").count().where("count >= 28").count()
    per_station = out.groupBy("start_station_id").agg(F.count("*").alias("n"), F.min("step").alias("lo"), F.max("step").alias("hi"))
    assert per_station.count() == eligible
    assert per_station.where("n != 48 OR lo != 1 OR hi != 48").count() == 0
    assert out.where(F.isnan("predicted_ride_count") | F.col("predicted_ride_count").isNull()).count() == 0


def test_stopped_batch_completes_and_only_candidates_win(spark, small_features, tmp_path):
    store = str(tmp_path / "store")
    modeling.run_training(spark, small_features, store, "b", which=("baseline_model",), settings=FEW_TREES)
    modeling.run_training(spark, small_features, store, "b", settings=FEW_TREES)
    assert modeling.logged_names(spark, store, "b") == set(modeling.ALL_MODELS)
    assert modeling.batch_summary(spark, store, "b").count() == 3
    # A better run of another experiment and an hour-of-day model that wins its own batch.
    modeling.run_training(spark, small_features, store, "other", experiment="elsewhere", which=("baseline_model",), settings=FEW_TREES)
    assert modeling.newest_batch(spark, store) == "b"
    with pytest.raises(NoScoredRun):
        prediction.winning_run(spark, store, "other")


def test_hour_of_day_baseline_can_win_and_score(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    for _ in range(2):  # the second call finds the run logged
        assert modeling.hour_mean_baseline_run(spark, sf0001, store, "b").count() == 1
    scored = prediction.predict_from_store(spark, feature_table(spark, sf0001), store, str(tmp_path / "predictions"))
    assert scored.count() > 0 and scored.where("predicted_ride_count is null").isEmpty()


def test_tree_jobs_over_tables(spark, sf0001):
    test_rows = modeling.time_split(spark, sf0001).where("split = 'test'").count()
    for job in (modeling.gbt_all_features_fit, modeling.ten_feature_refit):
        scored = job(spark, sf0001, settings=FEW_TREES)
        assert scored.count() == test_rows and scored.where("prediction is null or isnan(prediction)").isEmpty()
    assert modeling.split_count_importances(spark, sf0001, settings=FEW_TREES).agg(F.sum("importance")).first()[0] > 0
    differences = modeling.model_save_load_roundtrip(spark, sf0001, settings=FEW_TREES).collect()
    assert [(r["n_inputs"], r["test_rows"], r["max_abs_diff"]) for r in differences] == [(n, test_rows, 0.0) for n in (0, 35, 10)]


def test_training_and_prediction_jobs_over_tables(spark, sf0001):
    from demandcast.plans.refresh import end_to_end_refresh
    for job in (modeling.model_training_run, modeling.clock_hour_model_training):
        runs = {r["run_name"]: r for r in job(spark, sf0001, settings=FEW_TREES).collect()}
        assert {name: r["n_features"] for name, r in runs.items()} == {"baseline_model": 0, "gbt_all_features": 35, "gbt_ten_features": 10}
        assert all(r["mae"] >= 0 and r["train_rows"] > r["test_rows"] > 0 for r in runs.values())
    rows = prediction.latest_feature_rows(spark, sf0001).count()
    for job in (prediction.predict_latest, end_to_end_refresh):
        scored = job(spark, sf0001, settings=FEW_TREES)
        assert scored.count() == rows and scored.where("predicted_ride_count is null").isEmpty()


def test_months_are_scored_by_models_of_earlier_months(spark, sf001):
    rows = modeling.walk_forward_evaluation(spark, sf001, settings=FEW_TREES).orderBy("test_month").collect()
    assert len(rows) > 1 and all(r["gbt_mae"] >= 0 for r in rows)
    assert [r["train_rows"] for r in rows[1:]] == [r["train_rows"] + r["test_rows"] for r in rows[:-1]]


def test_backtest_never_learns_from_later_hours(spark, tmp_path):
    # Made-up trips of two stations; the second table has other trips after the cutoff.
    cutoff = dt.datetime(2024, 1, 5, 12)

    def tables(name, later):
        starts = [cutoff + dt.timedelta(hours=h) for h in range(-80, 1) for _ in range(1 + h % 3)] + [cutoff + dt.timedelta(hours=h) for h in later]
        rows = [(str(t), station) for station in ("S1", "S2") for t in starts] + [(str(cutoff), "new")]
        trip_lines(spark, rows).write.parquet(str(tmp_path / name / "trips.parquet"))
        found = prediction.forecast_backtest(spark, str(tmp_path / name), cutoff, horizon=6, settings=FEW_TREES).collect()
        return {(r["start_station_id"], r["step"]): r for r in found}

    one, two = tables("one", [1, 1, 2]), tables("two", [2, 5])
    assert set(one) == set(two) == {(s, h) for s in ("S1", "S2") for h in range(1, 7)}
    assert all(one[k]["predicted_ride_count"] == two[k]["predicted_ride_count"] for k in one)
    assert [one["S1", h]["ride_count"] for h in (1, 2, 3)] == [2, 1, 0] and two["S2", 5]["ride_count"] == 1
    assert all(r["abs_error"] == abs(r["ride_count"] - r["predicted_ride_count"]) for r in one.values())


def test_winner_of_a_batch_forecasts_every_station(spark, small_features, tmp_path):
    from demandcast.plans.features import HOURLY_SCHEMA
    store, out = str(tmp_path / "store"), str(tmp_path / "forecasts")
    hourly = spark.createDataFrame([(s, dt.datetime(2024, 1, 1 + h // 24, h % 24), 1 + h % 5) for s, n in (("S1", 60), ("S2", 20)) for h in range(n)], HOURLY_SCHEMA)
    with pytest.raises(NoScoredRun):
        prediction.forecast_from_store(spark, hourly, store, "b", out)
    assert not os.path.exists(out)
    modeling.run_training(spark, small_features, store, "b", modeling.CLOCK_HOUR_EXPERIMENT, which=("baseline_model",))
    rows = prediction.forecast_from_store(spark, hourly, store, "b", out, horizon=6).collect()
    assert {(r["start_station_id"], r["run_name"]) for r in rows} == {("S1", "baseline_model")} and len(rows) == 6
    assert len({r["predicted_ride_count"] for r in rows}) == 1


def test_best_model_forecasts_the_next_hours(spark, sf0001):
    found = prediction.best_model_forecast(spark, sf0001, horizon=3, settings=FEW_TREES).collect()
    last = {r[0]: r[1] for r in hourly_counts(spark, sf0001).groupBy("start_station_id").agg(F.max("datetime")).collect()}
    assert found and len({(r["start_station_id"], r["datetime"]) for r in found}) == len(found)
    assert all(r["datetime"] > last[r["start_station_id"]] for r in found)
    assert all(r["predicted_ride_count"] == r["predicted_ride_count"] for r in found)
    assert {n for n in Counter(r["start_station_id"] for r in found).values()} == {3}


def test_forecast_ranges_hold_past_errors(spark, workdir, monkeypatch):
    # Made-up errors: station A's are 1 to 48 in some order, B has none.
    errors = spark.createDataFrame([("A", float((7 * i) % 48 + 1)) for i in range(48)], "start_station_id string, abs_error double")
    ahead = [(s, dt.datetime(2024, 5, 1, i), i + 1, 10.0 * i) for s in "AB" for i in range(3)]
    ahead = spark.createDataFrame(ahead, "start_station_id string, datetime timestamp_ntz, step int, predicted_ride_count double")
    monkeypatch.setattr(prediction, "forecast_backtest", lambda *_, **__: errors)
    monkeypatch.setattr(prediction, "forecast_48h", lambda *_, **__: ahead)
    for _ in range(2):  # a second run takes the place of the first
        found = prediction.forecast_intervals(spark, "", out_dir=workdir + "/ranges").collect()
        assert {(r["start_station_id"], r["step"]): (r["lower"], r["upper"]) for r in found} == {
            **{("A", i + 1): (10.0 * i - 45, 10.0 * i + 45) for i in range(3)}, **{("B", i + 1): (None, None) for i in range(3)}}


def test_tuning_search_chooses_by_validation_rows_alone(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    rows = modeling.model_tuning_search(spark, sf0001, tree_counts=(2, 5), learning_rates=(0.1, 0.3), store=store).collect()
    assert {(r["trees"], r["learning_rate"]) for r in rows} == {(2, 0.1), (2, 0.3), (5, 0.1), (5, 0.3)}
    (best,) = [r for r in rows if r["chosen"]]
    assert best["validation_mae"] == min(r["validation_mae"] for r in rows)
    assert [r["test_mae"] is not None for r in rows] == [r["chosen"] for r in rows]
    logged = {r["run_name"]: r for r in modeling.flat_store(spark, store).collect()}
    assert len(logged) == 4
    run = logged[f"gbt_{best['trees']}_trees_rate_{best['learning_rate']}"]
    assert run["mae"] == best["validation_mae"]
    assert trees.model_inputs_of(PipelineModel.load(os.path.join(store, run["model_path"]))) == modeling.MODEL_INPUTS


def test_errors_by_tree_count_equal_those_of_smaller_fits(spark, trained):
    model = trained.models["gbt_all_features"].model
    errors = trees.errors_by_tree_count(model, trained.test, trained.train_mean)
    for count in (2, 4):
        smaller = trees.fit_trees(trained.train, modeling.MODEL_INPUTS, trained.train_mean, trees.TreeSettings(trees=count))
        assert errors[count - 1] == pytest.approx(baselines.mae(smaller.transform(trained.test)), rel=1e-12)


def test_later_trees_add_the_learning_rate_times_the_remaining_error(spark):
    """The first tree counts in full; each later one adds the learning rate times what is left to explain."""
    rows = [("S", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), [0, 10, 20, 40][i % 4], float(i % 4)) for i in range(200)]
    train = spark.createDataFrame(rows, "start_station_id string, datetime timestamp_ntz, ride_count long, lag_1 double")
    model = trees.fit_trees(train, ["lag_1"], 0.0, trees.TreeSettings(trees=2, max_depth=1))
    found = {r["lag_1"]: r["prediction"] for r in model.transform(train).select("lag_1", "prediction").distinct().collect()}
    # First tree: 10 below 2.5, 40 above. Remaining error: -10 at 0, and 10 / 3 on average elsewhere.
    assert found == pytest.approx({0.0: 9.0, 1.0: 10 + 1 / 3, 2.0: 10 + 1 / 3, 3.0: 40 + 1 / 3})
