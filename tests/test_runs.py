import datetime as dt

import pytest

from demandcast.operators import runs
from demandcast.sources.run_store import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 12, 0, tzinfo=UTC)


def store(spark, run_rows, metric_rows, tag_rows=()):
    experiments = spark.createDataFrame([(1, "station_demand_hourly", "active", "a/1", T0)], SCHEMAS["experiments"])
    run_df = spark.createDataFrame(
        [(u, 1, name, "FINISHED", T0 + dt.timedelta(seconds=s), None, stage, "u", "a") for u, name, s, stage in run_rows],
        SCHEMAS["runs"])
    metrics = spark.createDataFrame(metric_rows, SCHEMAS["run_metrics"])
    tags = spark.createDataFrame(list(tag_rows), SCHEMAS["run_tags"])
    return experiments, run_df, metrics, tags


def test_final_metric_prefers_step_then_time_then_nan(spark):
    nan = float("nan")
    rows = [("r1", "mae", 3.0, T0, 0), ("r1", "mae", 2.0, T0, 1), ("r1", "mae", 2.0, T0, 1),
            ("r2", "mae", 1.0, T0, 0), ("r2", "mae", 5.0, T0 + dt.timedelta(seconds=1), 0),
            ("r3", "mae", 1.0, T0, 2), ("r3", "mae", nan, T0, 2)]
    metrics = spark.createDataFrame(rows, SCHEMAS["run_metrics"])
    got = {r["run_uuid"]: r["value"] for r in runs.final_metrics(metrics).collect()}
    assert got["r1"] == 2.0 and got["r2"] == 5.0 and got["r3"] != got["r3"]


def test_best_run_and_leaderboard_order(spark):
    run_rows = [("a", "first", 0, "active"), ("b", "second", 1, "active"), ("c", "third", 2, "active")]
    metric_rows = [("a", "mae", 2.0, T0, 0), ("c", "mae", 1.5, T0, 0)]
    exp, run_df, metrics, tags = store(spark, run_rows, metric_rows)
    best = runs.best_run(runs.candidate_runs(exp, run_df, metrics, tags, "station_demand_hourly")).first()
    assert best["run_uuid"] == "c" and best["mae"] == 1.5
    board = runs.leaderboard(exp, run_df, metrics, tags).orderBy("position").collect()
    assert [(r["Model"], r["MAE"]) for r in board] == [("third", 1.5), ("first", 2.0), ("second", None)]


def test_ties_go_to_later_start_then_smaller_id(spark):
    run_rows = [("b", "x", 5, "active"), ("a", "y", 5, "active"), ("c", "z", 1, "active")]
    metric_rows = [(u, "mae", 1.0, T0, 0) for u in ("a", "b", "c")]
    exp, run_df, metrics, tags = store(spark, run_rows, metric_rows)
    assert runs.best_run(runs.candidate_runs(exp, run_df, metrics, tags, "station_demand_hourly")).first()["run_uuid"] == "a"


def test_no_candidate_fails_clearly(spark):
    exp, run_df, metrics, tags = store(spark, [("a", "x", 0, "active"), ("b", "y", 0, "deleted")],
                                       [("a", "mae", float("nan"), T0, 0), ("b", "mae", 1.0, T0, 0)])
    with pytest.raises(runs.NoScoredRun):
        runs.best_run(runs.candidate_runs(exp, run_df, metrics, tags, "station_demand_hourly"))


def test_unnamed_runs_are_numbered_newest_first(spark):
    run_rows = [("old", None, 0, "active"), ("new", None, 10, "active")]
    metric_rows = [("old", "mae", 1.0, T0, 0), ("new", "mae", 9.0, T0, 0)]
    exp, run_df, metrics, tags = store(spark, run_rows, metric_rows)
    names = {r["run_uuid"]: r["Model"] for r in runs.leaderboard(exp, run_df, metrics, tags).collect()}
    assert names == {"new": "Run 0", "old": "Run 1"}


def test_run_name_tag_fills_missing_name(spark):
    exp, run_df, metrics, tags = store(spark, [("a", None, 0, "active")], [("a", "mae", 1.0, T0, 0)],
                                       [("a", "run_name", "from_tag"), ("a", "batch_id", "b1")])
    assert runs.leaderboard(exp, run_df, metrics, tags).first()["Model"] == "from_tag"
    per_batch = runs.best_of(runs.candidate_runs(exp, run_df, metrics, tags, "station_demand_hourly"), ["batch_id"])
    assert per_batch.first()["batch_id"] == "b1"
