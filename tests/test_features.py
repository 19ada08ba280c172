import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.operators import counting, features
from demandcast.operators.split import EmptySplitSide, time_split
from demandcast.plans import features as feature_plans
from tests.builders import hourly, series, trip_lines

RAMP_START = dt.datetime(2024, 1, 4, 19)


def test_ramp_feature_values(spark):
    table = features.feature_table(hourly(spark, series("A", RAMP_START, range(1, 31))))
    rows = {r["datetime"]: r for r in table.collect()}
    assert sorted(rows) == [dt.datetime(2024, 1, 5, 23), dt.datetime(2024, 1, 6, 0)]
    friday, saturday = rows[dt.datetime(2024, 1, 5, 23)], rows[dt.datetime(2024, 1, 6, 0)]
    assert (friday["ride_count"], friday["lag_1"], friday["lag_28"]) == (29, 28, 1)
    assert (saturday["ride_count"], saturday["lag_1"], saturday["lag_28"]) == (30, 29, 2)
    assert (friday["rolling_mean_6"], friday["rolling_mean_12"], friday["rolling_mean_24"]) == (25.5, 22.5, 16.5)
    assert (saturday["rolling_mean_6"], saturday["rolling_mean_12"], saturday["rolling_mean_24"]) == (26.5, 23.5, 17.5)
    assert friday["rolling_std_6"] == pytest.approx(1.870829, abs=1e-6)
    assert saturday["rolling_std_6"] == pytest.approx(1.870829, abs=1e-6)
    assert (friday["hour"], friday["weekday"], friday["is_weekend"], friday["month"]) == (23, 4, 0, 1)
    assert (saturday["hour"], saturday["weekday"], saturday["is_weekend"], saturday["month"]) == (0, 5, 1, 1)
    assert table.columns[:3] == ["start_station_id", "datetime", "ride_count"] and len(table.columns) == 39


def test_lags_count_rows_and_fill_makes_them_clock_hours(spark):
    start = dt.datetime(2024, 1, 1, 0)
    counts = hourly(spark, [("A", start, 2), ("A", start + dt.timedelta(hours=1), 3), ("A", start + dt.timedelta(hours=5), 4)])
    lag_at_5 = features.add_lags(counts).where(F.hour("datetime") == 5).first()["lag_1"]
    assert lag_at_5 == 3
    filled = counting.filled_hourly_counts(counts)
    assert filled.count() == 6 and filled.agg(F.sum("ride_count")).first()[0] == 9
    assert features.add_lags(filled).where(F.hour("datetime") == 5).first()["lag_1"] == 0


def test_warm_up_rows_are_dropped(spark):
    start = dt.datetime(2024, 1, 1)
    rows = series("A", start, [1] * 28) + series("B", start, [1] * 29, step_hours=3)
    got = {r[0]: r[1] for r in features.feature_table(hourly(spark, rows)).groupBy("start_station_id").count().collect()}
    assert got == {"B": 1}


def test_frames_never_cross_stations(spark):
    rows = series("A", RAMP_START, range(1, 31)) + series("Z", RAMP_START, [1000] * 30)
    both = features.feature_rows(hourly(spark, rows))
    ramp_alone = features.feature_rows(hourly(spark, series("A", RAMP_START, range(1, 31))))
    assert sorted(map(tuple, both.where("start_station_id = 'A'").collect())) == sorted(map(tuple, ramp_alone.collect()))
    other = both.where("start_station_id = 'Z'").orderBy("datetime").collect()
    assert all(r["rolling_mean_6"] is None for r in other[:6])
    assert all(r["rolling_mean_6"] == 1000.0 and r["rolling_std_6"] == 0.0 for r in other[6:])


def test_changing_a_count_only_changes_later_rows_of_its_station(spark):
    base = series("A", RAMP_START, range(1, 41)) + series("B", RAMP_START, range(5, 45))
    changed = [(s, t, c + 7 if (s == "A" and t == RAMP_START + dt.timedelta(hours=20)) else c) for s, t, c in base]
    before = {(r[0], r[1]): r for r in features.feature_rows(hourly(spark, base)).collect()}
    after = {(r[0], r[1]): r for r in features.feature_rows(hourly(spark, changed)).collect()}
    for key, row in before.items():
        if key[0] == "B" or key[1] <= RAMP_START + dt.timedelta(hours=20):
            lagged = {k: v for k, v in row.asDict().items() if k != "ride_count"}
            assert lagged == {k: v for k, v in after[key].asDict().items() if k != "ride_count"}


def test_split_inside_an_hour(spark):
    start = dt.datetime(2024, 1, 1, 10)
    rows = [("A", start, 1), ("B", start, 2), ("C", start, 3),
            ("A", start + dt.timedelta(hours=1), 4), ("B", start + dt.timedelta(hours=1), 5),
            ("C", start + dt.timedelta(hours=1), 6)]
    split = time_split(hourly(spark, rows))
    train = split.where("split = 'train'")
    assert train.count() == 4
    assert train.agg(F.avg("ride_count")).first()[0] == 2.5
    test = split.where("split = 'test'")
    assert test.agg(F.avg(F.abs(F.col("ride_count") - 2.5))).first()[0] == 3.0
    assert [r["position"] for r in split.orderBy("position").collect()] == [1, 2, 3, 4, 5, 6]


def test_split_fails_when_a_side_is_empty(spark):
    one = hourly(spark, [("A", dt.datetime(2024, 1, 1), 1)])
    with pytest.raises(Exception, match="EmptySplitSide"):
        time_split(one).collect()
    assert issubclass(EmptySplitSide, ValueError)


def test_station_gaps(spark):
    start = RAMP_START
    at = lambda h: start + dt.timedelta(hours=h)
    rows = series("A", start, [1] * 30) + [("B", at(h), 1) for h in (0, 3, 4, 7, 8)]
    found = {r[0]: tuple(r)[1:] for r in counting.station_gaps(hourly(spark, rows)).collect()}
    assert found == {"A": (30, 0, 0, 0, None, 24.0), "B": (5, 4, 2, 2, at(1), None)}


def test_clock_hour_features_use_all_shuffle_partitions(spark, tmp_path):
    stamps = [(f"2024-01-{day:02d} 07:05:00", f"S{station}") for day in (1, 3) for station in range(64)]
    trip_lines(spark, stamps).write.parquet(str(tmp_path / "trips.parquet"))
    table = feature_plans.clock_hour_feature_table(spark, str(tmp_path))
    tasks = table.select(F.spark_partition_id()).distinct().count()
    assert table.count() == 64 * (49 - 28)
    assert tasks > 1
