"""Forecasts kept current from landing CSV files. Stations, rides and times are made up."""

import datetime as dt
import os

import pytest

from demandcast.columns import LAG_COLUMNS
from demandcast.operators.baselines import mean_model
from demandcast.streaming import forecasts
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

BASE = dt.datetime(2024, 3, 1)


def _trips(station, hours):
    return [((BASE + dt.timedelta(hours=h, minutes=7)).strftime("%Y-%m-%d %H:%M:%S"), station) for h in hours]


# File name, whether the station column comes first, lines.
FILES = [
    ("202403-a_processed.csv", False, _trips("5871.10", range(0, 60, 3)) + _trips('S "1", é', [0, 27]) + _trips("short", [0, 26])),
    ("202403-b_processed.csv", True, _trips("5871.10", [57, 57, 40, 12, 61]) + [("junk", "5871.10"), (_trips("x", [3])[0][0], "NA")]),
    ("202402-late_processed.csv", False, _trips("5871.10", [-40, 34, 61]) + _trips("late", [5]) + _trips("gap", [0, 400])),
    ("202403-empty_processed.csv", True, []),
    ("202403-a_raw.csv", False, _trips("5871.10", [90])),  # not an export to read
    ("202404-c_processed.csv", True, _trips("late", [-30]) + _trips("short", [26, 26])),
]


def write_export(folder, place, name, station_first, lines):
    quoted = [(time, '"' + station.replace('"', '""') + '"') for time, station in lines]
    rows = [("started_at", "start_station_id"), *quoted]
    text = "\n".join(",".join(["ride_id" if i == 0 else f"R{i}", *(reversed(row) if station_first else row)]) for i, row in enumerate(rows))
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text + "\n")
    os.utime(path, (1_700_000_000 + place,) * 2)


@pytest.fixture(scope="module")
def lag_model(tmp_path_factory):
    """A model that mixes all lags with different weights, so that any wrong count shows."""
    weighted = " + ".join(f"{name} * {i + 1}.5D" for i, name in enumerate(LAG_COLUMNS))
    path = str(tmp_path_factory.mktemp("model") / "model")
    statement = f"SELECT *, {weighted} + rolling_std_24 + hour AS prediction FROM __THIS__"
    return path, PipelineModel(stages=[SQLTransformer(statement=statement)])


def test_repeated_micro_batch_counts_nothing_twice(spark, tmp_path):
    write_export(str(tmp_path), 0, *FILES[0])
    landed = spark.createDataFrame([(str(tmp_path / FILES[0][0]),)], "path string")
    sink = forecasts.ForecastSink(mean_model(1.0), str(tmp_path / "out"))
    tables = []
    for batch_id in (0, 0, 1, 1):
        sink(landed, batch_id)
        stations = forecasts._read(spark, str(tmp_path / "out" / "stations"), forecasts.STATION_SCHEMA)
        tables.append({row["start_station_id"]: sum(row["history"]) for row in stations.collect()})
    assert tables[0] == tables[1] and tables[2] == tables[3]
    assert tables[3] == {station: 2 * trips for station, trips in tables[0].items()}
