import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandcast.columns import PREDICTION_SCHEMA
from demandcast.operators import counting
from demandcast.plans import features as feature_jobs
from demandcast.plans.prediction import read_predictions, write_predictions
from demandcast.sources.versions import newest_version


def _write(path, text):
    with open(path, "w") as handle:
        handle.write(text)


def test_feature_file_roundtrip_is_lossless(spark, sf0001, tmp_path):
    table = feature_jobs.feature_table(spark, sf0001)
    back = feature_jobs.feature_file_roundtrip(spark, sf0001, str(tmp_path))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_prediction_files_and_missing_folder(spark, tmp_path):
    rows = spark.createDataFrame([("5871.10", dt.datetime(2024, 1, 1, 8), 1.0 / 3.0)], PREDICTION_SCHEMA)
    folder = str(tmp_path / "predictions")
    write_predictions(rows, folder)
    newest = write_predictions(rows, folder)
    back = read_predictions(spark, folder)
    assert back.collect() == rows.collect()
    lines = []
    for name in sorted(f for f in os.listdir(newest) if f.endswith(".csv")):
        with open(os.path.join(newest, name)) as handle:
            lines += handle.read().splitlines()[1:]
    assert lines == ["5871.10,2024-01-01 08:00:00,0.3333333333333333"]
    empty = read_predictions(spark, str(tmp_path / "absent"), missing_ok=True)
    assert empty.count() == 0 and empty.schema == PREDICTION_SCHEMA
    with pytest.raises(Exception):
        read_predictions(spark, str(tmp_path / "absent"), missing_ok=False).collect()


def test_preparation_keeps_all_trips_by_default(spark, sf0001, tmp_path):
    from demandcast.plans.preparation import monthly_trip_preparation
    prepared = monthly_trip_preparation(spark, sf0001, str(tmp_path))
    assert prepared.count() == feature_jobs.hourly_counts(spark, sf0001).agg(F.sum("ride_count")).first()[0]
    assert prepared.select("start_station_id").distinct().count() > 3


def test_feature_job_needs_only_the_trips(spark, sf0001, tmp_path):
    os.symlink(os.path.join(sf0001, "trips.parquet"), tmp_path / "trips.parquet")
    alone = feature_jobs.trip_feature_build(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert alone.count() == feature_jobs.feature_table(spark, sf0001).count() > 0


def test_feature_job_reads_prepared_months(spark, sf0001, tmp_path):
    from demandcast.operators.features import feature_table
    from demandcast.plans.preparation import monthly_trip_preparation
    prepared = monthly_trip_preparation(spark, sf0001, str(tmp_path), per_month=10_000, stations=3)
    expected = feature_table(counting.hourly_counts(prepared))
    for cap in (None, 10_000):
        built = feature_jobs.csv_export_feature_build(spark, str(tmp_path / "processed"), cap, str(tmp_path / "out"))
        assert sorted(map(tuple, built.collect())) == sorted(map(tuple, expected.collect()))
    report = spark.read.parquet(newest_version(spark, str(tmp_path / "out" / "ingest_report")))
    assert report.agg(F.sum("valid_time_lines")).first()[0] == prepared.count()


def test_feature_job_reads_odd_export_files(spark, tmp_path):
    # Made-up exports: quoted commas and quotes, another column order, a file with its header only, an empty one.
    hours = [f"2024-01-{1 + h // 24:02d} {h % 24:02d}:10:00" for h in range(32)]
    _write(tmp_path / "202401_processed.csv", "ride_id,start_station_name,started_at,start_station_id\n" + "".join(
        f'R{i},"Pl. ""Ünal"", 5",{t},5871.10\n' for i, t in enumerate(hours)))
    _write(tmp_path / "202402_processed.csv", f"start_station_id,started_at\n5871.10,{hours[30]}\n5871.10,no time\n")
    _write(tmp_path / "202403_processed.csv", "started_at,start_station_id\n")
    _write(tmp_path / "202404_processed.csv", "")
    _write(tmp_path / "202405_raw.csv", f"started_at,start_station_id\n{hours[31]},5871.10\n")
    rows = feature_jobs.csv_export_feature_build(spark, str(tmp_path), out_dir=str(tmp_path / "out")).orderBy("datetime").collect()
    assert [(r["start_station_id"], r["ride_count"]) for r in rows] == [("5871.10", n) for n in (1, 1, 2, 1)]
    report = spark.read.parquet(newest_version(spark, str(tmp_path / "out" / "ingest_report")))
    assert sorted(map(tuple, report.collect())) == [
        ("202401_processed.csv", 32, 32), ("202402_processed.csv", 2, 1), ("202403_processed.csv", 0, 0), ("202404_processed.csv", 0, 0)]
