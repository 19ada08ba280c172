"""Feature jobs: station-hour counts, filled series, lag/rolling/calendar features and the feature file.

The feature build is one lazy plan: scan (two text columns and the line key) → file filter →
per-file cap → cleaning → partial count → shuffle on (station, hour) → final count → shuffle on
station → one sort and one window for all 36 derived columns → warm-up filter → write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import (
    CLOCK_HOUR_FEATURE_SCHEMA,
    FEATURE_SCHEMA,
    HOURLY_SCHEMA,
)
from demandcast.functions.paths import last_segment
from demandcast.operators import counting, features
from demandcast.operators.cleaning import clean_lines, valid_time_report, with_parsed_fields
from demandcast.operators.lines import cap_per_file, matching_lines
from demandcast.plans.ingest import clean_trip_rows, trip_file_discovery
from demandcast.session import fresh_folder
from demandcast.sources import files
from demandcast.sources.csv_files import read_csv_folder, read_trip_csv_files, write_csv_folder
from demandcast.sources.landing import NoInputFiles, discover_paths
from demandcast.sources.tables import materialise, read_trip_lines, table_path
from demandcast.sources.versions import current, new_version, newest_version


# Raw line columns that counting needs; the ride id is not among them.
COUNTED_COLUMNS = ["source_file", "file_row", "started_at", "start_station_id"]


def hourly_from_raw(raw: DataFrame, file_cap: int | None = None) -> DataFrame:
    """Station-hour counts of matching files, each file capped to its first file_cap lines before cleaning."""
    lines = matching_lines(raw).select(*COUNTED_COLUMNS)
    if file_cap is None:
        return counting.hourly_counts_from_lines(lines)
    return counting.hourly_counts(clean_lines(cap_per_file(lines, file_cap)))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per station and clock hour over all matching files, no cap."""
    return hourly_from_raw(read_trip_lines(spark, tables_dir), None)


def filled_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counting.filled_hourly_counts(hourly_counts(spark, tables_dir))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_lags(hourly_counts(spark, tables_dir))


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_rolling(hourly_counts(spark, tables_dir))


def rolling_std_all_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_rolling_std(hourly_counts(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_calendar(hourly_counts(spark, tables_dir))


def station_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counting.station_history(hourly_counts(spark, tables_dir))


def station_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty clock hours of every station, and how many clock hours its 24-active-hour lag spans."""
    return counting.station_gaps(hourly_counts(spark, tables_dir))


def station_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's demand by hour of day over its filled clock hours (empty hours count 0)."""
    return counting.station_hour_profile(filled_hourly_counts(spark, tables_dir))


def weekday_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trips per station-hour by weekday and hour of day, stations pooled, empty hours included."""
    return counting.weekday_hour_demand(filled_hourly_counts(spark, tables_dir))


def top_stations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return counting.top_stations(clean_trip_rows(spark, tables_dir), k)


def monthly_trip_cap(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    return counting.monthly_cap(clean_lines(matching_lines(read_trip_lines(spark, tables_dir))), n)


def clock_hour_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table over filled clock hours of all matching files, no cap."""
    hourly = counting.by_station(hourly_counts(spark, tables_dir))
    return features.clock_hour_feature_table(counting.filled_hourly_counts(hourly))


def feature_table(spark: SparkSession, tables_dir: str, file_cap: int | None = None) -> DataFrame:
    """The 39-column feature table exactly as the feature job builds it (not written)."""
    return features.feature_table(hourly_from_raw(read_trip_lines(spark, tables_dir), file_cap))


def written_feature_table(spark: SparkSession, tables_dir: str, folder: str,
                          file_cap: int | None = None) -> DataFrame:
    """The feature table computed once and written to ``folder``, for jobs that read it repeatedly."""
    return materialise(feature_table(spark, tables_dir, file_cap), os.path.join(folder, "feature_table"))


def capped_hourly_counts(spark: SparkSession, tables_dir: str, file_cap: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The capped hourly table the feature job counts, written (overwriting) and read back."""
    out_dir = out_dir or fresh_folder(spark, "capped_hourly_counts")
    folder = os.path.join(out_dir, "hourly")
    hourly_from_raw(read_trip_lines(spark, tables_dir), file_cap).write.parquet(new_version(folder))
    return spark.read.schema(HOURLY_SCHEMA).parquet(newest_version(spark, folder))


def write_features(hourly: DataFrame, out_dir: str) -> str:
    """Write the feature table of an hourly series as the newest version of ``out_dir/features``; returns its path."""
    path = new_version(os.path.join(out_dir, "features"))
    write_csv_folder(features.feature_table(hourly), path)
    return path


def _parsed_once(lines: DataFrame, label: str) -> DataFrame:
    """Lines with their parsed fields, written once for the ingest report and the counts."""
    parsed = with_parsed_fields(lines).select("source_file", "file_row", "_time", "_station")
    return materialise(parsed, os.path.join(fresh_folder(lines.sparkSession, label), "lines"))


def _features_and_report(parsed: DataFrame, found: DataFrame, out_dir: str) -> str:
    """The feature job's two outputs: valid lines per file (``out_dir/ingest_report``) and the feature CSV."""
    valid_time_report(parsed, found).write.parquet(new_version(os.path.join(out_dir, "ingest_report")))
    clean = parsed.where(F.col("_time").isNotNull() & F.col("_station").isNotNull()).select(
        F.col("_time").alias("started_at"), F.col("_station").alias("start_station_id"))
    return write_features(counting.hourly_counts(clean), out_dir)


def build_feature_file(spark: SparkSession, tables_dir: str, out_dir: str, file_cap: int | None = None) -> str:
    """The feature job: fail without input, report valid lines per file, write the feature CSV folder.

    The feature CSV becomes the newest version of ``out_dir/features`` (earlier versions stay, readers
    take the newest); the per-file report becomes the newest version of ``out_dir/ingest_report``.
    Returns the path of the new feature version.
    """
    raw = read_trip_lines(spark, tables_dir)
    parsed = _parsed_once(cap_per_file(matching_lines(raw).select(*COUNTED_COLUMNS), file_cap), "capped_lines")
    if parsed.isEmpty():
        raise NoInputFiles(f"no trip lines of files matching the export pattern in {tables_dir!r}")
    listed = files.exists(spark, table_path(tables_dir, "landing_files"))
    found = trip_file_discovery(spark, tables_dir) if listed else parsed.select(F.col("source_file").alias("path")).distinct()
    return _features_and_report(parsed, found, out_dir)


def build_feature_file_from_csv(spark: SparkSession, export_dir: str, out_dir: str, file_cap: int | None = None) -> str:
    """The feature job on a folder of export files (``*_processed.csv``), with the same outputs.

    Every line of a CSV file is a line of its own, so nothing is shuffled to remove repeats; line numbers
    are only worked out for a cap. Fails when no file matches; files without lines report 0.
    """
    paths = discover_paths(spark, export_dir)
    lines = read_trip_csv_files(spark, paths, numbered=file_cap is not None).select(*COUNTED_COLUMNS)
    parsed = _parsed_once(lines if file_cap is None else cap_per_file(lines, file_cap), "export_lines")
    # One folder holds all files, so their names tell them apart.
    found = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in paths], "path string")
    return _features_and_report(parsed.withColumn("source_file", last_segment(F.col("source_file"))), found, out_dir)


def read_feature_file(spark: SparkSession, path: str, clock_hours: bool = False) -> DataFrame:
    """A feature CSV folder (or the newest version inside it) under its declared schema."""
    return read_csv_folder(spark, current(spark, path), CLOCK_HOUR_FEATURE_SCHEMA if clock_hours else FEATURE_SCHEMA)


def trip_feature_build(spark: SparkSession, tables_dir: str, file_cap: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Raw trip lines → written feature table, read back under its declared schema."""
    out_dir = out_dir or fresh_folder(spark, "trip_feature_build")
    return read_feature_file(spark, build_feature_file(spark, tables_dir, out_dir, file_cap))


def csv_export_feature_build(spark: SparkSession, export_dir: str, file_cap: int | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """A folder of export CSV files → written feature table, read back under its declared schema."""
    out_dir = out_dir or fresh_folder(spark, "csv_export_feature_build")
    return read_feature_file(spark, build_feature_file_from_csv(spark, export_dir, out_dir, file_cap))


def feature_file_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           file_cap: int | None = None) -> DataFrame:
    """Write the feature table twice to one CSV folder, then read it back under the declared schema."""
    out_dir = out_dir or fresh_folder(spark, "feature_file_roundtrip")
    folder = os.path.join(out_dir, "features")
    table = written_feature_table(spark, tables_dir, out_dir, file_cap)
    write_csv_folder(table, new_version(folder))
    write_csv_folder(table, new_version(folder))
    return read_feature_file(spark, folder)


def model_input_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model inputs of the feature table, in table order, numbered from 0."""
    return features.model_inputs(feature_table(spark, tables_dir))  # only its column names: nothing is computed
