"""Monthly preparation: clean raw trips, cap months and keep the busiest stations if asked to, write monthly files.

The output folder holds one ``yyyyMM_processed.csv`` folder per month, each a CSV folder with a
header row, so the feature job's file discovery finds them. Rewriting a month replaces only that
month's folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import KEY
from demandcast.operators import counting
from demandcast.operators.cleaning import CLEAN_COLUMNS, clean_lines
from demandcast.operators.lines import distinct_lines, matching_lines
from demandcast.session import fresh_folder
from demandcast.sources.csv_files import write_csv_folder
from demandcast.sources.tables import read_trip_lines
from demandcast.sources.versions import new_version


def prepare_months(clean: DataFrame, per_month: int | None = None, stations: int | None = None) -> DataFrame:
    """Per month the earliest ``per_month`` lines, then only lines of the busiest ``stations``; None keeps all."""
    capped = (distinct_lines(clean) if per_month is None else counting.monthly_cap(clean, per_month)).select(*CLEAN_COLUMNS)
    if stations is None:
        return capped
    top = counting.top_stations(capped, stations).select(KEY)
    return capped.join(F.broadcast(top), KEY, "left_semi")


def monthly_file_name(year_month: str) -> str:
    return year_month.replace("-", "") + "_processed.csv"


def write_monthly_files(prepared: DataFrame, out_dir: str) -> list[str]:
    """Write one processed CSV folder per month present, replacing that month only.

    Each month's folder holds versions; a rewrite adds a newer version and readers (the feature job's
    CSV scan included) take the newest. Times are written as ``yyyy-MM-dd HH:mm:ss``. As many tasks as a
    month's size needs write its files; the loop runs once per month present.
    """
    months = [r[0] for r in prepared.select("year_month").distinct().orderBy("year_month").collect()]
    staged = os.path.join(out_dir, "_by_month")
    staged = new_version(staged)
    prepared.write.partitionBy("year_month").parquet(staged)
    written = []
    for month in months:
        rows = prepared.sparkSession.read.parquet(os.path.join(staged, f"year_month={month}"))
        path = os.path.join(out_dir, monthly_file_name(month))
        write_csv_folder(rows.select("ride_id", "started_at", "start_station_id"), new_version(path))
        written.append(path)
    return written


def monthly_trip_preparation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, per_month: int | None = None, stations: int | None = None
) -> DataFrame:
    """Clean, keep the first ``per_month`` lines a month and the busiest ``stations`` (None: all), write monthly files."""
    out_dir = out_dir or fresh_folder(spark, "monthly_trip_preparation")
    prepared = prepare_months(clean_lines(matching_lines(read_trip_lines(spark, tables_dir))), per_month, stations)
    table_path = os.path.join(out_dir, "prepared")
    prepared.write.mode("errorifexists").parquet(table_path)
    result = spark.read.parquet(table_path).select(*CLEAN_COLUMNS)
    write_monthly_files(result, os.path.join(out_dir, "processed"))
    return result
