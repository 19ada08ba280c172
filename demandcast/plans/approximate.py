"""Approximate monitoring summaries: busiest stations, split hour, demand quantiles, station coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import approx
from demandcast.plans.features import hourly_counts, written_feature_table
from demandcast.plans.ingest import clean_trip_rows
from demandcast.session import fresh_folder


def approx_top_stations(spark: SparkSession, tables_dir: str, k: int = 3, error: float = 0.001) -> DataFrame:
    return approx.approx_top_stations(clean_trip_rows(spark, tables_dir), k, error)


def approx_time_split_cutoff(spark: SparkSession, tables_dir: str, fraction: float = 0.8,
                             error: float = 0.001, file_cap: int | None = None) -> DataFrame:
    features = written_feature_table(spark, tables_dir, fresh_folder(spark, "split_cutoff"), file_cap)
    return approx.approx_split_cutoff(features, fraction, error)


def approx_station_demand_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_station_quantiles(hourly_counts(spark, tables_dir))


def approx_distinct_stations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_stations(clean_trip_rows(spark, tables_dir))
