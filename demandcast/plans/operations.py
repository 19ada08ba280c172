"""Jobs for running the stations: fleet size, rebalancing, closures, and where stations are."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import counting, flows, places
from demandcast.operators.features import clock_hour_feature_table
from demandcast.plans.features import filled_hourly_counts, hourly_counts
from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise, read_whole_trips


def bikes_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes are out at the same time, hour by hour, to size the fleet."""
    return flows.bikes_under_way(read_whole_trips(spark, tables_dir))


def rebalancing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes and free docks every station needed at midnight to last the day."""
    return flows.rebalancing_plan(read_whole_trips(spark, tables_dir))


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name and one place for every station."""
    return places.station_directory(read_whole_trips(spark, tables_dir))


def station_outages(spark: SparkSession, tables_dir: str, min_expected: float = 7.0) -> DataFrame:
    """Spells in which a station was probably closed, since chance hardly explains the silence."""
    return counting.station_outages(filled_hourly_counts(spark, tables_dir), min_expected)


def neighbour_demand_features(spark: SparkSession, tables_dir: str, metres: float = 500.0) -> DataFrame:
    """Clock-hour feature rows with the recent demand of the stations around."""
    folder = fresh_folder(spark, "neighbour_demand")
    hourly = materialise(hourly_counts(spark, tables_dir), os.path.join(folder, "hourly"))
    near = materialise(places.near_stations(station_directory(spark, tables_dir), metres), os.path.join(folder, "near"))
    rows = clock_hour_feature_table(counting.filled_hourly_counts(hourly))
    return places.neighbour_demand(rows, hourly, near)
