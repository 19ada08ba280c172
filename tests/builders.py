"""Small inputs built by the tests themselves. Station ids, ride ids and times here are made up."""

from __future__ import annotations

import datetime as dt

from demandcast.columns import HOURLY_SCHEMA, TRIP_LINE_SCHEMA

EXPORT = "landing/feed-t/202401-tripdata_processed.csv"


def trip_lines(spark, rows, source_file=EXPORT):
    """Raw trip lines from (started_at, station) pairs, numbered from 1 in one export file."""
    data = [(source_file, i + 1, f"R{i:06d}", started, station) for i, (started, station) in enumerate(rows)]
    return spark.createDataFrame(data, TRIP_LINE_SCHEMA)


def raw_lines(spark, rows):
    """Raw trip lines from full (source_file, file_row, ride_id, started_at, station) tuples."""
    return spark.createDataFrame(rows, TRIP_LINE_SCHEMA)


def hourly(spark, rows):
    """Hourly counts from (station, datetime, count) tuples."""
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


def series(station, start, counts, step_hours=1):
    """(station, hour, count) rows for consecutive hours from ``start``."""
    return [(station, start + dt.timedelta(hours=i * step_hours), c) for i, c in enumerate(counts)]
