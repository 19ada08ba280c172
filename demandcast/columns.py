"""Column names, feature lists and declared schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "start_station_id"
TIME = "datetime"
LABEL = "ride_count"

MAX_LAG = 28
LAGS = tuple(range(1, MAX_LAG + 1))
LAG_COLUMNS = tuple(f"lag_{k}" for k in LAGS)
ROLLING_SIZES = (6, 12, 24)
# Rolling columns of the feature table, in table order: three means and one deviation.
ROLLING_COLUMNS = ("rolling_mean_6", "rolling_std_6", "rolling_mean_12", "rolling_mean_24")
CALENDAR_COLUMNS = ("hour", "weekday", "is_weekend", "month")
FEATURE_TABLE_COLUMNS = (KEY, TIME, LABEL) + LAG_COLUMNS + ROLLING_COLUMNS + CALENDAR_COLUMNS
# The clock-hour table adds the two wider deviations at the end.
CLOCK_HOUR_EXTRA_COLUMNS = ("rolling_std_12", "rolling_std_24")

# Rows per station that the prediction job scores unless told otherwise.
DEFAULT_LATEST_ROWS = 48
DEFAULT_SPLIT_FRACTION = 0.8
PROCESSED_PATTERN = "*_processed.csv"
DEFAULT_EXPERIMENT = "station_demand_hourly"

# Raw trip columns the jobs read, all as text except the line number.
TRIP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("ride_id", T.StringType()),
        T.StructField("started_at", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
    ]
)

# Both ends of a trip, for the jobs that need more than where and when it started.
WHOLE_TRIP_SCHEMA = T.StructType(
    TRIP_LINE_SCHEMA.fields
    + [T.StructField(name, T.StringType()) for name in ("ended_at", "end_station_id", "start_station_name", "end_station_name")]
    + [T.StructField(name, T.DoubleType()) for name in ("start_lat", "start_lng", "end_lat", "end_lng")]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField(TIME, T.TimestampNTZType()),
        T.StructField(LABEL, T.LongType()),
    ]
)


def _feature_fields(columns):
    fields = []
    for name in columns:
        if name == KEY:
            dtype = T.StringType()
        elif name == TIME:
            dtype = T.TimestampNTZType()
        elif name == LABEL or name.startswith("lag_"):
            dtype = T.LongType()
        elif name.startswith("rolling_"):
            dtype = T.DoubleType()
        else:
            dtype = T.IntegerType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


FEATURE_SCHEMA = _feature_fields(FEATURE_TABLE_COLUMNS)
CLOCK_HOUR_FEATURE_SCHEMA = _feature_fields(FEATURE_TABLE_COLUMNS + CLOCK_HOUR_EXTRA_COLUMNS)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField(TIME, T.TimestampNTZType()),
        T.StructField("predicted_ride_count", T.DoubleType()),
    ]
)


MODEL_CALENDAR_COLUMNS = ("hour", "weekday", "is_weekend")
# Everything a model may read; month, the key, the hour stamp and the label are never inputs.
POSSIBLE_INPUTS = frozenset(LAG_COLUMNS + ROLLING_COLUMNS + CLOCK_HOUR_EXTRA_COLUMNS + MODEL_CALENDAR_COLUMNS)


def model_input_names(columns) -> list[str]:
    """The model inputs among a table's columns, in table order."""
    return [name for name in columns if name in POSSIBLE_INPUTS]
