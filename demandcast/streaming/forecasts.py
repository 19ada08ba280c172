"""Every station's forecast for its coming hour, kept current while CSV export files land.

The stream carries the paths of export files; each micro-batch reads its own files by their header names. What is
kept between micro-batches is one row per station (its first and latest active hour and the counts of its last 28
clock hours), so the work of a micro-batch grows with its files and the number of stations, never with the history.
Late trips count as long as they fall in those 28 hours; older ones cannot change the forecast.

Each micro-batch writes a station table and a forecast table of its own and starts from the tables of the one
before it, so repeating a stopped micro-batch counts nothing twice. Tables of earlier micro-batches stay.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandcast.columns import KEY, LABEL, MAX_LAG, PREDICTION_SCHEMA, PROCESSED_PATTERN, TIME
from demandcast.functions.times import add_hours, hours_between
from demandcast.operators.cleaning import clean_lines
from demandcast.operators.counting import hourly_counts
from demandcast.operators.forecast import recursive_forecast
from demandcast.sources import files
from demandcast.sources.csv_files import read_trip_csv_files
from demandcast.sources.versions import new_version, newest_version

STATION_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("first_hour", T.TimestampNTZType()),
    T.StructField("last_hour", T.TimestampNTZType()),
    T.StructField("history", T.ArrayType(T.LongType())),  # oldest hour first
])
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def export_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Paths of the export files in a folder, oldest first, as a stream; their contents are not read here."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", PROCESSED_PATTERN)
    return reader.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").load(landing_dir).select("path")


def updated_stations(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """The station table after more hourly counts; counts of an hour that is already there are added to it."""
    known = stations.select(KEY, "first_hour", "last_hour", F.posexplode("history").alias("_i", LABEL)).where(F.col(LABEL) > 0)
    counted = (
        known.select(KEY, add_hours(F.col("last_hour"), F.col("_i") - (MAX_LAG - 1)).alias(TIME), LABEL, "first_hour")
        .unionByName(hourly.select(KEY, TIME, LABEL, F.col(TIME).alias("first_hour")))
        .groupBy(KEY, TIME).agg(F.sum(LABEL).alias(LABEL), F.min("first_hour").alias("first_hour"))
    )
    station = Window.partitionBy(KEY)
    dated = counted.select(
        KEY, TIME, LABEL, F.min("first_hour").over(station).alias("first_hour"), F.max(TIME).over(station).alias("last_hour"))
    age = hours_between(F.col(TIME), F.col("last_hour")).cast("int")
    by_age = F.map_from_entries(F.collect_list(F.struct(age, LABEL)))
    ages = F.sequence(F.lit(MAX_LAG - 1), F.lit(0), F.lit(-1))
    return (
        dated.where(age < MAX_LAG).groupBy(KEY, "first_hour", "last_hour").agg(by_age.alias("_counts"))
        .select(KEY, "first_hour", "last_hour",
                F.transform(ages, lambda a: F.coalesce(F.element_at("_counts", a), F.lit(0).cast("long"))).alias("history"))
    )


def coming_hour(model: PipelineModel, stations: DataFrame) -> DataFrame:
    """The forecast for the hour after each station's latest active one; a station needs 28 clock hours."""
    long_enough = stations.where(hours_between(F.col("first_hour"), F.col("last_hour")) >= MAX_LAG - 1)
    histories = long_enough.select(KEY, F.col("last_hour").alias("_last"), F.col("history").cast("array<double>").alias("_history"))
    return recursive_forecast(model, histories, horizon=1).select(*PREDICTION_SCHEMA.fieldNames())


def _write(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.parquet(new_version(os.path.join(folder, f"{batch_id:012d}")))


def _read(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The table of the latest micro-batch that completed it, or of the latest one ahead of ``before``."""
    for name in reversed(files.child_names(spark, folder)):
        if before is None or int(name) < before:
            path = newest_version(spark, os.path.join(folder, name))
            if path is not None:
                return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class ForecastSink:
    """foreachBatch sink: counts the trips of the files that landed and renews the forecasts."""

    def __init__(self, model: PipelineModel, out_dir: str):
        self.model = model
        self.out_dir = out_dir

    def __call__(self, landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        paths = [row["path"] for row in landed.collect()]  # no more than a micro-batch may hold
        if not paths:
            return
        folder = os.path.join(self.out_dir, "stations")
        counts = hourly_counts(clean_lines(read_trip_csv_files(spark, paths, numbered=False)))
        _write(updated_stations(_read(spark, folder, STATION_SCHEMA, before=batch_id), counts), folder, batch_id)
        stations = _read(spark, folder, STATION_SCHEMA, before=batch_id + 1)
        _write(coming_hour(self.model, stations), os.path.join(self.out_dir, "forecasts"), batch_id)


def start_forecast_stream(spark: SparkSession, landing_dir: str, model_path: str, out_dir: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Start the forecasts with a saved model; started again on the same ``out_dir``, they go on where they stopped."""
    sink = ForecastSink(PipelineModel.load(model_path), out_dir)
    writer = export_file_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def forecast_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current forecasts: one row per station with enough history."""
    return _read(spark, os.path.join(out_dir, "forecasts"), PREDICTION_SCHEMA)
