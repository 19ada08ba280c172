"""Trip cleaning: parsed start times, cleaned station ids, and the lines cleaning rejects.

Cleaning runs before lines are de-duplicated wherever that is safe (copies are identical, so they are
kept or rejected together), which narrows the rows that cross the line-key shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.paths import file_month
from demandcast.functions.stations import clean_station_id
from demandcast.functions.times import parse_wall_clock, year_month
from demandcast.operators.lines import distinct_lines, matching_lines

CLEAN_COLUMNS = ["source_file", "file_row", "ride_id", "started_at", "start_station_id", "year_month"]
QUARANTINE_COLUMNS = ["source_file", "file_row", "ride_id", "started_at", "start_station_id", "reason"]


def parsed_times(raw: DataFrame) -> DataFrame:
    """Every distinct raw start-time text (NULL included) with the wall-clock time it denotes, or NULL."""
    texts = raw.select(F.col("started_at").alias("started_at_raw")).distinct()
    return texts.withColumn("started_at", parse_wall_clock(F.col("started_at_raw")))


def parsed_station_ids(raw: DataFrame) -> DataFrame:
    """Every distinct raw station-id text (NULL included) with the cleaned id, or NULL."""
    texts = raw.select(F.col("start_station_id").alias("station_raw")).distinct()
    return texts.withColumn("start_station_id", clean_station_id(F.col("station_raw")))


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_time`` (parsed start) and ``_station`` (cleaned id) beside the raw text."""
    return lines.withColumn("_time", parse_wall_clock(F.col("started_at"))).withColumn(
        "_station", clean_station_id(F.col("start_station_id"))
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with a valid start time and a station, as clean trip rows (not yet de-duplicated)."""
    return clean_columns(with_parsed_fields(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines cleaning drops, raw values kept, with ``bad_time`` checked before ``no_station``."""
    return quarantine_columns(with_parsed_fields(lines))


def clean_columns(parsed: DataFrame) -> DataFrame:
    """Clean trip rows from lines carrying ``_time`` and ``_station``."""
    return parsed.where(F.col("_time").isNotNull() & F.col("_station").isNotNull()).select(
        "source_file",
        "file_row",
        F.col("ride_id") if "ride_id" in parsed.columns else F.lit(None).cast("string").alias("ride_id"),
        F.col("_time").alias("started_at"),
        F.col("_station").alias("start_station_id"),
        year_month(F.col("_time")).alias("year_month"),
    )


def quarantine_columns(parsed: DataFrame) -> DataFrame:
    """Rejected lines, raw values kept, from lines carrying ``_time`` and ``_station``."""
    reason = F.when(F.col("_time").isNull(), F.lit("bad_time")).when(F.col("_station").isNull(), F.lit("no_station"))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def clean_trips(raw: DataFrame) -> DataFrame:
    """Clean trips of all matching export files, one row per distinct line, no cap.

    The month is derived after de-duplication, so it is not part of the shuffled key.
    """
    unique = distinct_lines(clean_lines(matching_lines(raw)).drop("year_month"))
    return unique.withColumn("year_month", year_month(F.col("started_at"))).select(*CLEAN_COLUMNS)


def quarantined_trips(raw: DataFrame) -> DataFrame:
    """Distinct lines of matching files that cleaning rejects, with the reason."""
    return distinct_lines(rejected_lines(matching_lines(raw)))


def valid_time_report(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: lines read under the cap and how many had a valid start time.

    ``parsed`` holds the capped lines with their parsed start time ``_time`` (``with_parsed_fields``);
    ``files`` holds one ``path`` per file the job reads; a file without lines reports 0 and 0.
    """
    per_file = parsed.groupBy("source_file").agg(
        F.count("*").alias("lines_read"),
        F.count(F.col("_time")).alias("valid_time_lines"),
    )
    return (
        files.select(F.col("path").alias("source_file"))
        .join(per_file, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("lines_read", F.lit(0)).cast("long").alias("lines_read"),
            F.coalesce("valid_time_lines", F.lit(0)).cast("long").alias("valid_time_lines"),
        )
    )


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Trips exported on two or more distinct lines, within or across matching files.

    Partial aggregation per ride id keeps the shuffle to one row per ride id and partition.
    """
    lines = distinct_lines(matching_lines(raw).select("source_file", "file_row", "ride_id"))
    return (
        lines.groupBy("ride_id")
        .agg(F.count("*").alias("lines"), F.count_distinct("source_file").alias("files"))
        .where(F.col("lines") >= 2)
    )


def late_trips(clean: DataFrame) -> DataFrame:
    """Clean trips per export file and start month, flagging trips delivered in a later month's file."""
    return (
        clean.groupBy("source_file", F.col("year_month").alias("trip_month"))
        .agg(F.count("*").alias("lines"))
        .withColumn("file_month", file_month(F.col("source_file")))
        .withColumn("late", F.col("trip_month") < F.col("file_month"))
        .select("source_file", "trip_month", "file_month", "lines", "late")
    )
