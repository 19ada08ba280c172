"""Trips as flows: how many bikes are under way, and how many bikes and docks a station needs for a day.

Events are added up per instant first, and running sums stay within an hour or a station's day, so no task has to
order all trips. What one hour passes on to the next is a sum over the small table of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import TIME
from demandcast.functions.stations import clean_station_id
from demandcast.functions.times import floor_hour, parse_wall_clock
from demandcast.operators.lines import distinct_lines, matching_lines


def _first_of_each_ride(lines: DataFrame) -> DataFrame:
    """Of the lines that share a ride id the first by file and line number; lines without one all stay."""
    values = [c for c in lines.columns if c not in ("source_file", "file_row", "ride_id")]
    known = lines.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.min_by(F.struct(*values), F.struct("source_file", "file_row")).alias("_first"))
    return known.select("_first.*").unionByName(lines.where(F.col("ride_id").isNull()).select(*values))


def bikes_under_way(raw: DataFrame) -> DataFrame:
    """Per clock hour with a start or an end: both numbers, the most bikes out at one moment, and those out at its end."""
    lines = distinct_lines(matching_lines(raw).select("source_file", "file_row", "ride_id", "started_at", "ended_at"))
    trips = _first_of_each_ride(lines.withColumns({c: parse_wall_clock(F.col(c)) for c in ("started_at", "ended_at")}).where("ended_at > started_at"))
    events = trips.select(F.explode(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("ended_at").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )).alias("e")).select("e.*")
    instants = events.groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).withColumn(TIME, floor_hour(F.col("at")))
    so_far = F.sum(F.col("starts") - F.col("ends")).over(Window.partitionBy(TIME).orderBy("at"))
    hours = (
        instants.withColumn("_out", so_far).groupBy(TIME)
        # Before its first event an hour has what the last one left, unless that event opens the hour.
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.max("_out").alias("_most"), F.min("at").alias("_first"))
        .withColumn("_most", F.when(F.col("_first") > F.col(TIME), F.greatest("_most", F.lit(0))).otherwise(F.col("_most")))
    )
    left = F.sum(F.col("starts") - F.col("ends")).over(Window.orderBy(TIME))  # one row an hour
    return hours.withColumn("left_under_way", left).select(
        TIME, "starts", "ends", (F.col("left_under_way") - F.col("starts") + F.col("ends") + F.col("_most")).alias("peak_under_way"), "left_under_way")


def rebalancing_plan(raw: DataFrame) -> DataFrame:
    """Per station and day with trips: departures, arrivals, and the bikes and free docks it needed at midnight."""
    lines = distinct_lines(matching_lines(raw).select("source_file", "file_row", "ride_id", "started_at", "ended_at", "start_station_id", "end_station_id"))

    def side(time: str, station: str, change: int) -> DataFrame:
        found = lines.select("source_file", "file_row", "ride_id", parse_wall_clock(F.col(time)).alias("at"), clean_station_id(F.col(station)).alias("station_id"))
        return _first_of_each_ride(found.where("at is not null and station_id is not null")).withColumn("change", F.lit(change))

    instants = (
        side("started_at", "start_station_id", 1).unionByName(side("ended_at", "end_station_id", -1))
        .groupBy("station_id", "at").agg(F.count_if(F.col("change") == 1).alias("departures"), F.count_if(F.col("change") == -1).alias("arrivals"))
        .withColumn("date", F.to_date("at"))
    )
    gone = F.sum(F.col("departures") - F.col("arrivals")).over(Window.partitionBy("station_id", "date").orderBy("at"))
    return instants.withColumn("_gone", gone).groupBy("station_id", "date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max("_gone"), F.lit(0)).alias("bikes_needed"), F.greatest(-F.min("_gone"), F.lit(0)).alias("docks_needed"))
