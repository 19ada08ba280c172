"""Where stations are and what they are called, and which of them lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import KEY, LABEL, TIME
from demandcast.functions.stations import clean_station_id
from demandcast.functions.times import add_hours
from demandcast.operators.lines import distinct_lines, matching_lines

EARTH_RADIUS_M = 6_371_008.8


def station_directory(raw: DataFrame) -> DataFrame:
    """One name, place and number of sightings per station, from both ends of every trip line.

    The name is the most frequent one, the place the median latitude and longitude of the sightings whose
    coordinates are both possible.
    """
    side = lambda end: F.struct(*[F.col(f"{end}_{c}").alias(n) for c, n in (("station_id", "id"), ("station_name", "name"), ("lat", "lat"), ("lng", "lng"))])
    columns = [f"{end}_{c}" for end in ("start", "end") for c in ("station_id", "station_name", "lat", "lng")]
    lines = distinct_lines(matching_lines(raw).select("source_file", "file_row", *columns))
    seen = lines.select(F.explode(F.array(side("start"), side("end"))).alias("s")).select(
        clean_station_id(F.col("s.id")).alias("station_id"), clean_station_id(F.col("s.name")).alias("name"), "s.lat", "s.lng").where("station_id is not null")
    possible = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    names = (
        seen.where("name is not null").groupBy("station_id", "name").agg(F.count("*").alias("n"))
        .groupBy("station_id").agg(F.min_by("name", F.struct(-F.col("n"), "name")).alias("name"))
    )
    places = seen.groupBy("station_id").agg(
        F.median(F.when(possible, F.col("lat"))).alias("lat"), F.median(F.when(possible, F.col("lng"))).alias("lng"), F.count("*").alias("sightings"))
    return places.join(names, "station_id", "left").select("station_id", "name", "lat", "lng", "sightings")


def near_stations(directory: DataFrame, metres: float = 500.0) -> DataFrame:
    """``station_id, neighbour_id`` of all pairs of stations at most ``metres`` apart on the sphere, both ways round.

    Places become points in space, and space is cut into cubes as wide as the distance, so a station is only
    compared with those in its own cube and the ones around it. This holds at the poles and the date line too.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    points = directory.where("lat is not null and lng is not null").select(
        "station_id", (F.cos(lat) * F.cos(lng) * EARTH_RADIUS_M).alias("x"), (F.cos(lat) * F.sin(lng) * EARTH_RADIUS_M).alias("y"), (F.sin(lat) * EARTH_RADIUS_M).alias("z"))
    cube = [F.floor(F.col(axis) / metres).alias(f"cube_{axis}") for axis in "xyz"]
    own = points.select("*", *cube)
    around = points.select(F.col("station_id").alias("neighbour_id"), *[F.col(axis).alias(f"other_{axis}") for axis in "xyz"], *cube)
    for axis in "xyz":
        around = around.withColumn(f"cube_{axis}", F.explode(F.sequence(F.col(f"cube_{axis}") - 1, F.col(f"cube_{axis}") + 1)))
    straight = F.sqrt(sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in "xyz"))
    along = 2 * EARTH_RADIUS_M * F.asin(straight / (2 * EARTH_RADIUS_M))
    return own.join(around, [f"cube_{axis}" for axis in "xyz"]).where((F.col("station_id") != F.col("neighbour_id")) & (along <= metres)).select("station_id", "neighbour_id")


def neighbour_demand(rows: DataFrame, hourly: DataFrame, near: DataFrame, lags: tuple[int, ...] = (1, 24)) -> DataFrame:
    """``rows`` (station, hour, count) with the number of near stations and their demand some clock hours before."""
    around = (
        hourly.select(F.col(KEY).alias("neighbour_id"), TIME, LABEL).join(near, "neighbour_id")
        .groupBy(F.col("station_id").alias(KEY), TIME).agg(F.sum(LABEL).alias("_around"))
    )
    found = rows.select(KEY, TIME, LABEL).join(near.groupBy(F.col("station_id").alias(KEY)).agg(F.count("*").alias("neighbours")), KEY, "left")
    for lag in lags:
        before = around.select(KEY, add_hours(F.col(TIME), F.lit(lag)).alias(TIME), F.col("_around").alias(f"neighbour_lag_{lag}"))
        found = found.join(before, [KEY, TIME], "left")
    return found.na.fill(0, ["neighbours", *[f"neighbour_lag_{lag}" for lag in lags]])
