"""Station-hour counts and per-station summaries.

Counting always aggregates before anything is ordered per station: partial counts absorb a hot
station, and afterwards a station holds at most one row per clock hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import KEY, LABEL, TIME
from demandcast.functions.times import add_hours, floor_hour, floor_minute, hours_between, is_weekend
from demandcast.operators.cleaning import with_parsed_fields
from demandcast.operators.lines import distinct_lines


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Clean trips per station and wall-clock hour; hours without trips give no row."""
    return (
        clean.groupBy(F.col("start_station_id").alias(KEY), floor_hour(F.col("started_at")).alias(TIME))
        .agg(F.count("*").alias(LABEL))
    )


def hourly_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Distinct valid lines per station and wall-clock hour, from raw lines that may repeat.

    Lines are shuffled on their nearly unique key to remove repeats and counted where they land, so only
    partial counts are shuffled on (station, hour): a very busy hour is one row per task.
    """
    parsed = with_parsed_fields(lines).where(F.col("_time").isNotNull() & F.col("_station").isNotNull())
    keyed = parsed.select("source_file", "file_row", F.col("_station").alias(KEY), floor_hour(F.col("_time")).alias(TIME))
    return distinct_lines(keyed).groupBy(KEY, TIME).agg(F.count("*").alias(LABEL))


def by_station(hourly: DataFrame) -> DataFrame:
    """Rows dealt to tasks by station, over all shuffle partitions.

    Hourly counts are few bytes, but what is derived from them per station takes much computing. An explicit number of
    partitions keeps adaptive execution from merging them into one or two tasks.
    """
    return hourly.repartition(int(hourly.sparkSession.conf.get("spark.sql.shuffle.partitions")), KEY)


def filled_hourly_counts(hourly: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Every clock hour from each station's first to last active hour, or up to ``until``; empty hours count 0.

    Each active hour expands into itself plus the empty hours up to the station's next active hour
    (``lead`` over the station's series), so the fill is one window and a generator: no hour grid
    is joined back, and the output stays clustered by station for the feature window that follows.
    """
    w = Window.partitionBy(KEY).orderBy(TIME)
    with_next = hourly.select(KEY, TIME, LABEL, F.lead(TIME).over(w).alias("_next"))
    last = F.col(TIME) if until is None else F.lit(until).cast("timestamp_ntz")
    upto = F.coalesce(add_hours(F.col("_next"), F.lit(-1)), last)
    expanded = with_next.select(
        KEY, LABEL, F.posexplode(F.sequence(F.col(TIME), upto, F.expr("INTERVAL 1 HOUR"))).alias("_i", TIME)
    )
    return expanded.select(
        KEY, TIME, F.when(F.col("_i") == 0, F.col(LABEL)).otherwise(F.lit(0)).cast("long").alias(LABEL)
    )


def station_history(hourly: DataFrame, warmup: int = 28) -> DataFrame:
    """Per station: first and last hour, active and spanned hours, trips and usable feature rows."""
    return (
        hourly.groupBy(KEY)
        .agg(
            F.min(TIME).alias("first_hour"),
            F.max(TIME).alias("last_hour"),
            F.count("*").alias("active_hours"),
            F.sum(LABEL).cast("long").alias("trips"),
        )
        .withColumn("span_hours", (hours_between(F.col("first_hour"), F.col("last_hour")) + 1).cast("long"))
        .withColumn("feature_rows", F.greatest(F.col("active_hours") - warmup, F.lit(0)).cast("long"))
        .select(KEY, "first_hour", "last_hour", "active_hours", "span_hours", "trips", "feature_rows")
    )


def station_gaps(hourly: DataFrame, lag: int = 24) -> DataFrame:
    """Per station: empty clock hours between active ones, the longest gap, and how far an active-hour lag reaches back.

    A gap is an unbroken run of empty hours. Of equally long gaps the earliest is named; a station without
    gaps has a longest one of 0 hours and no start. The lag's mean is NULL with ``lag`` active hours or fewer.
    """
    series = Window.partitionBy(KEY).orderBy(TIME)
    empty = F.coalesce(hours_between(F.lag(TIME).over(series), F.col(TIME)) - 1, F.lit(0)).cast("long")
    gap = F.struct(F.col("_empty").alias("hours"), (-F.col("_number")).alias("earliest"), F.col("_start").alias("start"))
    return (
        hourly.select(
            KEY,
            empty.alias("_empty"),
            F.row_number().over(series).alias("_number"),
            add_hours(F.lag(TIME).over(series), F.lit(1)).alias("_start"),
            hours_between(F.lag(TIME, lag).over(series), F.col(TIME)).alias("_reach"),
        )
        .groupBy(KEY)
        .agg(
            F.count("*").alias("active_hours"),
            F.sum("_empty").alias("empty_hours"),
            F.count_if(F.col("_empty") > 0).alias("gaps"),
            F.max(F.when(F.col("_empty") > 0, gap)).alias("_longest"),
            F.avg("_reach").alias(f"lag_{lag}_mean_hours"),
        )
        .select(
            KEY, "active_hours", "empty_hours", "gaps",
            F.coalesce("_longest.hours", F.lit(0).cast("long")).alias("longest_gap_hours"),
            F.col("_longest.start").alias("longest_gap_start"),
            f"lag_{lag}_mean_hours",
        )
    )


def station_trip_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(KEY).agg(F.count("*").alias("trips"))


def top_stations(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k stations with most trips; equal counts go to the smaller id in code-point order.

    After the per-station aggregate the table has one row per station, so the final top-k is a
    bounded ``TakeOrderedAndProject``.
    """
    ranked = station_trip_counts(clean).orderBy(F.desc("trips"), F.asc(KEY)).limit(k)
    order = Window.orderBy(F.desc("trips"), F.asc(KEY))
    return ranked.withColumn("station_rank", F.row_number().over(order).cast("int"))


def monthly_cap(clean: DataFrame, n: int = 10_000) -> DataFrame:
    """The n earliest clean trips of every calendar month, with their rank inside the month.

    ``clean`` may hold repeated lines. Ties go to the smaller ride id, then file, then line. A month is a hot
    key at scale, so it is cut into minute slots: counts per slot, taken from the line keys alone, and a running
    sum over them tell which slots start inside the cap. Only lines of those slots are shuffled in full and
    ranked, so no task ever orders a whole month.
    """
    slotted = clean.withColumn("_slot", floor_minute(F.col("started_at")))
    slots = (
        distinct_lines(slotted.select("source_file", "file_row", "year_month", "_slot"))
        .groupBy("year_month", "_slot").agg(F.count("*").alias("_n"))
    )
    earlier = Window.partitionBy("year_month").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    needed = (
        slots.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .where(F.col("_before") < n)
        .select("year_month", "_slot", "_before")
    )
    in_slot = Window.partitionBy("year_month", "_slot").orderBy("started_at", "ride_id", "source_file", "file_row")
    return (
        distinct_lines(slotted.join(needed, ["year_month", "_slot"]))
        .withColumn("month_rank", (F.col("_before") + F.row_number().over(in_slot)).cast("int"))
        .where(F.col("month_rank") <= n)
        .select(*clean.columns, "month_rank")
    )


def station_hour_profile(filled: DataFrame) -> DataFrame:
    """Per station and hour of day over its filled clock hours: hours seen, active hours, trips and means.

    ``mean_per_clock_hour`` counts empty hours as 0; ``mean_per_active_hour`` only hours with trips.
    The table has at most 24 rows per station.
    """
    return (
        filled.groupBy(KEY, F.hour(TIME).alias("hour"))
        .agg(
            F.count("*").alias("clock_hours"),
            F.count(F.when(F.col(LABEL) > 0, 1)).alias("active_hours"),
            F.sum(LABEL).cast("long").alias("trips"),
        )
        .withColumn("mean_per_clock_hour", F.col("trips") / F.col("clock_hours"))
        .withColumn("mean_per_active_hour", F.when(F.col("active_hours") > 0, F.col("trips") / F.col("active_hours")))
    )


def weekday_hour_demand(filled: DataFrame) -> DataFrame:
    """Pooled over stations: filled station-hours, trips and mean trips per station-hour, by weekday and hour."""
    return (
        filled.groupBy(F.weekday(TIME).alias("weekday"), F.hour(TIME).alias("hour"))
        .agg(F.count("*").alias("station_hours"), F.sum(LABEL).cast("long").alias("trips"))
        .withColumn("mean_trips", F.col("trips") / F.col("station_hours"))
    )


def station_outages(filled: DataFrame, min_expected: float = 7.0) -> DataFrame:
    """Gaps in which a station would usually have had at least ``min_expected`` trips, from its filled clock hours.

    An hour's usual demand is the station's mean for its hour of day on working days or weekends, empty hours
    included. By chance alone, 7 expected trips stay out less than once in a thousand gaps.
    """
    alike = Window.partitionBy(KEY, F.hour(TIME), is_weekend(F.col(TIME)))
    hours = filled.withColumn("_usual", F.avg(LABEL).over(alike)).withColumn(
        "_gap", F.count_if(F.col(LABEL) > 0).over(Window.partitionBy(KEY).orderBy(TIME)))  # active hours so far
    return (
        hours.where(F.col(LABEL) == 0).groupBy(KEY, "_gap")
        .agg(F.min(TIME).alias("first_hour"), F.max(TIME).alias("last_hour"), F.count("*").alias("empty_hours"), F.sum("_usual").alias("expected_trips"))
        .where(F.round("expected_trips", 6) >= min_expected).drop("_gap")
    )
