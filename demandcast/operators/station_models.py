"""Simple forecasters fitted on one station alone, judged on that station's own later hours.

Hours of one station and hour of day form a short series (one count per day), so a station's history is worked
on as 24 arrays in parallel tasks; nothing is ordered beyond a single station.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import DEFAULT_SPLIT_FRACTION, KEY, LABEL, TIME
from demandcast.functions.times import is_weekend

SMOOTHING_WEIGHTS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)
HOURS_PER_DAY = 24
MIN_HOURS = 2 * HOURS_PER_DAY  # with two days, every hour of day has a training hour


def _test_error(series: Column, predicted) -> Column:
    """Sum of absolute errors over the test hours of a series; ``predicted(hour)`` gives each forecast."""
    return F.aggregate(series, F.lit(0.0), lambda total, hour: total + F.when(
        ~hour["trains"], F.abs(hour["y"] - predicted(hour))).otherwise(F.lit(0.0)))


def _smoothing_errors(series: Column, weight: float) -> Column:
    """(squared error over training hours, absolute error over test hours) of a level that follows the counts.

    The level starts as the first count, which is not predicted itself.
    """
    def follow(state, hour):
        error = hour["y"] - state["level"]
        return F.struct(
            (F.lit(weight) * hour["y"] + F.lit(1 - weight) * state["level"]).alias("level"),
            (state["squared"] + F.when(hour["trains"], error * error).otherwise(F.lit(0.0))).alias("squared"),
            (state["absolute"] + F.when(hour["trains"], F.lit(0.0)).otherwise(F.abs(error))).alias("absolute"),
        )
    start = F.struct(series[0]["y"].alias("level"), F.lit(0.0).alias("squared"), F.lit(0.0).alias("absolute"))
    return F.aggregate(F.slice(series, 2, F.size(series)), start, follow)


def station_model_choice(filled: DataFrame, fraction: float = DEFAULT_SPLIT_FRACTION, weights=SMOOTHING_WEIGHTS) -> DataFrame:
    """Per station with at least two days of clock hours: errors of three forecasters and the best of them.

    The first ``fraction`` of a station's hours train. ``hour_mean`` predicts the training mean of the hour of
    day; ``calendar_mean`` tells weekends from working days where it has seen both; ``smoothing`` follows the
    hour of day's level, with the weight that did best on the training hours after the first day. Errors are
    compared to 6 decimals; ties go to the forecaster named first and to the smaller weight.
    """
    station = Window.partitionBy(KEY)
    hours = filled.select(
        KEY, F.hour(TIME).alias("_hour"), is_weekend(F.col(TIME)).alias("_weekend"), F.col(LABEL).cast("double").alias("_y"),
        F.row_number().over(station.orderBy(TIME)).alias("_n"), F.count("*").over(station).alias("_hours"),
    ).where(F.col("_hours") >= MIN_HOURS)
    trains = F.col("_n") <= F.floor(F.lit(Decimal(repr(fraction))) * F.col("_hours"))
    by_hour = hours.groupBy(KEY, "_hour").agg(
        F.count_if(trains).alias("_train"),
        F.count_if(~trains).alias("_test"),
        F.avg(F.when(trains, F.col("_y"))).alias("_mean"),
        F.avg(F.when(trains & (F.col("_weekend") == 1), F.col("_y"))).alias("_weekend_mean"),
        F.avg(F.when(trains & (F.col("_weekend") == 0), F.col("_y"))).alias("_workday_mean"),
        F.array_sort(F.collect_list(F.struct(
            "_n", F.col("_y").alias("y"), trains.alias("trains"), (F.col("_weekend") == 1).alias("weekend")))).alias("_series"),
    )
    by_calendar = lambda hour: F.coalesce(F.when(hour["weekend"], F.col("_weekend_mean")).otherwise(F.col("_workday_mean")), F.col("_mean"))
    errors = by_hour.select(
        KEY, "_train", "_test",
        _test_error(F.col("_series"), lambda hour: F.col("_mean")).alias("_hour_error"),
        _test_error(F.col("_series"), by_calendar).alias("_calendar_error"),
        *[_smoothing_errors(F.col("_series"), weight).alias(f"_smoothing_{i}") for i, weight in enumerate(weights)],
    )
    tried = F.array(*[
        F.struct(
            F.round(F.sum(f"_smoothing_{i}.squared") / (F.sum("_train") - HOURS_PER_DAY), 6).alias("error"),
            F.lit(weight).alias("weight"),
            (F.sum(f"_smoothing_{i}.absolute") / F.sum("_test")).alias("mae"),
        ) for i, weight in enumerate(weights)
    ])
    scores = errors.groupBy(KEY).agg(
        F.sum("_train").alias("train_hours"),
        F.sum("_test").alias("test_hours"),
        (F.sum("_hour_error") / F.sum("_test")).alias("hour_mean_mae"),
        (F.sum("_calendar_error") / F.sum("_test")).alias("calendar_mean_mae"),
        F.array_min(tried).alias("_smoothing"),
    ).select("*", F.col("_smoothing.weight").alias("smoothing_weight"), F.col("_smoothing.mae").alias("smoothing_mae"))
    ranked = F.array(*[
        F.struct(F.round(f"{name}_mae", 6).alias("error"), F.lit(place).alias("place"), F.lit(name).alias("name"))
        for place, name in enumerate(("hour_mean", "calendar_mean", "smoothing"))
    ])
    return scores.select(
        KEY, "train_hours", "test_hours", "hour_mean_mae", "calendar_mean_mae", "smoothing_weight", "smoothing_mae",
        F.array_min(ranked)["name"].alias("best_model"),
    )
