"""Lag, rolling and calendar features of station-hour series.

Every per-station column is defined over one ordering, ``partitionBy(station).orderBy(hour)``, so
Catalyst evaluates all of them after a single shuffle and a single sort. Lags and frames count rows,
so on active-hour series ``lag_24`` is the 24th earlier active hour; the clock-hour table fills empty
hours first, so there a lag means clock hours.

Rolling statistics come from exact integer running sums: the sum over the n rows before row i is
``S(i-1) − S(i-n-1)``, where ``S`` is the running sum of counts (and likewise for squares), so each
frame costs two row offsets instead of a pass over the frame. A mean is ``sum / n`` and a sample
deviation is ``sqrt((n·Σy² − (Σy)²) / (n(n−1)))``; equal counts give exactly 0, and the result does
not depend on the order in which an engine adds floating-point values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import (
    CLOCK_HOUR_EXTRA_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    KEY,
    LABEL,
    LAGS,
    TIME,
    model_input_names,
)
from demandcast.functions.times import is_weekend


def series_window(key: str = KEY, time: str = TIME):
    return Window.partitionBy(key).orderBy(time)


def lag_columns(y: str = LABEL, lags=LAGS, key: str = KEY, time: str = TIME) -> list[Column]:
    w = series_window(key, time)
    return [F.lag(F.col(y), k).over(w).alias(f"lag_{k}") for k in lags]


def with_running_sums(hourly: DataFrame, y: str = LABEL, key: str = KEY, time: str = TIME) -> DataFrame:
    """Adds the row's place in its series and the running sums of counts and squared counts."""
    w = series_window(key, time)
    upto_here = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.sum(F.col(y)).over(upto_here).alias("_s"),
        F.sum(F.col(y) * F.col(y)).over(upto_here).alias("_q"),
    )


def _frame_sum(running: str, n: int, key: str, time: str) -> Column:
    """Sum over the n rows before the current one, from a running sum column."""
    w = series_window(key, time)
    return F.lag(F.col(running), 1).over(w) - F.coalesce(F.lag(F.col(running), n + 1).over(w), F.lit(0))


def rolling_mean(n: int, key: str = KEY, time: str = TIME) -> Column:
    """Mean of the n rows before the current one in the same station; NULL unless all n exist.

    Reads the columns added by ``with_running_sums``.
    """
    return F.when(F.col("_rn") > n, _frame_sum("_s", n, key, time) / F.lit(float(n))).alias(f"rolling_mean_{n}")


def rolling_std(n: int, key: str = KEY, time: str = TIME) -> Column:
    """Sample deviation (divisor n-1) of the n rows before the current one; NULL unless all n exist.

    Reads the columns added by ``with_running_sums``.
    """
    total = _frame_sum("_s", n, key, time)
    squares = _frame_sum("_q", n, key, time)
    spread = (F.lit(n) * squares - total * total).cast("double") / F.lit(float(n * (n - 1)))
    return F.when(F.col("_rn") > n, F.sqrt(spread)).alias(f"rolling_std_{n}")


def calendar_columns(time: str = TIME) -> list[Column]:
    ts = F.col(time)
    return [
        F.hour(ts).alias("hour"),
        F.weekday(ts).alias("weekday"),
        is_weekend(ts).alias("is_weekend"),
        F.month(ts).alias("month"),
    ]


def add_lags(hourly: DataFrame) -> DataFrame:
    """Counts of the 1st to 28th earlier row of the same station; NULL where there is none."""
    return hourly.select(KEY, TIME, LABEL, *lag_columns())


def add_rolling(hourly: DataFrame) -> DataFrame:
    """Rolling means over the previous 6, 12 and 24 rows and the deviation over the previous 6."""
    return with_running_sums(hourly).select(
        KEY, TIME, LABEL, rolling_mean(6), rolling_std(6), rolling_mean(12), rolling_mean(24)
    )


def add_rolling_std(hourly: DataFrame, sizes=(6, 12, 24)) -> DataFrame:
    """Rolling sample deviations over the previous rows of each size."""
    return with_running_sums(hourly).select(KEY, TIME, LABEL, *[rolling_std(n) for n in sizes])


def add_calendar(hourly: DataFrame) -> DataFrame:
    """Hour of day, Monday-0 weekday, weekend flag and month, from the wall-clock hour."""
    return hourly.select(KEY, TIME, LABEL, *calendar_columns())


def feature_rows(hourly: DataFrame, extra_std: bool = False) -> DataFrame:
    """All feature columns over one station ordering, before warm-up rows are dropped."""
    columns = [
        F.col(KEY),
        F.col(TIME),
        F.col(LABEL),
        *lag_columns(),
        rolling_mean(6),
        rolling_std(6),
        rolling_mean(12),
        rolling_mean(24),
        *calendar_columns(),
    ]
    if extra_std:
        columns += [rolling_std(12), rolling_std(24)]
    return with_running_sums(hourly).select(*columns)


def feature_table(hourly: DataFrame) -> DataFrame:
    """The 39-column feature table: rows with any NULL (each station's first 28) are dropped."""
    return feature_rows(hourly).na.drop("any").select(*FEATURE_TABLE_COLUMNS)


def clock_hour_feature_table(filled: DataFrame) -> DataFrame:
    """Feature table of filled clock-hour series, with deviations over 12 and 24 hours added."""
    columns = FEATURE_TABLE_COLUMNS + CLOCK_HOUR_EXTRA_COLUMNS
    return feature_rows(filled, extra_std=True).na.drop("any").select(*columns)


def model_inputs(features: DataFrame) -> DataFrame:
    """The model inputs of a feature table, in order, numbered from 0."""
    names = model_input_names(features.columns)
    spark = features.sparkSession
    return spark.createDataFrame([(name, i) for i, name in enumerate(names)], "feature string, feature_index int")
