"""One-pass approximate summaries with stated error bounds.

These use Spark's mergeable sketches: partial sketches are built per partition and merged after a
small shuffle, so no task ever holds the raw rows of a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import KEY, LABEL, TIME
from demandcast.functions.times import add_hours, hours_between



def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def frequent_items_capacity(error: float) -> int:
    """Items a frequent-items sketch must track for a count error of at most ``error × N``.

    The sketch's error is about 3.5 / (0.75 × capacity) of the stream length; the capacity is rounded
    up to a power of two.
    """
    needed = 3.5 / (0.75 * error)
    return 1 << max(3, math.ceil(math.log2(needed)))


def approx_top_stations(clean: DataFrame, k: int = 3, error: float = 0.001) -> DataFrame:
    """The k busiest stations from a frequent-items sketch, counts within ``error × N``."""
    capacity = frequent_items_capacity(error)
    top = clean.agg(F.call_function("approx_top_k", F.col(KEY), F.lit(k), F.lit(capacity)).alias("_top"))
    items = top.select(F.explode("_top").alias("_i")).select(
        F.col("_i.item").alias(KEY), F.col("_i.count").cast("long").alias("approx_trips")
    )
    order = Window.orderBy(F.desc("approx_trips"), F.asc(KEY))
    return items.withColumn("station_rank", F.row_number().over(order).cast("int"))


def approx_split_cutoff(features: DataFrame, fraction: float = 0.8, error: float = 0.001) -> DataFrame:
    """An hour that splits rows about ``fraction`` / rest by time, without sorting the rows.

    ``percentile_approx`` with accuracy ``1/error`` returns an existing value whose rank is within
    ``error × N`` of the target. Hours are measured from the epoch on the wall clock, so no session
    zone is involved. The exact count of earlier rows is then one more aggregate.
    """
    accuracy = int(math.ceil(1.0 / error))
    hour_no = hours_between(_epoch(), F.col(TIME))
    chosen = features.agg(F.percentile_approx(hour_no, F.lit(fraction), F.lit(accuracy)).alias("_c")).first()[0]
    if chosen is None:
        raise ValueError("no feature rows to split")
    cutoff = add_hours(_epoch(), F.lit(int(chosen)))
    return features.agg(F.count(F.when(F.col(TIME) < cutoff, 1)).alias("rows_before")).select(
        cutoff.alias("cutoff"), "rows_before"
    )


def approx_station_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: active hours, and approximate median and 90th percentile of hourly counts."""
    return hourly.groupBy(KEY).agg(
        F.count("*").alias("active_hours"),
        F.percentile_approx(LABEL, F.lit(0.5), F.lit(accuracy)).cast("long").alias("p50"),
        F.percentile_approx(LABEL, F.lit(0.9), F.lit(accuracy)).cast("long").alias("p90"),
    )


def approx_distinct_stations(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact trips and a HyperLogLog++ estimate of distinct stations (relative SD ``rsd``)."""
    return clean.groupBy("year_month").agg(
        F.count("*").alias("trips"),
        F.approx_count_distinct(KEY, rsd).cast("long").alias("approx_stations"),
    )
