"""Chronological train/test split without a global single-partition sort.

Rows are ordered by hour, then station id. The position of a row is the number of rows in earlier
hours (a running sum over the per-hour count table, which has one row per hour and so grows with
the time span, not with the data) plus its rank among the stations of its own hour. Only that small
hour table is ordered as a whole; the rank inside an hour is bounded by the number of stations.

The whole split is one lazy plan: the row total and the cut are computed on the hour table, and a
split that would leave a side empty fails inside the plan with ``raise_error``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import DEFAULT_SPLIT_FRACTION, KEY, TIME


class EmptySplitSide(ValueError):
    """Raised when a split would leave the training or the test side empty."""


def hour_offsets(features: DataFrame, fraction: float = DEFAULT_SPLIT_FRACTION) -> DataFrame:
    """Per hour: rows in earlier hours and the training cut, with the empty-side check built in."""
    per_hour = features.groupBy(TIME).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy(TIME).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("_n").over(everything)
    cut = F.floor(F.lit(Decimal(repr(fraction))) * total).cast("long")
    checked = F.when(
        (F.col("_cut") < 1) | (F.col("_total") - F.col("_cut") < 1),
        F.raise_error(F.concat(F.lit(f"EmptySplitSide: a {fraction} split of "), F.col("_total").cast("string"),
                               F.lit(" rows leaves a side empty"))),
    ).otherwise(F.col("_cut"))
    return (
        per_hour.select(TIME, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                        total.alias("_total"), cut.alias("_cut"))
        .select(TIME, "_before", checked.cast("long").alias("_cut"))
    )


def time_split(features: DataFrame, fraction: float = DEFAULT_SPLIT_FRACTION) -> DataFrame:
    """Adds ``position`` (from 1, by hour then station) and ``split`` (``train`` or ``test``).

    Rows with position up to floor(fraction × N) train; the cut may fall inside an hour. Evaluating
    the result fails when either side would be empty.
    """
    in_hour = Window.partitionBy(TIME).orderBy(KEY)
    ranked = features.join(hour_offsets(features, fraction), TIME).withColumn(
        "position", (F.col("_before") + F.row_number().over(in_hour)).cast("long")
    )
    split = F.when(F.col("position") <= F.col("_cut"), "train").otherwise("test")
    return ranked.withColumn("split", split).drop("_before", "_cut")


def side_counts(split: DataFrame) -> tuple[int, int]:
    """(train rows, test rows); raises ``EmptySplitSide`` when either is zero."""
    row = split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    ).first()
    train, test = int(row["train"]), int(row["test"])
    if train < 1 or test < 1:
        raise EmptySplitSide(f"split leaves {train} training and {test} test rows")
    return train, test


def input_drift(split: DataFrame, inputs: list[str], train_rows: int, test_rows: int) -> DataFrame:
    """Per input: its mean on both sides and the two-sample Kolmogorov-Smirnov distance between them.

    Rows are first counted per input and value (rounded to 6 decimals), so only distinct values are ordered.
    """
    trains, value = F.col("split") == "train", F.round("_value", 6)
    counted = (
        split.select("split", *[F.col(name).cast("double").alias(name) for name in inputs])
        .unpivot("split", list(inputs), "feature", "_value")
        .groupBy("feature", value.alias("_rounded"))
        .agg(F.count_if(trains).alias("_train"), F.count_if(~trains).alias("_test"),
             F.sum(F.when(trains, F.col("_value"))).alias("_train_sum"), F.sum(F.when(~trains, F.col("_value"))).alias("_test_sum"))
    )
    upto = Window.partitionBy("feature").orderBy("_rounded").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.abs(F.sum("_train").over(upto) / F.lit(train_rows) - F.sum("_test").over(upto) / F.lit(test_rows))
    return counted.withColumn("_gap", gap).groupBy("feature").agg(
        (F.sum("_train_sum") / F.lit(train_rows)).alias("train_mean"),
        (F.sum("_test_sum") / F.lit(test_rows)).alias("test_mean"),
        F.max("_gap").alias("distance"),
    )
