"""Hourly station demand analytics and forecasting on Spark.

The package turns raw trip export lines into per-station hourly counts, derives lag, rolling and
calendar features, compares baseline and boosted-tree models on a chronological holdout, keeps every
run in a queryable experiment store and scores or forecasts demand with the winning model.

Every function works on Spark DataFrames and leaves planning to Catalyst; nothing gathers a whole
table on the Spark driver.
"""

__version__ = "0.1.0"
