"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import TRIP_LINE_SCHEMA, WHOLE_TRIP_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip lines under a declared schema: columns bound by name, times and ids kept as text."""
    return read_table(spark, folder, "trips", TRIP_LINE_SCHEMA)


def read_whole_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip lines with the times, stations and places of both ends."""
    return read_table(spark, folder, "trips", WHOLE_TRIP_SCHEMA)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet at ``path`` and read it back.

    Later stages then start from the written table: its lineage is cut, so a lost executor costs a
    re-read rather than a recomputation, and a table used by several actions is computed once.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
