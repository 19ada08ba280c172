"""Incremental upkeep of the hourly station count table, merging every newly landed export file once.

Counts are kept per merge: ``v=<time>-<id>/`` is plain Parquet with the station-hour counts of the files merged
together and a record naming each of them, written by a single Spark write. The count table is the sum over all
merges whose write completed, and the merged files are the records among them. An export file holds the trips of
one month, with a few late ones, so all merges together have hardly more rows than the table itself.

A stop at any point leaves a complete merge or one that is ignored, so a rerun merges each file exactly once, and a
rerun after completion finds nothing pending. Nothing is rewritten or removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.columns import HOURLY_SCHEMA, KEY, LABEL, PROCESSED_PATTERN, TIME
from demandcast.functions.paths import name_matches
from demandcast.operators.counting import hourly_counts_from_lines
from demandcast.session import fresh_folder
from demandcast.sources.tables import read_table, read_trip_lines
from demandcast.sources.versions import complete_versions, new_version

PART_SCHEMA = T.StructType(HOURLY_SCHEMA.fields + [
    T.StructField("_file", T.StringType()),
    T.StructField("_modified_at", T.TimestampNTZType()),
])


def _merged_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts and file records of every merge that completed."""
    paths = list(complete_versions(spark, state_dir))
    return spark.read.schema(PART_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], PART_SCHEMA)


def _counts_part(counts: DataFrame) -> DataFrame:
    return counts.select(KEY, TIME, LABEL, F.lit(None).cast("string").alias("_file"),
                         F.lit(None).cast("timestamp_ntz").alias("_modified_at"))


def read_state(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """(count table, merged files) as of the newest complete merge."""
    rows = _merged_rows(spark, state_dir)
    table = rows.where(F.col("_file").isNull()).groupBy(KEY, TIME).agg(F.sum(LABEL).cast("long").alias(LABEL))
    merged = rows.where(F.col("_file").isNotNull()).select(F.col("_file").alias("path"), F.col("_modified_at").alias("modified_at"))
    return table, merged


def pending_files(listing: DataFrame, merged: DataFrame, pattern: str = PROCESSED_PATTERN) -> list[tuple[str, object]]:
    """Matching listed files not merged yet, in landing order. One short row per file."""
    todo = (
        listing.where(name_matches(F.col("path"), pattern))
        .join(merged.select("path"), "path", "left_anti")
        .orderBy("modified_at", "path")
        .select("path", "modified_at")
    )
    return [(r["path"], r["modified_at"]) for r in todo.collect()]


def file_delta(spark: SparkSession, raw: DataFrame, chunk: list[tuple[str, object]]) -> DataFrame:
    """Counts of some files' valid, distinct lines, with one record row per file."""
    counts = hourly_counts_from_lines(raw.where(F.col("source_file").isin(*[p for p, _ in chunk])))
    records = spark.createDataFrame([(None, None, 0, p, m) for p, m in chunk], PART_SCHEMA)
    return _counts_part(counts).unionByName(records)


def upsert_files(spark: SparkSession, raw: DataFrame, listing: DataFrame, state_dir: str,
                 max_files: int | None = None, files_per_merge: int = 1000) -> int:
    """Merge pending files in landing order; returns how many were merged.

    Up to ``files_per_merge`` files are counted in one pass over the lines and count as merged as a whole.
    """
    todo = pending_files(listing, read_state(spark, state_dir)[1])[:max_files]
    for start in range(0, len(todo), files_per_merge):
        file_delta(spark, raw, todo[start:start + files_per_merge]).write.parquet(new_version(state_dir))
    return len(todo)


def incremental_hourly_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every listed export file not merged yet into the hourly count table; return the table."""
    state_dir = state_dir or fresh_folder(spark, "hourly_state")
    listing = read_table(spark, tables_dir, "landing_files")
    upsert_files(spark, read_trip_lines(spark, tables_dir), listing, state_dir)
    return read_state(spark, state_dir)[0]
