"""Raw export lines: which files count, exact repeats, and the per-file line cap.

A line is a distinct ``(source_file, file_row)`` pair; rows equal in those two columns are exact
copies (a partly reloaded file), so keeping one of them loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import PROCESSED_PATTERN
from demandcast.functions.paths import name_matches


def matching_lines(raw: DataFrame, pattern: str = PROCESSED_PATTERN) -> DataFrame:
    """Lines of files whose last path segment fits the export pattern (exact case)."""
    return raw.where(name_matches(F.col("source_file"), pattern))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per line.

    Rows equal in the line key are exact copies, and every derived column is a function of the row,
    so a plain ``distinct`` keeps exactly one row per line. Rows are first shuffled on the line key,
    which is nearly unique (so the shuffle never skews) and already clusters every copy of a line:
    the de-duplication then runs after the exchange, with no map-side pre-aggregation that would
    remove almost nothing.
    """
    return df.repartition("source_file", "file_row").distinct()


def cap_per_file(lines: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` lines of each file with the lowest ``file_row``, taken before any cleaning.

    ``n=None`` keeps every line. Returns distinct lines.

    A single export file may hold a large share of all lines, so the cap never ranks a whole file in
    one task. Line numbers are cut into buckets of width ``n``, so a bucket holds at most ``n`` distinct
    lines. Buckets are counted from the line keys alone; a running sum over that small table gives each
    bucket the number of lines before it. Only lines of buckets that start inside the cap are then
    shuffled with their text and ranked: at most about ``2n`` lines of a file, whatever its size.
    """
    if n is None:
        return distinct_lines(lines)
    if n < 1:
        raise ValueError("the per-file cap must be at least 1")
    bucketed = lines.withColumn("_bucket", F.floor((F.col("file_row") - 1) / F.lit(n)))
    per_bucket = distinct_lines(bucketed.select("source_file", "file_row", "_bucket")).groupBy("source_file", "_bucket").agg(
        F.count("*").alias("_lines"))
    earlier = Window.partitionBy("source_file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    needed = (
        per_bucket.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
        .where(F.col("_before") < n)
        .select("source_file", "_bucket", "_before")
    )
    in_bucket = Window.partitionBy("source_file", "_bucket").orderBy("file_row")
    return (
        bucketed.join(needed, ["source_file", "_bucket"])
        .repartition("source_file", "_bucket").distinct()  # copies share file and bucket
        .withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket))
        .where(F.col("_rank") <= n)
        .select(*lines.columns)
    )
