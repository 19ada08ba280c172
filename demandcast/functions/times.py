"""Wall-clock time parsing and calendar parts.

Times are zone-less wall-clock values throughout: no session time zone ever shifts them, so
``2024-03-10 02:30:00`` stays 02:30 and falls in the 02:00 bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, one space or an upper-case T, HH:mm:ss, then an optional fraction of 1 to 9 digits.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

# Characters removed from both ends of raw text before it is judged.
PADDING = " \t"


def strip_padding(raw: Column) -> Column:
    """Remove surrounding spaces and tabs, nothing else."""
    return F.btrim(raw, F.lit(PADDING))


def parse_wall_clock(raw: Column) -> Column:
    """Parse exported start-time text into a TIMESTAMP_NTZ, or NULL when it is not a valid time.

    The text must match the strict layout above; the date must exist, hours run 00-23 and minutes and
    seconds 00-59. A fraction is cut, not rounded, to microseconds.
    """
    text = strip_padding(raw)
    # Time of day with up to six digits of its fraction: 15 characters at most.
    normalized = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 15))
    return F.when(text.rlike(WALL_CLOCK_PATTERN), normalized.try_cast("timestamp_ntz"))


def floor_hour(ts: Column) -> Column:
    """Start of the clock hour holding a wall-clock time; fractions and minutes are dropped.

    A one-hour tumbling window's start; on zone-less times it is computed on the wall clock.
    """
    return F.window(ts, "1 hour").start


def floor_minute(ts: Column) -> Column:
    """Start of the clock minute holding a wall-clock time."""
    return F.window(ts, "1 minute").start


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` of a wall-clock time, computed from its fields rather than a zoned format."""
    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
    )


def weekday(ts: Column) -> Column:
    """Day of week, Monday 0 through Sunday 6."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.weekday(ts).isin(5, 6).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """Whole clock hours from one hour stamp to another."""
    return F.timestamp_diff("HOUR", start, end)


def add_hours(ts: Column, hours: Column) -> Column:
    """A wall-clock time shifted by a number of hours."""
    return F.timestamp_add("HOUR", hours, ts)
