"""File name matching for export folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.columns import PROCESSED_PATTERN


def last_segment(path: Column) -> Column:
    """The part of a path after its final ``/``."""
    return F.substring_index(path, "/", -1)


def glob_to_regex(pattern: str) -> str:
    """Java regex for a file-name pattern where ``*`` is any text and every other character is literal."""
    return "(?s)^" + ".*".join(re.escape(part) for part in pattern.split("*")) + r"\z"


def name_matches(path: Column, pattern: str = PROCESSED_PATTERN) -> Column:
    """True when the path's last segment fits the pattern; case matters.

    A pattern that is ``*`` followed by text without ``*`` or ``/`` is a plain suffix test on the
    whole path, which needs no regex and can be evaluated inside the Parquet reader.
    """
    suffix = pattern[1:]
    if pattern.startswith("*") and "*" not in suffix and "/" not in suffix:
        return path.endswith(suffix)
    return last_segment(path).rlike(glob_to_regex(pattern))


def file_month(path: Column) -> Column:
    """``yyyy-MM`` from the first six digits of a file's last path segment (``202402-…`` → ``2024-02``)."""
    digits = F.regexp_extract(last_segment(path), r"([0-9]{4})([0-9]{2})", 0)
    return F.when(digits != "", F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2)))
