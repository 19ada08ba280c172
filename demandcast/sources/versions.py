"""Versioned output folders: every write is a new version, and readers take the newest complete one.

A job that "replaces" its output writes ``<folder>/v=<UTC time>-<id>/`` and never deletes the
previous version, so a reader never meets a half-written table, and a failed write leaves the last
good version in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from demandcast.sources import files


def new_version(folder: str) -> str:
    """Path of a new version inside ``folder``; versions sort by the time they were started."""
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(folder, f"v={started}-{uuid.uuid4().hex[:8]}")


def complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Paths of the versions inside ``folder`` whose write completed, newest first."""
    for name in sorted((n for n in files.child_names(spark, folder) if n.startswith("v=")), reverse=True):
        if files.exists(spark, os.path.join(folder, name, "_SUCCESS")):
            yield os.path.join(folder, name)


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest version inside ``folder`` whose write completed, or None."""
    return next(complete_versions(spark, folder), None)


def current(spark: SparkSession, folder: str) -> str:
    """The folder itself if it holds data files directly, else its newest complete version."""
    newest = newest_version(spark, folder)
    return newest if newest is not None else folder
