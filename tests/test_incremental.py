import datetime as dt
import glob
import os

import pytest

from demandcast.columns import TRIP_LINE_SCHEMA
from demandcast.operators import cleaning, counting, features
from demandcast.plans import incremental
from demandcast.sources.versions import complete_versions
from tests.helpers import as_multiset

JAN = "landing/f/202401-tripdata_processed.csv"
FEB = "landing/f/202402-tripdata_processed.csv"
RAW = "landing/f/202402-tripdata_raw.csv"
BASE = dt.datetime(2024, 1, 30, 0)


def _stamp(hours, minute=5):
    return (BASE + dt.timedelta(hours=hours, minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")


def landing_files():
    """Made-up export files in landing order: (path, modified_at, lines)."""
    jan = [(JAN, i + 1, f"J{i}", _stamp(h), "S1") for i, h in enumerate([0, 1, 2, 3, 5, 6] + list(range(8, 40)))]
    jan += [(JAN, 100, "JX", "not a time", "S1"), (JAN, 101, "JY", _stamp(4), "NA")]
    feb = [(FEB, i + 1, f"F{i}", _stamp(h), "S2") for i, h in enumerate(range(40, 75))]
    feb += [(FEB, 50, "FL", _stamp(7), "S1")]  # a late trip: its hour fills a gap in January
    feb += [(FEB, 51, "FL2", _stamp(4), "S1")]
    repeat = [jan[2], jan[0]]  # part of the January file, loaded again later
    raw_only = [(RAW, 1, "W1", _stamp(1), "S1")]
    deep_late = [(FEB, 60, "FL3", _stamp(36, minute=40), "S1")]  # late, with more than 28 earlier hours
    return [
        (JAN, dt.datetime(2024, 2, 3), jan),
        (RAW, dt.datetime(2024, 2, 4), raw_only),
        (FEB, dt.datetime(2024, 3, 2), feb),
        (JAN, dt.datetime(2024, 3, 5), repeat),
        (FEB, dt.datetime(2024, 1, 20), deep_late),  # lands last with the oldest date
        (JAN, dt.datetime(2024, 5, 30), jan[4:9]),  # loaded again months later
    ]


def all_lines(spark):
    rows = [line for _, _, lines in landing_files() for line in lines]
    return spark.createDataFrame(rows, TRIP_LINE_SCHEMA)


def stage(spark, folder, items):
    os.makedirs(folder, exist_ok=True)
    for number, (_, modified_at, lines) in items:
        staging = os.path.join(folder + "_staging", str(number))
        spark.createDataFrame(lines, TRIP_LINE_SCHEMA).coalesce(1).write.parquet(staging)
        for part in glob.glob(os.path.join(staging, "part-*.parquet")):
            landed = os.path.join(folder, f"{number:03d}-{os.path.basename(part)}")
            os.utime(part, (modified_at.timestamp(),) * 2)
            os.rename(part, landed)


def test_incremental_upsert_resumes_and_reruns_without_double_counting(spark, tmp_path):
    listing = spark.createDataFrame(
        [(p, "f", 1, m) for p, m, _ in landing_files()[:3]] + [("landing/f/202403-tripdata_processed.csv", "f", 1,
                                                               dt.datetime(2024, 4, 1))],
        "path string, feed string, size_bytes long, modified_at timestamp_ntz")
    raw = all_lines(spark)
    state = str(tmp_path / "state")
    expected = counting.hourly_counts(cleaning.clean_trips(raw))
    assert incremental.upsert_files(spark, raw, listing, state, max_files=1) == 1
    assert incremental.upsert_files(spark, raw, listing, state, files_per_merge=2) == 2
    assert incremental.upsert_files(spark, raw, listing, state) == 0
    table, merged = incremental.read_state(spark, state)
    assert merged.count() == 3
    assert len(list(complete_versions(spark, state))) == 2
    assert as_multiset(table.collect()) == as_multiset(expected.collect())


def test_incomplete_merges_are_ignored(spark, tmp_path):
    listing = spark.createDataFrame([(p, "f", 1, m) for p, m, _ in landing_files()[:3]],
                                    "path string, feed string, size_bytes long, modified_at timestamp_ntz")
    raw = all_lines(spark)
    state = str(tmp_path / "state")
    # A merge whose write never completed: data without its _SUCCESS marker.
    spark.createDataFrame([("S1", dt.datetime(2024, 1, 30), 99, None, None)], incremental.PART_SCHEMA) \
        .write.parquet(str(tmp_path / "state" / "v=000000001-broken"))
    os.remove(str(tmp_path / "state" / "v=000000001-broken" / "_SUCCESS"))
    incremental.upsert_files(spark, raw, listing, state)
    table, merged = incremental.read_state(spark, state)
    assert merged.count() == 2
    assert as_multiset(table.collect()) == as_multiset(counting.hourly_counts(cleaning.clean_trips(raw)).collect())
