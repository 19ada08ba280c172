import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.times import parse_wall_clock
from demandcast.operators import cleaning, counting
from demandcast.operators.lines import cap_per_file, matching_lines
from tests.builders import raw_lines, trip_lines

# Made-up dirty export lines: duplicates inside an hour, junk, empty, an impossible date, missing stations.
DIRTY = [
    ("2024-01-01 08:00:00", "A"),
    ("2024-01-01 08:59:59", "A"),
    ("2024-01-01 08:59:59", "A"),
    ("2024-01-01 09:00:00", "A"),
    ("junk", "A"),
    ("", "A"),
    ("2024-02-30 00:00:00", "A"),
    ("2024-01-01 08:10:00", ""),
    ("2024-01-01 08:10:00", "NA"),
    ("2024-01-01 08:20:00", "5.10"),
]


def test_dirty_trips_hourly_counts(spark):
    raw = trip_lines(spark, DIRTY)
    hourly = counting.hourly_counts(cleaning.clean_trips(raw))
    got = sorted((r[0], r[1].hour, r[2]) for r in hourly.collect())
    assert got == [("5.10", 8, 1), ("A", 8, 3), ("A", 9, 1)]
    parsed = cleaning.with_parsed_fields(raw)
    assert parsed.where(F.col("_time").isNotNull()).count() == 7


def test_quarantine_reasons_and_partition_law(spark):
    raw = trip_lines(spark, DIRTY)
    quarantine = {r["file_row"]: r["reason"] for r in cleaning.quarantined_trips(raw).collect()}
    assert quarantine == {5: "bad_time", 6: "bad_time", 7: "bad_time", 8: "no_station", 9: "no_station"}
    clean_rows = {r["file_row"] for r in cleaning.clean_trips(raw).collect()}
    assert clean_rows.isdisjoint(quarantine) and len(clean_rows) + len(quarantine) == len(DIRTY)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01 08:15:00", dt.datetime(2024, 1, 1, 8, 15)),
        (" \t2024-01-01T08:15:00 ", dt.datetime(2024, 1, 1, 8, 15)),
        ("2024-01-01 08:15:00.123456789", dt.datetime(2024, 1, 1, 8, 15, 0, 123456)),
        ("2024-01-01 08:15:00.5", dt.datetime(2024, 1, 1, 8, 15, 0, 500000)),
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
        ("2024-02-30 00:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("2024-01-01 23:60:00", None),
        ("2024-01-01 23:00:60", None),
        ("01/02/2024 08:15", None),
        ("2024-01-01", None),
        ("2024-1-01 08:15:00", None),
        ("2024-01-01t08:15:00", None),
        ("2024-01-01 08:15:00Z", None),
        ("2024-01-01 08:15:00.", None),
        ("2024-01-01  08:15:00", None),
        ("NULL", None),
        ("", None),
        (None, None),
    ],
)
def test_time_parsing_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "started_at string")
    assert cleaning.parsed_times(df).first()["started_at"] == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("5871.10", "5871.10"), (" 5871.1\t", "5871.1"), ("0042", "0042"), ("qw204", "qw204"), ("NA", None),
     ("n/a", None), ("#N/A N/A", None), ("-nan", None), ("  ", None), (None, None), ("NA ", None), ("na", "na")],
)
def test_station_id_rules(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "start_station_id string")
    assert cleaning.parsed_station_ids(df).first()["start_station_id"] == expected


def test_wall_clock_bucket_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = trip_lines(spark, [("2024-03-10 02:30:00", "A")])
        row = counting.hourly_counts(cleaning.clean_trips(raw)).first()
        assert row["datetime"] == dt.datetime(2024, 3, 10, 2, 0)
        assert cleaning.clean_trips(raw).first()["year_month"] == "2024-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _file(name, count, start=1, step=1):
    return [(name, start + i * step, f"{name[-12:]}-{i}", "2024-01-01 08:00:00", "A") for i in range(count)]


def test_cap_keeps_each_file_prefix(spark):
    rows = _file("x/a_processed.csv", 10_005) + _file("x/b_processed.csv", 7) + _file("x/c_processed.csv", 12_000)
    raw = raw_lines(spark, rows).repartition(13)
    capped = cap_per_file(matching_lines(raw), 10_000)
    per_file = {r[0]: (r[1], r[2], r[3]) for r in capped.groupBy("source_file").agg(
        F.count("*"), F.min("file_row"), F.max("file_row")).collect()}
    assert per_file == {"x/a_processed.csv": (10_000, 1, 10_000), "x/b_processed.csv": (7, 1, 7),
                        "x/c_processed.csv": (10_000, 1, 10_000)}


def test_cap_with_gaps_and_repeats_matches_brute_force(spark):
    # Line numbers with gaps, a reloaded stretch of exact repeats, and lines far beyond the cap.
    rows = _file("x/g_processed.csv", 40, start=3, step=7) + _file("x/g_processed.csv", 10, start=3, step=7)
    rows += [("x/h_processed.csv", n, f"h{n}", "bad", "B") for n in (5, 900, 901, 1500, 40_000)]
    raw = raw_lines(spark, rows)
    n = 25
    got = sorted((r[0], r[1]) for r in cap_per_file(matching_lines(raw), n).select("source_file", "file_row").collect())
    distinct = sorted({(r[0], r[1]) for r in rows})
    expected = []
    for name in sorted({r[0] for r in distinct}):
        expected += [line for line in distinct if line[0] == name][:n]
    assert got == sorted(expected)


def test_cap_before_cleaning(spark):
    raw = trip_lines(spark, [("2024-01-01 08:00:00", "A"), ("bad", "A"),
                             ("2024-01-01 09:00:00", "A"), ("2024-01-01 10:00:00", "A")])
    clean = cleaning.clean_lines(cap_per_file(matching_lines(raw), 3))
    assert clean.count() == 2


def test_only_processed_files_count(spark):
    rows = [("landing/f/202401-tripdata_processed.csv", 1, "a", "2024-01-01 08:00:00", "A"),
            ("landing/f/202401-tripdata_raw.csv", 1, "b", "2024-01-01 08:00:00", "A"),
            ("landing/f/202401-tripdata_processed.csv.tmp", 1, "c", "2024-01-01 08:00:00", "A"),
            ("landing/f/202401-tripdata_PROCESSED.csv", 1, "d", "2024-01-01 08:00:00", "A")]
    assert [r["ride_id"] for r in cleaning.clean_trips(raw_lines(spark, rows)).collect()] == ["a"]


def test_duplicate_report_counts_lines_and_files(spark):
    rows = [("x/a_processed.csv", 1, "R1", "t", "A"), ("x/a_processed.csv", 1, "R1", "t", "A"),
            ("x/a_processed.csv", 2, "R1", "t", "A"), ("x/b_processed.csv", 9, "R1", "t", "A"),
            ("x/b_processed.csv", 1, "R2", "t", "A"), ("x/b_processed.csv", 1, "R2", "t", "A")]
    got = [tuple(r) for r in cleaning.duplicate_trips(raw_lines(spark, rows)).collect()]
    assert got == [("R1", 3, 2)]


def test_text_after_a_time_makes_it_invalid(spark):
    texts = ["2024-01-01 08:15:00", "2024-01-01 08:15:00\n", "2024-01-01 08:15:00\r", "2024-01-01 08:15:00.5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select(parse_wall_clock(F.col("raw"))).collect()
    assert [r[0] is not None for r in rows] == [True, False, False, False]
