"""Properties checked on generated inputs: the per-file cap against a brute force, and results that
do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandcast.columns import TRIP_LINE_SCHEMA
from demandcast.operators import cleaning, counting, features
from demandcast.operators.lines import cap_per_file, matching_lines
from tests.helpers import as_multiset

FILES = ["x/a_processed.csv", "x/b_processed.csv", "x/c_raw.csv"]

line_sets = st.lists(
    st.tuples(st.sampled_from(FILES), st.integers(min_value=-3, max_value=60)), min_size=0, max_size=80
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=line_sets, n=st.integers(min_value=1, max_value=12), copies=st.integers(min_value=1, max_value=2))
def test_cap_matches_brute_force(spark, lines, n, copies):
    rows = [(f, r, f"{f}:{r}", "t", "S") for f, r in lines] * copies
    raw = spark.createDataFrame(rows, TRIP_LINE_SCHEMA)
    got = sorted((r[0], r[1]) for r in cap_per_file(matching_lines(raw), n).select("source_file", "file_row").collect())
    expected = [(name, r) for name in FILES[:2] for r in sorted({r for f, r in lines if f == name})[:n]]
    assert got == sorted(expected)


def test_features_do_not_depend_on_partitioning(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for s, station in enumerate(["A", "B", "5871.10"]):
        for h in range(0, 200, 1 + s):
            stamp = (start + dt.timedelta(hours=h, minutes=s)).strftime("%Y-%m-%d %H:%M:%S")
            rows += [("x/a_processed.csv", len(rows) + 1, f"r{len(rows)}", stamp, station)] * (1 + (h % 3 == 0))
    raw = spark.createDataFrame(rows, TRIP_LINE_SCHEMA)
    results = []
    for parts in (1, 3, 17):
        hourly = counting.hourly_counts_from_lines(matching_lines(raw.repartition(parts)))
        results.append(as_multiset(features.feature_table(hourly).collect()))
    assert results[0] == results[1] == results[2] and sum(results[0].values()) > 0
    clean = cleaning.clean_trips(raw)
    assert counting.hourly_counts(clean).agg({"ride_count": "sum"}).first()[0] == clean.count()
