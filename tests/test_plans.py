"""Physical plans: pruned scans, pushed filters, no Python in the hot path, bounded shuffles."""

import re

from demandcast.plans import features, modeling
from demandcast.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(features.hourly_counts(spark, sf001))
    assert "ReadSchema: struct<source_file:string,file_row:bigint,ride_id:string,started_at:string,start_station_id:string>" in plan \
        or "ReadSchema: struct<source_file:string,file_row:bigint,started_at:string,start_station_id:string>" in plan
    assert "rideable_type" not in plan and "end_lat" not in plan


def test_station_filter_reaches_the_scan(spark, sf001):
    runs = read_table(spark, sf001, "runs").where("experiment_id = 1").select("run_uuid")
    assert "PushedFilters: [IsNotNull(experiment_id), EqualTo(experiment_id,1)]" in _plan(runs)


def test_feature_window_needs_one_shuffle_after_counting(spark, sf001):
    hourly = features.hourly_counts(spark, sf001)
    plan = re.sub(r"#\d+L?", "", _plan(features.features.feature_table(hourly)))
    assert plan.count("Exchange hashpartitioning(start_station_id, 8)") == 1
    assert plan.count("Exchange ") == 3  # lines by key to remove repeats, partial counts by hour, station series
    assert plan.count("Sort [start_station_id ASC NULLS FIRST, datetime ASC NULLS FIRST]") == 1


def test_hours_are_partly_counted_before_their_rows_meet(spark, sf001):
    plan = re.sub(r"#\d+L?", "", _plan(features.hourly_counts(spark, sf001)))
    by_hour = next(line for line in plan.splitlines() if "Exchange hashpartitioning(start_station_id" in line)
    below = plan[plan.index(by_hour) + len(by_hour):]
    assert "partial_count(1)" in below[:below.index("Exchange ")] and "Exchange hashpartitioning(source_file, file_row" in below


def test_split_ranks_inside_hours_not_globally(spark, sf001):
    from demandcast.operators.split import time_split
    plan = _plan(time_split(features.feature_table(spark, sf001)))
    assert "Exchange SinglePartition" in plan  # only the per-hour count table is ordered as a whole
    assert "hashpartitioning(datetime" in plan


def test_modeling_module_keeps_inputs_explicit():
    assert len(modeling.MODEL_INPUTS) == 35 and "month" not in modeling.MODEL_INPUTS
