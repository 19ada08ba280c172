from pyspark.sql import functions as F

from demandcast.operators import approx
from demandcast.plans import approximate, features


def test_approx_cutoff_within_bounds(spark, sf001):
    table = features.feature_table(spark, sf001)
    n = table.count()
    row = approximate.approx_time_split_cutoff(spark, sf001).first()
    before = table.where(F.col("datetime") < row["cutoff"]).count()
    upto = table.where(F.col("datetime") <= row["cutoff"]).count()
    assert row["rows_before"] == before
    assert before <= 0.8 * n + 0.001 * n and upto >= 0.8 * n - 0.001 * n
    assert table.where(F.col("datetime") == row["cutoff"]).count() > 0


def test_approx_quantiles_within_bounds(spark, sf001):
    hourly = features.hourly_counts(spark, sf001)
    got = {r[0]: r for r in approximate.approx_station_demand_quantiles(spark, sf001).collect()}
    for station, values in hourly.groupBy("start_station_id").agg(F.collect_list("ride_count")).collect():
        n = len(values)
        assert got[station]["active_hours"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            v = got[station][name]
            assert sum(1 for x in values if x < v) < (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
