"""Physical plans: broadcast joins, pruned scans, no Python in the hot path,
per-task trimming before shuffles."""

from __future__ import annotations

import os

from fareflow import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_joins_broadcast_and_scans_are_pruned(spark, data_root):
    p = plan(q.intra_borough_trips(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "ReadSchema: struct<PULocationID:bigint,DOLocationID:bigint>" in p


def test_no_python_evaluation_outside_the_udf_job(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("hourly_pickup_centroid", "longest_trip_ranked", "gps_line_triage", "borough_revenue"):
        p = plan(getattr(q, name)(spark, d))
        assert "EvalPython" not in p, name
    assert "ArrowEvalPython" in plan(q.hourly_pickup_centroid_udf(spark, d))


def test_group_maxima_trim_before_the_shuffle(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("longest_trip_ties", "longest_zoned_trips_per_vendor"):
        p = plan(getattr(q, name)(spark, d))
        limit = p.index("Partial")
        assert "WindowGroupLimit" in p[p.rindex("\n", 0, limit) : limit], name
        assert p.index("Exchange hashpartitioning") < limit, name
    ranked = plan(q.longest_trip_ranked(spark, d))
    assert "partial_max" in ranked


def test_filters_reach_the_scan(spark, data_root):
    p = plan(q.monthly_trip_stats(spark, os.path.join(data_root, "sf0.001")))
    pushed = p.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThan(trip_distance,0.0)" in pushed and "IsNotNull(tpep_pickup_datetime)" in pushed
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in p
