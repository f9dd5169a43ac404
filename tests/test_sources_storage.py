"""Scans, raw lines dealt to tasks and the checkpoint folder."""

from __future__ import annotations

import os

from fareflow.sources.files import csv_scan_typed, parquet_scan, text_scan
from fareflow.sources.tables import TripTables
from fareflow.storage import checkpoint_root, cut_lineage, run_folder


def test_scans(spark, data_root, scratch):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    zones = parquet_scan(spark, t.path("taxi_zones"), ["LocationID", "Borough"])
    assert zones.columns == ["LocationID", "Borough"]
    out = os.path.join(scratch, "zones_csv")
    zones.write.option("header", True).csv(out)
    inferred = csv_scan_typed(spark, out)
    assert dict(inferred.dtypes)["LocationID"] in ("int", "bigint")
    assert inferred.count() == zones.count()
    assert text_scan(spark, out).count() == zones.count() + len([f for f in os.listdir(out) if f.endswith(".csv")])


def test_raw_lines_are_dealt_only_on_request(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    as_scanned, dealt = TripTables(spark, folder), TripTables(spark, folder, line_partitions=5)
    assert "Exchange" not in as_scanned.gps_trip_lines()._jdf.queryExecution().executedPlan().toString()
    assert dealt.gps_trip_lines().rdd.getNumPartitions() == 5
    assert sorted(dealt.gps_trip_lines().collect()) == sorted(as_scanned.gps_trip_lines().collect())


def test_checkpoint_folder_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root)
    cut = cut_lineage(spark.range(10).selectExpr("id * 2 AS x"))
    assert sorted(r.x for r in cut.collect()) == list(range(0, 20, 2))
