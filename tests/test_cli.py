"""The command line writes each report in its kept form."""

from __future__ import annotations

import glob
import os

import pytest

from fareflow.cli import available, run


def test_lists_every_job():
    names = available()
    assert {"intra_borough_trips", "stream_night_trips", "zone_flow_pagerank", "fare_model"} <= set(names)


def test_run_writes_kept_forms(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    run(spark, "hourly_pickup_centroid", data, os.path.join(scratch, "a"))
    assert len(glob.glob(os.path.join(scratch, "a", "part-*.csv"))) == 1
    with pytest.raises(Exception):
        run(spark, "hourly_pickup_centroid", data, os.path.join(scratch, "a"))
    run(spark, "longest_trip_report_lines", data, os.path.join(scratch, "b"))
    assert spark.read.text(os.path.join(scratch, "b")).count() >= 1
    run(spark, "gps_lines_to_parquet", data, os.path.join(scratch, "c"))
    assert spark.read.parquet(os.path.join(scratch, "c", "table")).count() > 0
    assert spark.read.parquet(os.path.join(scratch, "c", "quarantine")).columns == ["line", "reason"]
