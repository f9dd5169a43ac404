"""Streaming jobs: restart without loss or double counting, session gaps,
exactly-once line ingestion."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fareflow.plans.calendar import night_trips_by_vendor
from fareflow.schemas import GPS_TRIP_HEADER
from fareflow.sources.csv_lines import GPS_LINES
from fareflow.sources.tables import TripTables
from fareflow.streaming import ingest, jobs, runner
from fareflow.streaming.sources import line_stream, yellow_trip_stream
from tests.rows import yellow_rows


def land(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one write each, in order."""
    ordered = df.withColumn("__pos", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("__pos", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        chunk = ordered
        if edges[i] is not None:
            chunk = chunk.where(F.col("__pos") > edges[i])
        if edges[i + 1] is not None:
            chunk = chunk.where(F.col("__pos") <= edges[i + 1])
        chunk.drop("__pos").coalesce(1).write.mode("append").parquet(folder)


def _null_first(row):
    return (row[0] is not None, row[0] or 0)


def test_running_count_resumes_after_stop(spark, data_root, scratch):
    trips = TripTables(spark, os.path.join(data_root, "sf0.001")).yellow_trips()
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("landing", "ckpt", "out"))
    first, second = trips.randomSplit([0.5, 0.5], seed=3)
    land(first, landing, 2)
    q = runner.run_complete(jobs.night_trips(yellow_trip_stream(spark, landing, 1)), ckpt, out)
    q.awaitTermination()
    land(second, landing, 2)
    q = runner.run_complete(jobs.night_trips(yellow_trip_stream(spark, landing, 1)), ckpt, out)
    q.awaitTermination()
    got = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=_null_first)
    want = sorted((tuple(r) for r in night_trips_by_vendor(trips).collect()), key=_null_first)
    assert got == want


def test_dedup_stream_emits_each_row_once_across_restarts(spark, scratch):
    rows = yellow_rows(spark, [dict(VendorID=1), dict(VendorID=2), dict(VendorID=None)])
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("landing", "ckpt", "out"))
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(landing)
        runner.run_append(jobs.distinct_trips(yellow_trip_stream(spark, landing, 1)), ckpt, out).awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_sessions_split_at_exactly_thirty_minutes(spark, scratch):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    # Gaps: 29:59 (same session), exactly 30:00 (new session), 29:59 (same).
    times = [base, base + dt.timedelta(minutes=29, seconds=59), base + dt.timedelta(minutes=59, seconds=59), base + dt.timedelta(minutes=89, seconds=58)]
    rows = yellow_rows(spark, [dict(tpep_pickup_datetime=t, PULocationID=5) for t in times])
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("landing", "ckpt", "out"))
    rows.coalesce(1).write.parquet(landing)
    runner.run_complete(jobs.zone_sessions(yellow_trip_stream(spark, landing)), ckpt, out, transform=jobs.session_rows).awaitTermination()
    got = sorted((r.session_start, r.session_end, r.pickups) for r in spark.read.parquet(out).collect())
    assert got == [
        (base, times[1] + dt.timedelta(minutes=30), 2),
        (times[2], times[3] + dt.timedelta(minutes=30), 2),
    ]


def test_line_ingest_is_exactly_once_on_restart(spark, scratch):
    good = "2,2015-01-01 06:41:49,2015-01-01 06:55:14,1,4.36,-73.896484,40.720635,1,N,-73.953771,40.738513,1,23.29,1,0.5,3.2,0,0.3,28.29"
    batch = spark.createDataFrame([(v,) for v in (GPS_TRIP_HEADER, good, good.replace("06:41:49", "25:61:00"), "")], "value string")
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    table, quarantine = os.path.join(scratch, "trips"), os.path.join(scratch, "quarantine")
    handler = ingest.line_ingest_handler(GPS_LINES, table, quarantine)
    for _ in range(2):
        batch.coalesce(1).write.mode("append").parquet(landing)
        runner.run_batches(line_stream(spark, landing, 1), ckpt, handler).awaitTermination()
    # Replaying a batch id (as after a crash) replaces that batch's output.
    handler(batch, 0)
    assert ingest.read_ingested(spark, table, GPS_LINES).count() == 2
    assert spark.read.parquet(quarantine).count() == 2


def test_update_log_resumes_after_stop(spark, data_root, scratch):
    trips = TripTables(spark, os.path.join(data_root, "odd")).yellow_trips()
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("landing", "ckpt", "out"))
    first, second = trips.randomSplit([0.5, 0.5], seed=5)
    for part in (first, second):
        land(part, landing, 2)
        runner.run_updates(jobs.night_trips(yellow_trip_stream(spark, landing, 1)), ckpt, out).awaitTermination()
    got = sorted((tuple(r) for r in runner.read_latest(spark, out, ["vendor_id"]).collect()), key=_null_first)
    want = sorted((tuple(r) for r in night_trips_by_vendor(trips).collect()), key=_null_first)
    assert got == want


def test_bounded_dedup_forgets_repeats_beyond_the_limit(spark, scratch):
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    early = yellow_rows(spark, [dict(tpep_pickup_datetime=base)])
    later = yellow_rows(spark, [dict(tpep_pickup_datetime=base + dt.timedelta(days=10)), dict(tpep_pickup_datetime=base + dt.timedelta(hours=1))])
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("landing", "ckpt", "out"))
    for part in (early, early, later):
        part.coalesce(1).write.mode("append").parquet(landing)
    runner.run_append(jobs.distinct_trips(yellow_trip_stream(spark, landing, 1), late_limit="1 hour"), ckpt, out).awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_bounded_windows_match_exact_windows_without_late_rows(spark, data_root, scratch):
    trips = TripTables(spark, os.path.join(data_root, "sf0.001")).yellow_trips()
    in_order = trips.where(F.year("tpep_pickup_datetime") == 2024).orderBy("tpep_pickup_datetime")
    landing = os.path.join(scratch, "landing")
    in_order.coalesce(1).write.parquet(landing)
    outs = {}
    for label, limit in (("exact", None), ("bounded", "1000 days")):
        ckpt, out = os.path.join(scratch, f"ckpt_{label}"), os.path.join(scratch, f"out_{label}")
        runner.run_updates(jobs.hourly_zone_pickups(yellow_trip_stream(spark, landing), late_limit=limit), ckpt, out).awaitTermination()
        outs[label] = sorted(tuple(r) for r in runner.read_latest(spark, out, ["window_start", "location_id"]).where("location_id is not null").collect())
    assert outs["exact"] == outs["bounded"] and outs["exact"]
