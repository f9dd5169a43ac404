"""Writers: single-file reports, reruns, conversions and quarantines."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from fareflow.plans.centroids import centroid_text_line, hourly_pickup_centroid_text
from fareflow.plans.conversion import convert_csv_to_parquet, write_lines_as_parquet
from fareflow.plans.quality import deduplicate_trips, write_deduplicated_trips, write_trip_quarantine
from fareflow.plans.zones import intra_borough_trips
from fareflow.schemas import GPS_TRIP_SCHEMA, YELLOW_TRIP_HEADER
from fareflow.sources.csv_lines import YELLOW_LINES
from fareflow.sources.files import csv_scan_strings, csv_scan_typed, csv_sink, text_sink
from fareflow.sources.tables import TripTables
from tests.rows import yellow_rows


def part_files(path, ext):
    return glob.glob(os.path.join(path, f"part-*{ext}"))


def test_report_csv_is_one_headed_file_and_refuses_to_overwrite(spark, data_root, scratch):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    out = os.path.join(scratch, "intra")
    result = intra_borough_trips(t.yellow_trips(), t.taxi_zones())
    csv_sink(result, out, mode="errorifexists")
    assert len(part_files(out, ".csv")) == 1
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["borough", "total_trips"]
    assert [r.borough for r in back.collect()] == [r.borough for r in result.collect()]
    with pytest.raises(Exception):
        csv_sink(result, out, mode="errorifexists")
    csv_sink(result.limit(1), out, mode="overwrite")
    assert spark.read.option("header", True).csv(out).count() == 1


def test_text_report_one_line_per_row(spark, data_root, scratch):
    lines = TripTables(spark, os.path.join(data_root, "sf0.001")).gps_trip_lines()
    result = hourly_pickup_centroid_text(lines)
    out = os.path.join(scratch, "text")
    text_sink(result, out, centroid_text_line(result))
    assert len(part_files(out, ".txt")) == 1
    assert spark.read.text(out).count() == result.count()


def test_typed_csv_round_trip_checks_the_header(spark, data_root, scratch):
    gps = TripTables(spark, os.path.join(data_root, "sf0.001")).gps_trips()
    src = os.path.join(scratch, "gps_csv")
    gps.write.option("header", True).csv(src)
    out = os.path.join(scratch, "parquet")
    convert_csv_to_parquet(spark, {"gps_trips": (src, GPS_TRIP_SCHEMA)}, out)
    back = spark.read.parquet(os.path.join(out, "gps_trips.parquet"))
    assert back.schema == GPS_TRIP_SCHEMA
    assert back.exceptAll(gps).count() == 0 and gps.exceptAll(back).count() == 0
    assert csv_scan_strings(spark, src).count() == gps.count()
    with pytest.raises(Exception):
        from fareflow.schemas import YELLOW_TRIP_SCHEMA

        csv_scan_typed(spark, src, YELLOW_TRIP_SCHEMA).collect()


def test_line_conversion_rerun_replaces_output(spark, scratch):
    good = "2,2024-01-01T08:45:20.000,2024-01-01T08:56:33.000,0,2.53,5,N,195,132,1,17.18,3.5,0.5,3.57,0,1,28.25,2.5,0"
    lines = spark.createDataFrame([(v,) for v in (YELLOW_TRIP_HEADER, good, good, "x,y")], "value string")
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    for _ in range(2):
        write_lines_as_parquet(lines, YELLOW_LINES, table, quarantine)
    assert spark.read.parquet(table).count() == 2
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [("x,y", "short")]


def test_dedup_keeps_negative_zero_and_is_idempotent(spark, scratch):
    rows = yellow_rows(spark, [dict(extra=-0.0), dict(extra=-0.0), dict(extra=0.0, VendorID=2), dict(VendorID=None), dict(VendorID=None)])
    once = deduplicate_trips(rows)
    assert once.count() == 3
    extras = sorted(str(r.extra) for r in once.collect())
    assert "-0.0" in extras
    out = os.path.join(scratch, "dedup")
    write_deduplicated_trips(rows, out)
    write_deduplicated_trips(spark.read.parquet(out), out + "2")
    assert spark.read.parquet(out + "2").count() == 3


def test_quarantine_writes_clean_and_rejected_rows(spark, data_root, scratch):
    t = TripTables(spark, os.path.join(data_root, "odd"))
    trips = t.yellow_trips()
    clean, rejected = os.path.join(scratch, "clean"), os.path.join(scratch, "rejected")
    write_trip_quarantine(trips, t.taxi_zones(), clean, rejected)
    c, r = spark.read.parquet(clean), spark.read.parquet(rejected)
    assert c.columns == trips.columns
    assert c.count() + r.count() == trips.count()
    assert r.where(F.col("reason") == "valid").count() == 0


def test_dedup_keeps_the_sign_of_zero_like_duckdb(spark, data_root):
    import math

    from tests.compare import duckdb_rows

    data = os.path.join(data_root, "sf0.01")
    trips = TripTables(spark, data).yellow_trips()
    floats = [f.name for f in trips.schema.fields if f.dataType.typeName() == "double"]
    got = deduplicate_trips(trips).select(*floats).collect()
    negative = {c: sum(1 for r in got if r[c] == 0 and math.copysign(1.0, r[c]) < 0) for c in floats}
    _, want = duckdb_rows(
        data, "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} = 0 AND signbit({c}))" for c in floats) + " FROM (SELECT DISTINCT * FROM yellow_trips)"
    )
    assert [negative[c] for c in floats] == list(want[0])
    assert sum(negative.values()) > 0
