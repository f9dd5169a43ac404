"""Loaded tables: what they hold after reruns, repeats and corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareflow import cli
from fareflow.plans import fleet, warehouse
from fareflow.plans.conversion import convert_csv_to_parquet
from fareflow.queries import intra_borough_trips
from fareflow.schemas import YELLOW_TRIP_HEADER, YELLOW_TRIP_SCHEMA, ZONE_SCHEMA
from fareflow.sources.tables import TripTables
from tests.compare import assert_same_rows

# Made-up lines: a trip, its repeat, one with -0.0 for 0.0, a trip without pickup time, a cut line.
TRIP = "2,2024-02-29T23:50:00.000,2024-03-01T00:10:00.000,1,2.5,1,N,1,999,1,10,0,0.5,2,0,1,13.5,0,0"
LINES = [YELLOW_TRIP_HEADER, "", TRIP, TRIP, TRIP.replace(",0.5,2,0,", ",0.5,2,-0.0,"), TRIP.replace("2024-02-29T23:50:00.000", ""), "2,2024", YELLOW_TRIP_HEADER]


def test_warehouse_counts_add_up_and_a_rerun_replaces(spark, data_root, scratch):
    lines = spark.createDataFrame([(x,) for x in LINES], "value string")
    zones = TripTables(spark, f"{data_root}/sf0.001").taxi_zones()
    for _ in range(2):
        counts = warehouse.load_trip_warehouse(lines, zones, scratch)
        assert counts == {"read": 8, "skipped": 3, "quarantined": 1, "repeated": 2, "loaded": 2}
        rows = {r.pickup_month: r for r in warehouse.read_trip_warehouse(spark, scratch).collect()}
        assert set(rows) == {dt.date(2024, 2, 1), None}
        assert rows[None].pickup_zone is not None and rows[None].dropoff_zone is None
        assert [tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [("2,2024", "short")]


def test_empty_feed_loads_an_empty_table(spark, data_root, scratch):
    lines = spark.createDataFrame([], "value string")
    zones = TripTables(spark, f"{data_root}/sf0.001").taxi_zones()
    assert set(warehouse.load_trip_warehouse(lines, zones, scratch).values()) == {0}
    assert warehouse.read_trip_warehouse(spark, scratch).count() == 0


def test_deliveries_apply_in_any_order_and_twice(spark, data_root, scratch):
    messages = TripTables(spark, f"{data_root}/sf0.001").trip_messages()
    table, compact = f"{scratch}/records", f"{scratch}/compact"
    half = messages.agg(F.expr("percentile_approx(delivery, 0.5)")).first()[0]
    late, early = messages.where(F.col("delivery") > half), messages.where(F.col("delivery") <= half)
    for part in (late, early, late):
        warehouse.apply_messages(part, table)
    assert_same_rows(warehouse.current_records(spark, table), f"{data_root}/sf0.001", warehouse.CURRENT_TRIP_RECORDS_SQL)
    warehouse.compact_records(spark, table, compact)
    warehouse.apply_messages(early, compact)
    assert_same_rows(warehouse.current_records(spark, compact), f"{data_root}/sf0.001", warehouse.CURRENT_TRIP_RECORDS_SQL)


def trips(spark, *rows):
    """Trips of (pickup, dropoff, from, to), all other columns NULL."""
    blank = dict.fromkeys(YELLOW_TRIP_SCHEMA.names)
    named = [blank | dict(zip(("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"), r)) for r in rows]
    return spark.createDataFrame([tuple(r.values()) for r in named], YELLOW_TRIP_SCHEMA)


def test_neighbours_across_the_hour_share(spark):
    at = lambda h, m, s=0: dt.datetime(2024, 3, 10, h, m, s)
    end = at(5, 0)
    df = trips(spark, (at(1, 57), end, 1, 2), (at(2, 2), end, 1, 2), (at(2, 7, 1), end, 1, 2), (at(2, 2), end, 2, 1), (at(2, 2), end, 2, 1))
    zones = spark.createDataFrame([(1, "A", "a", None), (2, "B", "b", None)], "LocationID long, Borough string, Zone string, service_zone string")
    got = {r.borough: (r.trips, r.shareable_trips) for r in fleet.shareable_trips(df, zones).collect()}
    assert got == {"A": (3, 2), "B": (1, 0)}


def test_a_trip_is_underway_from_pickup_to_before_dropoff(spark):
    at = lambda d, h, m: dt.datetime(2024, 12, d, h, m)
    df = trips(spark, (at(30, 23, 45), at(31, 0, 15), 1, 1), (at(31, 1, 1), at(31, 1, 14), 1, 1), (at(31, 2, 0), at(31, 2, 0), 1, 1))
    assert {r.moment: r.trips_underway for r in fleet.taxis_underway(df).collect()} == {at(30, 23, 45): 1, at(31, 0, 0): 1}


def test_jobs_read_csv_files(spark, data_root, scratch):
    tables = TripTables(spark, f"{data_root}/sf0.001")
    for name in ("yellow_trips", "taxi_zones"):
        tables.table(name).write.options(header=True, escape='"').csv(f"{scratch}/{name}.csv")
    for job in ("intra_borough_trips", "night_trips_by_vendor_csv"):
        cli.run(spark, job, scratch, f"{scratch}/{job}", "csv")
    expected = [(r.borough, str(r.total_trips)) for r in intra_borough_trips(spark, tables).collect()]
    assert [tuple(r) for r in spark.read.option("header", True).csv(f"{scratch}/intra_borough_trips").collect()] == expected
    assert spark.read.parquet(f"{scratch}/night_trips_by_vendor_csv").count() > 0


def test_csv_conversion_keeps_texts_exactly(spark, scratch):
    texts = ["a, b", 'say "x"', '"', "back\\slash", "\\", " both ends ", "", "Ångström", None]
    rows = [(i, t, t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ZONE_SCHEMA)
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/zones.csv")
    for _ in range(2):
        convert_csv_to_parquet(spark, {"zones": (f"{scratch}/zones.csv", ZONE_SCHEMA)}, scratch)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/zones.parquet").collect()) == rows
