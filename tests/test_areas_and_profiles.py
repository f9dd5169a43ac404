"""Dense areas, route profiles and demand shifts against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fareflow import queries as q
from fareflow.functions.time import ntz_literal
from fareflow.functions.udfs import haversine_km_udf
from fareflow.operators.periods import main_period
from fareflow.plans.areas import dense_pickup_areas
from fareflow.plans.profiles import add_trips, period_profile, rolling_route_profile
from fareflow.plans.shifts import zone_demand_shifts
from tests.rows import yellow_rows


def test_distance_function_with_nulls(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (None, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, None)], "a double, b double, c double, d double")
    got = [r[0] for r in rows.select(haversine_km_udf("a", "b", "c", "d")).collect()]
    assert got[1:] == [None, None] and math.isclose(got[0], 6371 * math.pi / 2)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_dense_areas_match_brute_force(spark, data_root, table_set):
    trips = spark.read.parquet(os.path.join(data_root, table_set, "gps_trips.parquet"))
    points = [
        (r[0], r[1]) for r in trips.select("pickup_latitude", "pickup_longitude").collect()
        if r[0] and r[1] and -90 <= r[0] <= 90 and -180 <= r[1] <= 180
    ]
    cell = lambda p: (math.floor(p[0] * 1000), math.floor(p[1] * 1000))
    counts = Counter(map(cell, points))
    around = lambda c: [(c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    dense = {c for c in counts if 1000 * sum(counts[n] for n in around(c)) >= len(points)}
    area = {c: c for c in dense}
    changed = True
    while changed:
        changed = False
        for c in dense:
            least = min(area[n] for n in around(c) if n in dense)
            if least < area[c]:
                area[c], changed = least, True
    expected = defaultdict(lambda: [0, 0])
    for c in dense:
        expected[area[c]][0] += 1
        expected[area[c]][1] += counts[c]
    got = dense_pickup_areas(trips).collect()
    assert {(r.cell_lat, r.cell_lon): [r.cells, r.pickups] for r in got} == dict(expected)
    for r in got:
        own = [p for p in points if area.get(cell(p)) == (r.cell_lat, r.cell_lon)]
        (s, w), (n, e) = map(min, zip(*own)), map(max, zip(*own))
        a = math.sin(math.radians(n - s) / 2) ** 2 + math.cos(math.radians(s)) * math.cos(math.radians(n)) * math.sin(math.radians(e - w) / 2) ** 2
        assert math.isclose(r.extent_km, 2 * 6371 * math.asin(math.sqrt(a)), rel_tol=1e-9, abs_tol=1e-9)
    assert dense_pickup_areas(trips.limit(0)).count() == 0


def _profile(rows):
    routes = {(r.PULocationID, r.DOLocationID) for r in rows if r.PULocationID is not None and r.DOLocationID is not None}
    return len(rows), len(routes), sorted(r.trip_distance for r in rows if r.trip_distance is not None)


def _close(got, rows):
    n, routes, distances = _profile(rows)
    assert got.trips == n and abs(got.distinct_routes - routes) <= 0.05 * routes
    low, high = distances.index(got.median_distance) + 1, len(distances) - distances[::-1].index(got.median_distance)
    middle, slack = math.ceil(len(distances) / 2), 0.01 * len(distances)
    assert low - slack <= middle <= high + slack


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_rolling_profile_within_bounds(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    rows = [r for r in spark.read.parquet(f"{folder}/yellow_trips.parquet").collect() if r.tpep_pickup_datetime]
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.tpep_pickup_datetime.date()].append(r)
    got = q.rolling_route_profile(spark, folder).collect()
    assert sorted(r.pickup_date for r in got) == sorted(by_day)
    for r in got[::7]:
        _close(r, [x for back in range(28) for x in by_day.get(r.pickup_date - dt.timedelta(days=back), [])])


def test_profile_of_any_period_after_more_trips(spark, data_root, scratch):
    trips = spark.read.parquet(os.path.join(data_root, "sf0.001", "yellow_trips.parquet"))
    later = F.col("tpep_pickup_datetime") >= ntz_literal(dt.datetime(2024, 5, 10, 12))
    add_trips(trips.where(~later), f"{scratch}/days")
    add_trips(trips.where(later), f"{scratch}/days")
    first, last = dt.date(2024, 3, 5), dt.date(2024, 7, 1)
    inside = [r for r in trips.collect() if r.tpep_pickup_datetime and first <= r.tpep_pickup_datetime.date() <= last]
    _close(period_profile(spark, f"{scratch}/days", first, last).first(), inside)
    assert period_profile(spark, f"{scratch}/days", dt.date(1990, 1, 1), dt.date(1990, 2, 1)).count() == 0
    assert rolling_route_profile(spark, f"{scratch}/days").count() > 300


def _daily(spark, zone, start, days, per_day):
    """Made-up trips: ``per_day`` pickups a day, an expression over ``day``."""
    rows = spark.range(days).select(F.col("id").alias("day")).withColumn("n", F.explode(F.sequence(F.lit(1), F.expr(per_day).cast("int"))))
    at = ntz_literal(start) + F.make_dt_interval(days=F.col("day").cast("int"), mins=F.col("n"))
    return rows.select(F.lit(zone).cast("long").alias("PULocationID"), at.alias("tpep_pickup_datetime"))


def test_planted_shift_is_found(spark):
    """Zone 1 doubles on day 100, zone 2 only has busy weekends, zone 3 stops."""
    start = dt.datetime(2024, 1, 1)
    trips = _daily(spark, 1, start, 240, "20 + (day * 7 % 5) + if(day >= 100, 22, 0)").union(
        _daily(spark, 2, start, 240, "20 + if(day % 7 >= 5, 15, 0)")).union(_daily(spark, 3, start, 150, "12 + day % 3"))
    got = zone_demand_shifts(trips).collect()
    assert sorted(r.location_id for r in got) == [1, 2, 3]
    assert {(r.location_id, r.shift_date) for r in got if r.shifted} == {(1, dt.date(2024, 4, 10)), (3, dt.date(2024, 5, 30))}
    assert next(r for r in got if r.location_id == 3).trips_after == 0
    assert zone_demand_shifts(trips.limit(0)).count() == 0


def test_stray_dates_are_left_aside(spark):
    """A full year and half of the next one are one period."""
    real = _daily(spark, 1, dt.datetime(2023, 1, 1), 365 + 182, "12")
    stray = yellow_rows(spark, [{"tpep_pickup_datetime": dt.datetime(y, 7, 3)} for y in (2002, 2008, 2025)]).select(*real.columns)
    first, last = main_period(real.union(stray), "tpep_pickup_datetime")
    assert (first.date(), last.date()) == (dt.date(2023, 1, 1), dt.date(2024, 6, 30))
    assert main_period(real.limit(0), "tpep_pickup_datetime") is None
