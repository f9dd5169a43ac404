"""Models on generated trips with known structure: held-out accuracy,
recovered cluster centres and an exact seasonal profile.

All trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fareflow.plans.models import (
    fare_model,
    pickup_hotspot_clusters,
    tip_classifier,
    trip_duration_model,
    zone_demand_forecast,
)
from fareflow.functions.time import ntz_literal
from tests.rows import zone_rows

START = dt.datetime(2024, 3, 4, 0, 0, 0)


def zones(spark):
    return zone_rows(spark, [(i, "North" if i <= 5 else "South", f"Z{i}", "Core Zone") for i in range(1, 11)])


def zoned_trips(spark, n=6000):
    """Fare = 3 + 2.5 per mile + 0.4 per minute (+ small noise); card trips
    are tipped when the fare is above 20."""
    ids = spark.range(n)
    miles = (F.col("id") * 37 % 150) / 10.0 + 0.5
    minutes = (F.col("id") * 53 % 60) + 2.0
    noise = ((F.col("id") * 7919 % 101) - 50) / 1000.0
    pickup = ntz_literal(START) + F.make_dt_interval(mins=(F.col("id") * 17 % 40000).cast("int"))
    return ids.select(
        (F.col("id") % 2 + 1).cast("int").alias("VendorID"),
        pickup.alias("tpep_pickup_datetime"),
        (pickup + F.make_dt_interval(mins=minutes.cast("int"))).alias("tpep_dropoff_datetime"),
        F.lit(1).alias("passenger_count"),
        miles.alias("trip_distance"),
        (F.col("id") % 10 + 1).alias("PULocationID"),
        ((F.col("id") * 3) % 10 + 1).alias("DOLocationID"),
        F.lit(1).alias("payment_type"),
        (F.lit(3.0) + 2.5 * miles + 0.4 * minutes + noise).alias("fare_amount"),
    ).withColumn("tip_amount", F.when(F.col("fare_amount") > 20, 3.0).otherwise(0.0))


def test_fare_model_fits_held_out_trips(spark):
    row = fare_model(zoned_trips(spark), zones(spark)).first()
    assert row.test_rows > 500 and row.r2 > 0.99 and row.rmse < 0.5


def test_tip_classifier_beats_majority(spark):
    row = tip_classifier(zoned_trips(spark), zones(spark)).first()
    assert row.accuracy > row.majority_accuracy and row.accuracy > 0.9
    assert row.tipped_recall > 0.9 and row.untipped_recall > 0.9


def test_trip_duration_model_learns_distance(spark):
    ids = spark.range(4000)
    lon1 = F.lit(-74.0) + (F.col("id") % 97) / 1000.0
    lat1 = F.lit(40.7) + (F.col("id") % 89) / 1000.0
    lon2 = lon1 + (F.col("id") % 13) / 200.0
    lat2 = lat1 + (F.col("id") % 11) / 200.0
    pickup = ntz_literal(START) + F.make_dt_interval(mins=(F.col("id") % 5000).cast("int"))
    km = 111.0 * F.sqrt(F.pow((lon2 - lon1) * 0.76, 2) + F.pow(lat2 - lat1, 2))
    gps = ids.select(
        F.lit(1).alias("VendorID"),
        pickup.alias("tpep_pickup_datetime"),
        (pickup + F.make_dt_interval(secs=(km * 180 + 60).cast("decimal(18,6)"))).alias("tpep_dropoff_datetime"),
        lon1.alias("pickup_longitude"),
        lat1.alias("pickup_latitude"),
        lon2.alias("dropoff_longitude"),
        lat2.alias("dropoff_latitude"),
    )
    row = trip_duration_model(gps).first()
    assert row.r2 > 0.9


def test_clusters_recover_planted_centres(spark):
    centres = [(-73.99, 40.75), (-73.78, 40.64), (-73.87, 40.77)]
    pts = spark.range(3000).select(
        F.element_at(F.array(*[F.lit(c[0]) for c in centres]), (F.col("id") % 3 + 1).cast("int")).alias("cx"),
        F.element_at(F.array(*[F.lit(c[1]) for c in centres]), (F.col("id") % 3 + 1).cast("int")).alias("cy"),
        (((F.col("id") * 7919) % 201) - 100) / 20000.0 * 1.0,
    ).toDF("cx", "cy", "jitter")
    gps = pts.select(
        (F.col("cx") + F.col("jitter")).alias("pickup_longitude"), (F.col("cy") - F.col("jitter")).alias("pickup_latitude")
    )
    found = pickup_hotspot_clusters(gps, k=3).collect()
    assert sorted(r.pickups for r in found) == [1000, 1000, 1000]
    for cx, cy in centres:
        assert any(math.hypot(r.center_longitude - cx, r.center_latitude - cy) < 0.01 for r in found)


def test_forecast_repeats_the_weekly_profile(spark):
    # Two pickups every hour in zone 1 (North) and one every hour in zone 6
    # (South), for six weeks ending 2024-04-14 23:30.
    hours = 6 * 7 * 24
    base = spark.range(hours).select(
        (ntz_literal(dt.datetime(2024, 3, 4, 0, 30)) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("t")
    )
    trips = base.select(F.col("t").alias("tpep_pickup_datetime"), F.lit(1).cast("bigint").alias("PULocationID"))
    trips = trips.unionByName(trips).unionByName(base.select(F.col("t").alias("tpep_pickup_datetime"), F.lit(6).cast("bigint").alias("PULocationID")))
    got = zone_demand_forecast(trips, zones(spark), horizon_days=7).collect()
    assert len(got) == 2 * 168
    assert {round(r.expected_pickups, 9) for r in got if r.borough == "North"} == {2.0}
    assert {round(r.expected_pickups, 9) for r in got if r.borough == "South"} == {1.0}
    assert max(r.last_week_error for r in got) < 1e-9
    assert min(r.forecast_hour for r in got) == dt.datetime(2024, 4, 15, 0, 0)
