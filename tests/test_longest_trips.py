"""The three longest-trip jobs on planted trips, where they must disagree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareflow.functions.udfs import haversine_km_udf
from fareflow.plans.gps import longest_trip_ranked, longest_trip_report_lines, longest_trip_ties, longest_trip_ties_udf, longest_trip_validated
from tests.rows import gps_rows

START = dt.datetime(2015, 1, 15, 12, 0, 0)

# (vendor, minutes, dropoff latitude); every trip starts at (-74, 40.5) and
# ends at longitude -74.
PLANTED = [
    (1, 20, 40.90),
    (1, 30, 40.90),
    (1, 10, 40.91),
    (1, 5, 40.92),
    (2, 1200, 40.93),
    (2, 25, 40.89),
    (3, 40, 41.10),
]


def planted(spark):
    return gps_rows(
        spark,
        [
            dict(
                VendorID=v, tpep_pickup_datetime=START, tpep_dropoff_datetime=START + dt.timedelta(minutes=m),
                pickup_longitude=-74.0, pickup_latitude=40.5, dropoff_longitude=-74.0, dropoff_latitude=lat,
            )
            for v, m, lat in PLANTED
        ],
    )


def as_lines(spark, df):
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(",", *cols).alias("value"))


def test_ties_keep_every_trip_at_the_maximum(spark):
    got = sorted((r.vendor_id, round(r.max_distance_km, 3), r.duration_min) for r in longest_trip_ties(planted(spark)).collect())
    assert got == [(1, 44.478, 20.0), (1, 44.478, 30.0), (2, 47.814, 1200.0)]


def test_distance_udf_gives_the_same_trips(spark, data_root):
    """On planted trips and on whole tables, rows without coordinates included."""
    unlocated = planted(spark).withColumn("dropoff_latitude", F.lit(None).cast("double"))
    for trips in (planted(spark).union(unlocated), *[spark.read.parquet(f"{data_root}/{d}/gps_trips.parquet") for d in ("sf0.001", "odd")]):
        rows = lambda job: sorted(((r.vendor_id, round(r.max_distance_km, 9), r.duration_min) for r in job(trips).collect()), key=str)
        assert rows(longest_trip_ties_udf) == rows(longest_trip_ties) != []
    km = unlocated.select(haversine_km_udf("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude").alias("km"))
    assert km.where("km is null").count() == len(PLANTED)


def test_ranked_picks_one_per_vendor_with_duration_limits(spark):
    got = [(r.vendor_id, round(r.max_distance_km, 4), r.duration_min) for r in longest_trip_ranked(planted(spark)).collect()]
    assert got == [(1, 46.7019, 5.0), (2, 43.366, 25.0)]


def test_validated_masks_rejected_trips(spark):
    lines = as_lines(spark, planted(spark))
    got = sorted((r.vendor_id, round(r.max_distance_km, 4), r.duration_min) for r in longest_trip_validated(lines).collect())
    assert got == [(1, 45.5899, 10.0), (2, 47.8138, 1200.0), (3, 0.0, 0.0)]
    text = sorted(r.line for r in longest_trip_report_lines(lines).collect())
    assert text == ["1,45.59,10.0", "2,47.81,1200.0", "3,0.00,0.0"]


def test_validated_survives_short_and_empty_fields(spark):
    lines = spark.createDataFrame([("1,2015-01-01 00:00:00",), ("",), ("1,2015-01-01 00:00:00,2015-01-01 00:20:00,1,1,,40.7,1,N,-73.9,40.8",)], "value string")
    assert longest_trip_validated(lines).collect() == []


def test_report_line_rounds_half_away_from_zero(spark):
    from fareflow.plans.gps import report_line

    df = spark.createDataFrame(
        [(2, 47.8138, 1200.0), (1, 2.675, 10.05), (None, 0.125, 0.25), (7, 1.004999, 99.94)],
        "vendor_id int, max_distance_km double, duration_min double",
    )
    assert [r.line for r in df.select(report_line().alias("line")).collect()] == [
        "2,47.81,1200.0",
        "1,2.68,10.1",
        ",0.13,0.3",
        "7,1.00,99.9",
    ]
