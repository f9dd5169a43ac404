"""Jobs over the pickup calendar: hours, days, weeks and months.

Each is a single scan with a partial aggregate on a low-cardinality time
key. Times are wall-clock (``TIMESTAMP_NTZ``), so no result depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.money import money_sum
from fareflow.functions.time import hour_in_range, hour_of_day, month_of_year, positive_and_dated
from fareflow.plans._sql import money_sql

PICKUP = "tpep_pickup_datetime"


def night_trips_by_vendor(trips: DataFrame, start: int = 23, end: int = 7) -> DataFrame:
    """Pickups from ``start``:00 up to ``end``:00 (wrapping midnight) per vendor."""
    return (
        trips.where(hour_in_range(PICKUP, start, end))
        .groupBy(F.col("VendorID").alias("vendor_id"))
        .agg(F.count(F.lit(1)).alias("night_trips"))
    )


def monthly_trip_stats(trips: DataFrame) -> DataFrame:
    """Count and mean metered miles of positive-distance trips per month of
    the year (years pooled), month ascending."""
    return (
        trips.where(positive_and_dated("trip_distance", PICKUP))
        .groupBy(month_of_year(PICKUP).alias("month"))
        .agg(F.count(F.lit(1)).alias("total_trips"), F.avg("trip_distance").alias("avg_distance"))
        .orderBy("month")
    )


def hourly_vendor_trips(trips: DataFrame) -> DataFrame:
    """Trips per vendor and pickup hour."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.col("VendorID").alias("vendor_id"), hour_of_day(PICKUP).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and recorded revenue per pickup date, date ascending."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_revenue"))
        .orderBy("pickup_date")
    )


def weekday_hour_trips(trips: DataFrame) -> DataFrame:
    """Trips per day of week (1 = Monday .. 7 = Sunday) and hour of pickup."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy((F.weekday(PICKUP) + 1).alias("day_of_week"), hour_of_day(PICKUP).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def month_over_month_trips(trips: DataFrame) -> DataFrame:
    """Trips per calendar month with the change from the preceding month.

    The row before it in the monthly table counts only if it is the month
    before, so a missing month gives NULL rather than the nearest earlier one.
    """
    monthly = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("idx", F.col("year") * 12 + F.col("month"))
    )
    # One row per calendar month: a single window is small whatever the feed.
    in_order = Window.orderBy("idx")
    adjacent = F.lag("idx").over(in_order) == F.col("idx") - 1
    compared = monthly.withColumn("previous_trips", F.when(adjacent, F.lag("trips").over(in_order)))
    return compared.select(
        "year",
        "month",
        "trips",
        "previous_trips",
        (F.lit(100.0) * (F.col("trips") - F.col("previous_trips")) / F.col("previous_trips")).alias("change_pct"),
    )


NIGHT_TRIPS_BY_VENDOR_SQL = """
SELECT VendorID AS vendor_id, count(*) AS night_trips FROM yellow_trips
WHERE hour(tpep_pickup_datetime) >= 23 OR hour(tpep_pickup_datetime) < 7 GROUP BY 1
"""

MONTHLY_TRIP_STATS_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS total_trips, avg(trip_distance) AS avg_distance
FROM yellow_trips WHERE trip_distance > 0 AND tpep_pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

HOURLY_VENDOR_TRIPS_SQL = """
SELECT VendorID AS vendor_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, {money_sql('total_amount')} AS total_revenue
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WEEKDAY_HOUR_TRIPS_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

MONTH_OVER_MONTH_TRIPS_SQL = """
WITH m AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         count(*) AS trips
  FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT m.year, m.month, m.trips, p.trips AS previous_trips,
       100.0 * (m.trips - p.trips) / p.trips AS change_pct
FROM m LEFT JOIN m p ON p.year * 12 + p.month + 1 = m.year * 12 + m.month
"""
