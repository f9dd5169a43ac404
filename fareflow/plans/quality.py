"""Data-quality jobs: repeats, stray periods, impossible times, quarantine.

Trip feeds repeat rows, carry pickups from other years, record dropoffs
before pickups and reference zones the lookup does not know. These jobs
measure each fault and split a feed into clean and quarantined rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.time import duration_seconds, ntz_literal
from fareflow.operators.aggregates import category_counts
from fareflow.operators.dedup import distinct_rows, row_counts
from fareflow.operators.joins import bounded_broadcast
from fareflow.sources.files import parquet_sink

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def duplicate_trip_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per named table: total rows, distinct rows and exact repeats."""
    parts = [row_counts(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Each distinct trip row exactly once, values unchanged; idempotent."""
    return distinct_rows(trips)


def write_deduplicated_trips(trips: DataFrame, path: str) -> None:
    """Write the de-duplicated trips as Parquet; a rerun replaces the output."""
    parquet_sink(deduplicate_trips(trips), path, mode="overwrite")


def out_of_period_trips(tables: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Per table and pickup year, trips outside the year the table covers
    (NULL pickups form a NULL year)."""
    parts = []
    for name, (df, year) in tables.items():
        # Ranges of the column itself, so that the scan skips row groups inside the year.
        start, end = (ntz_literal(dt.datetime(y, 1, 1)) for y in (year, year + 1))
        stray = df.where(F.col(PICKUP).isNull() | (F.col(PICKUP) < start) | (F.col(PICKUP) >= end))
        parts.append(
            stray.groupBy(F.lit(name).alias("table_name"), F.year(PICKUP).alias("pickup_year")).agg(
                F.count(F.lit(1)).alias("trips")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_anomaly_categories() -> dict[str, Column]:
    """First-match categories of a trip's pickup-to-dropoff times."""
    missing = F.col(PICKUP).isNull() | F.col(DROPOFF).isNull()
    secs = duration_seconds(PICKUP, DROPOFF)
    reversed_ = ~missing & (secs < 0)
    zero = ~missing & (secs == 0)
    over = ~missing & (secs > 24 * 3600)
    return {"missing": missing, "reversed": reversed_, "zero": zero, "over_24h": over}


def trip_time_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, trips with missing, reversed, zero-length or over-24-hour
    times; all four categories present for every table."""
    parts = [
        category_counts(df, time_anomaly_categories(), label="category", value="trips", fixed=[("table_name", name)])
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Quarantine reasons in the order they are tested; ``valid`` is the rest.
QUARANTINE_REASONS = (
    "missing_pickup",
    "bad_time",
    "out_of_period",
    "unknown_zone",
    "bad_distance",
    "negative_charge",
    "valid",
)


def classify_trips(trips: DataFrame, zones: DataFrame, year: int = 2024, max_miles: float = 1000.0) -> DataFrame:
    """Every trip with the first quarantine reason that holds (or ``valid``).

    Zone ids are checked against the lookup with left joins on its ids
    (broadcast after the size check), so the trips are never shuffled.
    """
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias("__id")).distinct())
    pu = ids.select(F.col("__id").alias("__pu"))
    do = ids.select(F.col("__id").alias("__do"))
    t = trips.join(pu, trips["PULocationID"] == pu["__pu"], "left")
    t = t.join(do, t["DOLocationID"] == do["__do"], "left")
    secs = duration_seconds(PICKUP, DROPOFF)
    reason = (
        F.when(F.col(PICKUP).isNull(), "missing_pickup")
        .when(F.col(DROPOFF).isNull() | (secs <= 0) | (secs > 24 * 3600), "bad_time")
        .when(F.year(PICKUP) != year, "out_of_period")
        .when(F.col("__pu").isNull() | F.col("__do").isNull(), "unknown_zone")
        .when((F.col("trip_distance") <= 0) | (F.col("trip_distance") > max_miles), "bad_distance")
        .when((F.col("fare_amount") < 0) | (F.col("total_amount") < 0), "negative_charge")
        .otherwise("valid")
    )
    return t.select(*trips.columns, reason.alias("reason"))


def yellow_trip_quarantine(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Rows per quarantine reason, all seven reasons present."""
    return _reason_counts(classify_trips(trips, zones, year))


def _reason_counts(classified: DataFrame) -> DataFrame:
    return category_counts(classified, {r: F.col("reason") == r for r in QUARANTINE_REASONS}, label="reason", value="rows")


def written_quarantine_counts(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """``yellow_trip_quarantine`` of trips that ``write_trip_quarantine`` has
    written, without classifying them again."""
    clean = spark.read.parquet(clean_path).select(F.lit("valid").alias("reason"))
    return _reason_counts(clean.unionByName(spark.read.parquet(quarantine_path).select("reason")))


def write_trip_quarantine(trips: DataFrame, zones: DataFrame, clean_path: str, quarantine_path: str, year: int = 2024) -> None:
    """Write valid rows unchanged to ``clean_path`` and the others, with their
    reason, to ``quarantine_path``; a rerun replaces both."""
    classified = classify_trips(trips, zones, year)
    parquet_sink(classified.where(F.col("reason") == "valid").drop("reason"), clean_path)
    parquet_sink(classified.where(F.col("reason") != "valid"), quarantine_path)


DUPLICATE_TRIP_REPORT_SQL = """
SELECT 'yellow_trips' AS table_name, (SELECT count(*) FROM yellow_trips) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS distinct_rows,
  (SELECT count(*) FROM yellow_trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS repeated_rows
UNION ALL
SELECT 'gps_trips', (SELECT count(*) FROM gps_trips), (SELECT count(*) FROM (SELECT DISTINCT * FROM gps_trips)),
  (SELECT count(*) FROM gps_trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gps_trips))
"""

DEDUPLICATE_YELLOW_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"

OUT_OF_PERIOD_TRIPS_SQL = """
SELECT 'yellow_trips' AS table_name, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, count(*) AS trips
FROM yellow_trips WHERE tpep_pickup_datetime IS NULL OR year(tpep_pickup_datetime) <> 2024 GROUP BY 1, 2
UNION ALL
SELECT 'gps_trips', CAST(year(tpep_pickup_datetime) AS INTEGER), count(*)
FROM gps_trips WHERE tpep_pickup_datetime IS NULL OR year(tpep_pickup_datetime) <> 2015 GROUP BY 1, 2
"""

TRIP_TIME_ANOMALIES_SQL = """
WITH t AS (
  SELECT 'yellow_trips' AS table_name, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips
  UNION ALL SELECT 'gps_trips', tpep_pickup_datetime, tpep_dropoff_datetime FROM gps_trips
), c AS (
  SELECT table_name, CASE WHEN a IS NULL OR b IS NULL THEN 'missing' WHEN b < a THEN 'reversed'
    WHEN b = a THEN 'zero' WHEN b > a + INTERVAL 24 HOUR THEN 'over_24h' END AS category FROM t
), k AS (
  SELECT * FROM (VALUES ('yellow_trips'), ('gps_trips')) x(table_name),
    (VALUES ('missing'), ('reversed'), ('zero'), ('over_24h')) y(category)
)
SELECT k.table_name, k.category, count(c.category) AS trips
FROM k LEFT JOIN c ON k.table_name = c.table_name AND k.category = c.category GROUP BY 1, 2
"""

YELLOW_TRIP_QUARANTINE_SQL = """
WITH c AS (
  SELECT CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
    WHEN tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime <= tpep_pickup_datetime
      OR tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR THEN 'bad_time'
    WHEN year(tpep_pickup_datetime) <> 2024 THEN 'out_of_period'
    WHEN PULocationID IS NULL OR DOLocationID IS NULL
      OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
      OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unknown_zone'
    WHEN trip_distance <= 0 OR trip_distance > 1000 THEN 'bad_distance'
    WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_charge'
    ELSE 'valid' END AS reason
  FROM yellow_trips
), k AS (
  SELECT * FROM (VALUES ('missing_pickup'), ('bad_time'), ('out_of_period'), ('unknown_zone'),
    ('bad_distance'), ('negative_charge'), ('valid')) x(reason)
)
SELECT k.reason, count(c.reason) AS rows FROM k LEFT JOIN c ON k.reason = c.reason GROUP BY 1
"""
