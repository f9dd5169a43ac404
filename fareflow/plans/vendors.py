"""Per-vendor and per-payment summaries of zoned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import cents, from_cents, money_sum
from fareflow.functions.time import duration_minutes
from fareflow.operators.ranking import top_k_per_group
from fareflow.plans._sql import minutes_sql, money_sql
from fareflow.schemas import CHARGE_COLUMNS


def _vendor():
    return F.col("VendorID").alias("vendor_id")


def vendor_trip_summary(trips: DataFrame) -> DataFrame:
    """Per vendor: trips, metered miles, mean duration and recorded revenue."""
    mins = F.when(
        F.col("tpep_pickup_datetime").isNotNull(),
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    )
    return trips.groupBy(_vendor()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("total_miles"),
        F.avg(mins).alias("avg_duration_min"),
        money_sum("total_amount").alias("total_revenue"),
    )


def passenger_count_mix(trips: DataFrame) -> DataFrame:
    """Trips per vendor and passenger count."""
    return trips.groupBy(_vendor(), "passenger_count").agg(F.count(F.lit(1)).alias("trips"))


def store_and_forward_rate(trips: DataFrame) -> DataFrame:
    """Share of trips per vendor whose record was held in the vehicle (flag ``Y``)."""
    return trips.groupBy(_vendor()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("store_and_fwd_flag") == "Y", 1)).alias("stored_trips"),
    ).withColumn("stored_share", F.col("stored_trips") / F.col("trips"))


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """How often and how much riders tip, per payment type: tipped trips and
    tips over fares among trips with a positive fare."""
    paid = F.col("fare_amount") > 0
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"),
        (F.sum(F.when(paid, F.col("tip_amount"))) / F.sum(F.when(paid, F.col("fare_amount")))).alias("tip_rate"),
    )


def negative_charge_trips(trips: DataFrame) -> DataFrame:
    """Refund-like trips (negative fare or total) per payment type."""
    return (
        trips.where((F.col("fare_amount") < 0) | (F.col("total_amount") < 0))
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_amount_sum"))
    )


def total_amount_mismatch(trips: DataFrame) -> DataFrame:
    """Per vendor, trips whose recorded total differs from the sum of their
    charges by a cent or more, and the summed difference, exact in cents."""
    parts = None
    for c in CHARGE_COLUMNS:
        term = F.coalesce(cents(c), F.lit(0).cast("bigint"))
        parts = term if parts is None else parts + term
    diff = cents("total_amount") - parts
    mismatched = F.abs(diff) >= 1
    return trips.groupBy(_vendor()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(mismatched, 1)).alias("mismatched_trips"),
        from_cents(F.coalesce(F.sum(F.when(mismatched, diff)), F.lit(0))).alias("mismatch_amount"),
    )


def longest_zoned_trips_per_vendor(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest metered trips of each vendor, ranked 1..k.

    Ties are broken by pickup, dropoff, pickup zone and dropoff zone (NULLs
    last); each map task forwards only its own top ``k`` per vendor.
    """
    order = [
        F.col("trip_distance").desc_nulls_last(),
        F.col("tpep_pickup_datetime").asc_nulls_last(),
        F.col("tpep_dropoff_datetime").asc_nulls_last(),
        F.col("PULocationID").asc_nulls_last(),
        F.col("DOLocationID").asc_nulls_last(),
    ]
    ranked = top_k_per_group(trips.where(F.col("VendorID").isNotNull()), ["VendorID"], order, k)
    return ranked.select(
        _vendor(),
        F.col("rank").cast("int").alias("rank"),
        "trip_distance",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
    )


def zone_pair_trip_times(trips: DataFrame) -> DataFrame:
    """Mean duration and metered distance per (pickup id, dropoff id) pair."""
    kept = trips.where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull()
    )
    return kept.groupBy(
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("avg_duration_min"),
        F.avg("trip_distance").alias("avg_distance"),
    )


_MINUTES = minutes_sql("tpep_pickup_datetime", "tpep_dropoff_datetime")

VENDOR_TRIP_SUMMARY_SQL = f"""
SELECT VendorID AS vendor_id, count(*) AS trips, sum(trip_distance) AS total_miles,
  avg(CASE WHEN tpep_pickup_datetime IS NOT NULL THEN {_MINUTES} END) AS avg_duration_min,
  {money_sql('total_amount')} AS total_revenue
FROM yellow_trips GROUP BY 1
"""

PASSENGER_COUNT_MIX_SQL = """
SELECT VendorID AS vendor_id, passenger_count, count(*) AS trips FROM yellow_trips GROUP BY 1, 2
"""

STORE_AND_FORWARD_RATE_SQL = """
SELECT VendorID AS vendor_id, count(*) AS trips, count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored_trips,
  count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*) AS stored_share
FROM yellow_trips GROUP BY 1
"""

TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
  sum(tip_amount) FILTER (WHERE fare_amount > 0) / sum(fare_amount) FILTER (WHERE fare_amount > 0) AS tip_rate
FROM yellow_trips GROUP BY 1
"""

NEGATIVE_CHARGE_TRIPS_SQL = f"""
SELECT payment_type, count(*) AS trips, {money_sql('total_amount')} AS total_amount_sum
FROM yellow_trips WHERE fare_amount < 0 OR total_amount < 0 GROUP BY 1
"""

_PARTS_SQL = " + ".join(f"coalesce(CAST({c} AS DECIMAL(18,2)), 0)" for c in CHARGE_COLUMNS)

TOTAL_AMOUNT_MISMATCH_SQL = f"""
WITH d AS (
  SELECT VendorID, CAST(total_amount AS DECIMAL(18,2)) - ({_PARTS_SQL}) AS diff FROM yellow_trips
)
SELECT VendorID AS vendor_id, count(*) AS trips, count(*) FILTER (WHERE abs(diff) >= 0.01) AS mismatched_trips,
  CAST(coalesce(sum(diff) FILTER (WHERE abs(diff) >= 0.01), 0) AS DECIMAL(18,2)) AS mismatch_amount
FROM d GROUP BY 1
"""

LONGEST_ZONED_TRIPS_PER_VENDOR_SQL = """
SELECT vendor_id, rank, trip_distance, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM (
  SELECT VendorID AS vendor_id, trip_distance, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    CAST(row_number() OVER (PARTITION BY VendorID ORDER BY trip_distance DESC NULLS LAST,
      tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS LAST, PULocationID NULLS LAST,
      DOLocationID NULLS LAST) AS INTEGER) AS rank
  FROM yellow_trips WHERE VendorID IS NOT NULL
) WHERE rank <= 5
"""

ZONE_PAIR_TRIP_TIMES_SQL = f"""
SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS trips,
  avg({_MINUTES}) AS avg_duration_min, avg(trip_distance) AS avg_distance
FROM yellow_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""
