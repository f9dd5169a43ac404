"""The history of delivered trip records: what was known about a trip, and when.

The table keeps, for every trip and delivery, the message that held after that
delivery. Deliveries are only ever added, so they may come late, together or
twice; stretches of unchanged values are drawn from the table when it is read.
Rows lie in folders by block of trip ids. New trips have the highest ids, so a
look at some trips reads few folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.plans.warehouse import latest_messages

VALUES = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
# Trip ids in one folder.
BLOCK_TRIPS = 10_000_000


def _last_of_delivery(messages: DataFrame) -> DataFrame:
    """One message per trip and delivery, that with the greatest id."""
    last = F.max(F.struct("message_id", *VALUES)).alias("last")
    return messages.groupBy("trip_id", "delivery").agg(last).select("trip_id", "delivery", "last.*")


def add_deliveries(messages: DataFrame, table: str) -> None:
    """Adds deliveries to the history table at the path ``table``.

    Costs as much as the deliveries hold. Adding one again changes nothing
    that is read.
    """
    block = F.floor(F.col("trip_id") / BLOCK_TRIPS).alias("block")
    rows = _last_of_delivery(messages).select("*", block)
    rows.write.mode("append").partitionBy("block").parquet(table)


def trips_as_of(spark: SparkSession, table: str, delivery: int) -> DataFrame:
    """Every trip as it stood after a delivery."""
    return latest_messages(spark.read.parquet(table).drop("block").where(F.col("delivery") <= delivery))


def _differs(previous: Column) -> Column:
    """Whether any value isn't the one before (NULL equals NULL, -0 equals 0)."""
    changed = F.lit(False)
    for name in VALUES:
        changed = changed | ~F.col(name).eqNullSafe(previous[name])
    return changed


def trip_record_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per trip and unbroken stretch of deliveries with the same values.

    ``valid_from`` is the delivery that began the stretch, ``valid_to`` the one
    that ended it, NULL while it holds.
    """
    by_delivery = Window.partitionBy("trip_id").orderBy("delivery")
    previous = F.lag(F.struct(*VALUES)).over(by_delivery)
    records = _last_of_delivery(spark.read.parquet(table)).withColumn("previous", previous)
    begun = records.where(F.col("previous").isNull() | _differs(F.col("previous")))
    return begun.select(
        "trip_id", F.col("delivery").alias("valid_from"), F.lead("delivery").over(by_delivery).alias("valid_to"), *VALUES
    )


TRIP_RECORD_HISTORY_SQL = """
WITH last AS (
  SELECT * FROM trip_messages QUALIFY row_number() OVER (PARTITION BY trip_id, delivery ORDER BY message_id DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR VendorID IS DISTINCT FROM lag(VendorID) OVER w
    OR tpep_pickup_datetime IS DISTINCT FROM lag(tpep_pickup_datetime) OVER w
    OR tpep_dropoff_datetime IS DISTINCT FROM lag(tpep_dropoff_datetime) OVER w
    OR PULocationID IS DISTINCT FROM lag(PULocationID) OVER w OR DOLocationID IS DISTINCT FROM lag(DOLocationID) OVER w
    OR total_amount IS DISTINCT FROM lag(total_amount) OVER w AS begins
  FROM last WINDOW w AS (PARTITION BY trip_id ORDER BY delivery)
)
SELECT trip_id, delivery AS valid_from, lead(delivery) OVER (PARTITION BY trip_id ORDER BY delivery) AS valid_to,
  VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
FROM marked WHERE begins
"""
