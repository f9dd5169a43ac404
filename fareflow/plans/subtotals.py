"""Revenue with every subtotal, for reports that are read at several levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import cents, from_cents
from fareflow.operators.joins import lookup_join
from fareflow.plans._sql import money_sql


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by pickup borough, month and payment type, by every
    smaller choice of the three, and in all.

    A column that a row totals over is NULL and its ``all_...`` flag is true;
    a NULL without the flag is a group of its own (trips without a pickup time).
    The finest groups are summed first, so that only they, not the trips, are
    repeated for the eight groupings.
    """
    month = F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month")
    named = lookup_join(trips, zones, "PULocationID", "LocationID", {"Borough": "borough"})
    finest = named.groupBy("borough", month.alias("pickup_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("cents")
    )
    totals = finest.cube("borough", "pickup_month", "payment_type").agg(
        (F.grouping("borough") == 1).alias("all_boroughs"),
        (F.grouping("pickup_month") == 1).alias("all_months"),
        (F.grouping("payment_type") == 1).alias("all_payment_types"),
        F.sum("trips").alias("trips"),
        from_cents(F.sum("cents")).alias("total_revenue"),
    )
    # Without trips there is no grand total either.
    return totals.where("trips > 0")


REVENUE_SUBTOTALS_SQL = f"""
SELECT Borough AS borough, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, payment_type,
  grouping(Borough) = 1 AS all_boroughs, grouping(CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)) = 1 AS all_months,
  grouping(payment_type) = 1 AS all_payment_types, count(*) AS trips, {money_sql('total_amount')} AS total_revenue
FROM yellow_trips JOIN taxi_zones ON PULocationID = LocationID
GROUP BY CUBE (Borough, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE), payment_type)
"""
