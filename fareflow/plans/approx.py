"""Approximate and sampled summaries.

Sketches keep memory per group fixed however many rows a group holds:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles, both merged across tasks like any partial aggregate. A sampled
estimate reads a Bernoulli sample and reports its standard error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import money
from fareflow.operators.joins import bounded_broadcast
from fareflow.plans.gps import trip_minutes
from fareflow.plans.zones import pickup_zone_join
from fareflow.storage import cut_lineage

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_zone_pairs(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct (pickup id, dropoff id) pairs per vendor."""
    pair = F.when(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
        F.struct("PULocationID", "DOLocationID"),
    )
    return trips.groupBy(F.col("VendorID").alias("vendor_id")).agg(
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs")
    )


def approx_trip_distance_quantiles(trips: DataFrame, zones: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of metered miles per pickup borough."""
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (
        pickup_zone_join(trips, zones)
        .where(F.col("trip_distance").isNotNull())
        .groupBy("borough")
        .agg(q.alias("q"))
        .select("borough", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_duration_median_by_hour(gps_trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate median duration (minutes) per pickup hour."""
    timed = gps_trips.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
    return timed.groupBy(F.hour("tpep_pickup_datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(trip_minutes(), 0.5, accuracy).alias("median_min"),
    )


def approx_heavy_zone_pairs(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Zone-id pairs carrying at least ``share`` of all trips with both ids.

    Pair counts are exact partial aggregates (the pair space is bounded by
    the zone count squared, whatever the trip count); the total is one scalar
    read from those counts, so no row is ever sampled away. The counts are
    kept, so the trips are read once.
    """
    pairs = cut_lineage(
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    total = pairs.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    return pairs.where(F.col("trips") >= F.lit(share * total))


def sampled_borough_revenue(
    trips: DataFrame, zones: DataFrame, fraction: float = 0.05, seed: int = 7, certain_amount: float = 200.0, least_trips: int = 500
) -> DataFrame:
    """Revenue per pickup borough estimated from a random sample of trips.

    A few large totals carry much of the revenue, so a trip is drawn with a
    probability in proportion to its amount: at least ``fraction``, and 1 from
    ``certain_amount`` on. Zones are drawn more densely where that is needed to
    expect ``least_trips`` of them, so small boroughs are there too, down to
    those summed exactly. The estimate is the sum of amount over probability
    ``p``; its standard error is the root of the sum of ``(1 - p) * (y / p)^2``.
    """
    per_zone = cut_lineage(trips.groupBy(F.col("PULocationID").alias("_zone")).agg(F.count(F.lit(1)).alias("_trips")))
    dense = bounded_broadcast(per_zone.select("_zone", (F.lit(float(least_trips)) / F.col("_trips")).alias("_density")))
    y = F.coalesce(money("total_amount").cast("double"), F.lit(0.0))
    p = F.least(F.lit(1.0), F.greatest(F.lit(float(fraction)), F.abs(y) / certain_amount, F.col("_density")))
    drawn = trips.join(dense, F.col("PULocationID") == F.col("_zone")).withColumns({"_y": y, "_p": p}).where(F.rand(seed) < F.col("_p"))
    return pickup_zone_join(drawn, zones).groupBy("borough").agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        F.sum(1 / F.col("_p")).alias("estimated_trips"),
        F.sum(F.col("_y") / F.col("_p")).alias("estimated_revenue"),
        F.sqrt(F.sum((1 - F.col("_p")) * (F.col("_y") / F.col("_p")) ** 2)).alias("standard_error"),
    )


APPROX_HEAVY_ZONE_PAIRS_EXACT_SQL = """
WITH p AS (
  SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS trips
  FROM yellow_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM p WHERE trips >= 0.01 * (SELECT sum(trips) FROM p)
"""

APPROX_DISTINCT_ZONE_PAIRS_EXACT_SQL = """
SELECT VendorID AS vendor_id,
  count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                      THEN (PULocationID, DOLocationID) END) AS distinct_pairs
FROM yellow_trips GROUP BY 1
"""
