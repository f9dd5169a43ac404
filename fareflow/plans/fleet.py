"""How the fleet is used: trips that could share a taxi, taxis on a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.time import duration_minutes, hour_start, quarter_hour_start
from fareflow.operators.joins import lookup_join
from fareflow.plans.warehouse import CURRENT_TRIP_RECORDS_SQL

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def shareable_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough, distinct trips and how many of them have another
    trip on the same route within 5 minutes of their own pickup.

    Trips are first counted per route and pickup time; a time is compared with
    the one before and the one after it. So that a busy route isn't one task's
    work, routes are cut into hours, and times within 5 minutes of the next or
    the last hour are also shown to that hour, where they count for nothing
    but as neighbours.
    """
    gap = F.expr("INTERVAL '5' MINUTE")
    route = ["PULocationID", "DOLocationID"]
    placed = trips.where(F.col(PICKUP).isNotNull() & F.col(route[0]).isNotNull() & F.col(route[1]).isNotNull())
    times = placed.distinct().groupBy(*route, F.col(PICKUP).alias("at")).agg(F.count(F.lit(1)).alias("trips"))

    hours = F.array_distinct(F.array(hour_start(F.col("at")), hour_start(F.col("at") - gap), hour_start(F.col("at") + gap)))
    shown = times.withColumn("hour", F.explode(hours))
    w = Window.partitionBy(*route, "hour").orderBy("at")
    near = (F.col("at") - F.lag("at").over(w) <= gap) | (F.lead("at").over(w) - F.col("at") <= gap)
    compared = shown.withColumn("shareable", (F.col("trips") > 1) | F.coalesce(near, F.lit(False)))

    per_zone = (
        compared.where(F.col("hour") == hour_start("at"))
        .groupBy("PULocationID")
        .agg(F.sum("trips").alias("trips"), F.sum(F.when(F.col("shareable"), F.col("trips")).otherwise(0)).alias("shareable_trips"))
    )
    return (
        lookup_join(per_zone, zones, "PULocationID", "LocationID", {"Borough": "borough"})
        .groupBy("borough")
        .agg(F.sum("trips").alias("trips"), F.sum("shareable_trips").alias("shareable_trips"))
        .withColumn("shareable_share", F.col("shareable_trips") / F.col("trips"))
    )


def shared_taxi_pairs(records: DataFrame, minutes: int = 5) -> DataFrame:
    """Pairs of trips on one route that could share a taxi, as many as possible.

    Trips of a route are taken by pickup time; the next two become a pair if
    they were picked up at most ``minutes`` apart. Within a run of trips that
    each follow the last in that time, these are the first and second, third
    and fourth, and so on, so a trip's place in its run decides. Places are
    counted per route and day and carried over from day to day, so that no task
    has to go through a busy route from start to end.
    """
    gap = F.expr(f"INTERVAL '{minutes}' MINUTE")
    route, order = ["PULocationID", "DOLocationID"], [PICKUP, "trip_id"]
    trips = records.where(F.col(PICKUP).isNotNull() & F.col(route[0]).isNotNull() & F.col(route[1]).isNotNull()).select(
        *route, F.col(PICKUP).cast("date").alias("day"), PICKUP, "trip_id"
    )
    in_day = Window.partitionBy(*route, "day").orderBy(*order)
    breaks = F.col(PICKUP) - F.lag(PICKUP).over(in_day) > gap
    placed = trips.withColumns({"no": F.row_number().over(in_day), "breaks": breaks, "previous": F.lag("trip_id").over(in_day)})
    placed = placed.withColumn("run_start", F.max(F.when(F.col("breaks"), F.col("no"))).over(in_day))

    days = placed.groupBy(*route, "day").agg(
        F.count(F.lit(1)).alias("n"), F.min(PICKUP).alias("first"), F.max(F.struct(*order)).alias("last"), F.max("run_start").alias("run_start")
    )
    by_day = Window.partitionBy(*route).orderBy("day")
    # What the day before leaves: its last trip, and the length of its last run
    # if that began on that day.
    joined = F.coalesce(F.col("first") - F.lag(F.col("last")[PICKUP]).over(by_day) <= gap, F.lit(False))
    left = F.lag(F.col("n") - F.col("run_start") + 1).over(by_day)
    days = days.select("*", joined.alias("joined"), F.when(~joined, 0).otherwise(left).alias("base"), F.lag("last.trip_id").over(by_day).alias("last_id"),
                       F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # A day that one run fills passes on what it was given, and its own trips.
    start = F.last(F.when(F.col("base").isNotNull(), F.col("base") - F.col("before")), ignorenulls=True).over(by_day)
    carried = days.select(*route, "day", (start + F.col("before")).alias("carried"), F.when(F.col("joined"), F.col("last_id")).alias("last_id"))

    place = F.when(F.col("run_start").isNull(), F.col("no") + F.col("carried")).otherwise(F.col("no") - F.col("run_start") + 1)
    seconds = placed.join(carried, [*route, "day"]).where(place % 2 == 0)
    return seconds.select(
        F.coalesce("previous", "last_id").alias("first_trip_id"), F.col("trip_id").alias("second_trip_id"),
        F.col(route[0]).alias("pu_location_id"), F.col(route[1]).alias("do_location_id"), F.col(PICKUP).alias("departure"),
    )


def taxis_underway(trips: DataFrame, max_minutes: float = 1000) -> DataFrame:
    """Trips underway at each quarter hour at which there are any.

    A trip counts from its pickup up to, but not at, its dropoff. Trips without
    duration, or of ``max_minutes`` and more, are left out. A trip becomes one
    row per quarter hour it meets (67 at most), which tasks count before the
    shuffle.
    """
    quarter = F.expr("INTERVAL '15' MINUTE")
    minutes = duration_minutes(PICKUP, DROPOFF)
    before, last = quarter_hour_start(PICKUP), quarter_hour_start(DROPOFF)
    first = F.when(before == F.col(PICKUP), before).otherwise(before + quarter)
    last = F.when(last < F.col(DROPOFF), last).otherwise(last - quarter)
    ends = trips.where((minutes > 0) & (minutes < max_minutes)).select(first.alias("first"), last.alias("last"))
    moments = ends.where("first <= last").select(F.explode(F.sequence("first", "last", quarter)).alias("moment"))
    return moments.groupBy("moment").agg(F.count(F.lit(1)).alias("trips_underway"))


SHAREABLE_TRIPS_SQL = """
WITH t AS (
  SELECT PULocationID AS pu, DOLocationID AS d, tpep_pickup_datetime AS picked FROM (SELECT DISTINCT * FROM yellow_trips)
  WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), n AS (
  SELECT pu, count(*) OVER (PARTITION BY pu, d ORDER BY picked
    RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING) AS near FROM t
)
SELECT Borough AS borough, count(*) AS trips, count(*) FILTER (near > 1) AS shareable_trips,
  count(*) FILTER (near > 1) / count(*) AS shareable_share
FROM n JOIN taxi_zones ON pu = LocationID GROUP BY 1
"""

TAXIS_UNDERWAY_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 1000 MINUTE
), m AS (
  SELECT p, d, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, p), d, INTERVAL 15 MINUTE)) AS moment FROM t
)
SELECT moment, count(*) AS trips_underway FROM m WHERE p <= moment AND moment < d GROUP BY 1
"""

SHARED_TAXI_PAIRS_SQL = f"""
WITH t AS (
  SELECT *, tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER w <= INTERVAL 5 MINUTE AS follows, lag(trip_id) OVER w AS previous
  FROM ({CURRENT_TRIP_RECORDS_SQL})
  WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime, trip_id)
), r AS (
  SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime, trip_id) AS run FROM t
), p AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID, run ORDER BY tpep_pickup_datetime, trip_id) AS place FROM r
)
SELECT previous AS first_trip_id, trip_id AS second_trip_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
  tpep_pickup_datetime AS departure
FROM p WHERE place % 2 = 0
"""
