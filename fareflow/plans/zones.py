"""Jobs that place zoned trips on the map: boroughs, zones and flows.

Every job here joins trips to the zone lookup. The lookup is broadcast after
a bounded size check (``operators.joins``), so the trip side is never
shuffled for the join; aggregation then shuffles only one partial row per
group and task. Where a job needs per-zone figures, it aggregates by zone id
first and joins the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.filters import endpoints_match, exclude_labels
from fareflow.functions.money import money_sum
from fareflow.functions.time import hour_of_day
from fareflow.operators.joins import (
    ZONE_ATTRIBUTES,
    bounded_broadcast,
    limited_lookup_join,
    lookup_join,
    origin_destination_join,
)
from fareflow.operators.ranking import top_k_per_group
from fareflow.schemas import PLACEHOLDER_BOROUGHS, YELLOW_TRIP_COLUMNS
from fareflow.sources.views import sql_over_views
from fareflow.storage import cut_lineage
from fareflow.plans._sql import money_sql


def pickup_zone_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``borough``, ``zone`` and ``service_zone`` of the pickup;
    NULL or unmatched pickup ids drop out."""
    return lookup_join(trips, zones, "PULocationID", "LocationID", ZONE_ATTRIBUTES)


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with both ends matched, plus borough, zone and service zone
    of each end (``pickup_*`` and ``dropoff_*``)."""
    joined = origin_destination_join(trips, zones)
    extra = [f"{end}_{a}" for end in ("pickup", "dropoff") for a in ZONE_ATTRIBUTES.values()]
    return joined.select(*YELLOW_TRIP_COLUMNS, *extra)


def intra_borough_trips(trips: DataFrame, zones: DataFrame, exclude: tuple[str, ...] = PLACEHOLDER_BOROUGHS) -> DataFrame:
    """Trips that start and end in the same borough, per borough, busiest
    first; placeholder boroughs are left out. Trips within one zone count."""
    joined = origin_destination_join(trips, zones, attributes={"Borough": "borough"})
    kept = joined.where(
        endpoints_match("pickup_borough", "dropoff_borough") & exclude_labels("pickup_borough", exclude)
    )
    return (
        kept.groupBy(F.col("pickup_borough").alias("borough"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.col("total_trips").desc(), "borough")
    )


# Same-borough trip counts as a SQL statement over the views ``trips`` and
# ``zones`` (Spark SQL).
INTRA_BOROUGH_TRIPS_SPARK_SQL = """
SELECT pz.Borough AS borough, count(*) AS total_trips
FROM fareflow_trips t
JOIN fareflow_zones pz ON t.PULocationID = pz.LocationID
JOIN fareflow_zones dz ON t.DOLocationID = dz.LocationID
WHERE pz.Borough = dz.Borough AND pz.Borough NOT IN ('Unknown', 'N/A')
GROUP BY pz.Borough
ORDER BY total_trips DESC, borough
"""


def intra_borough_trips_sql(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``intra_borough_trips`` written in SQL over named views. The zone view
    carries the broadcast decision made after its size check."""
    spark = trips.sparkSession
    return sql_over_views(spark, INTRA_BOROUGH_TRIPS_SPARK_SQL, fareflow_trips=trips, fareflow_zones=bounded_broadcast(zones))


def zone_pair_flows(
    trips: DataFrame, zones: DataFrame, exclude: tuple[str, ...] = PLACEHOLDER_BOROUGHS, top: int | None = None
) -> DataFrame:
    """Trips per directed pair of different zone names, busiest first
    (only the ``top`` busiest when given).

    Grouped by name, so ids sharing a name merge; placeholder boroughs are
    excluded on the pickup side only.
    """
    joined = origin_destination_join(trips, zones, attributes={"Borough": "borough", "Zone": "zone"})
    kept = joined.where(
        endpoints_match("pickup_zone", "dropoff_zone", same=False) & exclude_labels("pickup_borough", exclude)
    )
    flows = (
        kept.groupBy("pickup_zone", "dropoff_zone")
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.col("total_trips").desc(), "pickup_zone", "dropoff_zone")
    )
    return flows.limit(top) if top is not None else flows


def top_zone_pairs(trips: DataFrame, zones: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` busiest directed pairs of different zone names."""
    return zone_pair_flows(trips, zones, top=n)


# Charge columns summed by ``borough_revenue``, with their output names.
REVENUE_PARTS = {
    "fare": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "extras": "extra",
    "mta_tax": "mta_tax",
    "congestion": "congestion_surcharge",
    "airport_fee": "Airport_fee",
    "total_revenue": "total_amount",
}


def borough_revenue(trips: DataFrame, zones: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Revenue per pickup borough split into charge categories, exact to the
    cent; highest recorded total first. ``total_revenue`` is the recorded
    ``total_amount``, not the sum of the parts. Boroughs in ``exclude`` (for
    example the placeholders) are left out."""
    joined = pickup_zone_join(trips, zones)
    if exclude:
        joined = joined.where(exclude_labels("borough", exclude))
    return (
        joined.groupBy("borough")
        .agg(*[money_sum(c).alias(name) for name, c in REVENUE_PARTS.items()])
        .orderBy(F.col("total_revenue").desc(), "borough")
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between every pickup borough and dropoff borough, placeholders included."""
    joined = origin_destination_join(trips, zones, attributes={"Borough": "borough"})
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(F.count(F.lit(1)).alias("trips"))


def zone_activity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs of every zone in the lookup (0 without trips).

    One scan of the trips: each trip contributes its two ends, counted per
    zone id with a partial aggregate, then the small per-id counts are joined
    to the lookup.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("PULocationID").alias("id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                F.struct(F.col("DOLocationID").alias("id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
            )
        ).alias("e")
    ).where(F.col("e.id").isNotNull())
    per_id = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.pu").cast("bigint").alias("pickups"), F.sum("e.do").cast("bigint").alias("dropoffs")
    )
    joined = zones.join(per_id, zones["LocationID"] == per_id["id"], "left")
    return joined.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
    )


def _per_pickup_zone(trips: DataFrame, zones: DataFrame, **aggs) -> DataFrame:
    per_id = trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(
        *[a.alias(n) for n, a in aggs.items()]
    )
    return lookup_join(per_id, zones, "PULocationID", "LocationID", {"Borough": "borough", "Zone": "zone"})


def top_pickup_zones_per_borough(trips: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` zones with the most pickups in each borough; ties go to the
    smaller zone id."""
    per_zone = _per_pickup_zone(trips, zones, pickups=F.count(F.lit(1)))
    ranked = top_k_per_group(per_zone, ["borough"], [F.col("pickups").desc(), F.col("PULocationID")], k)
    return ranked.select(
        "borough",
        F.col("rank").cast("int").alias("rank"),
        F.col("PULocationID").alias("location_id"),
        "zone",
        "pickups",
    )


def zone_revenue_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Recorded revenue per pickup zone with its dense rank in its borough."""
    per_zone = _per_pickup_zone(trips, zones, total_revenue=money_sum("total_amount"))
    w = Window.partitionBy("borough").orderBy(F.col("total_revenue").desc())
    return per_zone.select(
        F.col("PULocationID").alias("location_id"),
        "borough",
        "zone",
        "total_revenue",
        F.dense_rank().over(w).cast("int").alias("revenue_rank"),
    )


def rate_code_mix_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough and rate code (NULL and 99 are codes too)."""
    joined = pickup_zone_join(trips, zones)
    return joined.groupBy("borough", F.col("RatecodeID").alias("rate_code")).agg(F.count(F.lit(1)).alias("trips"))


def service_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and recorded revenue per service zone of pickup, highest first."""
    joined = pickup_zone_join(trips, zones)
    return (
        joined.groupBy("service_zone")
        .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("service_zone").asc_nulls_last())
    )


def _fare_per_mile_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return pickup_zone_join(trips, zones).where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))


def fare_per_mile_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum of fares over sum of metered miles per pickup borough."""
    return _fare_per_mile_rows(trips, zones).groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
    )


def fare_outliers_by_borough(trips: DataFrame, zones: DataFrame, k: float = 3.0) -> DataFrame:
    """Per pickup borough, trips whose fare per mile lies more than ``k``
    population standard deviations from the borough mean.

    Two passes: the per-borough mean and deviation (a partial aggregate, one
    small row per borough) are broadcast back to the trips to count outliers.
    """
    rows = _fare_per_mile_rows(trips, zones).select(
        "borough", (F.col("fare_amount") / F.col("trip_distance")).alias("fpm")
    )
    stats = cut_lineage(rows.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fpm").alias("mean_fpm"), F.stddev_pop("fpm").alias("std_fpm")
    ))
    flagged = rows.join(bounded_broadcast(stats), "borough").where(
        F.abs(F.col("fpm") - F.col("mean_fpm")) > k * F.col("std_fpm")
    )
    outliers = flagged.groupBy("borough").agg(F.count(F.lit(1)).alias("outliers"))
    return stats.join(outliers, "borough", "left").select(
        "borough", "trips", "mean_fpm", "std_fpm", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")
    )


def fare_distance_regression(trips: DataFrame, zones: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Per pickup borough, the least-squares line fare = intercept + slope x
    miles over 0 < miles <= ``max_miles`` and fare > 0, with its r².

    Covariance and variance are Spark's numerically stable aggregates, merged
    across tasks; a borough needs two distinct distances (``min < max``).
    """
    rows = pickup_zone_join(trips, zones).where(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") <= max_miles) & (F.col("fare_amount") > 0)
    )
    x, y = "trip_distance", "fare_amount"
    stats = rows.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        (F.min(x) < F.max(x)).alias("spread"),
    ).where("spread")
    slope = F.col("cxy") / F.col("vx")
    return stats.select(
        "borough",
        "trips",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def airport_pickups_by_month(trips: DataFrame, zones: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Trips picked up in airport zones and their airport fees, per month."""
    joined = pickup_zone_join(trips, zones).where(
        (F.col("service_zone") == service_zone) & F.col("tpep_pickup_datetime").isNotNull()
    )
    return joined.groupBy(
        F.year("tpep_pickup_datetime").alias("year"), F.month("tpep_pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"), money_sum("Airport_fee").alias("airport_fee_total"))


def borough_revenue_by_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and recorded revenue per pickup borough and calendar month."""
    joined = pickup_zone_join(trips, zones).where(F.col("tpep_pickup_datetime").isNotNull())
    return joined.groupBy(
        "borough", F.year("tpep_pickup_datetime").alias("year"), F.month("tpep_pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_revenue"))


def cumulative_monthly_revenue(trips: DataFrame, zones: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly and year-to-date recorded revenue per pickup borough.

    The running sum is a window over the small monthly table, partitioned
    by borough.
    """
    joined = pickup_zone_join(trips, zones).where(F.year("tpep_pickup_datetime") == year)
    monthly = joined.groupBy("borough", F.month("tpep_pickup_datetime").alias("month")).agg(
        money_sum("total_amount").alias("monthly_revenue")
    )
    w = Window.partitionBy("borough").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_revenue", F.sum("monthly_revenue").over(w).cast("decimal(18,2)"))


def first_zones_join(trips: DataFrame, zones: DataFrame, n: int = 50, strategy: str | None = None) -> DataFrame:
    """Trips joined to only the ``n`` zones with the smallest ids; all columns.
    ``strategy`` names the join algorithm; the rows don't depend on it."""
    return limited_lookup_join(trips, zones, "PULocationID", "LocationID", n, strategy)


def unmatched_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup or dropoff id is NULL or not in the lookup.

    The lookup's ids are attached with left joins (broadcast after the size
    check); then one aggregate counts the four (side, reason) cells, all
    present.
    """
    ids = zones.select(F.col("LocationID").alias("__id"), F.lit(True).alias("__hit")).distinct()
    ids = bounded_broadcast(ids)
    pu = ids.select(F.col("__id").alias("__pu_id"), F.col("__hit").alias("pu_hit"))
    do = ids.select(F.col("__id").alias("__do_id"), F.col("__hit").alias("do_hit"))
    t = trips.select("PULocationID", "DOLocationID")
    t = t.join(pu, t["PULocationID"] == pu["__pu_id"], "left")
    t = t.join(do, t["DOLocationID"] == do["__do_id"], "left")
    cells = {
        ("pickup", "null_id"): F.col("PULocationID").isNull(),
        ("pickup", "not_in_lookup"): F.col("PULocationID").isNotNull() & F.col("pu_hit").isNull(),
        ("dropoff", "null_id"): F.col("DOLocationID").isNull(),
        ("dropoff", "not_in_lookup"): F.col("DOLocationID").isNotNull() & F.col("do_hit").isNull(),
    }
    counts = t.agg(*[F.count(F.when(c, 1)).alias(f"{s}|{r}") for (s, r), c in cells.items()])
    long = counts.unpivot([], [f"{s}|{r}" for s, r in cells], "key", "trips")
    return long.select(
        F.split_part("key", F.lit("|"), F.lit(1)).alias("side"),
        F.split_part("key", F.lit("|"), F.lit(2)).alias("reason"),
        "trips",
    )


_PU_JOIN = "yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID"
_OD_JOIN = (
    "yellow_trips t JOIN taxi_zones pz ON t.PULocationID = pz.LocationID "
    "JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID"
)

INTRA_BOROUGH_TRIPS_SQL = f"""
SELECT pz.Borough AS borough, count(*) AS total_trips FROM {_OD_JOIN}
WHERE pz.Borough = dz.Borough AND pz.Borough NOT IN ('Unknown', 'N/A')
GROUP BY 1 ORDER BY 2 DESC, 1
"""

ZONE_PAIR_FLOWS_SQL = f"""
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, count(*) AS total_trips FROM {_OD_JOIN}
WHERE pz.Zone <> dz.Zone AND pz.Borough NOT IN ('Unknown', 'N/A')
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""

TOP_ZONE_PAIRS_SQL = ZONE_PAIR_FLOWS_SQL + "LIMIT 4\n"

BOROUGH_REVENUE_SQL = f"""
SELECT z.Borough AS borough,
  {money_sql('fare_amount')} AS fare, {money_sql('tip_amount')} AS tips,
  {money_sql('tolls_amount')} AS tolls, {money_sql('extra')} AS extras,
  {money_sql('mta_tax')} AS mta_tax, {money_sql('congestion_surcharge')} AS congestion,
  {money_sql('Airport_fee')} AS airport_fee, {money_sql('total_amount')} AS total_revenue
FROM {_PU_JOIN} GROUP BY 1 ORDER BY total_revenue DESC, 1
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips
FROM {_OD_JOIN} GROUP BY 1, 2
"""

ZONE_ACTIVITY_SQL = """
SELECT z.LocationID AS location_id, z.Borough AS borough, z.Zone AS zone,
  (SELECT count(*) FROM yellow_trips t WHERE t.PULocationID = z.LocationID) AS pickups,
  (SELECT count(*) FROM yellow_trips t WHERE t.DOLocationID = z.LocationID) AS dropoffs
FROM taxi_zones z
"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = f"""
WITH c AS (
  SELECT z.Borough AS borough, z.LocationID AS location_id, z.Zone AS zone, count(*) AS pickups
  FROM {_PU_JOIN} GROUP BY 1, 2, 3
)
SELECT borough, rank, location_id, zone, pickups FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY pickups DESC, location_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 3
"""

ZONE_REVENUE_RANK_SQL = f"""
WITH c AS (
  SELECT z.LocationID AS location_id, z.Borough AS borough, z.Zone AS zone, {money_sql('total_amount')} AS total_revenue
  FROM {_PU_JOIN} GROUP BY 1, 2, 3
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY borough ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM c
"""

RATE_CODE_MIX_BY_BOROUGH_SQL = f"""
SELECT z.Borough AS borough, RatecodeID AS rate_code, count(*) AS trips FROM {_PU_JOIN} GROUP BY 1, 2
"""

SERVICE_ZONE_REVENUE_SQL = f"""
SELECT z.service_zone, count(*) AS trips, {money_sql('total_amount')} AS total_revenue
FROM {_PU_JOIN} GROUP BY 1 ORDER BY 3 DESC, 1 NULLS LAST
"""

FARE_PER_MILE_BY_BOROUGH_SQL = f"""
SELECT z.Borough AS borough, count(*) AS trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM {_PU_JOIN} WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY 1
"""

FARE_OUTLIERS_BY_BOROUGH_SQL = f"""
WITH r AS (
  SELECT z.Borough AS borough, fare_amount / trip_distance AS fpm
  FROM {_PU_JOIN} WHERE trip_distance > 0 AND fare_amount > 0
), s AS (
  SELECT borough, count(*) AS trips, avg(fpm) AS mean_fpm, stddev_pop(fpm) AS std_fpm FROM r GROUP BY 1
)
SELECT s.borough, s.trips, s.mean_fpm, s.std_fpm,
  (SELECT count(*) FROM r WHERE r.borough = s.borough AND abs(r.fpm - s.mean_fpm) > 3 * s.std_fpm) AS outliers
FROM s
"""

FARE_DISTANCE_REGRESSION_SQL = f"""
SELECT z.Borough AS borough, count(*) AS trips,
  regr_slope(fare_amount, trip_distance) AS slope,
  regr_intercept(fare_amount, trip_distance) AS intercept,
  regr_r2(fare_amount, trip_distance) AS r2
FROM {_PU_JOIN} WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0
GROUP BY 1 HAVING min(trip_distance) < max(trip_distance)
"""

AIRPORT_PICKUPS_BY_MONTH_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
  count(*) AS trips, {money_sql('Airport_fee')} AS airport_fee_total
FROM {_PU_JOIN} WHERE z.service_zone = 'Airports' AND tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

BOROUGH_REVENUE_BY_MONTH_SQL = f"""
SELECT z.Borough AS borough, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS trips, {money_sql('total_amount')} AS total_revenue
FROM {_PU_JOIN} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT z.Borough AS borough, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         {money_sql('total_amount')} AS monthly_revenue
  FROM {_PU_JOIN} WHERE year(tpep_pickup_datetime) = 2024 GROUP BY 1, 2
)
SELECT borough, month, monthly_revenue,
  CAST(sum(monthly_revenue) OVER (PARTITION BY borough ORDER BY month) AS DECIMAL(18,2)) AS cumulative_revenue
FROM m
"""

TRIPS_WITH_ZONES_SQL = f"""
SELECT t.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
  dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM {_OD_JOIN}
"""

FIRST_ZONES_JOIN_SQL = """
SELECT t.*, z.* FROM yellow_trips t
JOIN (SELECT * FROM taxi_zones ORDER BY LocationID LIMIT 50) z ON t.PULocationID = z.LocationID
"""

UNMATCHED_ZONE_TRIPS_SQL = """
WITH s AS (
  SELECT 'pickup' AS side, PULocationID AS id FROM yellow_trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM yellow_trips
), c AS (
  SELECT side, CASE WHEN id IS NULL THEN 'null_id'
                    WHEN id NOT IN (SELECT LocationID FROM taxi_zones) THEN 'not_in_lookup' END AS reason
  FROM s
), k AS (
  SELECT * FROM (VALUES ('pickup'), ('dropoff')) a(side), (VALUES ('null_id'), ('not_in_lookup')) b(reason)
)
SELECT k.side, k.reason, count(c.reason) AS trips
FROM k LEFT JOIN c ON k.side = c.side AND k.reason = c.reason GROUP BY 1, 2
"""
