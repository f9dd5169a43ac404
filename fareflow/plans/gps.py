"""Jobs over GPS trips: distances, durations, longest trips, plausibility.

The great-circle distance is the haversine formula in kilometres, and a
duration is the wall-clock difference of the two meter readings in minutes.
Three longest-trip jobs apply three different sets of plausibility limits;
they answer different questions and deliberately disagree:

- ``longest_trip_ties``: distance under 50 km and duration over 10 minutes;
  every trip tied at a vendor's maximum is returned.
- ``longest_trip_ranked``: 0 < km < 50 and 0 < minutes < 1000; exactly one
  trip per vendor, ties broken by the longer duration.
- ``longest_trip_validated``: from raw lines; an implausible or unparseable
  trip counts as (0, 0) instead of being dropped.

Per-vendor maxima are partial aggregates (``max`` of a struct, or a rank with
a pre-shuffle group limit), never a sort of a vendor's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.filters import mask_rejected_trips, trip_within_bounds, wellformed_line
from fareflow.functions.geo import coords_in_range, haversine_km, nonzero_coords, trip_speed
from fareflow.functions.text import parse_decimal, split_fields
from fareflow.functions.time import SPACE_SECONDS_PATTERN, duration_minutes, hour_of_day, parse_timestamp
from fareflow.functions.udfs import haversine_km_udf, register_sql_functions
from fareflow.operators.aggregates import category_counts, group_argmax
from fareflow.operators.joins import rows_at_group_max
from fareflow.operators.ranking import rows_where
from fareflow.plans._sql import GPS_KM, TRIP_MINUTES, haversine_sql, minutes_sql
from fareflow.sources.views import sql_over_views

GPS_COORDS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")


def trip_km() -> Column:
    """Great-circle km from pickup to dropoff of a GPS trip."""
    return haversine_km(*GPS_COORDS)


def trip_minutes() -> Column:
    """Wall-clock minutes from pickup to dropoff."""
    return duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")


GPS_DETOUR_RATIO_SPARK_SQL = """
WITH located AS (
  SELECT VendorID, tpep_pickup_datetime, trip_distance * 1.609344D AS metered_km,
    CAST(CAST(tpep_dropoff_datetime - tpep_pickup_datetime AS DECIMAL(24, 6)) AS DOUBLE) / 60 AS minutes,
    haversine(pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS direct_km
  FROM fareflow_gps_trips
  WHERE pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
    AND trip_distance > 0
)
SELECT VendorID AS vendor_id, hour(tpep_pickup_datetime) AS hour_of_day, count(*) AS trips,
  sum(metered_km) AS metered_km, sum(direct_km) AS direct_km, sum(metered_km) / sum(direct_km) AS detour_ratio
FROM located
WHERE direct_km > 0 AND direct_km < 50 AND minutes > 0 AND minutes < 1000
GROUP BY vendor_id, hour_of_day
"""


def gps_detour_ratio(gps_trips: DataFrame) -> DataFrame:
    """Per vendor and pickup hour, metered kilometres over those of the
    straight line, from plausible located trips. Written in SQL, with the
    distance called by name."""
    spark = gps_trips.sparkSession
    register_sql_functions(spark)
    return sql_over_views(spark, GPS_DETOUR_RATIO_SPARK_SQL, fareflow_gps_trips=gps_trips)


def gps_trip_metrics(gps_trips: DataFrame) -> DataFrame:
    """Per trip row: distance (km), duration (min) and speed (km per minute)."""
    return gps_trips.select(
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        trip_km().alias("distance_km"),
        trip_minutes().alias("duration_min"),
    ).withColumn("speed_km_per_min", trip_speed("distance_km", "duration_min"))


def _located_within(
    gps_trips: DataFrame,
    km_range: tuple[float | None, float | None],
    minutes_range: tuple[float | None, float | None],
    km: Column | None = None,
) -> DataFrame:
    """Located trips (four non-zero coordinates) with their vendor, distance
    (``km``, or the built-in expression) and duration, kept when both lie in
    the open ranges. The bounds test is
    a generator over computed columns, so each trip's distance is computed
    once rather than once per comparison."""
    measured = gps_trips.where(nonzero_coords(*GPS_COORDS)).select(
        F.col("VendorID").alias("vendor_id"),
        (trip_km() if km is None else km).alias("max_distance_km"),
        trip_minutes().alias("duration_min"),
    )
    inside = trip_within_bounds("max_distance_km", "duration_min", km_range, minutes_range)
    return rows_where(measured, inside, [F.col("vendor_id"), F.col("max_distance_km"), F.col("duration_min")])


def longest_trip_ties(gps_trips: DataFrame, max_km: float = 50.0, min_minutes: float = 10.0) -> DataFrame:
    """Per vendor, every trip at the greatest distance within the limits.

    Keeps km < ``max_km`` and minutes > ``min_minutes``; tied trips and
    repeated rows all appear; a NULL vendor gives nothing.
    """
    kept = _located_within(gps_trips, (None, max_km), (min_minutes, None))
    return rows_at_group_max(kept, ["vendor_id"], "max_distance_km")


def longest_trip_ties_udf(gps_trips: DataFrame, max_km: float = 50.0, min_minutes: float = 10.0) -> DataFrame:
    """``longest_trip_ties`` with the distance from a pandas UDF: the same rows,
    for comparing Python functions with built-in ones on one job."""
    kept = _located_within(gps_trips, (None, max_km), (min_minutes, None), haversine_km_udf(*GPS_COORDS))
    return rows_at_group_max(kept, ["vendor_id"], "max_distance_km")


def longest_trip_ranked(gps_trips: DataFrame, max_km: float = 50.0, max_minutes: float = 1000.0) -> DataFrame:
    """Exactly one longest trip per vendor (NULL vendor its own group).

    Keeps 0 < km < ``max_km`` and 0 < minutes < ``max_minutes``; among equal
    distances the longer duration wins. Vendor ascending, NULL first.
    """
    kept = _located_within(gps_trips, (0.0, max_km), (0.0, max_minutes))
    best = group_argmax(kept, ["vendor_id"], ["max_distance_km", "duration_min"])
    return best.orderBy(F.col("vendor_id").asc_nulls_first())


def validated_trip_pairs(
    lines: DataFrame, max_km: float = 50.0, min_minutes: float = 10.0, max_km_per_min: float = 120.0
) -> DataFrame:
    """Per raw GPS line that passes the shape checks: vendor and (km, minutes).

    A line needs 11+ fields, non-zero numeric coordinates in range and a
    space in both time fields. Its pair is (0, 0) when a time is not a real
    ``yyyy-MM-dd HH:mm:ss`` date-time or the trip breaks a limit (more than
    ``max_km``, under ``min_minutes``, faster than ``max_km_per_min``).
    """
    f = F.col("f")
    split = lines.select(split_fields(F.col("value")).alias("f"))
    parsed = split.select(
        "f",
        F.get(f, 0).try_cast("int").alias("vendor_id"),
        F.get(f, 1).alias("t1"),
        F.get(f, 2).alias("t2"),
        *[parse_decimal(F.get(f, i)).alias(c) for i, c in zip((5, 6, 9, 10), ("lon1", "lat1", "lon2", "lat2"))],
    )
    shaped = (
        wellformed_line("f", 11, (1, 2))
        & nonzero_coords("lon1", "lat1", "lon2", "lat2")
        & coords_in_range("lon1", "lat1")
        & coords_in_range("lon2", "lat2")
    )
    kept = rows_where(parsed, shaped, [F.col(c) for c in ("vendor_id", "t1", "t2", "lon1", "lat1", "lon2", "lat2")])
    start = parse_timestamp("t1", (SPACE_SECONDS_PATTERN,))
    end = parse_timestamp("t2", (SPACE_SECONDS_PATTERN,))
    km = haversine_km("lon1", "lat1", "lon2", "lat2")
    minutes = duration_minutes(start, end)
    with_trip = kept.select("vendor_id", start.alias("s"), end.alias("e"), km.alias("km"), minutes.alias("mins"))
    plausible = (
        F.col("s").isNotNull()
        & F.col("e").isNotNull()
        & trip_within_bounds("km", "mins", (None, max_km), (min_minutes, None), closed=True)
        & ~(F.try_divide(F.col("km"), F.col("mins")) > max_km_per_min)
    )
    km_out, mins_out = mask_rejected_trips("km", "mins", plausible)
    return with_trip.select("vendor_id", km_out.alias("max_distance_km"), mins_out.alias("duration_min"))


def longest_trip_validated(lines: DataFrame, **limits: float) -> DataFrame:
    """Longest plausible trip per vendor from raw GPS lines; a vendor whose
    trips were all rejected gets (0, 0). Ties go to the longer duration."""
    pairs = validated_trip_pairs(lines, **limits)
    return group_argmax(pairs, ["vendor_id"], ["max_distance_km", "duration_min"])


def report_line() -> Column:
    """``vendor,km,minutes`` with 2 and 1 decimals, halves away from zero;
    an empty vendor id renders as empty text."""
    return F.concat_ws(
        ",",
        F.coalesce(F.col("vendor_id").cast("string"), F.lit("")),
        F.format_string("%.2f", F.round("max_distance_km", 2)),
        F.format_string("%.1f", F.round("duration_min", 1)),
    )


def longest_trip_report_lines(lines: DataFrame, **limits: float) -> DataFrame:
    """The validated longest trip per vendor as one formatted text line each."""
    return longest_trip_validated(lines, **limits).select(report_line().alias("line"))


def gps_trip_bound_violations(gps_trips: DataFrame) -> DataFrame:
    """Per vendor, how many trips fail each plausibility test.

    ``bad_coordinates`` counts trips with any coordinate NULL or zero; the
    other tests apply to located trips with both times present. A trip can
    fail several tests.
    """
    located = nonzero_coords(*GPS_COORDS)
    timed = located & F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    km, mins = trip_km(), trip_minutes()

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return gps_trips.groupBy(F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        n(~located).alias("bad_coordinates"),
        n(timed & (km >= 50)).alias("over_50_km"),
        n(timed & (km == 0)).alias("zero_distance"),
        n(timed & (mins <= 10)).alias("under_10_min"),
        n(timed & (mins >= 1000)).alias("over_1000_min"),
    )


def gps_hourly_speed(gps_trips: DataFrame, min_minutes: float = 1.0, max_minutes: float = 180.0) -> DataFrame:
    """Mean speed in km/h by pickup hour over plausible trips: located,
    in-range coordinates and a duration within [min_minutes, max_minutes]."""
    located = gps_trips.where(
        nonzero_coords(*GPS_COORDS)
        & coords_in_range("pickup_longitude", "pickup_latitude")
        & coords_in_range("dropoff_longitude", "dropoff_latitude")
    ).select(hour_of_day("tpep_pickup_datetime").alias("hour_of_day"), trip_km().alias("km"), trip_minutes().alias("mins"))
    kept = rows_where(located, F.col("mins").between(min_minutes, max_minutes), [F.col(c) for c in ("hour_of_day", "km", "mins")])
    return kept.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("km") / (F.col("mins") / 60.0)).alias("avg_speed_kmh"),
    )


def _endpoint_issue(lon: str, lat: str) -> dict[str, Column]:
    null = F.col(lon).isNull() | F.col(lat).isNull()
    zero = ~null & ((F.col(lon) == 0) | (F.col(lat) == 0))
    bad = ~null & ~zero & ~coords_in_range(lon, lat)
    ok = ~null & ~zero & ~bad
    return {"null": null, "zero": zero, "out_of_range": bad, "ok": ok}


def gps_coordinate_quality(gps_trips: DataFrame) -> DataFrame:
    """Trip endpoints by coordinate defect: null, zero, out_of_range or ok.

    One scan; all eight (endpoint, issue) rows are present.
    """
    parts = []
    for endpoint, lon, lat in (
        ("pickup", "pickup_longitude", "pickup_latitude"),
        ("dropoff", "dropoff_longitude", "dropoff_latitude"),
    ):
        for issue, cond in _endpoint_issue(lon, lat).items():
            parts.append((f"{endpoint}|{issue}", cond))
    counts = category_counts(gps_trips, dict(parts), label="key", value="rows")
    return counts.select(
        F.split_part("key", F.lit("|"), F.lit(1)).alias("endpoint"),
        F.split_part("key", F.lit("|"), F.lit(2)).alias("issue"),
        "rows",
    )


def pickup_grid_density(gps_trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pickups per grid cell of 1/``cells_per_degree`` degree, busiest first.

    Cells are ``floor(coordinate * cells_per_degree)``, so negative values
    round down. Only located pickups within range count.
    """
    kept = gps_trips.where(
        nonzero_coords("pickup_longitude", "pickup_latitude")
        & coords_in_range("pickup_longitude", "pickup_latitude")
    )
    return (
        kept.groupBy(
            F.floor(F.col("pickup_latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("pickup_longitude") * cells_per_degree).cast("int").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("pickups"))
        .orderBy(F.col("pickups").desc(), "cell_lat", "cell_lon")
    )


_LOCATED_SQL = (
    "pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0"
)

GPS_TRIP_METRICS_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       {GPS_KM} AS distance_km, {TRIP_MINUTES} AS duration_min,
       CASE WHEN {TRIP_MINUTES} <> 0 THEN {GPS_KM} / {TRIP_MINUTES} END AS speed_km_per_min
FROM gps_trips
"""

LONGEST_TRIP_TIES_SQL = f"""
WITH t AS (
  SELECT VendorID AS vendor_id, {GPS_KM} AS km, {TRIP_MINUTES} AS mins
  FROM gps_trips WHERE {_LOCATED_SQL}
), k AS (SELECT * FROM t WHERE km < 50 AND mins > 10 AND vendor_id IS NOT NULL)
SELECT k.vendor_id, k.km AS max_distance_km, k.mins AS duration_min
FROM k JOIN (SELECT vendor_id, max(km) AS m FROM k GROUP BY 1) x
  ON k.vendor_id = x.vendor_id AND k.km = x.m
"""

LONGEST_TRIP_RANKED_SQL = f"""
WITH t AS (
  SELECT VendorID AS vendor_id, {GPS_KM} AS km, {TRIP_MINUTES} AS mins
  FROM gps_trips WHERE {_LOCATED_SQL}
)
SELECT vendor_id, max_distance_km, duration_min FROM (
  SELECT vendor_id, km AS max_distance_km, mins AS duration_min,
         row_number() OVER (PARTITION BY vendor_id ORDER BY km DESC, mins DESC) AS rn
  FROM t WHERE km > 0 AND km < 50 AND mins > 0 AND mins < 1000
) WHERE rn = 1 ORDER BY vendor_id NULLS FIRST
"""

_NUM = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_TS = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"

LONGEST_TRIP_VALIDATED_SQL = f"""
WITH f AS (SELECT string_split(value, ',') AS p FROM gps_trip_lines),
n AS (
  SELECT TRY_CAST(p[1] AS INTEGER) AS vendor_id, p[2] AS t1, p[3] AS t2,
    CASE WHEN regexp_full_match(p[6], {_NUM}) THEN CAST(p[6] AS DOUBLE) END AS lon1,
    CASE WHEN regexp_full_match(p[7], {_NUM}) THEN CAST(p[7] AS DOUBLE) END AS lat1,
    CASE WHEN regexp_full_match(p[10], {_NUM}) THEN CAST(p[10] AS DOUBLE) END AS lon2,
    CASE WHEN regexp_full_match(p[11], {_NUM}) THEN CAST(p[11] AS DOUBLE) END AS lat2
  FROM f WHERE len(p) >= 11
),
k AS (
  SELECT vendor_id,
    CASE WHEN regexp_full_match(t1, {_TS}) THEN TRY_CAST(t1 AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(t2, {_TS}) THEN TRY_CAST(t2 AS TIMESTAMP) END AS e,
    lon1, lat1, lon2, lat2
  FROM n
  WHERE lon1 <> 0 AND lat1 <> 0 AND lon2 <> 0 AND lat2 <> 0
    AND lat1 BETWEEN -90 AND 90 AND lat2 BETWEEN -90 AND 90
    AND lon1 BETWEEN -180 AND 180 AND lon2 BETWEEN -180 AND 180
    AND contains(t1, ' ') AND contains(t2, ' ')
),
m AS (
  SELECT vendor_id, s, e, {haversine_sql('lon1', 'lat1', 'lon2', 'lat2')} AS km, {minutes_sql('s', 'e')} AS mins FROM k
),
r AS (
  SELECT vendor_id,
    CASE WHEN s IS NULL OR e IS NULL OR km > 50 OR mins < 10 OR km / mins > 120 THEN 0.0 ELSE km END AS d,
    CASE WHEN s IS NULL OR e IS NULL OR km > 50 OR mins < 10 OR km / mins > 120 THEN 0.0 ELSE mins END AS u
  FROM m
)
SELECT vendor_id, max_distance_km, duration_min FROM (
  SELECT vendor_id, d AS max_distance_km, u AS duration_min,
         row_number() OVER (PARTITION BY vendor_id ORDER BY d DESC, u DESC) AS rn FROM r
) WHERE rn = 1
"""

GPS_TRIP_BOUND_VIOLATIONS_SQL = f"""
WITH t AS (
  SELECT VendorID,
         coalesce(pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0, false) AS located,
         tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AS timed,
         {GPS_KM} AS km, {TRIP_MINUTES} AS mins
  FROM gps_trips
)
SELECT VendorID AS vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE NOT located) AS bad_coordinates,
       count(*) FILTER (WHERE located AND timed AND km >= 50) AS over_50_km,
       count(*) FILTER (WHERE located AND timed AND km = 0) AS zero_distance,
       count(*) FILTER (WHERE located AND timed AND mins <= 10) AS under_10_min,
       count(*) FILTER (WHERE located AND timed AND mins >= 1000) AS over_1000_min
FROM t GROUP BY 1
"""

GPS_HOURLY_SPEED_SQL = f"""
WITH t AS (
  SELECT tpep_pickup_datetime, {GPS_KM} AS km, {TRIP_MINUTES} AS mins FROM gps_trips
  WHERE {_LOCATED_SQL}
    AND pickup_latitude BETWEEN -90 AND 90 AND dropoff_latitude BETWEEN -90 AND 90
    AND pickup_longitude BETWEEN -180 AND 180 AND dropoff_longitude BETWEEN -180 AND 180
)
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       avg(km / (mins / 60.0)) AS avg_speed_kmh
FROM t WHERE mins BETWEEN 1 AND 180 GROUP BY 1
"""

GPS_COORDINATE_QUALITY_SQL = """
WITH e AS (
  SELECT 'pickup' AS endpoint, pickup_longitude AS lon, pickup_latitude AS lat FROM gps_trips
  UNION ALL
  SELECT 'dropoff', dropoff_longitude, dropoff_latitude FROM gps_trips
), c AS (
  SELECT endpoint, CASE WHEN lon IS NULL OR lat IS NULL THEN 'null'
                        WHEN lon = 0 OR lat = 0 THEN 'zero'
                        WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'out_of_range'
                        ELSE 'ok' END AS issue
  FROM e
), k AS (
  SELECT * FROM (VALUES ('pickup'), ('dropoff')) a(endpoint),
                (VALUES ('null'), ('zero'), ('out_of_range'), ('ok')) b(issue)
)
SELECT k.endpoint, k.issue, count(c.issue) AS rows
FROM k LEFT JOIN c ON k.endpoint = c.endpoint AND k.issue = c.issue
GROUP BY 1, 2
"""

PICKUP_GRID_DENSITY_SQL = """
SELECT CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_lon, count(*) AS pickups
FROM gps_trips
WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
  AND pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""

GPS_DETOUR_RATIO_SQL = f"""
WITH t AS (
  SELECT VendorID, hour(tpep_pickup_datetime) AS h, trip_distance * 1.609344 AS m, {GPS_KM} AS km, {TRIP_MINUTES} AS minutes
  FROM gps_trips
  WHERE pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0 AND trip_distance > 0
)
SELECT VendorID AS vendor_id, CAST(h AS INTEGER) AS hour_of_day, count(*) AS trips, sum(m) AS metered_km, sum(km) AS direct_km,
  sum(m) / sum(km) AS detour_ratio
FROM t WHERE km > 0 AND km < 50 AND minutes > 0 AND minutes < 1000 GROUP BY 1, 2
"""
