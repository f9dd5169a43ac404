"""Mean pickup (and dropoff) point per hour of day.

Coordinates of exactly zero mean "no fix" and are ignored; no range check is
applied, so a feed's swapped or absurd values are averaged in as they are.
The same answer is offered three ways: from typed trips, straight from raw
CSV lines, and with the hour taken by a vectorised Python function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.filters import wellformed_line
from fareflow.functions.geo import nonzero_coords
from fareflow.functions.text import hour_label, parse_decimal, split_fields
from fareflow.functions.time import hour_of_day
from fareflow.functions.udfs import hour_of_day_udf
from fareflow.operators.ranking import rows_where


def _hourly_centroid(trips: DataFrame, ts: str, lon: str, lat: str, hour=None) -> DataFrame:
    hour = hour if hour is not None else hour_of_day(ts)
    return (
        trips.where(nonzero_coords(lon, lat))
        .groupBy(hour.alias("hour_of_day"))
        .agg(F.avg(lon).alias("avg_longitude"), F.avg(lat).alias("avg_latitude"))
        .orderBy("hour_of_day")
    )


def hourly_pickup_centroid(gps_trips: DataFrame) -> DataFrame:
    """Mean pickup longitude and latitude per pickup hour (NULL time: NULL hour)."""
    return _hourly_centroid(gps_trips, "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude")


def hourly_pickup_centroid_udf(gps_trips: DataFrame) -> DataFrame:
    """``hourly_pickup_centroid`` with the hour from a pandas UDF; same rows."""
    return _hourly_centroid(
        gps_trips,
        "tpep_pickup_datetime",
        "pickup_longitude",
        "pickup_latitude",
        hour=hour_of_day_udf(F.col("tpep_pickup_datetime")),
    )


def hourly_dropoff_centroid(gps_trips: DataFrame) -> DataFrame:
    """Mean dropoff longitude and latitude per dropoff hour."""
    return _hourly_centroid(gps_trips, "tpep_dropoff_datetime", "dropoff_longitude", "dropoff_latitude")


def hourly_pickup_centroid_text(lines: DataFrame) -> DataFrame:
    """Hourly mean pickup point straight from raw GPS trip CSV lines.

    A line counts when it has at least 7 fields, its pickup field contains a
    space, and fields 5 and 6 are decimal numbers, neither zero. The key is
    the pickup text between the space and the next colon, as written.
    Anything else (headers, blanks, short or junk lines) is skipped.
    """
    split = lines.select(split_fields(F.col("value")).alias("f"))
    f = F.col("f")
    parsed = split.select(
        wellformed_line(f, 7, (1,)).alias("shaped"),
        F.get(f, 1).alias("pickup"),
        parse_decimal(F.get(f, 5)).alias("lon"),
        parse_decimal(F.get(f, 6)).alias("lat"),
    )
    counted = F.col("shaped") & nonzero_coords("lon", "lat")
    kept = rows_where(parsed, counted, [F.col("pickup"), F.col("lon"), F.col("lat")])
    return (
        kept.groupBy(hour_label("pickup").alias("hour_label"))
        .agg(F.avg("lon").alias("avg_longitude"), F.avg("lat").alias("avg_latitude"))
        .orderBy("hour_label")
    )


def centroid_text_line(df: DataFrame):
    """Render a centroid row as ``hour,longitude,latitude`` text."""
    key = df.columns[0]
    return F.concat_ws(
        ",",
        F.coalesce(F.col(key).cast("string"), F.lit("")),
        F.col("avg_longitude").cast("string"),
        F.col("avg_latitude").cast("string"),
    ).alias("value")


HOURLY_PICKUP_CENTROID_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
       avg(pickup_longitude) AS avg_longitude, avg(pickup_latitude) AS avg_latitude
FROM gps_trips
WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
GROUP BY 1 ORDER BY 1
"""

HOURLY_DROPOFF_CENTROID_SQL = """
SELECT CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS hour_of_day,
       avg(dropoff_longitude) AS avg_longitude, avg(dropoff_latitude) AS avg_latitude
FROM gps_trips
WHERE dropoff_longitude <> 0 AND dropoff_latitude <> 0
GROUP BY 1 ORDER BY 1
"""

HOURLY_PICKUP_CENTROID_TEXT_SQL = r"""
WITH f AS (
  SELECT string_split(value, ',') AS p FROM gps_trip_lines
), t AS (
  SELECT p[2] AS pickup,
         CASE WHEN regexp_full_match(p[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(p[6] AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(p[7], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(p[7] AS DOUBLE) END AS lat
  FROM f WHERE len(p) >= 7
)
SELECT regexp_extract(pickup, '^[^ ]* ([^:]*)', 1) AS hour_label,
       avg(lon) AS avg_longitude, avg(lat) AS avg_latitude
FROM t
WHERE contains(pickup, ' ') AND lon <> 0 AND lat <> 0
GROUP BY 1 ORDER BY 1
"""
