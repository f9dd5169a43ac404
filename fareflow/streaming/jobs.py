"""Streaming transformations of the trip feed.

Each function takes a streaming DataFrame and returns the streaming result.
The running counts keep every row however late it arrives (no watermark):
a trip reported 72 hours late, or one stamped in another year, still counts,
so the final state equals the batch computation over the whole feed. That
exactness has a price, state that grows with the number of distinct keys
(hour windows, sessions, distinct rows); ``late_trip_counts`` shows how a
watermark bounds it by measuring what a given delay would drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import money_sum
from fareflow.functions.time import hour_in_range, ntz_literal
from fareflow.operators.joins import bounded_broadcast

PICKUP = "tpep_pickup_datetime"

# Session gap: pickups less than 30 minutes apart share a session. Spark
# merges session windows that touch, so the gap is one microsecond short of
# 30 minutes and the microsecond is added back to the session end.
SESSION_GAP = "1799999999 microseconds"


EVENT = "__event_time"


def event_instant(ts: Column) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` read as a UTC instant (``TIMESTAMP``),
    independent of the session time zone; watermarks need an instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(((ts - epoch).cast("decimal(24,6)") * 1_000_000).cast("bigint"))


def wall_clock(instant: Column) -> Column:
    """Inverse of ``event_instant``: the UTC instant as a wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)"))


def _windowed(trips: DataFrame, duration: str, slide: str | None, late_limit: str | None):
    """The stream and its event-time window column.

    Without ``late_limit`` every row counts however late it arrives, and the
    window is taken on the wall-clock pickup. With it (e.g. ``"72 hours"``)
    the stream gets a watermark: rows later than the limit are dropped and
    window state older than the watermark is released, so state stays
    bounded. The window is then taken on the event instant and its start
    converted back to wall-clock time.
    """
    trips = trips.where(F.col(PICKUP).isNotNull())
    if not late_limit:
        w = F.window(PICKUP, duration, slide) if slide else F.window(PICKUP, duration)
        return trips, w.start
    trips = trips.withColumn(EVENT, event_instant(F.col(PICKUP))).withWatermark(EVENT, late_limit)
    w = F.window(EVENT, duration, slide) if slide else F.window(EVENT, duration)
    return trips, wall_clock(w.start)


def hourly_zone_pickups(trips: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Pickups per pickup zone in tumbling one-hour event-time windows."""
    trips, start = _windowed(trips, "1 hour", None, late_limit)
    return trips.groupBy(start.alias("window_start"), F.col("PULocationID").alias("location_id")).agg(
        F.count(F.lit(1)).alias("pickups")
    )


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running trips and recorded revenue per pickup borough (stream-static
    join with the zone lookup, broadcast after its size check)."""
    side = bounded_broadcast(zones.select(F.col("LocationID").alias("__k"), F.col("Borough").alias("borough")))
    joined = trips.join(side, trips["PULocationID"] == side["__k"])
    return joined.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_revenue")
    )


def night_trips(trips: DataFrame, start: int = 23, end: int = 7) -> DataFrame:
    """Running night pickups per vendor."""
    return (
        trips.where(hour_in_range(PICKUP, start, end))
        .groupBy(F.col("VendorID").alias("vendor_id"))
        .agg(F.count(F.lit(1)).alias("night_trips"))
    )


def distinct_trips(trips: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Each distinct row once, however far apart its repeats arrive; values
    are emitted as they arrived. With ``late_limit`` only repeats within that
    event-time distance are recognised, which bounds the state."""
    if late_limit:
        columns = trips.columns
        marked = trips.withColumn(EVENT, event_instant(F.col(PICKUP))).withWatermark(EVENT, late_limit)
        return marked.dropDuplicatesWithinWatermark(columns).select(*columns)
    return trips.dropDuplicates()


def sliding_borough_demand(trips: DataFrame, zones: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Pickups per borough in one-hour windows sliding every 15 minutes."""
    side = bounded_broadcast(zones.select(F.col("LocationID").alias("__k"), F.col("Borough").alias("borough")))
    trips, start = _windowed(trips, "60 minutes", "15 minutes", late_limit)
    joined = trips.join(side, trips["PULocationID"] == side["__k"])
    return joined.groupBy(start.alias("window_start"), "borough").agg(F.count(F.lit(1)).alias("pickups"))


def zone_sessions(trips: DataFrame) -> DataFrame:
    """Activity sessions per pickup zone: bursts of pickups separated by
    gaps of at least 30 minutes; a session ends 30 minutes after its last
    pickup.

    Sessions are merged per zone, so within one micro-batch all rows of a
    zone meet in one task; a hot zone (an airport with a tenth of all
    pickups) therefore costs a tenth of the batch in one task. Size the
    batches with ``maxFilesPerTrigger`` so that share stays small.
    """
    kept = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    return kept.groupBy(
        F.col("PULocationID").alias("location_id"), F.session_window(PICKUP, SESSION_GAP).alias("s")
    ).agg(F.count(F.lit(1)).alias("pickups"))


def session_rows(sessions: DataFrame) -> DataFrame:
    """Flatten ``zone_sessions`` output to its reported columns."""
    return sessions.select(
        "location_id",
        F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "pickups",
    )


def late_trip_counts(batch: DataFrame, watermark_before, delay_seconds: int) -> DataFrame:
    """Per hour window, rows of one micro-batch that arrive behind the
    watermark (the latest pickup seen in earlier batches minus the delay).

    ``watermark_before`` is that latest earlier pickup, or ``None`` for the
    first batch, in which nothing is late.
    """
    if watermark_before is None:
        return batch.limit(0).select(
            F.window(PICKUP, "1 hour").start.alias("window_start"), F.lit(0).cast("bigint").alias("late_trips")
        )
    cutoff = ntz_literal(watermark_before) - F.make_dt_interval(secs=F.lit(delay_seconds))
    late = batch.where(F.col(PICKUP) < cutoff)
    return late.groupBy(F.window(PICKUP, "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("late_trips")
    )


# Final results of the streaming reports, stated as batch SQL over the whole
# feed (DuckDB dialect).

STREAM_HOURLY_ZONE_PICKUPS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID AS location_id, count(*) AS pickups
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

STREAM_BOROUGH_REVENUE_SQL = """
SELECT z.Borough AS borough, count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_revenue
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1
"""

STREAM_NIGHT_TRIPS_SQL = """
SELECT VendorID AS vendor_id, count(*) AS night_trips FROM yellow_trips
WHERE hour(tpep_pickup_datetime) >= 23 OR hour(tpep_pickup_datetime) < 7 GROUP BY 1
"""

STREAM_DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"

STREAM_SLIDING_BOROUGH_DEMAND_SQL = """
WITH q AS (
  SELECT z.Borough AS borough,
         date_trunc('hour', tpep_pickup_datetime)
           + INTERVAL 15 MINUTE * CAST(floor(minute(tpep_pickup_datetime) / 15) AS INTEGER) AS q0
  FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT q0 - INTERVAL 15 MINUTE * k AS window_start, borough, count(*) AS pickups
FROM q, (VALUES (0), (1), (2), (3)) s(k) GROUP BY 1, 2
"""

STREAM_ZONE_SESSIONS_SQL = """
WITH t AS (
  SELECT PULocationID AS location_id, tpep_pickup_datetime AS ts,
    CASE WHEN lag(tpep_pickup_datetime) OVER w IS NULL
           OR tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
  WINDOW w AS (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY location_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t
)
SELECT location_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS pickups
FROM s GROUP BY location_id, sid
"""
