"""Alerts for pickup zones that fall silent while trips keep being delivered.

After each delivery the clock is the latest pickup time of all messages so far.
A zone is silent when its own latest pickup lies too far behind it. What counts
is the moment a zone turns silent, which mostly comes with a delivery that holds
nothing from that zone, so every zone known so far is looked at after every
delivery.

Between micro-batches a small table remembers each zone's latest pickup, whether
it was silent, and the clock. A batch reads the table of the last one and writes
its own and its alerts into folders named by its id. If it is repeated after a
failure, it replaces exactly those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.time import duration_seconds
from fareflow.sources.files import parquet_sink

PICKUP = "tpep_pickup_datetime"
_STATE = "location_id long, latest long, silent boolean, clock long"
_NEVER = np.iinfo(np.int64).min
_EPOCH = "1970-01-01 00:00:00"


def silent_zone_handler(alerts: str, state: str, hours: int = 24) -> Callable[[DataFrame, int], None]:
    """Handles micro-batches of trip messages, which hold whole deliveries.

    Deliveries must arrive in ascending order; a batch may hold several.
    """
    limit = hours * 3_600_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(_STATE).parquet(f"{state}/batch={batch_id - 1}") if batch_id else spark.createDataFrame([], _STATE)
        at = (duration_seconds(F.lit(_EPOCH).cast("timestamp_ntz"), PICKUP).cast("decimal(24,6)") * 1_000_000).cast("long")
        heard = batch.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
        latest = heard.groupBy(F.col("PULocationID").alias("location_id"), "delivery").agg(F.max(at).alias("latest")).persist()
        # One row per delivery of the batch, however many messages it holds.
        each = latest.groupBy("delivery").agg(F.max("latest").alias("latest")).orderBy("delivery").toPandas()
        start = before.agg(F.max("clock")).first()[0]
        deliveries = each["delivery"].to_numpy(np.int64)
        clock = np.maximum.accumulate(np.append(_NEVER if start is None else start, each["latest"].to_numpy(np.int64)))[1:]

        def follow(zone: pd.DataFrame) -> pd.DataFrame:
            """A zone through the deliveries; the last row is its new state."""
            known, own = zone[zone.delivery.isna()], zone[zone.delivery.notna()]
            pickups = np.full(len(deliveries), _NEVER)
            pickups[np.searchsorted(deliveries, own.delivery.to_numpy(np.int64))] = own.latest.to_numpy(np.int64)
            pickups = np.maximum.accumulate(np.append(known.latest.iloc[0] if len(known) else _NEVER, pickups))[1:]
            heard_of = pickups > _NEVER
            silent = heard_of & (clock - np.where(heard_of, pickups, 0) > limit)
            turned = np.flatnonzero(silent & ~np.append(len(known) > 0 and bool(known.silent.iloc[0]), silent[:-1]))
            rows = pd.DataFrame({"delivery": deliveries[turned], "latest": pickups[turned], "silent": True, "clock": clock[turned]}).astype({"delivery": "Int64"})
            last = pd.DataFrame({"delivery": [pd.NA], "latest": [pickups[-1]], "silent": [silent[-1]], "clock": [clock[-1]]}).astype({"delivery": "Int64"})
            found = pd.concat([rows, last]) if len(rows) else last
            return found.assign(location_id=zone.location_id.iloc[0])[["location_id", "delivery", "latest", "silent", "clock"]]

        if len(deliveries):
            seen = latest.select("location_id", "delivery", "latest", F.lit(None).cast("boolean").alias("silent")).union(
                before.select("location_id", F.lit(None).cast("long"), "latest", "silent")
            )
            followed = seen.groupBy("location_id").applyInPandas(follow, "location_id long, delivery long, latest long, silent boolean, clock long").persist()
        else:
            followed = before.select("location_id", F.lit(None).cast("long").alias("delivery"), "latest", "silent", "clock")
        at_time = (F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("latest") / F.lit(1_000_000)).cast("decimal(18,6)"))).alias("last_pickup")
        parquet_sink(followed.where("delivery is not null").select("location_id", "delivery", at_time), f"{alerts}/batch={batch_id}")
        parquet_sink(followed.where("delivery is null").select("location_id", "latest", "silent", "clock"), f"{state}/batch={batch_id}")
        followed.unpersist()
        latest.unpersist()

    return handle


def read_silent_zones(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(alerts).select("location_id", "delivery", "last_pickup")


STREAM_SILENT_ZONES_SQL = """
WITH m AS (
  SELECT delivery, PULocationID AS zone, max(tpep_pickup_datetime) AS picked FROM trip_messages
  WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY ALL
), d AS (SELECT delivery, max(max(picked)) OVER (ORDER BY delivery) AS clock FROM m GROUP BY delivery),
g AS (
  SELECT z.zone, d.delivery, d.clock, max(m.picked) OVER (PARTITION BY z.zone ORDER BY d.delivery) AS latest
  FROM (SELECT DISTINCT zone FROM m) z CROSS JOIN d LEFT JOIN m ON m.zone = z.zone AND m.delivery = d.delivery
), s AS (SELECT *, coalesce(clock - latest > INTERVAL 24 HOUR, false) AS silent FROM g)
SELECT zone AS location_id, delivery, latest AS last_pickup FROM s
QUALIFY silent AND NOT coalesce(lag(silent) OVER (PARTITION BY zone ORDER BY delivery), false)
"""
