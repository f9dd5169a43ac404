"""Daily summaries of the trips that answer for any period.

A summary holds a day's number of trips, a sketch of its routes and a sketch of
its distances. Summaries of several days merge into one for all of them, so a
period of any length is answered without going back to the trips, and new trips
only add summaries of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

PICKUP = "tpep_pickup_datetime"
# Size of the route sketch (a standard error of 0.4 percent) and of the
# distance sketch (ranks are off by less than half a percent).
ROUTE_BITS, DISTANCE_ITEMS = 16, 800


def add_trips(trips: DataFrame, table: str) -> None:
    """Adds the summaries of new trips to the table at the path ``table``.

    A date may have several summaries, one from each time trips were added.
    """
    both = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    route = F.when(both, F.concat_ws(">", "PULocationID", "DOLocationID"))
    daily = trips.where(F.col(PICKUP).isNotNull()).groupBy(F.col(PICKUP).cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(route, F.lit(ROUTE_BITS)).alias("routes"),
        F.kll_sketch_agg_double("trip_distance", F.lit(DISTANCE_ITEMS)).alias("distances"),
    )
    daily.write.mode("append").parquet(table)


def _merged(over: WindowSpec | None = None) -> list[Column]:
    merged = {"trips": F.sum("trips"), "routes": F.hll_union_agg("routes"), "distances": F.kll_merge_agg_double("distances", F.lit(DISTANCE_ITEMS))}
    return [(c.over(over) if over else c).alias(name) for name, c in merged.items()]


def _answers() -> list[Column]:
    median = F.when(F.kll_sketch_get_n_double("distances") > 0, F.kll_sketch_get_quantile_double("distances", F.lit(0.5)))
    return [F.col("trips"), F.hll_sketch_estimate("routes").alias("distinct_routes"), median.alias("median_distance")]


def period_profile(spark: SparkSession, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """Trips, distinct routes and median distance from ``first`` to ``last``,
    both included; no row without trips."""
    days = spark.read.parquet(table).where(F.col("pickup_date").between(first, last))
    return days.agg(*_merged()).where("trips > 0").select(*_answers())


def rolling_route_profile(spark: SparkSession, table: str, days: int = 28) -> DataFrame:
    """For each date with trips, the profile of the ``days`` days up to it.

    There is one merged summary per date, so the window that slides over them
    has as many rows as the calendar, whatever the number of trips.
    """
    daily = spark.read.parquet(table).groupBy("pickup_date").agg(*_merged())
    numbered = daily.withColumn("day", F.datediff("pickup_date", F.lit(dt.date(1970, 1, 1))))
    sliding = Window.orderBy("day").rangeBetween(1 - days, 0)
    merged = numbered.select("pickup_date", *_merged(sliding))
    return merged.select("pickup_date", *_answers())
