"""The period that a feed covers, told from stray dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def main_period(rows: DataFrame, ts: str, gap_days: int = 7) -> tuple[dt.datetime, dt.datetime] | None:
    """The first and last time of the stretch in which nearly all rows lie.

    A feed holds a few rows with wrong dates, years away or just past its end.
    Days with less than a tenth of the median day are left aside, and the rest
    is cut where more than ``gap_days`` days are missing; of these stretches
    the one with the most rows counts. None without any time.
    """
    day = F.col(ts).cast("date").alias("day")
    days = rows.where(F.col(ts).isNotNull()).groupBy(day).agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("first"), F.max(ts).alias("last"))
    # One row per date: these windows have as many rows as the calendar.
    everything, by_day = Window.partitionBy(), Window.orderBy("day")
    usual = days.withColumn("median", F.median("n").over(everything)).where(F.col("n") * 10 >= F.col("median"))
    cut = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap_days, F.lit(False)).cast("int")
    stretches = usual.withColumn("cut", cut).withColumn("stretch", F.sum("cut").over(by_day))
    found = stretches.groupBy("stretch").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    main = found.orderBy(F.desc("n"), "stretch").first()
    return main and (main["first"], main["last"])
