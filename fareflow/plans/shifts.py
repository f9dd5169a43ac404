"""Days on which the level of demand in a zone changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.operators.periods import main_period

PICKUP = "tpep_pickup_datetime"


def zone_demand_shifts(trips: DataFrame, weeks: int = 4, least_change: float = 0.25, least_score: float = 5.0) -> DataFrame:
    """Days from which a pickup zone has clearly more or fewer trips a day.

    The mean of the ``weeks`` weeks from a day on is compared with that of the
    weeks before it. Whole weeks have every weekday equally often, so weekends
    don't count as changes. Their difference is measured in standard errors,
    taken from how the days vary around their mean. A day is reported when that
    ``score`` is at least ``least_score``, the level changes by ``least_change``
    of the old one or more, and no day within ``weeks`` weeks has a higher
    score. Days without trips count as zero. Returns ``location_id``,
    ``shift_date``, ``trips_before`` and ``trips_after`` a day, ``score`` and
    ``shifted``. A zone without a shift has one row, its strongest change, with
    ``shifted`` false.
    """
    days = 7 * weeks
    daily = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull()).groupBy(
        F.col("PULocationID").alias("location_id"), F.col(PICKUP).cast("date").alias("day")
    ).agg(F.count(F.lit(1)).alias("trips"))
    period = main_period(trips, PICKUP)
    if period is None:
        return daily.select("location_id", F.col("day").alias("shift_date"), *[F.lit(0.0).alias(c) for c in ("trips_before", "trips_after", "score")], F.lit(False).alias("shifted")).limit(0)
    first, last = (F.lit(at.date()) for at in period)
    calendar = daily.select("location_id").distinct().select("location_id", F.explode(F.sequence(first, last, F.expr("INTERVAL '1' DAY"))).alias("day"))
    filled = calendar.join(daily, ["location_id", "day"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))

    by_day = Window.partitionBy("location_id").orderBy("day")
    before, after = by_day.rowsBetween(-days, -1), by_day.rowsBetween(0, days - 1)
    compared = filled.select(
        "location_id", "day", F.avg("trips").over(before).alias("trips_before"), F.avg("trips").over(after).alias("trips_after"),
        (F.var_samp("trips").over(before) + F.var_samp("trips").over(after)).alias("spread"),
        F.count("trips").over(before).alias("n_before"), F.count("trips").over(after).alias("n_after"),
    ).where((F.col("n_before") == days) & (F.col("n_after") == days))
    change = F.abs(F.col("trips_after") - F.col("trips_before"))
    # Counts vary by chance at least as much as their mean says.
    error = F.sqrt(F.greatest("spread", F.col("trips_before") + F.col("trips_after"), F.lit(1e-9)) / days)
    scored = compared.withColumns({"change": change, "score": change / error})
    near = by_day.rowsBetween(-days, days)
    # Of equal scores the first day holds.
    best = F.max(F.struct("score", -F.datediff("day", first))).over(near)
    found = scored.withColumn("best", best).where(F.struct("score", -F.datediff("day", first)) == F.col("best"))
    shifted = (F.col("score") >= least_score) & (F.col("change") >= least_change * F.col("trips_before"))
    strongest = F.row_number().over(Window.partitionBy("location_id").orderBy(F.desc("score"), "day")) == 1
    marked = found.withColumns({"shifted": shifted, "strongest": strongest}).where("shifted or strongest")
    return marked.select("location_id", F.col("day").alias("shift_date"), "trips_before", "trips_after", "score", "shifted")
