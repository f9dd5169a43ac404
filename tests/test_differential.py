"""The same question answered different ways gives the same answer."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from fareflow.operators.joins import JOIN_STRATEGIES, lookup_join_with_strategy
from fareflow.plans.centroids import hourly_pickup_centroid, hourly_pickup_centroid_text, hourly_pickup_centroid_udf
from fareflow.plans.zones import intra_borough_trips, intra_borough_trips_sql
from fareflow.sources.tables import TripTables


def tables(spark, data_root, name="sf0.001"):
    return TripTables(spark, os.path.join(data_root, name))


def test_join_strategies_agree(spark, data_root):
    t = tables(spark, data_root)
    results = []
    for strategy in JOIN_STRATEGIES:
        joined = lookup_join_with_strategy(t.yellow_trips(), t.taxi_zones(), "PULocationID", "LocationID", strategy)
        results.append(sorted(tuple(r) for r in joined.groupBy("Borough").count().collect()))
    assert all(r == results[0] for r in results)


def test_centroid_from_lines_equals_typed_and_udf(spark, data_root):
    gps = tables(spark, data_root).gps_trips().where(F.col("tpep_pickup_datetime").isNotNull())
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in gps.columns]
    lines = gps.select(F.concat_ws(",", *cols).alias("value"))
    typed = {r.hour_of_day: r for r in hourly_pickup_centroid(gps).collect()}
    udf = {r.hour_of_day: r for r in hourly_pickup_centroid_udf(gps).collect()}
    text = {int(r.hour_label): r for r in hourly_pickup_centroid_text(lines).collect()}
    assert typed.keys() == udf.keys() == text.keys()
    for h in typed:
        assert typed[h] == udf[h]
        assert math.isclose(typed[h].avg_longitude, text[h].avg_longitude, rel_tol=1e-12)
        assert math.isclose(typed[h].avg_latitude, text[h].avg_latitude, rel_tol=1e-12)


def test_dataframe_and_sql_agree(spark, data_root):
    t = tables(spark, data_root, "odd")
    a = intra_borough_trips(t.yellow_trips(), t.taxi_zones()).collect()
    b = intra_borough_trips_sql(t.yellow_trips(), t.taxi_zones()).collect()
    assert a == b


def test_results_do_not_depend_on_time_zone_or_partitioning(spark, data_root):
    t = tables(spark, data_root)
    before = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(hourly_pickup_centroid(t.gps_trips().repartition(7)).collect(), key=lambda r: (r[0] is not None, r[0] or 0))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(hourly_pickup_centroid(t.gps_trips()).collect(), key=lambda r: (r[0] is not None, r[0] or 0))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before[0])
        spark.conf.set("spark.sql.shuffle.partitions", before[1])
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.hour_of_day == y.hour_of_day
        assert math.isclose(x.avg_longitude, y.avg_longitude, rel_tol=1e-12)
