"""Histories and alerts don't depend on how deliveries come in."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from fareflow import queries as q
from fareflow.plans.history import add_deliveries, trip_record_history, trips_as_of
from fareflow.plans.warehouse import latest_messages
from fareflow.schemas import TRIP_MESSAGE_SCHEMA


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_deliveries_in_any_order_and_twice(spark, data_root, scratch):
    messages = spark.read.parquet(os.path.join(data_root, "odd", "trip_messages.parquet"))
    add_deliveries(messages, f"{scratch}/at-once")
    parts = [messages.where(F.col("delivery") % 4 == i) for i in (2, 0, 3, 1, 0)]
    for part in parts:
        add_deliveries(part, f"{scratch}/in-parts")
    history = _rows(trip_record_history(spark, f"{scratch}/at-once"))
    assert history == _rows(trip_record_history(spark, f"{scratch}/in-parts"))
    middle = messages.selectExpr("percentile(delivery, 0.5)").first()[0] // 1
    expected = latest_messages(messages.where(F.col("delivery") <= middle))
    assert _rows(trips_as_of(spark, f"{scratch}/in-parts", middle).select(expected.columns)) == _rows(expected)


def test_only_changes_begin_a_stretch(spark, scratch):
    """Made-up messages about one trip: equal values, -0, a change and back."""
    row = lambda message, delivery, total, zone=5: (message, 1, delivery, 1, None, None, zone, None, total)
    rows = [row(1, 1, 0.0), row(2, 2, -0.0), row(3, 4, 9.0), row(4, 4, 7.0), row(5, 6, 0.0), row(6, 7, 0.0, None), row(7, 9, 0.0, None)]
    add_deliveries(spark.createDataFrame(rows, TRIP_MESSAGE_SCHEMA), f"{scratch}/one")
    got = trip_record_history(spark, f"{scratch}/one").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.total_amount, r.PULocationID) for r in got] == [(1, 4, 0.0, 5), (4, 6, 7.0, 5), (6, 7, 0.0, 5), (7, None, 0.0, None)]


def test_alerts_go_on_after_a_stop(spark, data_root, scratch):
    """Files that come in later, in one or several batches, give the same alerts."""
    messages = spark.read.parquet(os.path.join(data_root, "odd", "trip_messages.parquet"))
    expected = _rows(q.stream_silent_zones(spark, os.path.join(data_root, "odd")))
    assert len(expected) > 10
    last = messages.agg(F.max("delivery")).first()[0]
    cuts = [0, *sorted(random.Random(1).sample(range(1, last), 4)), last]
    table = f"{scratch}/trip_messages.parquet"
    for at, (low, high) in enumerate(zip(cuts, cuts[1:])):
        messages.where((F.col("delivery") > low) & (F.col("delivery") <= high)).coalesce(1).write.mode("append").parquet(table)
        if at in (1, 2, 4):
            got = q.stream_silent_zones(spark, scratch, state=f"{scratch}/state", files=1)
    assert _rows(got) == expected
