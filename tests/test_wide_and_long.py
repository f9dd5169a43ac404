"""Very wide rows, very long fields, and streams that stop and go on."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fareflow import queries as q
from fareflow.operators.dedup import distinct_rows
from fareflow.plans.conversion import line_triage, monthly_trip_stats_csv
from fareflow.sources.csv_lines import YELLOW_LINES, malformed_lines


@pytest.mark.parametrize("width", [3, 70])
def test_signed_zeros_are_equal_at_any_width(spark, width):
    row = lambda first, last: (first, *[1.5] * (width - 2), last)
    rows = [row(0.0, 1.0), row(-0.0, 1.0), row(2.0, -0.0), row(2.0, -0.0), row(3.0, 0.0)]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(width))).repartition(3)
    got = sorted(tuple(r) for r in distinct_rows(df).collect())
    assert [r[0] for r in got] == [0.0, 2.0, 3.0]
    assert math.copysign(1, got[1][-1]) == -1 and math.copysign(1, got[2][-1]) == 1


def test_long_quoted_fields(spark):
    """Made-up broken lines: a quoted field of 100,000 characters, closed or not."""
    long = "x,\"\"" * 25_000
    lines = spark.createDataFrame([(f'1,"{long}",3',), (f'1,"{long}',), ("," * 25_000,)], "value string")
    counts = {r.line_class: r.line_count for r in line_triage(lines, YELLOW_LINES).collect()}
    assert sum(counts.values()) == 3 and counts["ok"] == 0
    assert malformed_lines(lines, YELLOW_LINES).count() == 3
    good = "1,2024-03-01T00:00:00.000,,,2.5" + "," * 25_000
    text = spark.createDataFrame([(good,), (good.replace("2.5", "2.53d"),), (good.replace("2024-03-01T00:00:00.000", "2024"),)], "value string")
    assert [tuple(r) for r in monthly_trip_stats_csv(lines.union(text)).collect()] == [(3, 1, 2.5)]


@pytest.mark.parametrize("name", ["stream_night_trips", "stream_hourly_zone_pickups", "stream_dedup_trips", "stream_borough_revenue", "stream_sliding_borough_demand", "stream_zone_sessions"])
def test_streams_go_on_in_their_state_folder(spark, data_root, scratch, name):
    """A second call adds what has arrived since the first one."""
    source = os.path.join(data_root, "sf0.001")
    trips = spark.read.parquet(os.path.join(source, "yellow_trips.parquet"))
    spark.read.parquet(os.path.join(source, "taxi_zones.parquet")).write.parquet(f"{scratch}/data/taxi_zones.parquet")
    early = F.coalesce(F.dayofmonth("tpep_pickup_datetime") < 15, F.lit(True))
    stream = getattr(q, name)
    for part in (early, ~early):
        trips.where(part).write.mode("append").parquet(f"{scratch}/data/yellow_trips.parquet")
        got = stream(spark, f"{scratch}/data", state=f"{scratch}/state")
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    assert rows(got) == rows(stream(spark, f"{scratch}/data"))
