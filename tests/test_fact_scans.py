"""How often jobs read their largest table, which decides what they cost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareflow.plans import approx, quality, warehouse, zones
from fareflow.sources.tables import TripTables
from tests.compare import assert_same_rows


def counting(df):
    """``df`` and an accumulator of the rows read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


@pytest.mark.parametrize(
    "job, scans",
    [(approx.approx_heavy_zone_pairs, 1), (approx.sampled_borough_revenue, 2), (zones.fare_outliers_by_borough, 2)],
)
def test_scans_of_trips(spark, data_root, job, scans):
    t = TripTables(spark, f"{data_root}/sf0.001")
    trips, read = counting(t.yellow_trips())
    result = job(trips) if scans == 1 else job(trips, t.taxi_zones())
    assert result.collect()
    assert read.value == scans * t.yellow_trips().count()


def test_warehouse_parses_lines_once(spark, data_root, scratch):
    t = TripTables(spark, f"{data_root}/sf0.001")
    lines, read = counting(t.yellow_trip_lines())
    counts = warehouse.load_trip_warehouse(lines, t.taxi_zones(), scratch)
    assert read.value == counts["read"] == t.yellow_trip_lines().count()


def test_quarantine_is_counted_from_what_was_written(spark, data_root, scratch):
    t = TripTables(spark, f"{data_root}/sf0.001")
    trips, read = counting(t.yellow_trips())
    clean, rejected = f"{scratch}/clean", f"{scratch}/rejected"
    quality.write_trip_quarantine(trips, t.taxi_zones(), clean, rejected)
    counts = quality.written_quarantine_counts(spark, clean, rejected)
    assert_same_rows(counts, f"{data_root}/sf0.001", quality.YELLOW_TRIP_QUARANTINE_SQL)
    assert read.value == 2 * t.yellow_trips().count()
    assert counts.agg(F.sum("rows")).first()[0] == t.yellow_trips().count()
