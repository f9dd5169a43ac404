"""Builders for small hand-made trip tables used by the unit tests."""

from __future__ import annotations

import datetime as dt

from fareflow.schemas import GPS_TRIP_COLUMNS, GPS_TRIP_SCHEMA, YELLOW_TRIP_COLUMNS, YELLOW_TRIP_SCHEMA, ZONE_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def gps_rows(spark, rows: list[dict]):
    """GPS trips from dicts; unspecified columns are NULL or a plain default."""
    defaults = dict(
        passenger_count=1, trip_distance=1.0, RateCodeID=1, store_and_fwd_flag="N", payment_type=1,
        fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
        improvement_surcharge=0.3, total_amount=10.8,
    )
    full = [tuple({**defaults, **r}.get(c) for c in GPS_TRIP_COLUMNS) for r in rows]
    return spark.createDataFrame(full, GPS_TRIP_SCHEMA)


def yellow_rows(spark, rows: list[dict]):
    """Zoned trips from dicts; unspecified columns are NULL or a plain default."""
    defaults = dict(
        VendorID=1, passenger_count=1, trip_distance=1.0, RatecodeID=1, store_and_fwd_flag="N",
        PULocationID=1, DOLocationID=2, payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5,
        tip_amount=0.0, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=11.5,
        congestion_surcharge=0.0, Airport_fee=0.0,
    )
    full = [tuple({**defaults, **r}.get(c) for c in YELLOW_TRIP_COLUMNS) for r in rows]
    return spark.createDataFrame(full, YELLOW_TRIP_SCHEMA)


def zone_rows(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ZONE_SCHEMA)
