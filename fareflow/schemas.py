"""Schemas of the trip feeds and the zone lookup.

The two trip layouts both have 19 columns, so they are declared here once and
used by every reader that binds fields by position (raw CSV lines, typed CSV
scans) instead of trusting inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and types of the zoned (2024) trip file, in file order.
YELLOW_TRIP_FIELDS: tuple[tuple[str, str], ...] = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
)

# Column names and types of the GPS (2015) trip file, in file order.
GPS_TRIP_FIELDS: tuple[tuple[str, str], ...] = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("RateCodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
)

# Column names and types of the zone lookup.
ZONE_FIELDS: tuple[tuple[str, str], ...] = (
    ("LocationID", "bigint"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
)

YELLOW_TRIP_COLUMNS = tuple(name for name, _ in YELLOW_TRIP_FIELDS)
GPS_TRIP_COLUMNS = tuple(name for name, _ in GPS_TRIP_FIELDS)
ZONE_COLUMNS = tuple(name for name, _ in ZONE_FIELDS)

# The header line each raw trip file starts with.
YELLOW_TRIP_HEADER = ",".join(YELLOW_TRIP_COLUMNS)
GPS_TRIP_HEADER = ",".join(GPS_TRIP_COLUMNS)

# Charge columns of the zoned trips, in the order the total is itemised.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)

# Trips as vehicles deliver them, with repeats and corrections.
TRIP_MESSAGE_FIELDS = (
    ("message_id", "bigint"),
    ("trip_id", "bigint"),
    ("delivery", "bigint"),
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("total_amount", "double"),
)

# Placeholder boroughs of the lookup: literal values, not NULLs.
PLACEHOLDER_BOROUGHS = ("Unknown", "N/A")


def ddl(fields: tuple[tuple[str, str], ...]) -> str:
    """A schema as a DDL string, e.g. ``"VendorID int, ..."``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct_type(fields: tuple[tuple[str, str], ...]) -> T.StructType:
    """A schema as a ``StructType``; every column is nullable."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


YELLOW_TRIP_SCHEMA = struct_type(YELLOW_TRIP_FIELDS)
GPS_TRIP_SCHEMA = struct_type(GPS_TRIP_FIELDS)
ZONE_SCHEMA = struct_type(ZONE_FIELDS)
TRIP_MESSAGE_SCHEMA = struct_type(TRIP_MESSAGE_FIELDS)
