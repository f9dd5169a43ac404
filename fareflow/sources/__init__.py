"""Readers and writers: Parquet tables, raw CSV lines, typed CSV, text."""

from fareflow.sources.files import (
    csv_scan_strings,
    csv_scan_typed,
    csv_sink,
    parquet_scan,
    parquet_sink,
    text_scan,
    text_sink,
)
from fareflow.sources.tables import TripTables
from fareflow.sources.views import sql_over_views

__all__ = [
    "TripTables",
    "csv_scan_strings",
    "csv_scan_typed",
    "csv_sink",
    "parquet_scan",
    "parquet_sink",
    "sql_over_views",
    "text_scan",
    "text_sink",
]
