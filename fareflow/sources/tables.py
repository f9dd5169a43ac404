"""Typed access to a folder of trip tables stored as Parquet.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
``yellow_trips`` (zoned trips), ``gps_trips`` (GPS trips), ``taxi_zones``
(zone lookup) and the raw-line tables ``yellow_trip_lines``,
``gps_trip_lines`` and ``zone_lines`` (one string column ``value``). Readers
return lazy DataFrames; Catalyst prunes the columns and pushes filters into
the scan of whatever a job uses.

The same tables can be read where they arrive, as headed files ``<table>.csv``.
The raw-line tables are then the lines of those files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareflow.schemas import GPS_TRIP_SCHEMA, YELLOW_TRIP_SCHEMA, ZONE_SCHEMA
from fareflow.sources.files import csv_scan_typed, text_scan

SCHEMAS = {"yellow_trips": YELLOW_TRIP_SCHEMA, "gps_trips": GPS_TRIP_SCHEMA, "taxi_zones": ZONE_SCHEMA}
# The file that holds the lines of each raw-line table.
LINE_FILES = {"yellow_trip_lines": "yellow_trips", "gps_trip_lines": "gps_trips", "zone_lines": "taxi_zones"}


@dataclass(frozen=True)
class TripTables:
    """The trip tables under one base path (any Hadoop-compatible URI).

    ``line_partitions`` deals the raw lines of trips to that many partitions
    before they are parsed. That pays where they lie in fewer large files than
    there are cores; without it they stay as the scan divides them.
    """

    spark: SparkSession
    base: str
    file_type: str = "parquet"
    line_partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.{self.file_type}"

    def table(self, name: str) -> DataFrame:
        if self.file_type == "parquet":
            return self.spark.read.parquet(self.path(name))
        if name in LINE_FILES:
            return text_scan(self.spark, self.path(LINE_FILES[name]))
        return csv_scan_typed(self.spark, self.path(name), SCHEMAS[name])

    def _dealt(self, lines: DataFrame) -> DataFrame:
        return lines.repartition(self.line_partitions) if self.line_partitions else lines

    def yellow_trips(self) -> DataFrame:
        return self.table("yellow_trips")

    def gps_trips(self) -> DataFrame:
        return self.table("gps_trips")

    def taxi_zones(self) -> DataFrame:
        return self.table("taxi_zones")

    def yellow_trip_lines(self) -> DataFrame:
        return self._dealt(self.table("yellow_trip_lines"))

    def gps_trip_lines(self) -> DataFrame:
        return self._dealt(self.table("gps_trip_lines"))

    def zone_lines(self) -> DataFrame:
        return self.table("zone_lines")

    def trip_messages(self) -> DataFrame:
        return self.table("trip_messages")
