"""Command line: run a job over a data folder and keep its result.

    python -m fareflow list
    python -m fareflow run NAME --data DIR --out PATH [--csv]

Each report is written the way it is meant to be kept: small ranked reports
as one headed CSV file (some refuse to overwrite an earlier result), text
reports as one text file, tables as Parquet (replaced on rerun), and raw
feed conversions as a typed table plus a quarantine of malformed lines. With
``--csv`` a batch job reads headed ``<table>.csv`` files instead of Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareflow import queries
from fareflow.plans import conversion, quality, warehouse
from fareflow.plans.centroids import centroid_text_line
from fareflow.plans.gps import report_line
from fareflow.sources.csv_lines import GPS_LINES, YELLOW_LINES
from fareflow.sources.files import csv_sink, parquet_sink, text_sink
from fareflow.sources.tables import TripTables

# Reports kept as one headed CSV file that a rerun must not overwrite.
CSV_ONCE = {"hourly_pickup_centroid", "longest_trip_ranked"}
# Reports kept as one headed CSV file that a rerun replaces.
CSV_REPLACE = {
    "intra_borough_trips",
    "intra_borough_trips_sql",
    "night_trips_by_vendor",
    "zone_pair_flows",
    "monthly_trip_stats",
    "monthly_trip_stats_csv",
}


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job in ``fareflow.queries`` by name."""
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    }


def run(spark: SparkSession, name: str, data_dir: str, out: str, file_type: str = "parquet") -> None:
    """Run job ``name`` over ``data_dir`` and write its result under ``out``."""
    tables = TripTables(spark, data_dir, file_type)
    if name == "trip_warehouse_load":
        warehouse.load_trip_warehouse(tables.yellow_trip_lines(), tables.taxi_zones(), out)
        return
    if name == "current_trip_records":
        warehouse.apply_messages(tables.trip_messages(), out)
        return
    if name == "yellow_lines_to_parquet":
        conversion.write_lines_as_parquet(tables.yellow_trip_lines(), YELLOW_LINES, f"{out}/table", f"{out}/quarantine")
        return
    if name == "gps_lines_to_parquet":
        conversion.write_lines_as_parquet(tables.gps_trip_lines(), GPS_LINES, f"{out}/table", f"{out}/quarantine")
        return
    if name == "yellow_trip_quarantine":
        quality.write_trip_quarantine(tables.yellow_trips(), tables.taxi_zones(), f"{out}/clean", f"{out}/quarantine")
        csv_sink(quality.written_quarantine_counts(spark, f"{out}/clean", f"{out}/quarantine"), f"{out}/counts")
        return
    result = available()[name](spark, tables)
    if name in CSV_ONCE:
        csv_sink(result, out, mode="errorifexists")
    elif name in CSV_REPLACE:
        csv_sink(result, out, mode="overwrite")
    elif name == "hourly_pickup_centroid_text":
        text_sink(result, out, centroid_text_line(result))
    elif name == "longest_trip_validated":
        text_sink(result, out, report_line())
    elif name == "longest_trip_report_lines":
        text_sink(result, out, "line")
    else:
        parquet_sink(result, out, mode="overwrite")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fareflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run_p = sub.add_parser("run", help="run a job and write its result")
    run_p.add_argument("name")
    run_p.add_argument("--data", required=True, help="folder holding <table>.parquet datasets")
    run_p.add_argument("--out", required=True, help="output path")
    run_p.add_argument("--csv", action="store_true", help="read headed <table>.csv files")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(available()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"fareflow-{args.name}").getOrCreate()
    run(spark, args.name, args.data, args.out, "csv" if args.csv else "parquet")
