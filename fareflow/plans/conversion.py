"""Raw CSV feeds: triage, conversion to typed Parquet, and reports read
straight from the raw lines.

Conversion keeps every well-formed line as one typed row, unchanged, and
sends every malformed data line to a quarantine with its text and the
reason. Writes go through Spark's commit protocol with ``overwrite``: a rerun,
or a restart after a failure, replaces the output and never leaves
duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.text import parse_decimal
from fareflow.functions.time import ISO_MILLIS_PATTERN, ISO_SECONDS_PATTERN, parse_timestamp
from fareflow.sources.csv_lines import (
    GPS_LINES,
    GPS_LINES_STRICT,
    LINE_CLASSES,
    YELLOW_LINES,
    LineLayout,
    classify_lines,
    malformed_lines,
    parse_lines,
    parse_zone_lines,
    split_csv_line,
    well_formed_rows,
)
from fareflow.sources.files import csv_scan_typed, parquet_sink
from fareflow.plans import calendar, zones


def line_triage(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Lines per class of first defect, all seven classes present."""
    classified = classify_lines(lines, layout)
    counts = classified.agg(
        *[F.count(F.when(F.col("line_class") == c, 1)).alias(c) for c in LINE_CLASSES]
    )
    return counts.unpivot([], list(LINE_CLASSES), "line_class", "line_count")


def yellow_line_triage(lines: DataFrame) -> DataFrame:
    """Triage of raw zoned-trip lines (timestamps ``yyyy-MM-ddTHH:mm:ss.SSS``)."""
    return line_triage(lines, YELLOW_LINES)


def gps_line_triage(lines: DataFrame) -> DataFrame:
    """Triage of raw GPS-trip lines (timestamps ``yyyy-MM-dd HH:mm:ss``)."""
    return line_triage(lines, GPS_LINES_STRICT)


def yellow_lines_to_table(lines: DataFrame) -> DataFrame:
    """Typed zoned trips from the well-formed raw lines."""
    return well_formed_rows(lines, YELLOW_LINES)


def gps_lines_to_table(lines: DataFrame) -> DataFrame:
    """Typed GPS trips from the well-formed raw lines (space or ``T`` times)."""
    return well_formed_rows(lines, GPS_LINES)


def zone_lines_to_table(lines: DataFrame) -> DataFrame:
    """The typed zone lookup from its quoted CSV lines."""
    return parse_zone_lines(lines)


def write_lines_as_parquet(lines: DataFrame, layout: LineLayout, table_path: str, quarantine_path: str) -> None:
    """Convert raw lines: typed rows to ``table_path`` and malformed data
    lines (text and reason) to ``quarantine_path``. A rerun replaces both."""
    parquet_sink(well_formed_rows(lines, layout), table_path)
    parquet_sink(malformed_lines(lines, layout), quarantine_path)


def write_zone_lines_as_parquet(lines: DataFrame, path: str) -> None:
    """Convert the quoted zone CSV lines to a typed Parquet table."""
    parquet_sink(parse_zone_lines(lines), path)


def convert_csv_to_parquet(spark: SparkSession, sources: Mapping[str, tuple[str, T.StructType | None]], out_dir: str) -> None:
    """Rewrite headed CSV files as Parquet with no row or column change.

    ``sources`` maps a table name to its CSV path and schema (``None`` to
    infer). Each table lands in ``<out_dir>/<name>.parquet``, replacing any
    earlier output; the conversion is a pure scan and write, no shuffle.
    """
    for name, (path, schema) in sources.items():
        parquet_sink(csv_scan_typed(spark, path, schema), f"{out_dir.rstrip('/')}/{name}.parquet")


def intra_borough_trips_csv(trip_lines: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """``intra_borough_trips`` over the well-formed raw trip and zone lines."""
    return zones.intra_borough_trips(yellow_lines_to_table(trip_lines), parse_zone_lines(zone_lines))


def zone_pair_flows_csv(trip_lines: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """``zone_pair_flows`` over the well-formed raw trip and zone lines."""
    return zones.zone_pair_flows(yellow_lines_to_table(trip_lines), parse_zone_lines(zone_lines))


def night_trips_by_vendor_csv(trip_lines: DataFrame) -> DataFrame:
    """``night_trips_by_vendor`` over the well-formed raw trip lines."""
    return calendar.night_trips_by_vendor(yellow_lines_to_table(trip_lines))


def monthly_trip_stats_csv(trip_lines: DataFrame) -> DataFrame:
    """``monthly_trip_stats`` with every column read as text first.

    Lines are split by header position; the distance and pickup are then
    converted, and text that does not convert is NULL. Other fields are not
    looked at, so a line with a bad fare still counts, as does one with any
    number of fields too many.
    """
    fields = split_csv_line(F.col("value"))
    names = [name for name, _ in YELLOW_LINES.fields]
    text = lambda name: F.regexp_replace(F.get(fields, names.index(name)), '^"|"$', "")
    typed = trip_lines.select(
        parse_decimal(text("trip_distance")).alias("trip_distance"),
        parse_timestamp(text("tpep_pickup_datetime"), (ISO_MILLIS_PATTERN, ISO_SECONDS_PATTERN)).alias("tpep_pickup_datetime"),
    )
    return calendar.monthly_trip_stats(typed)


_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _duckdb_parse_sql(table: str, fields, ts_regex: str, empty_ts_ok: bool) -> str:
    """DuckDB statement giving each line's class and typed fields."""
    checks_ts, checks_num, typed = [], [], []
    for i, (name, kind) in enumerate(fields, start=1):
        f = f"u[{i}]"
        raw = f"p[{i}]"
        if kind == "timestamp_ntz":
            ok = f"(regexp_full_match({f}, '{ts_regex}') AND TRY_CAST({f} AS TIMESTAMP) IS NOT NULL)"
            checks_ts.append(f"({raw} = '' OR {ok})" if empty_ts_ok else ok)
            typed.append(f"CASE WHEN {raw} <> '' THEN TRY_CAST({f} AS TIMESTAMP) END AS {name}")
        elif kind in ("int", "bigint"):
            sql_type = "INTEGER" if kind == "int" else "BIGINT"
            checks_num.append(f"({raw} = '' OR (regexp_full_match({f}, '[+-]?\\d+') AND TRY_CAST({f} AS {sql_type}) IS NOT NULL))")
            typed.append(f"CASE WHEN {raw} <> '' THEN TRY_CAST({f} AS {sql_type}) END AS {name}")
        elif kind == "double":
            checks_num.append(f"({raw} = '' OR regexp_full_match({f}, '{_NUM}'))")
            typed.append(f"CASE WHEN {raw} <> '' THEN TRY_CAST({f} AS DOUBLE) END AS {name}")
        else:
            typed.append(f"CASE WHEN {raw} <> '' THEN {f} END AS {name}")
    header = ",".join(name for name, _ in fields)
    width = len(fields)
    return f"""
WITH s AS (
  SELECT value, CASE WHEN contains(value, '"') THEN regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1)
                     ELSE string_split(value, ',') END AS p
  FROM {table}
), q AS (
  SELECT value, p, list_transform(p, lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS u
  FROM s
)
SELECT value,
  CASE WHEN value = '{header}' THEN 'header'
       WHEN regexp_full_match(value, '\\s*') THEN 'blank'
       WHEN len(p) < {width} THEN 'short'
       WHEN len(p) > {width} THEN 'long'
       WHEN NOT ({' AND '.join(checks_ts)}) THEN 'bad_timestamp'
       WHEN NOT ({' AND '.join(checks_num)}) THEN 'bad_number'
       ELSE 'ok' END AS line_class,
  {', '.join(typed)}
FROM q
"""


def _triage_sql(parsed: str) -> str:
    classes = ", ".join(f"('{c}')" for c in LINE_CLASSES)
    return f"""
WITH c AS ({parsed}), k AS (SELECT * FROM (VALUES {classes}) x(line_class))
SELECT k.line_class, count(c.line_class) AS line_count FROM k LEFT JOIN c ON k.line_class = c.line_class GROUP BY 1
"""


_YELLOW_TS = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}"
_GPS_TS_STRICT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_GPS_TS = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"

YELLOW_LINES_PARSED_SQL = _duckdb_parse_sql("yellow_trip_lines", YELLOW_LINES.fields, _YELLOW_TS, True)
GPS_LINES_PARSED_SQL = _duckdb_parse_sql("gps_trip_lines", GPS_LINES.fields, _GPS_TS, True)

YELLOW_LINE_TRIAGE_SQL = _triage_sql(_duckdb_parse_sql("yellow_trip_lines", YELLOW_LINES.fields, _YELLOW_TS, False))
GPS_LINE_TRIAGE_SQL = _triage_sql(_duckdb_parse_sql("gps_trip_lines", GPS_LINES.fields, _GPS_TS_STRICT, False))

_YELLOW_COLS = ", ".join(name for name, _ in YELLOW_LINES.fields)
_GPS_COLS = ", ".join(name for name, _ in GPS_LINES.fields)

YELLOW_LINES_TO_PARQUET_SQL = f"SELECT {_YELLOW_COLS} FROM ({YELLOW_LINES_PARSED_SQL}) WHERE line_class = 'ok'"
GPS_LINES_TO_PARQUET_SQL = f"SELECT {_GPS_COLS} FROM ({GPS_LINES_PARSED_SQL}) WHERE line_class = 'ok'"

ZONE_LINES_TO_PARQUET_SQL = """
WITH s AS (
  SELECT regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1) AS p FROM zone_lines
), q AS (
  SELECT p, list_transform(p, lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS u FROM s
)
SELECT TRY_CAST(u[1] AS BIGINT) AS LocationID,
  CASE WHEN p[2] <> '' THEN u[2] END AS Borough,
  CASE WHEN p[3] <> '' THEN u[3] END AS Zone,
  CASE WHEN p[4] <> '' THEN u[4] END AS service_zone
FROM q WHERE TRY_CAST(u[1] AS BIGINT) IS NOT NULL
"""

_YT = f"({YELLOW_LINES_TO_PARQUET_SQL})"
_ZT = f"({ZONE_LINES_TO_PARQUET_SQL})"

INTRA_BOROUGH_TRIPS_CSV_SQL = f"""
SELECT pz.Borough AS borough, count(*) AS total_trips
FROM {_YT} t JOIN {_ZT} pz ON t.PULocationID = pz.LocationID JOIN {_ZT} dz ON t.DOLocationID = dz.LocationID
WHERE pz.Borough = dz.Borough AND pz.Borough NOT IN ('Unknown', 'N/A')
GROUP BY 1 ORDER BY 2 DESC, 1
"""

ZONE_PAIR_FLOWS_CSV_SQL = f"""
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, count(*) AS total_trips
FROM {_YT} t JOIN {_ZT} pz ON t.PULocationID = pz.LocationID JOIN {_ZT} dz ON t.DOLocationID = dz.LocationID
WHERE pz.Zone <> dz.Zone AND pz.Borough NOT IN ('Unknown', 'N/A')
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""

NIGHT_TRIPS_BY_VENDOR_CSV_SQL = f"""
SELECT VendorID AS vendor_id, count(*) AS night_trips FROM {_YT} t
WHERE hour(tpep_pickup_datetime) >= 23 OR hour(tpep_pickup_datetime) < 7 GROUP BY 1
"""

MONTHLY_TRIP_STATS_CSV_SQL = f"""
WITH s AS (
  SELECT CASE WHEN contains(value, '"') THEN regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1)
              ELSE string_split(value, ',') END AS p
  FROM yellow_trip_lines WHERE value <> '{YELLOW_LINES.header}'
), q AS (
  SELECT list_transform(p, lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS u
  FROM s
), t AS (
  SELECT TRY_CAST(u[5] AS DOUBLE) AS d, TRY_CAST(u[2] AS TIMESTAMP) AS ts FROM q
)
SELECT CAST(month(ts) AS INTEGER) AS month, count(*) AS total_trips, avg(d) AS avg_distance
FROM t WHERE isfinite(d) AND d > 0 AND ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""
