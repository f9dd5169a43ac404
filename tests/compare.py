"""Compare a Spark result with a DuckDB statement of the same result.

Rows are compared as multisets; doubles agree within a relative tolerance,
since two engines may add the same numbers in a different order.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("yellow_trips", "gps_trips", "taxi_zones", "yellow_trip_lines", "gps_trip_lines", "zone_lines", "trip_messages")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6e}")
    if isinstance(v, (int, decimal.Decimal)):
        return (1, f"{float(v):.6e}")
    return (2, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """Spark DataFrame and DuckDB statement give the same rows and columns."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = spark_df.collect()
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(r) for r in got_rows]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    if not ordered:
        got = sorted(got, key=lambda r: [_key(v) for v in r])
        expected = sorted(expected, key=lambda r: [_key(v) for v in r])
    for g, e in zip(got, expected):
        assert all(_same(a, b, rel) for a, b in zip(g, e)), f"row {g} != {e}"
