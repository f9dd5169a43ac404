"""Typed trips rendered as CSV lines parse back to the same rows.

The trips are random and made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from fareflow.plans.conversion import gps_lines_to_table, yellow_lines_to_table
from fareflow.schemas import GPS_TRIP_FIELDS, GPS_TRIP_HEADER, YELLOW_TRIP_FIELDS, YELLOW_TRIP_HEADER


def random_value(rng, kind):
    if rng.random() < 0.1:
        return None
    if kind in ("int", "bigint"):
        return rng.randint(-5, 300)
    if kind == "double":
        return rng.choice([0.0, -0.0, 1e-05, 2.5e7, round(rng.uniform(-100, 100), rng.randint(0, 6))])
    if kind == "string":
        return rng.choice(["N", "Y", "Q"])
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randint(0, 366 * 86400), milliseconds=rng.randint(0, 999))


def render(value, kind, iso_t, millis, rng):
    if value is None:
        return ""
    if kind == "timestamp_ntz":
        text = value.strftime("%Y-%m-%dT%H:%M:%S" if iso_t else "%Y-%m-%d %H:%M:%S")
        return text + (f".{value.microsecond // 1000:03d}" if millis else "")
    if kind == "string":
        return f'"{value}"' if rng.random() < 0.3 else value
    return repr(value) if kind == "double" else str(value)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


def check(spark, fields, header, to_table, iso_t, millis, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        row = [random_value(rng, kind) for _, kind in fields]
        if not millis:
            row = [v.replace(microsecond=0) if isinstance(v, dt.datetime) else v for v in row]
        rows.append(row)
    lines = [header] + [",".join(render(v, k, iso_t, millis, rng) for v, (_, k) in zip(r, fields)) for r in rows]
    got = to_table(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert len(got) == len(rows)
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    for g, want in zip(sorted((tuple(r) for r in got), key=key), sorted((tuple(r) for r in rows), key=key)):
        assert all(same(a, b) for a, b in zip(g, want)), (g, want)


def test_yellow_lines_round_trip(spark):
    check(spark, YELLOW_TRIP_FIELDS, YELLOW_TRIP_HEADER, yellow_lines_to_table, iso_t=True, millis=True, seed=1)


def test_gps_lines_round_trip(spark):
    check(spark, GPS_TRIP_FIELDS, GPS_TRIP_HEADER, gps_lines_to_table, iso_t=False, millis=False, seed=2)


def test_zone_lines_round_trip(spark):
    from fareflow.plans.conversion import zone_lines_to_table

    names = ["Harbor", "Mill Yard, North", 'The "Point"', "Épinette", "Old Quay ", "", "A/B, C/D", ","]
    rng = random.Random(3)
    zones = []
    for i in range(1, 121):
        borough = rng.choice(["Northgate", "Fairhaven", "Unknown", "N/A"])
        zone = rng.choice(names)
        service = rng.choice(["Core Zone", "Airports", None])
        zones.append((i, borough, zone, service))

    def quote(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    lines = ['"LocationID","Borough","Zone","service_zone"'] + [
        ",".join([str(i), quote(b), quote(z), quote(s)]) for i, b, z, s in zones
    ] + [""]
    got = sorted(tuple(r) for r in zone_lines_to_table(spark.createDataFrame([(x,) for x in lines], "value string")).collect())
    assert got == sorted(zones)
