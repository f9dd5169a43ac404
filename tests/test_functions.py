"""Column expressions on hand-made values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fareflow.functions import duration_minutes, haversine_km, hour_in_range, money_sum, parse_timestamp
from fareflow.functions.time import ISO_MILLIS_PATTERN
from fareflow.functions.udfs import haversine_km_udf, register_sql_functions


def test_haversine_properties(spark):
    df = spark.createDataFrame(
        [(-73.98, 40.75, -73.78, 40.64), (-73.98, 40.75, -73.98, 40.75), (None, 40.0, -73.0, 40.0), (0.0, 0.0, 180.0, 0.0)],
        "a double, b double, c double, d double",
    )
    rows = df.select(
        haversine_km("a", "b", "c", "d").alias("f"),
        haversine_km("c", "d", "a", "b").alias("r"),
        haversine_km_udf("a", "b", "c", "d").alias("u"),
    ).collect()
    assert math.isclose(rows[0].f, rows[0].r, rel_tol=1e-12)
    assert 20 < rows[0].f < 21
    assert rows[1].f == 0.0
    assert rows[2].f is None
    assert math.isclose(rows[3].f, math.pi * 6371.0, rel_tol=1e-12)
    for r in (rows[0], rows[1], rows[3]):
        assert math.isclose(r.f, r.u, rel_tol=1e-9, abs_tol=1e-12)


def test_sql_haversine_matches_expression(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT haversine(-73.98, 40.75, -73.78, 40.64) AS d").first().d
    want = spark.range(1).select(haversine_km(F.lit(-73.98), F.lit(40.75), F.lit(-73.78), F.lit(40.64))).first()[0]
    assert math.isclose(got, want, rel_tol=1e-12)


def test_night_hours_boundaries(spark):
    times = ["2024-01-01 22:59:59", "2024-01-01 23:00:00", "2024-01-02 06:59:59", "2024-01-02 07:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    kept = [r.k for r in df.select(hour_in_range("t").alias("k")).collect()]
    assert kept == [False, True, True, False, None]


def test_duration_is_wall_clock_across_daylight_saving(spark):
    # The test session runs in America/New_York; 02:30 does not exist on 2015-03-08.
    df = spark.createDataFrame([("2015-03-08 02:30:00", "2015-03-08 03:40:30")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    assert df.select(duration_minutes("a", "b")).first()[0] == 70.5


def test_parse_timestamp_strict_shapes(spark):
    texts = ["2024-01-01T08:45:20.000", "2024-13-01T00:00:00.000", "2024-01-01 08:45:20", "01/15/2024 10:00:00", "2024-02-30T10:00:00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_timestamp("t", (ISO_MILLIS_PATTERN,)).alias("p")).collect()]
    assert got[0] is not None and all(v is None for v in got[1:])


def test_money_sum_is_exact_in_cents(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(-0.3,), (None,)], "x double")
    assert str(df.agg(money_sum("x")).first()[0]) == "0.70"
    assert spark.createDataFrame([(None,)], "x double").agg(money_sum("x")).first()[0] is None


def test_named_predicates(spark):
    from fareflow.functions.filters import (
        drop_header_lines,
        endpoints_match,
        exclude_labels,
        mask_rejected_trips,
        trip_within_bounds,
        wellformed_line,
    )
    from fareflow.functions.text import parse_double, split_fields

    df = spark.createDataFrame(
        [("a b,x,y", "Queens", "Queens", 50.0, 10.0), ("h", None, "Queens", 49.9, 10.0), ("a,b", "N/A", "Bronx", None, 5.0)],
        "line string, p string, d string, km double, mins double",
    )
    got = df.select(
        wellformed_line(split_fields("line"), 3, (0,)).alias("w"),
        exclude_labels("p", ["Unknown", "N/A"]).alias("x"),
        endpoints_match("p", "d").alias("same"),
        endpoints_match("p", "d", same=False).alias("diff"),
        trip_within_bounds("km", "mins", (None, 50.0), (10.0, None), closed=True).alias("closed"),
        trip_within_bounds("km", "mins", (None, 50.0), (10.0, None)).alias("open"),
        *mask_rejected_trips("km", "mins", F.col("km") < 50),
        parse_double(F.lit("NaN")).alias("nan"),
    ).collect()
    assert [r.w for r in got] == [True, False, False]
    assert [r.x for r in got] == [True, False, False]
    assert [(r.same, r.diff) for r in got] == [(True, False), (False, False), (False, True)]
    assert [r.closed for r in got] == [True, True, False]
    assert [r.open for r in got] == [False, False, False]
    assert [tuple(r)[6:8] for r in got] == [(0.0, 0.0), (49.9, 10.0), (0.0, 0.0)]
    assert math.isnan(got[0].nan)
    lines = spark.createDataFrame([("H",), ("x",), ("H",)], "value string")
    assert drop_header_lines(lines, "H").count() == 1


def test_cents_agree_with_decimal_cast(spark):
    import random

    from fareflow.functions.money import cents

    rng = random.Random(7)
    values = [round(rng.uniform(-5000, 5000), rng.choice([0, 1, 2, 3, 4, 6])) for _ in range(50_000)]
    values += [k / 1000 for k in range(-3000, 3000)] + [1.005, 2.675, -1.005, 0.125, 123456789.015, -0.0, 0.005, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    by_cast = (F.col("x").cast("decimal(18,2)") * 100).cast("bigint")
    assert df.where(~by_cast.eqNullSafe(cents("x"))).count() == 0


def test_ntz_literal_ignores_session_zone(spark):
    import datetime as dt

    from fareflow.functions.time import ntz_literal

    value = dt.datetime(2024, 3, 10, 2, 30, 0)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(ntz_literal(value)).first()[0] == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_start_keeps_wall_clock(spark):
    import datetime as dt

    from fareflow.functions.time import hour_start, ntz_literal

    value = dt.datetime(2024, 3, 10, 2, 45, 12)
    got = spark.range(1).select(hour_start(ntz_literal(value)).alias("h"))
    assert got.schema["h"].dataType.typeName() == "timestamp_ntz"
    assert got.first().h == dt.datetime(2024, 3, 10, 2, 0, 0)
