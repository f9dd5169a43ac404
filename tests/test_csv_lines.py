"""Raw CSV line classification and parsing on hand-made lines.

The lines below are made up for the tests, including the deliberately
broken ones.
"""

from __future__ import annotations

import datetime as dt

from fareflow.plans.conversion import gps_line_triage, monthly_trip_stats_csv, yellow_line_triage, yellow_lines_to_table
from fareflow.schemas import GPS_TRIP_HEADER, YELLOW_TRIP_HEADER
from fareflow.sources.csv_lines import YELLOW_LINES, malformed_lines, parse_zone_lines

GOOD = "2,2024-01-01T08:45:20.000,2024-01-01T08:56:33.000,0,2.53,5,N,195,132,1,17.18,3.5,0.5,3.57,0,1,28.25,2.5,0"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_yellow_triage_classes(spark):
    values = [
        YELLOW_TRIP_HEADER,
        "",
        "   ",
        "1,2,3",
        GOOD + ",9",
        GOOD.replace("2024-01-01T08:45:20.000", "2024-13-01T00:00:00.000"),
        GOOD.replace("17.18", "NaN"),
        GOOD.replace(",N,", ',"N",'),
        GOOD,
        GOOD,
    ]
    got = {r.line_class: r.line_count for r in yellow_line_triage(lines(spark, values)).collect()}
    assert got == {"header": 1, "blank": 2, "short": 1, "long": 1, "bad_timestamp": 1, "bad_number": 1, "ok": 3}


def test_gps_triage_rejects_iso_t_timestamps(spark):
    good = "2,2015-01-01 06:41:49,2015-01-01 06:55:14,1,4.36,-73.896484,40.720635,1,N,-73.953771,40.738513,1,23.29,1,0.5,3.2,0,0.3,28.29"
    got = {r.line_class: r.line_count for r in gps_line_triage(lines(spark, [GPS_TRIP_HEADER, good, good.replace("2015-01-01 06:41:49", "2015-01-01T06:41:49")])).collect()}
    assert got["ok"] == 1 and got["bad_timestamp"] == 1 and got["header"] == 1


def test_well_formed_lines_keep_values_and_quarantine_the_rest(spark):
    values = [YELLOW_TRIP_HEADER, GOOD, GOOD.replace(",N,", ',"N",'), GOOD.replace("0,2.53", ",2.53"), "junk", ""]
    rows = yellow_lines_to_table(lines(spark, values)).collect()
    assert len(rows) == 3
    assert {r.store_and_fwd_flag for r in rows} == {"N"}
    assert sorted((r.passenger_count is None) for r in rows) == [False, False, True]
    assert rows[0].tpep_pickup_datetime == dt.datetime(2024, 1, 1, 8, 45, 20)
    assert rows[0].extra == 3.5 and rows[0].PULocationID == 195
    bad = malformed_lines(lines(spark, values), YELLOW_LINES).collect()
    assert [(b.line, b.reason) for b in bad] == [("junk", "short")]


def test_zone_lines_keep_quoted_commas_and_blanks(spark):
    values = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"Fairhaven","Fairhaven Airport","Airports"',
        '7,"Harborview","Mill Yard, North","Core Zone"',
        '8,"Harborview","Old Quay ",',
        "",
    ]
    rows = sorted(parse_zone_lines(lines(spark, values)).collect())
    assert [r.LocationID for r in rows] == [1, 7, 8]
    assert rows[1].Zone == "Mill Yard, North"
    assert rows[2].Zone == "Old Quay " and rows[2].service_zone is None


def test_fast_path_edges(spark):
    values = [
        GOOD.replace("2024-01-01T08:45:20.000", "2024-02-30T08:45:20.000"),
        GOOD.replace("2,2024", "9999999999,2024", 1),
        GOOD.replace("2024-01-01T08:45:20.000", ""),
        GOOD.replace(",195,", ",-195,"),
        GOOD.replace("17.18", "1.5e3"),
    ]
    classes = {r.line_class: r.line_count for r in yellow_line_triage(lines(spark, values)).collect()}
    assert classes["bad_timestamp"] == 2 and classes["bad_number"] == 1 and classes["ok"] == 2, classes
    kept = yellow_lines_to_table(lines(spark, values)).collect()
    assert len(kept) == 3
    assert sorted(str(r.tpep_pickup_datetime) for r in kept)[0] == "2024-01-01 08:45:20"
    assert any(r.tpep_pickup_datetime is None for r in kept)
    assert any(r.fare_amount == 1500.0 for r in kept) and any(r.PULocationID == -195 for r in kept)


def test_distance_beyond_a_double_is_left_out(spark):
    """Made-up lines: a distance of 1e999 must not make a month's mean infinite."""
    values = [YELLOW_TRIP_HEADER, GOOD, GOOD.replace("2.53", "1e999"), GOOD.replace("2.53", "4.53")]
    (row,) = monthly_trip_stats_csv(lines(spark, values)).collect()
    assert row.total_trips == 2 and abs(row.avg_distance - 3.53) < 1e-9
