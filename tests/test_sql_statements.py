"""Every job with a SQL statement of its result returns the same rows as DuckDB
running that statement, on the small table set and on the odd one (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from fareflow import queries as q
from fareflow.plans import approx, calendar, centroids, conversion, fleet, gps, history, quality, subtotals, vendors, warehouse, zones
from fareflow.streaming import jobs, silence
from tests.compare import assert_same_rows

CASES = {
    "revenue_subtotals": subtotals.REVENUE_SUBTOTALS_SQL,
    "trip_record_history": history.TRIP_RECORD_HISTORY_SQL,
    "shared_taxi_pairs": fleet.SHARED_TAXI_PAIRS_SQL,
    "trip_warehouse_load": warehouse.TRIP_WAREHOUSE_LOAD_SQL,
    "current_trip_records": warehouse.CURRENT_TRIP_RECORDS_SQL,
    "shareable_trips": fleet.SHAREABLE_TRIPS_SQL,
    "taxis_underway": fleet.TAXIS_UNDERWAY_SQL,
    "gps_detour_ratio": gps.GPS_DETOUR_RATIO_SQL,
    "hourly_pickup_centroid": centroids.HOURLY_PICKUP_CENTROID_SQL,
    "hourly_pickup_centroid_text": centroids.HOURLY_PICKUP_CENTROID_TEXT_SQL,
    "hourly_pickup_centroid_udf": centroids.HOURLY_PICKUP_CENTROID_SQL,
    "hourly_dropoff_centroid": centroids.HOURLY_DROPOFF_CENTROID_SQL,
    "gps_trip_metrics": gps.GPS_TRIP_METRICS_SQL,
    "longest_trip_ties": gps.LONGEST_TRIP_TIES_SQL,
    "longest_trip_ties_udf": gps.LONGEST_TRIP_TIES_SQL,
    "longest_trip_ranked": gps.LONGEST_TRIP_RANKED_SQL,
    "longest_trip_validated": gps.LONGEST_TRIP_VALIDATED_SQL,
    "gps_trip_bound_violations": gps.GPS_TRIP_BOUND_VIOLATIONS_SQL,
    "gps_hourly_speed": gps.GPS_HOURLY_SPEED_SQL,
    "gps_coordinate_quality": gps.GPS_COORDINATE_QUALITY_SQL,
    "pickup_grid_density": gps.PICKUP_GRID_DENSITY_SQL,
    "intra_borough_trips": zones.INTRA_BOROUGH_TRIPS_SQL,
    "intra_borough_trips_sql": zones.INTRA_BOROUGH_TRIPS_SQL,
    "zone_pair_flows": zones.ZONE_PAIR_FLOWS_SQL,
    "top_zone_pairs": zones.TOP_ZONE_PAIRS_SQL,
    "borough_revenue": zones.BOROUGH_REVENUE_SQL,
    "borough_flow_matrix": zones.BOROUGH_FLOW_MATRIX_SQL,
    "zone_activity": zones.ZONE_ACTIVITY_SQL,
    "top_pickup_zones_per_borough": zones.TOP_PICKUP_ZONES_PER_BOROUGH_SQL,
    "zone_revenue_rank": zones.ZONE_REVENUE_RANK_SQL,
    "rate_code_mix_by_borough": zones.RATE_CODE_MIX_BY_BOROUGH_SQL,
    "service_zone_revenue": zones.SERVICE_ZONE_REVENUE_SQL,
    "fare_per_mile_by_borough": zones.FARE_PER_MILE_BY_BOROUGH_SQL,
    "fare_outliers_by_borough": zones.FARE_OUTLIERS_BY_BOROUGH_SQL,
    "fare_distance_regression": zones.FARE_DISTANCE_REGRESSION_SQL,
    "airport_pickups_by_month": zones.AIRPORT_PICKUPS_BY_MONTH_SQL,
    "borough_revenue_by_month": zones.BOROUGH_REVENUE_BY_MONTH_SQL,
    "cumulative_monthly_revenue": zones.CUMULATIVE_MONTHLY_REVENUE_SQL,
    "trips_with_zones": zones.TRIPS_WITH_ZONES_SQL,
    "first_zones_join": zones.FIRST_ZONES_JOIN_SQL,
    "first_zones_merge_join": zones.FIRST_ZONES_JOIN_SQL,
    "unmatched_zone_trips": zones.UNMATCHED_ZONE_TRIPS_SQL,
    "night_trips_by_vendor": calendar.NIGHT_TRIPS_BY_VENDOR_SQL,
    "monthly_trip_stats": calendar.MONTHLY_TRIP_STATS_SQL,
    "hourly_vendor_trips": calendar.HOURLY_VENDOR_TRIPS_SQL,
    "daily_trip_counts": calendar.DAILY_TRIP_COUNTS_SQL,
    "weekday_hour_trips": calendar.WEEKDAY_HOUR_TRIPS_SQL,
    "month_over_month_trips": calendar.MONTH_OVER_MONTH_TRIPS_SQL,
    "vendor_trip_summary": vendors.VENDOR_TRIP_SUMMARY_SQL,
    "passenger_count_mix": vendors.PASSENGER_COUNT_MIX_SQL,
    "store_and_forward_rate": vendors.STORE_AND_FORWARD_RATE_SQL,
    "tip_rate_by_payment_type": vendors.TIP_RATE_BY_PAYMENT_TYPE_SQL,
    "negative_charge_trips": vendors.NEGATIVE_CHARGE_TRIPS_SQL,
    "total_amount_mismatch": vendors.TOTAL_AMOUNT_MISMATCH_SQL,
    "longest_zoned_trips_per_vendor": vendors.LONGEST_ZONED_TRIPS_PER_VENDOR_SQL,
    "zone_pair_trip_times": vendors.ZONE_PAIR_TRIP_TIMES_SQL,
    "duplicate_trip_report": quality.DUPLICATE_TRIP_REPORT_SQL,
    "deduplicate_yellow_trips": quality.DEDUPLICATE_YELLOW_TRIPS_SQL,
    "out_of_period_trips": quality.OUT_OF_PERIOD_TRIPS_SQL,
    "trip_time_anomalies": quality.TRIP_TIME_ANOMALIES_SQL,
    "yellow_trip_quarantine": quality.YELLOW_TRIP_QUARANTINE_SQL,
    "yellow_line_triage": conversion.YELLOW_LINE_TRIAGE_SQL,
    "gps_line_triage": conversion.GPS_LINE_TRIAGE_SQL,
    "yellow_lines_to_parquet": conversion.YELLOW_LINES_TO_PARQUET_SQL,
    "gps_lines_to_parquet": conversion.GPS_LINES_TO_PARQUET_SQL,
    "zone_lines_to_parquet": conversion.ZONE_LINES_TO_PARQUET_SQL,
    "intra_borough_trips_csv": conversion.INTRA_BOROUGH_TRIPS_CSV_SQL,
    "zone_pair_flows_csv": conversion.ZONE_PAIR_FLOWS_CSV_SQL,
    "night_trips_by_vendor_csv": conversion.NIGHT_TRIPS_BY_VENDOR_CSV_SQL,
    "monthly_trip_stats_csv": conversion.MONTHLY_TRIP_STATS_CSV_SQL,
    "approx_heavy_zone_pairs": approx.APPROX_HEAVY_ZONE_PAIRS_EXACT_SQL,
}

STREAM_CASES = {
    "stream_silent_zones": silence.STREAM_SILENT_ZONES_SQL,
    "stream_hourly_zone_pickups": jobs.STREAM_HOURLY_ZONE_PICKUPS_SQL,
    "stream_borough_revenue": jobs.STREAM_BOROUGH_REVENUE_SQL,
    "stream_night_trips": jobs.STREAM_NIGHT_TRIPS_SQL,
    "stream_dedup_trips": jobs.STREAM_DEDUP_TRIPS_SQL,
    "stream_sliding_borough_demand": jobs.STREAM_SLIDING_BOROUGH_DEMAND_SQL,
    "stream_zone_sessions": jobs.STREAM_ZONE_SESSIONS_SQL,
    "stream_gps_line_ingest": conversion.GPS_LINES_TO_PARQUET_SQL,
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement(spark, data_root, table_set, name):
    data_dir = os.path.join(data_root, table_set)
    assert_same_rows(getattr(q, name)(spark, data_dir), data_dir, CASES[name], rel=1e-6)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_result_matches_batch_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(getattr(q, name)(spark, data_dir), data_dir, STREAM_CASES[name], rel=1e-6)
