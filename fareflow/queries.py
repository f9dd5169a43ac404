"""Every job bound to a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder (any Hadoop-compatible
URI) holding ``<table>.parquet`` datasets, and returns the job's result as a
lazy DataFrame. The caller decides when to act on it (``collect``, ``write``)
and acts once. In place of the folder, batch jobs also take ``TripTables``, for
example over CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.plans import (
    approx, areas, calendar, centroids, conversion, fleet, gps, graph, history, models, profiles, quality, shifts, subtotals, vendors, warehouse, zones,
)
from fareflow.sources.csv_lines import GPS_LINES
from fareflow.sources.tables import TripTables
from fareflow.storage import run_folder
from fareflow.streaming import ingest, jobs, lateness, runner, silence, sources


def _t(spark: SparkSession, data_dir: str | TripTables) -> TripTables:
    return data_dir if isinstance(data_dir, TripTables) else TripTables(spark, data_dir)


# GPS trips (2015)


def hourly_pickup_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickup longitude and latitude per pickup hour (NULL time: NULL hour)."""
    return centroids.hourly_pickup_centroid(_t(spark, data_dir).gps_trips())


def hourly_pickup_centroid_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean pickup point straight from raw GPS trip CSV lines."""
    return centroids.hourly_pickup_centroid_text(_t(spark, data_dir).gps_trip_lines())


def hourly_pickup_centroid_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hourly_pickup_centroid`` with the hour from a pandas UDF; same rows."""
    return centroids.hourly_pickup_centroid_udf(_t(spark, data_dir).gps_trips())


def hourly_dropoff_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dropoff longitude and latitude per dropoff hour."""
    return centroids.hourly_dropoff_centroid(_t(spark, data_dir).gps_trips())


def gps_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip row: distance (km), duration (min) and speed (km per minute)."""
    return gps.gps_trip_metrics(_t(spark, data_dir).gps_trips())


def longest_trip_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor, every trip at the greatest distance within the limits."""
    return gps.longest_trip_ties(_t(spark, data_dir).gps_trips())


def longest_trip_ties_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest trips per vendor, with distances from a pandas UDF."""
    return gps.longest_trip_ties_udf(_t(spark, data_dir).gps_trips())


def longest_trip_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one longest trip per vendor (NULL vendor its own group)."""
    return gps.longest_trip_ranked(_t(spark, data_dir).gps_trips())


def longest_trip_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest plausible trip per vendor from raw GPS lines; a vendor whose trips were all rejected
    gets (0, 0). Ties go to the longer duration."""
    return gps.longest_trip_validated(_t(spark, data_dir).gps_trip_lines())


def longest_trip_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated longest trip per vendor as one formatted text line each."""
    return gps.longest_trip_report_lines(_t(spark, data_dir).gps_trip_lines())


def gps_trip_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor, how many trips fail each plausibility test."""
    return gps.gps_trip_bound_violations(_t(spark, data_dir).gps_trips())


def gps_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed in km/h by pickup hour over plausible trips: located, in-range coordinates and a
    duration within [min_minutes, max_minutes]."""
    return gps.gps_hourly_speed(_t(spark, data_dir).gps_trips())


def gps_detour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and pickup hour, how much longer the metered route is than the straight line."""
    return gps.gps_detour_ratio(_t(spark, data_dir).gps_trips())


def gps_coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip endpoints by coordinate defect: null, zero, out_of_range or ok."""
    return gps.gps_coordinate_quality(_t(spark, data_dir).gps_trips())


def pickup_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per grid cell of 1/``cells_per_degree`` degree, busiest first."""
    return gps.pickup_grid_density(_t(spark, data_dir).gps_trips())


# Zoned trips (2024) and the zone lookup


def _yz(spark: SparkSession, data_dir: str):
    t = _t(spark, data_dir)
    return t.yellow_trips(), t.taxi_zones()


def intra_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start and end in the same borough, per borough, busiest first; placeholder
    boroughs are left out. Trips within one zone count."""
    return zones.intra_borough_trips(*_yz(spark, data_dir))


def intra_borough_trips_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``intra_borough_trips`` written in SQL over named views. The zone view carries the broadcast
    decision made after its size check."""
    return zones.intra_borough_trips_sql(*_yz(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per directed pair of different zone names, busiest first (only the ``top`` busiest
    when given)."""
    return zones.zone_pair_flows(*_yz(spark, data_dir))


def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` busiest directed pairs of different zone names."""
    return zones.top_zone_pairs(*_yz(spark, data_dir))


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup borough split into charge categories, exact to the cent; highest recorded
    total first. ``total_revenue`` is the recorded ``total_amount``, not the sum of the parts.
    Boroughs in ``exclude`` (for example the placeholders) are left out."""
    return zones.borough_revenue(*_yz(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every pickup borough and dropoff borough, placeholders included."""
    return zones.borough_flow_matrix(*_yz(spark, data_dir))


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs of every zone in the lookup (0 without trips)."""
    return zones.zone_activity(*_yz(spark, data_dir))


def top_pickup_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` zones with the most pickups in each borough; ties go to the smaller zone id."""
    return zones.top_pickup_zones_per_borough(*_yz(spark, data_dir))


def zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded revenue per pickup zone with its dense rank in its borough."""
    return zones.zone_revenue_rank(*_yz(spark, data_dir))


def rate_code_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough and rate code (NULL and 99 are codes too)."""
    return zones.rate_code_mix_by_borough(*_yz(spark, data_dir))


def service_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and recorded revenue per service zone of pickup, highest first."""
    return zones.service_zone_revenue(*_yz(spark, data_dir))


def fare_per_mile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of fares over sum of metered miles per pickup borough."""
    return zones.fare_per_mile_by_borough(*_yz(spark, data_dir))


def fare_outliers_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup borough, trips whose fare per mile lies more than ``k`` population standard
    deviations from the borough mean."""
    return zones.fare_outliers_by_borough(*_yz(spark, data_dir))


def fare_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup borough, the least-squares line fare = intercept + slope x miles over 0 < miles
    <= ``max_miles`` and fare > 0, with its r²."""
    return zones.fare_distance_regression(*_yz(spark, data_dir))


def airport_pickups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up in airport zones and their airport fees, per month."""
    return zones.airport_pickups_by_month(*_yz(spark, data_dir))


def borough_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and recorded revenue per pickup borough and calendar month."""
    return zones.borough_revenue_by_month(*_yz(spark, data_dir))


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and year-to-date recorded revenue per pickup borough."""
    return zones.cumulative_monthly_revenue(*_yz(spark, data_dir))


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with both ends matched, plus borough, zone and service zone of each end
    (``pickup_*`` and ``dropoff_*``)."""
    return zones.trips_with_zones(*_yz(spark, data_dir))


def first_zones_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips joined to only the ``n`` zones with the smallest ids; all columns."""
    return zones.first_zones_join(*_yz(spark, data_dir))


def first_zones_merge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_zones_join`` by sorting and merging both sides, as needed for a lookup that is too
    large to broadcast; same rows."""
    return zones.first_zones_join(*_yz(spark, data_dir), strategy="merge")


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup or dropoff id is NULL or not in the lookup."""
    return zones.unmatched_zone_trips(*_yz(spark, data_dir))


# Zoned trips by calendar and vendor


def night_trips_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups from ``start``:00 up to ``end``:00 (wrapping midnight) per vendor."""
    return calendar.night_trips_by_vendor(_t(spark, data_dir).yellow_trips())


def monthly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean metered miles of positive-distance trips per month of the year (years
    pooled), month ascending."""
    return calendar.monthly_trip_stats(_t(spark, data_dir).yellow_trips())


def hourly_vendor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor and pickup hour."""
    return calendar.hourly_vendor_trips(_t(spark, data_dir).yellow_trips())


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and recorded revenue per pickup date, date ascending."""
    return calendar.daily_trip_counts(_t(spark, data_dir).yellow_trips())


def weekday_hour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day of week (1 = Monday .. 7 = Sunday) and hour of pickup."""
    return calendar.weekday_hour_trips(_t(spark, data_dir).yellow_trips())


def month_over_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar month with the change from the preceding month."""
    return calendar.month_over_month_trips(_t(spark, data_dir).yellow_trips())


def vendor_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: trips, metered miles, mean duration and recorded revenue."""
    return vendors.vendor_trip_summary(_t(spark, data_dir).yellow_trips())


def passenger_count_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor and passenger count."""
    return vendors.passenger_count_mix(_t(spark, data_dir).yellow_trips())


def store_and_forward_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per vendor whose record was held in the vehicle (flag ``Y``)."""
    return vendors.store_and_forward_rate(_t(spark, data_dir).yellow_trips())


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much riders tip, per payment type: tipped trips and tips over fares among
    trips with a positive fare."""
    return vendors.tip_rate_by_payment_type(_t(spark, data_dir).yellow_trips())


def negative_charge_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund-like trips (negative fare or total) per payment type."""
    return vendors.negative_charge_trips(_t(spark, data_dir).yellow_trips())


def total_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor, trips whose recorded total differs from the sum of their charges by a cent or
    more, and the summed difference, exact in cents."""
    return vendors.total_amount_mismatch(_t(spark, data_dir).yellow_trips())


def longest_zoned_trips_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` longest metered trips of each vendor, ranked 1..k."""
    return vendors.longest_zoned_trips_per_vendor(_t(spark, data_dir).yellow_trips())


def zone_pair_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and metered distance per (pickup id, dropoff id) pair."""
    return vendors.zone_pair_trip_times(_t(spark, data_dir).yellow_trips())


# Data quality


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named table: total rows, distinct rows and exact repeats."""
    t = _t(spark, data_dir)
    return quality.duplicate_trip_report({"yellow_trips": t.yellow_trips(), "gps_trips": t.gps_trips()})


def deduplicate_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip row exactly once, values unchanged; idempotent."""
    return quality.deduplicate_trips(_t(spark, data_dir).yellow_trips())


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and pickup year, trips outside the year the table covers (NULL pickups form a NULL
    year)."""
    t = _t(spark, data_dir)
    return quality.out_of_period_trips({"yellow_trips": (t.yellow_trips(), 2024), "gps_trips": (t.gps_trips(), 2015)})


def trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, trips with missing, reversed, zero-length or over-24-hour times; all four
    categories present for every table."""
    t = _t(spark, data_dir)
    return quality.trip_time_anomalies({"yellow_trips": t.yellow_trips(), "gps_trips": t.gps_trips()})


def yellow_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per quarantine reason, all seven reasons present."""
    return quality.yellow_trip_quarantine(*_yz(spark, data_dir))


# Raw CSV lines


def yellow_line_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage of raw zoned-trip lines (timestamps ``yyyy-MM-ddTHH:mm:ss.SSS``)."""
    return conversion.yellow_line_triage(_t(spark, data_dir).yellow_trip_lines())


def gps_line_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage of raw GPS-trip lines (timestamps ``yyyy-MM-dd HH:mm:ss``)."""
    return conversion.gps_line_triage(_t(spark, data_dir).gps_trip_lines())


def yellow_lines_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed zoned trips from the well-formed raw lines."""
    return conversion.yellow_lines_to_table(_t(spark, data_dir).yellow_trip_lines())


def gps_lines_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed GPS trips from the well-formed raw lines (space or ``T`` times)."""
    return conversion.gps_lines_to_table(_t(spark, data_dir).gps_trip_lines())


def zone_lines_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed zone lookup from its quoted CSV lines."""
    return conversion.zone_lines_to_table(_t(spark, data_dir).zone_lines())


def intra_borough_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``intra_borough_trips`` over the well-formed raw trip and zone lines."""
    t = _t(spark, data_dir)
    return conversion.intra_borough_trips_csv(t.yellow_trip_lines(), t.zone_lines())


def zone_pair_flows_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``zone_pair_flows`` over the well-formed raw trip and zone lines."""
    t = _t(spark, data_dir)
    return conversion.zone_pair_flows_csv(t.yellow_trip_lines(), t.zone_lines())


def night_trips_by_vendor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``night_trips_by_vendor`` over the well-formed raw trip lines."""
    return conversion.night_trips_by_vendor_csv(_t(spark, data_dir).yellow_trip_lines())


def monthly_trip_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``monthly_trip_stats`` with every column read as text first."""
    return conversion.monthly_trip_stats_csv(_t(spark, data_dir).yellow_trip_lines())


# Tables that are loaded and kept


def trip_warehouse_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the raw trip lines as distinct trips with zone names, divided by pickup month, into
    ``folder`` (a fresh one by default); returns the loaded table."""
    t = _t(spark, data_dir)
    folder = folder or run_folder(spark, "trip_warehouse")
    warehouse.load_trip_warehouse(t.yellow_trip_lines(), t.taxi_zones(), folder)
    return warehouse.read_trip_warehouse(spark, folder)


def current_trip_records(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Apply the trip messages to the records kept at the path ``table`` (a fresh one by default);
    returns the current record of every trip."""
    table = table or run_folder(spark, "trip_records")
    warehouse.apply_messages(_t(spark, data_dir).trip_messages(), table)
    return warehouse.current_records(spark, table)


# Use of the fleet


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup borough, trips that could have shared a taxi with another on the same route."""
    return fleet.shareable_trips(*_yz(spark, data_dir))


def taxis_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis on a trip at every quarter hour."""
    return fleet.taxis_underway(_t(spark, data_dir).yellow_trips())


# Approximate, sampled and graph summaries


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct (pickup id, dropoff id) pairs per vendor."""
    return approx.approx_distinct_zone_pairs(_t(spark, data_dir).yellow_trips())


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of metered miles per pickup borough."""
    return approx.approx_trip_distance_quantiles(*_yz(spark, data_dir))


def approx_duration_median_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trip count and approximate median duration (minutes) per pickup hour."""
    return approx.approx_duration_median_by_hour(_t(spark, data_dir).gps_trips())


def approx_heavy_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-id pairs carrying at least ``share`` of all trips with both ids."""
    return approx.approx_heavy_zone_pairs(_t(spark, data_dir).yellow_trips())


def sampled_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup borough estimated from a Bernoulli sample of trips."""
    return approx.sampled_borough_revenue(*_yz(spark, data_dir))


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones on the trip graph: how strongly traffic flows in."""
    return graph.zone_flow_pagerank(_t(spark, data_dir).yellow_trips())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of zones that exchange more trips than chance would give."""
    return graph.zone_communities(_t(spark, data_dir).yellow_trips())


def dense_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of any shape in which GPS pickups crowd together."""
    return areas.dense_pickup_areas(_t(spark, data_dir).gps_trips())


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by pickup borough, month and payment type, with all subtotals."""
    return subtotals.revenue_subtotals(*_yz(spark, data_dir))


def rolling_route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes and median distance over the four weeks up to each day,
    from daily summaries."""
    table = f"{run_folder(spark, 'daily-summaries')}/table"
    profiles.add_trips(_t(spark, data_dir).yellow_trips(), table)
    return profiles.rolling_route_profile(spark, table)


def trip_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about every delivered trip, and between which deliveries."""
    table = f"{run_folder(spark, 'trip-history')}/table"
    history.add_deliveries(_t(spark, data_dir).trip_messages(), table)
    return history.trip_record_history(spark, table)


def shared_taxi_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one pairs of delivered trips that could have shared a taxi."""
    return fleet.shared_taxi_pairs(warehouse.latest_messages(_t(spark, data_dir).trip_messages()))


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the demand in a pickup zone changed for good."""
    return shifts.zone_demand_shifts(_t(spark, data_dir).yellow_trips())


# Streaming reports: each runs its stream over the table's files until no
# input is left, then returns the sink's contents. Checkpoint and output live
# in the ``state`` folder; a later call with the same folder goes on where the
# last one stopped. Without one, a run starts anew under the session's
# checkpoint folder.

# Files in one micro-batch at most, so that a failure repeats no more than that.
FILES_PER_BATCH = 1000


def _stream_folders(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    folder = state or run_folder(spark, name)
    return f"{folder}/checkpoint", f"{folder}/output"


def _yellow_stream(spark: SparkSession, data_dir: str, files: int) -> DataFrame:
    return sources.yellow_trip_stream(spark, _t(spark, data_dir).path("yellow_trips"), files)


def stream_hourly_zone_pickups(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the zoned trips and keep pickups per zone and hour window."""
    ckpt, out = _stream_folders(spark, "stream_hourly_zone_pickups", state)
    runner.run_updates(jobs.hourly_zone_pickups(_yellow_stream(spark, data_dir, files)), ckpt, out).awaitTermination()
    return runner.read_latest(spark, out, ["window_start", "location_id"])


def stream_borough_revenue(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the zoned trips and keep trips and revenue per pickup borough."""
    ckpt, out = _stream_folders(spark, "stream_borough_revenue", state)
    zones_df = _t(spark, data_dir).taxi_zones()
    runner.run_updates(jobs.borough_revenue(_yellow_stream(spark, data_dir, files), zones_df), ckpt, out).awaitTermination()
    return runner.read_latest(spark, out, ["borough"])


def stream_night_trips(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the zoned trips and keep night pickups per vendor."""
    ckpt, out = _stream_folders(spark, "stream_night_trips", state)
    runner.run_updates(jobs.night_trips(_yellow_stream(spark, data_dir, files)), ckpt, out).awaitTermination()
    return runner.read_latest(spark, out, ["vendor_id"])


def stream_dedup_trips(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the zoned trips and append each distinct row once."""
    ckpt, out = _stream_folders(spark, "stream_dedup_trips", state)
    runner.run_append(jobs.distinct_trips(_yellow_stream(spark, data_dir, files)), ckpt, out).awaitTermination()
    return spark.read.parquet(out)


def stream_sliding_borough_demand(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the zoned trips and keep pickups per borough in sliding hour windows."""
    ckpt, out = _stream_folders(spark, "stream_sliding_borough_demand", state)
    zones_df = _t(spark, data_dir).taxi_zones()
    result = jobs.sliding_borough_demand(_yellow_stream(spark, data_dir, files), zones_df)
    runner.run_updates(result, ckpt, out).awaitTermination()
    return runner.read_latest(spark, out, ["window_start", "borough"])


def stream_zone_sessions(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the zoned trips and keep activity sessions per pickup zone."""
    ckpt, out = _stream_folders(spark, "stream_zone_sessions", state)
    result = jobs.zone_sessions(_yellow_stream(spark, data_dir, files))
    runner.run_complete(result, ckpt, out, transform=jobs.session_rows).awaitTermination()
    return spark.read.parquet(out)


def stream_gps_line_ingest(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream raw GPS lines into a typed trip table and a quarantine."""
    folder = state or run_folder(spark, "stream_gps_line_ingest")
    table, quarantine = f"{folder}/trips", f"{folder}/quarantine"
    lines = sources.line_stream(spark, _t(spark, data_dir).path("gps_trip_lines"), files)
    handler = ingest.line_ingest_handler(GPS_LINES, table, quarantine)
    runner.run_batches(lines, f"{folder}/checkpoint", handler).awaitTermination()
    return ingest.read_ingested(spark, table, GPS_LINES)


def stream_late_trip_count(spark: SparkSession, data_dir: str, state: str | None = None, files: int = 1, delay_seconds: int = 3600) -> DataFrame:
    """Stream the zoned trips file by file and count, per hour window, those
    that arrive more than the delay behind the latest earlier pickup."""
    folder = state or run_folder(spark, "stream_late_trip_count")
    handler = lateness.late_trip_handler(f"{folder}/output", f"{folder}/latest", delay_seconds)
    runner.run_batches(_yellow_stream(spark, data_dir, files), f"{folder}/checkpoint", handler).awaitTermination()
    return lateness.read_late_trip_counts(spark, f"{folder}/output")


def stream_silent_zones(spark: SparkSession, data_dir: str, state: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream trip messages and alert when a pickup zone falls silent."""
    folder = state or run_folder(spark, "stream_silent_zones")
    messages = sources.message_stream(spark, _t(spark, data_dir).path("trip_messages"), files)
    handler = silence.silent_zone_handler(f"{folder}/alerts", f"{folder}/zones")
    runner.run_batches(messages, f"{folder}/checkpoint", handler).awaitTermination()
    return silence.read_silent_zones(spark, f"{folder}/alerts")


# Models


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear fare model on distance, duration, pickup and dropoff zone, hour, weekday and vendor;
    returns held-out RMSE, MAE and r²."""
    return models.fare_model(*_yz(spark, data_dir))


def tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of whether a card-paid trip carries a tip; returns held-out accuracy, area
    under ROC, the majority-class accuracy and the share found of each class."""
    return models.tip_classifier(*_yz(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees predicting GPS trip duration (minutes) from pickup and dropoff
    coordinates, great-circle distance, hour and vendor; returns held-out RMSE, MAE and r²."""
    return models.trip_duration_model(_t(spark, data_dir).gps_trips())


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of located, in-range pickup points: each cluster's centre and number of
    pickups, largest first."""
    return models.pickup_hotspot_clusters(_t(spark, data_dir).gps_trips())


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per borough for the ``horizon_days`` after the data ends."""
    return models.zone_demand_forecast(*_yz(spark, data_dir))
