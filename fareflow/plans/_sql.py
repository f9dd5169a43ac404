"""SQL fragments shared by the SQL statements of job results (DuckDB dialect)."""


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle distance in km between two points given in degrees."""
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1.0 THEN 1.0 ELSE {a} END)))"


def minutes_sql(start: str, end: str) -> str:
    """Wall-clock minutes from start to end, fractional."""
    return f"((epoch_us({end}) - epoch_us({start})) / 60e6)"


def money_sql(col: str) -> str:
    """Exact sum in cents."""
    return f"CAST(sum(CAST({col} AS DECIMAL(18,2))) AS DECIMAL(18,2))"


GPS_KM = haversine_sql("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
TRIP_MINUTES = minutes_sql("tpep_pickup_datetime", "tpep_dropoff_datetime")
