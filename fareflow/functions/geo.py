"""Geographic expressions over longitude/latitude columns (degrees)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions._cols import as_col

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lon1: Column | str,
    lat1: Column | str,
    lon2: Column | str,
    lat2: Column | str,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km; longitude comes first in each pair.

    ``2 r asin(sqrt(a))`` with ``a = sin²(Δlat/2) + cos(lat1) cos(lat2)
    sin²(Δlon/2)``. NULL when any input is NULL. Rounding can push ``a`` a
    hair above 1 for antipodal points, so it is clamped; the clamp leaves NaN
    alone rather than turning it into half the globe.
    """
    p1 = F.radians(as_col(lat1))
    p2 = F.radians(as_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(~F.isnan(a) & (a > 1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def nonzero_coords(*cols: Column | str) -> Column:
    """Every listed coordinate is non-NULL and not zero."""
    cond = F.lit(True)
    for c in cols:
        c = as_col(c)
        cond = cond & c.isNotNull() & (c != 0)
    return cond


def coords_in_range(lon: Column | str, lat: Column | str) -> Column:
    """Longitude within [-180, 180] and latitude within [-90, 90], inclusive."""
    return as_col(lon).between(-180.0, 180.0) & as_col(lat).between(-90.0, 90.0)


def trip_speed(km: Column | str, minutes: Column | str) -> Column:
    """Kilometres per minute; NULL when either is NULL or the duration is 0."""
    minutes = as_col(minutes)
    return F.when(minutes != 0, as_col(km) / minutes)
