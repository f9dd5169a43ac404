"""User-defined functions.

The built-in expressions in this package are the default. These UDFs exist
for callers that want Python logic in a DataFrame or a SQL name for an
expression:

- ``hour_of_day_udf`` and ``haversine_km_udf`` are Arrow-batched pandas UDFs
  (vectorised, one Arrow batch per call, never row at a time);
- ``register_sql_functions`` defines ``haversine(...)`` as a SQL function whose
  body is a SQL expression, so SQL callers get it without any Python worker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from fareflow.functions.geo import EARTH_RADIUS_KM


@pandas_udf(T.IntegerType())
def hour_of_day_udf(ts: pd.Series) -> pd.Series:
    """Hour 0-23 of each timestamp; NULL for NULL."""
    return ts.dt.hour.astype("Int32")


@pandas_udf(T.DoubleType())
def haversine_km_udf(
    lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series
) -> pd.Series:
    """Great-circle distance in km, the vectorised twin of ``haversine_km``."""
    p1 = np.radians(lat1.astype("float64"))
    p2 = np.radians(lat2.astype("float64"))
    dlat = p2 - p1
    dlon = np.radians(lon2.astype("float64")) - np.radians(lon1.astype("float64"))
    a = np.sin(dlat / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlon / 2) ** 2
    a = np.where(a > 1.0, 1.0, a)
    return pd.Series(2.0 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(a)))


# The haversine ``a`` term in SQL, over the function's four arguments.
_HAVERSINE_A_SQL = (
    "(pow(sin((radians(lat2) - radians(lat1)) / 2), 2)"
    " + cos(radians(lat1)) * cos(radians(lat2))"
    " * pow(sin((radians(lon2) - radians(lon1)) / 2), 2))"
)

# SQL function ``haversine(lon1, lat1, lon2, lat2)``: degrees in, km out.
HAVERSINE_SQL_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION haversine("
    "lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE "
    f"RETURN {2.0 * EARTH_RADIUS_KM} * asin(sqrt("
    f"CASE WHEN {_HAVERSINE_A_SQL} > 1.0 AND NOT isnan({_HAVERSINE_A_SQL}) "
    f"THEN 1.0 ELSE {_HAVERSINE_A_SQL} END))"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``haversine(lon1, lat1, lon2, lat2)`` callable from SQL."""
    spark.sql(HAVERSINE_SQL_FUNCTION)
