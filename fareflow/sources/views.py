"""Named relations for SQL: DataFrames registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views by name. The
    result is an ordinary DataFrame that can feed further steps or views.

    The views last until the statement is analysed. A name that the session
    already uses for a view is refused, so that no view of the caller is lost.
    """
    registered = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            registered.append(name)
        return spark.sql(query)
    finally:
        for name in registered:
            spark.catalog.dropTempView(name)
