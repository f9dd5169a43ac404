"""Open trip feeds as streams.

A feed is a folder (or a glob) of Parquet files that grows as new files land.
A path naming a single file is wrapped in a one-element glob, since a file
stream source lists a folder or a pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareflow.schemas import TRIP_MESSAGE_SCHEMA, YELLOW_TRIP_SCHEMA

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def stream_path(path: str) -> str:
    """A path a file stream source can list: globs and folders as given, a
    single ``.parquet`` file as a one-element glob."""
    if any(ch in path for ch in "*?[{") or not path.endswith(".parquet"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of the Parquet files under ``path``, file by file
    in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def yellow_trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Zoned trips as a stream."""
    return parquet_stream(spark, path, YELLOW_TRIP_SCHEMA, max_files_per_trigger)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip messages as a stream."""
    return parquet_stream(spark, path, TRIP_MESSAGE_SCHEMA, max_files_per_trigger)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV lines (one string column ``value``) as a stream."""
    return parquet_stream(spark, path, LINE_SCHEMA, max_files_per_trigger)
