"""File scans and sinks: CSV, text and Parquet.

Sinks write through Spark's commit protocol, so a failed task never adds half
its rows. ``overwrite`` removes the earlier output before the job starts: after
a failure the output is missing until a rerun. ``errorifexists`` refuses to
touch an existing path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# What the CSV reader puts for an empty field. With its own default, an empty
# text, quoted in the file, would be NULL too.
CSV_NULL = "\0"


def csv_scan_typed(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Headed CSV. With a schema, fields bind by position and the header is
    checked against the schema's names (case-insensitively), so two layouts
    with the same column count cannot be confused silently. Without one, types
    are inferred (an extra pass over the data).

    A quote inside a quoted field is doubled; an empty field is NULL and a
    quoted one an empty text. A value that doesn't fit the schema fails the
    job, since it would otherwise become NULL unnoticed."""
    reader = spark.read.options(header=True, escape='"', nullValue=CSV_NULL, mode="FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with every column read as a string."""
    return spark.read.options(header=True, escape='"', nullValue=CSV_NULL).csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a string column ``value``."""
    return spark.read.text(path)


def parquet_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Parquet, optionally a column subset (the rest is never read)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet; ``overwrite`` makes a rerun replace the output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = True) -> None:
    """Write a headed CSV; ``single_file`` gathers a small result into one
    part file (the sort order of the rows is kept). Use it for report-sized
    results only: large outputs should stay multi-file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)


def text_sink(df: DataFrame, path: str, line: Column | str, mode: str = "overwrite", single_file: bool = True) -> None:
    """Write one text line per row, rendered by the ``line`` expression."""
    out = df.select(line if not isinstance(line, str) else df[line])
    out = out.coalesce(1) if single_file else out
    out.write.mode(mode).text(path)
