"""Streaming ingestion of raw CSV lines into a typed table and a quarantine.

Each micro-batch is parsed with the same column expressions as the batch
conversion (``sources.csv_lines``): well-formed lines become typed rows,
malformed data lines go to the quarantine with their text and reason, blank
and header lines are skipped. Both outputs are written under a folder per
batch id with ``overwrite``, so a batch replayed after a failure replaces
its own output and the tables never hold a line twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources.csv_lines import LineLayout, parse_lines
from fareflow.sources.files import parquet_sink


def line_ingest_handler(layout: LineLayout, table_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that parses one micro-batch of lines."""
    names = [name for name, _ in layout.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, layout).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parquet_sink(
                parsed.where(F.col("line_class") == "ok").select(*names),
                f"{table_path}/batch_id={batch_id}",
            )
            parquet_sink(
                parsed.where(~F.col("line_class").isin("ok", "header", "blank")).select(
                    F.col("value").alias("line"), F.col("line_class").alias("reason")
                ),
                f"{quarantine_path}/batch_id={batch_id}",
            )
        finally:
            parsed.unpersist()

    return handle


def read_ingested(spark: SparkSession, table_path: str, layout: LineLayout) -> DataFrame:
    """The ingested typed table, in layout column order."""
    return spark.read.parquet(table_path).select(*[name for name, _ in layout.fields])
