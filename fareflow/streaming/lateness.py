"""How many trips arrive behind the event-time watermark.

Spark advances a stream's watermark between micro-batches to the latest
event time seen so far minus the allowed delay; a stateful operator then
drops rows older than that. This job measures what a given delay would drop:
for each micro-batch it compares pickups with the latest pickup of all
earlier batches, and counts the rows behind the cut per hour window. The
running maximum is kept as one small row per batch next to the output, so a
replayed batch reads the same earlier state and rewrites the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources.files import parquet_sink
from fareflow.streaming.jobs import PICKUP, late_trip_counts

LATE_SCHEMA = "window_start timestamp_ntz, late_trips bigint"


def late_trip_handler(output: str, state: str, delay_seconds: int = 3600) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler counting late trips per hour window."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            prior = (
                spark.read.parquet(state).where(F.col("batch_id") < batch_id).agg(F.max("max_pickup")).first()[0]
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            prior = None
        parquet_sink(late_trip_counts(batch, prior, delay_seconds), f"{output}/batch_id={batch_id}")
        parquet_sink(batch.agg(F.max(PICKUP).alias("max_pickup")), f"{state}/batch_id={batch_id}")

    return handle


def read_late_trip_counts(spark: SparkSession, output: str) -> DataFrame:
    """Late trips per hour window over all batches processed so far."""
    try:
        per_batch = spark.read.schema(f"{LATE_SCHEMA}, batch_id int").parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LATE_SCHEMA)
    return per_batch.groupBy("window_start").agg(F.sum("late_trips").cast("bigint").alias("late_trips"))
