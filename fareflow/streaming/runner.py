"""Start streaming jobs against durable sinks.

Exactly-once comes from the checkpoint plus an idempotent sink:

- ``run_updates``: a keyed aggregate in update mode; each micro-batch writes
  only the keys it changed, into a folder named by its batch id (a replay
  overwrites its own folder), and ``read_latest`` takes each key's row from
  the newest batch. Output per trigger is bounded by the batch, not by the
  size of the result;
- ``run_complete``: an aggregate in complete mode (session windows, whose
  keys change as sessions merge); each micro-batch's full result replaces
  the output table, so a replayed batch rewrites the same rows;
- ``run_append``: appended rows through the Parquet file sink, whose commit
  log makes a replayed batch invisible twice;
- ``run_batches``: a function of each micro-batch writing into folders named
  by batch id with ``overwrite``, so a replay replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.sources.files import parquet_sink


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer


def run_complete(result: DataFrame, checkpoint: str, output: str, until_done: bool = True, transform=None) -> StreamingQuery:
    """Maintain the full result of a streaming aggregate as a Parquet table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parquet_sink(transform(batch) if transform else batch, output, mode="overwrite")

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, until_done).start()


def run_append(result: DataFrame, checkpoint: str, output: str, until_done: bool = True) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, exactly once."""
    writer = result.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    return _trigger(writer.option("path", output), until_done).start()


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], until_done: bool = True) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch; the handler must
    write idempotently per batch id."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(writer, until_done).start()


def run_updates(result: DataFrame, checkpoint: str, output: str, until_done: bool = True) -> StreamingQuery:
    """Log the rows a streaming aggregate changes in each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parquet_sink(batch, f"{output}/batch_id={batch_id}", mode="overwrite")

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, until_done).start()


def read_latest(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current result of a ``run_updates`` log: per key, the row written
    by the newest batch (NULL is a key value like any other)."""
    log = spark.read.parquet(output)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
