"""Token totals by source, language and tokenizer version, kept up to date.

Documents come, go and change. Each batch of changes is reduced to signed
counts and added to the store; totals are sums of these, so nothing is ever
recounted. A batch may be committed again after a failure, or by two writers at
once: only one attempt at it counts.

The store is a folder of Parquet tables: ``deltas/<attempt>``, the sums of one
attempt at a batch; ``commits``, the attempts that finished; ``totals/<name>``,
sums over many batches with the list of these; and ``compactions``, the totals
that finished. Readers add the batches since the last totals to them, so
reading costs the same however long the history is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import slices
from fareflow.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer_version"]


def count_tokens(docs: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """``docs`` with ``tokenizer_version`` and ``tokens``, a row per version.

    ``tokenizers`` maps versions to vocabulary files. Only ``text`` is read,
    and dropped; null and empty texts have no tokens.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "tokenizer_version", "tokens")]
    schema = docs.select(*kept).schema.add("tokenizer_version", "string").add("tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for version, path in tokenizers.items():
                tokens = [len(ids) // 4 for ids in encoder(path).encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array([version] * len(texts), pa.string()), pa.array(tokens, pa.int64())], schema.names
                )

    return docs.select(*kept, "text").mapInArrow(count, schema)


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """Counted documents as changes: 1 for those that came, -1 for those that
    went. A revised document went with its old count and came with its new one."""
    return counts.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))


def _rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store, or no rows before anything was written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _last_totals(spark: SparkSession, store: str) -> str | None:
    """The folder of the totals that hold the most batches."""
    last = _rows(spark, f"{store}/compactions", "name string, batches long").agg(F.max_by("name", F.struct("batches", "name"))).first()[0]
    return last and f"{store}/totals/{last}"


def _summed_batches(spark: SparkSession, totals: str | None) -> DataFrame:
    return spark.read.parquet(f"{totals}/batches") if totals else spark.createDataFrame([], "batch_id string, attempt string")


def _open_attempts(spark: SparkSession, store: str, totals: str | None) -> DataFrame:
    """``batch_id`` and ``attempt`` of batches that ``totals`` doesn't hold yet."""
    commits = _rows(spark, f"{store}/commits", "batch_id string, attempt string, at timestamp")
    return commits.join(_summed_batches(spark, totals), "batch_id", "left_anti").groupBy("batch_id").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))


def _sums(spark: SparkSession, totals: str | None, attempts: list[str], store: str) -> DataFrame:
    """Sums over ``totals`` and the deltas of ``attempts``."""
    folders = [f"{store}/deltas/{a}" for a in attempts] + ([f"{totals}/sums"] if totals else [])
    schema = "source string, lang string, tokenizer_version string, documents long, tokens long"
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def commit_batch(changes: DataFrame, store: str, batch_id: str) -> None:
    """Adds one batch of ``signed`` changes to the store.

    Each task sums its changes before anything is shuffled, so a source with a
    third of all documents is no burden. A batch that is committed stays as it
    is: committing it again, with the same or other rows, has no effect, whatever
    the writer's clock says. Of two writers that finish at the same moment, one
    counts.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    # Read anew each time, since a table's files are listed when it is opened.
    committed = lambda: not _rows(spark, f"{store}/commits", "batch_id string, attempt string, at timestamp").where(F.col("batch_id") == batch_id).isEmpty()
    if committed():
        return
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(f"{store}/deltas/{attempt}")
    if committed():  # another writer was faster
        return
    # The batch counts from here on, all of it or nothing.
    mark = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
    mark.write.mode("append").parquet(f"{store}/commits")


def compact(spark: SparkSession, store: str) -> None:
    """Sums all committed batches into new totals, which readers start from.

    Run it after every few hundred batches. It may run beside writers and
    readers and be repeated after a failure; earlier files stay.
    """
    totals, name = _last_totals(spark, store), uuid.uuid4().hex
    # One short row per batch since the last totals.
    new = [tuple(r) for r in _open_attempts(spark, store, totals).collect()]
    if not new:
        return
    folder = f"{store}/totals/{name}"
    _sums(spark, totals, [attempt for _, attempt in new], store).write.parquet(f"{folder}/sums")
    _summed_batches(spark, totals).union(spark.createDataFrame(new, "batch_id string, attempt string")).write.parquet(f"{folder}/batches")
    done = spark.read.parquet(f"{folder}/batches").agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("batches"))
    done.write.mode("append").parquet(f"{store}/compactions")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer_version``, ``documents``, ``tokens``
    over all committed batches; groups without documents are left out. A store
    without batches has no totals."""
    totals = _last_totals(spark, store)
    return _sums(spark, totals, [r.attempt for r in _open_attempts(spark, store, totals).collect()], store)
