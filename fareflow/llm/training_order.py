"""Token shards in training order.

All documents, in stored order, form one stream of token ids that is cut into
sequences of equal length. A keyed permutation of the sequence numbers, a
Feistel network with cycle-walking, gives every sequence its slot in training
order: no table of the shuffle is kept, and any slot can be computed anywhere.
Each partition takes one range of slots and writes it as one file of records of
fixed size, so a reader starts at any slot by seeking, and resumes there.

A record holds the ids as little-endian unsigned 16-bit numbers and a line feed
(Spark's text writer ends records with one), ``2 * length + 1`` bytes in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import slices
from fareflow.llm.tokens import encoder
from fareflow.storage import run_folder

_ROUNDS = 4


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def training_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0..total-1 chosen by ``key``, applied to ``numbers``.

    The network permutes the next power of four; results beyond ``total`` go
    through it again until they fall inside.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    slots = np.asarray(numbers, np.uint64).copy()
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> shift, slots[walking] & mask
        for turn in range(_ROUNDS):
            left, right = right, left ^ (_scramble(right, key * _ROUNDS + turn) & mask)
        slots[walking] = left << shift | right
        walking = slots >= total
    return slots.astype(np.int64)


def write_training_order(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 1, key: int = 0, shard_sequences: int = 4096) -> int:
    """Writes the shards and returns the number of sequences.

    ``docs`` has ``text``. Every document is followed by ``end_id``, null and
    empty ones too; the last sequence is filled up with it. The ids are first
    kept as a table in the checkpoint folder: only when all are counted is it
    known where each part of the stream starts and how many slots there are.
    ``folder`` must not exist. Ids above 65,535 don't fit a record and raise.
    """
    spark, end = docs.sparkSession, np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, encode_texts = TaskContext.get().partitionId(), 0, encoder(tokenizer).encode
        for batch in slices(batches):
            ids = b"".join([x for own in encode_texts(batch.column(0).to_pylist()) for x in (own, end)])
            whole = np.frombuffer(ids, "<u4")
            if whole.max(initial=0) > 0xFFFF:
                raise ValueError(f"Token id {whole.max()} doesn't fit 16 bits")
            short = whole.astype("<u2")
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([at]), pa.array([len(short)]), pa.array([short.tobytes()])], ["part", "at", "n", "ids"])
            at += len(short)

    stored = run_folder(spark, "token-ids")
    docs.select("text").mapInArrow(encode, "part long, at long, n long, ids binary").write.option("compression", "zstd").parquet(stored)
    chunks = spark.read.parquet(stored)
    # One row of two numbers per part, that is per task that encoded texts.
    counts = {r.part: r.n for r in chunks.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    starts = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist()))
    total = -(-sum(counts.values()) // length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, at, data in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            start, n = starts[part] + at, len(data) // 2
            edges = np.unique([0, *range(-start % length, n, length), n])
            if len(edges) > 1:
                numbers, places = np.divmod(start + edges[:-1], length)
                own = [data[2 * a : 2 * b] for a, b in zip(edges.tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(training_slots(numbers, total, key)), pa.array(places), pa.array(own)], ["slot", "place", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, parts = None, []
        record = lambda: (b"".join(parts).ljust(2 * length, b"\0") if end_id == 0 else (b"".join(parts) + end[:2] * length)[: 2 * length])
        for batch in slices(batches):
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != slot and parts:
                    done.append(record())
                    parts = []
                slot = own
                parts.append(ids)
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([record()])], ["value"])

    shards = max(1, -(-total // shard_sequences))
    pieces = chunks.select("part", "at", "ids").mapInArrow(cut, "slot long, place long, ids binary")
    ranged = pieces.repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int")).sortWithinPartitions("slot", "place")
    ranged.select("slot", "ids").mapInArrow(join, "value binary").select(F.col("value").cast("string")).write.text(folder)
    return total


def _shards_from(first: int) -> str:
    """A pattern of the file names of shard ``first`` and all later ones."""
    number, any_digit = f"{first:05d}", "[0-9]"
    larger = [f"{number[:i]}[{int(d) + 1}-9]{any_digit * (len(number) - i - 1)}" for i, d in enumerate(number) if d != "9"]
    longer = [f"[1-9]{any_digit * n}" for n in range(len(number), 10)]
    return f"part-{{{','.join([number, *larger, *longer])}}}-*"


def read_training_order(spark: SparkSession, folder: str, length: int = 2048, shard_sequences: int = 4096, first_slot: int = 0) -> DataFrame:
    """``slot`` and ``ids`` (unsigned 16-bit numbers) from ``first_slot`` on.

    Files of earlier shards are left out by name, so resuming late costs no more
    than what is left.
    """
    stride = 2 * length + 1

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = shard * shard_sequences
                skip = max(0, first_slot - start)
                for at in range(skip, len(content) // stride, 256):
                    own = range(at, min(at + 256, len(content) // stride))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([start + i for i in own], pa.int64()), pa.array([content[i * stride : (i + 1) * stride - 1] for i in own], pa.binary())], ["slot", "ids"]
                    )

    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", _shards_from(first_slot // shard_sequences)).load(folder)
    return files.select(shard.alias("shard"), "content").mapInArrow(records, "slot long, ids binary")
