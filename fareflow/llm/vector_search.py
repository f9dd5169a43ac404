"""Exact search for the largest inner products with a pivot-distance index.

Every vector is filed under its nearest pivot, in a ring (annulus) of distances
around it. The distance from a query to a pivot bounds its distance to anything
in a ring by the triangle inequality, and with it the inner product. A query
visits its rings from the highest bound down, in turns of growing size. What it
has found so far is the score to beat, and it stops where the bounds fall below
that. Nothing is skipped that could count.

Rings are cut into blocks of bounded size, and so are the queries; a block of
queries meets a block of vectors in one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.storage import cut_lineage

# Pivots (vectors taken by a hash of their id) and rings around each.
PIVOTS, RINGS = 32, 8
# Rings that a query has visited at most after each turn.
TURNS = (1, 8, 64, PIVOTS * RINGS)
# Vectors, and queries, in one block.
BLOCK_VECTORS = 4096
# Components are multiplied by this and rounded down.
SCALE = 1024

_HIT = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id`` and ``v``: floor(1024 * x) of every component as doubles,
    padded with zeros to ``dims``. Null vectors and those with a null or
    non-finite component are left out."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for vec_id, values in zip(*(c.to_pylist() for c in batch.columns)):
                if values is None or None in values:
                    continue
                x = np.zeros(dims)
                x[: len(values)] = np.floor(SCALE * np.array(values, np.float64))
                if np.isfinite(x).all():
                    ids.append(vec_id)
                    out.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["vec_id", "v"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(convert, "vec_id long, v binary")


def _index(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with ``pivot``, ``distance`` to it and squared norm."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = (pivots**2).sum(1)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.array([np.frombuffer(v) for v in batch.column(1).to_pylist()])
            norm = (x**2).sum(1)
            gaps = np.maximum(norm[:, None] + own - 2 * x @ pivots.T, 0)
            pivot = gaps.argmin(1)
            distance = np.sqrt(gaps[np.arange(len(x)), pivot])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pivot, pa.int32()), pa.array(distance), pa.array(norm)], ["vec_id", "v", "pivot", "distance", "norm"]
            )

    return points.mapInArrow(file, "vec_id long, v binary, pivot int, distance double, norm double")


def _score_blocks(queries: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each block of vectors for the queries sent to it.

    ``queries`` has ``ring``, ``block``, ``part``, ``query_id`` and ``q``.
    """

    def score(own: pa.Table, there: pa.Table) -> pa.Table:
        hits = [(np.empty(0, np.int64),) * 3]
        if own.num_rows and there.num_rows:
            there = there.sort_by("vec_id")
            ids = there.column("vec_id").to_numpy()
            x = np.array([np.frombuffer(v) for v in there.column("v").to_pylist()])
            asked, q = own.column("query_id").to_pylist(), own.column("q").to_pylist()
            q = np.array([np.frombuffer(v) for v in q])
            # Sums up to 2**53 are exact in doubles; larger ones need integers.
            if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1] >= 2**53:
                q, x = q.astype(np.int64), x.astype(np.int64)
            for start in range(0, len(asked), 256):
                for query_id, row in zip(asked[start : start + 256], q[start : start + 256] @ x.T):
                    other = np.flatnonzero(ids != query_id)
                    best = other[np.argsort(-row[other], kind="stable")[:k]]  # equal scores: smaller ids first
                    hits.append((np.full(len(best), query_id), ids[best], row[best].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*hits)))))

    keys = ["ring", "block", "part"]
    wanted = queries.select(*[F.col(c).alias(f"to_{c}") for c in keys]).distinct()
    sent = filed.join(wanted, (F.col("ring") == F.col("to_ring")) & (F.col("block") == F.col("to_block")))
    sent = sent.select(*[F.col(f"to_{c}") for c in keys], "vec_id", "v").groupBy(*[f"to_{c}" for c in keys])
    return queries.groupBy(*keys).cogroup(sent).applyInArrow(score, _HIT)


def top_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries among its rows. Scores are integers (see ``whole_vectors``). Ties
    go to the smaller id; fewer than ``k`` others give fewer rows. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. A row never
    finds a row with its own id, and rows that repeat an id count once.
    """
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    points = cut_lineage(whole_vectors(vectors, max(dims, 1)).dropDuplicates(["vec_id"]))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([np.frombuffer(r.v) for r in sample]).reshape(-1, max(dims, 1))
    filed = _index(points, pivots if len(pivots) else np.zeros((1, max(dims, 1))))
    widest = filed.groupBy("pivot").agg(F.max("distance").alias("widest"), F.min("distance").alias("closest"))
    ring = F.least(F.lit(RINGS - 1), F.floor((F.col("distance") - F.col("closest")) / F.greatest(F.col("widest") - F.col("closest"), F.lit(1e-9)) * RINGS))
    filed = cut_lineage(filed.join(F.broadcast(widest), "pivot").select("vec_id", "v", (F.col("pivot") * RINGS + ring).cast("int").alias("ring"), "distance", "norm"))
    # At most PIVOTS * RINGS rows, whatever the number of vectors.
    rings = filed.groupBy("ring").agg(
        F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm"), F.count(F.lit(1)).alias("n")
    ).orderBy("ring").collect()
    blocks = {r.ring: -(-r.n // BLOCK_VECTORS) for r in rings}
    of_ring = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else F.lit(None).cast("map<int,int>")
    filed = filed.select("ring", F.pmod(F.xxhash64("vec_id"), of_ring[F.col("ring")]).cast("int").alias("block"), "vec_id", "v")

    asked = points.join(vectors.where(is_query).select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    near, far, norm = (np.array([r[c] for r in rings], float) for c in ("near", "far", "norm"))
    numbers, centres = np.array([r.ring for r in rings], int), pivots

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The highest inner product that each ring can hold, per query."""
        for batch in batches:
            values = []
            for v in batch.column(1).to_pylist():
                q = np.frombuffer(v)
                gap = np.sqrt(((centres - q) ** 2).sum(1))[numbers // RINGS]
                least = np.maximum(np.maximum(near - gap, gap - far), 0)  # distance to the ring
                by_distance = (q @ q + norm - least**2) / 2
                by_pivot = (centres @ q)[numbers // RINGS] + np.sqrt(q @ q) * far
                values.append(np.minimum(by_distance, by_pivot) * (1 + 1e-12) + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.list_(pa.float64()))], ["query_id", "q", "bounds"])

    asked = cut_lineage(asked.mapInArrow(bounds, "query_id long, q binary, bounds array<double>"))
    parts = max(1, -(-asked.count() // BLOCK_VECTORS))
    places = F.array(*[F.struct(F.lit(int(n)).alias("ring"), F.lit(blocks[n]).alias("blocks")) for n in numbers]) if len(numbers) else F.array().cast("array<struct<ring:int,blocks:int>>")
    by_bound = F.sort_array(F.zip_with("bounds", places, lambda bound, place: F.struct(bound.alias("bound"), place["ring"].alias("ring"), place["blocks"].alias("blocks"))), asc=False)
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part")
    rank = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")

    found, visited = None, 0
    for turn in TURNS:
        if found is None:
            due = asked.withColumn("beat", F.lit(None).cast("long"))
        else:
            beat = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("beat"))
            due = asked.join(beat, "query_id", "left")
        # Rings are left out before a query is copied to those that remain.
        open_rings = F.filter(F.slice(by_bound, visited + 1, turn - visited), lambda r: F.col("beat").isNull() | (r["bound"] >= F.col("beat")))
        sent = due.select("query_id", "q", part, F.inline(open_rings)).select(
            "ring", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part", "query_id", "q"
        )
        hits = _score_blocks(sent, filed, k)
        hits = hits if found is None else hits.union(found.select(*hits.columns))
        found, visited = cut_lineage(hits.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)), turn
        if visited >= len(numbers):
            break
    return found.select("query_id", "rank", "vec_id", "score")
