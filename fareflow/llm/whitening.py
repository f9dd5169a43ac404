"""Whitening embeddings: decorrelated components of equal variance.

The covariance of all vectors is summed up in the tasks that read them. Its
eigenvectors are first found in single precision, which is fast, and then
corrected by matrix products in double precision (the iteration of Ogita and
Aishima), each of which about doubles the number of right digits. Eigenvalues
too close together for that are solved again within the space they span, where
their differences are large.

Vectors are taken as whole numbers, so means and distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry ``c`` becomes ``floor(SCALE * c) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
# Entries that don't stay below this after scaling can't be summed exactly.
_LARGEST = 2.0**52
# Tasks that add up what the others have summed.
ADDING_TASKS = 16
# Eigenvalues of a matrix of size 1 that are closer than this form a cluster.
CLOSEST = 1e-6
# Rows of a matrix product.
_SLICE = 4096


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number vectors of a batch, one pair per length.

    The second column holds the vectors. Left out are null and empty ones, and
    those with an entry that is null, not finite or too large.
    """
    for at in range(0, batch.num_rows, _SLICE):
        column = batch.column(1).slice(at, _SLICE)
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        # Flattening skips null lists, which have no length here either.
        flat = pc.fill_null(column.flatten(), np.nan).to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            x = np.floor(SCALE * flat[starts[rows][:, None] + np.arange(length)])
            usable = (np.abs(x) < _LARGEST).all(1)
            if usable.any():
                yield rows[usable] + at, x[usable].astype(np.int64) + SHIFT


def _added(partial: DataFrame, dtype: str) -> dict[int, np.ndarray]:
    """Sums of arrays by vector length. Each task that read vectors has one
    array per length; a few tasks add them, and the driver adds the rest."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[length] = sums.get(length, 0) + np.frombuffer(data.as_buffer(), dtype)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["length", "sums"])

    total: dict[int, np.ndarray] = {}
    for row in partial.repartition(ADDING_TASKS).mapInArrow(add, "length int, sums binary").collect():
        total[row.length] = total.get(row.length, 0) + np.frombuffer(row.sums, dtype)
    return total


def _moments(vectors: DataFrame) -> tuple[int, list[int]] | None:
    """Number and exact sums of the vectors of the most common length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, x in whole_vectors(batch):
                # High and low halves, so that no sum leaves 64 bits.
                own = np.concatenate([[len(rows)], (x >> 26).sum(0), (x & (2**26 - 1)).sum(0)])
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + own
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["length", "sums"])

    total = _added(vectors.mapInArrow(count, "length int, sums binary"), "<i8")
    if not total:
        return None
    length = max(total, key=lambda k: (total[k][0], k))
    n, *halves = total[length].tolist()
    return n, [(high << 26) + low for high, low in zip(halves[:length], halves[length:])]


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x`` minus the mean: whole parts first, so that nothing is rounded
    but the last step."""
    whole, rest = np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.float64)
    return (x - whole) - rest / n


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    d = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((d, d))
        for batch in batches:
            for _, x in whole_vectors(batch):
                if x.shape[1] == d:
                    y = _centred(x, n, sums)
                    products += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([d], pa.int32()), pa.array([products.tobytes()])], ["length", "sums"])

    return _added(vectors.mapInArrow(multiply, "length int, sums binary"), "<f8")[d].reshape(d, d) / n


def refined_eigenvectors(matrix: np.ndarray, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a symmetric matrix
    in double precision, from a solution in single precision."""
    size = np.abs(matrix).max()
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(passes):
        lacking = np.eye(len(a)) - vectors.T @ vectors
        turned = vectors.T @ a @ vectors
        values = np.diag(turned) / (1 - np.diag(lacking))
        order = np.argsort(values)
        vectors, values = vectors[:, order], values[order]
        lacking, turned = lacking[np.ix_(order, order)], turned[np.ix_(order, order)]
        off = turned - np.diag(values)
        wrong = 2 * (np.linalg.norm(off, 2) + np.linalg.norm(a, 2) * np.linalg.norm(lacking, 2))
        # Runs of values whose differences would drown in rounding errors.
        cluster = np.append(0, np.cumsum(np.diff(values) > max(wrong, CLOSEST)))
        apart, close = values[None, :] - values[:, None], cluster[None, :] == cluster[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            change = np.where(close, lacking / 2, (turned + values[None, :] * lacking) / apart)
        vectors = vectors + vectors @ change
        for run in np.split(np.arange(len(a)), np.flatnonzero(np.diff(cluster)) + 1):
            if len(run) == 1:
                continue
            # Within the space of a cluster, less its mean value, what is left
            # are the differences; they are solved by themselves.
            own = np.linalg.qr(vectors[:, run])[0]
            inner = own.T @ (a @ own - values[run].mean() * own)
            vectors[:, run] = own @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if np.abs(change).max() < 1e-14:
            break
    values = np.einsum("ij,ij->j", vectors, a @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's place on the strongest components, with unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per vector and component: ``vec_id``, ``component`` (from
    1, by falling variance), ``n`` (vectors in all), ``deviation`` (sum of
    ``(n * x - sum of x)`` squared, exact), ``whitened``, ``explained`` (share
    of all variance) and ``identity_error`` (largest difference between the
    covariance of the whitened components and the identity).

    Vectors that are null, empty, or hold null or non-finite entries or ones
    of 2**52 / 1024 and more take no part; neither do those of another length
    than most. Repeated rows count one by one. Components without variance
    (fewer vectors or dimensions than components) give no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    moments = _moments(rows)
    if moments is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums = moments
    covariance = _covariance(rows, n, sums)
    values, axes = refined_eigenvectors(covariance)
    kept = np.flatnonzero(values[:components] > values[0] * 1e-12) if values[0] > 0 else np.empty(0, int)
    projection = axes[:, kept] / np.sqrt(values[kept])
    explained = values[kept] / np.trace(covariance) if len(kept) else values[kept]
    error = float(np.abs(projection.T @ covariance @ projection - np.eye(len(kept))).max(initial=0))
    whole, rest = np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64)

    def deviations(x: np.ndarray) -> pa.Array:
        apart = x - whole
        if len(apart) and n * (np.abs(apart).max() + 1.0) < 2**62 and len(sums) * (n * (np.abs(apart).max() + 1.0)) ** 2 < 2**62:
            return pa.array(((n * apart - rest) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        exact = [sum((n * a - r) ** 2 for a, r in zip(row, rest.tolist())) for row in apart.tolist()]
        return pa.array(exact, pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for own, x in whole_vectors(batch):
                if x.shape[1] != len(sums) or not len(kept):
                    continue
                white = _centred(x, n, sums) @ projection
                each = np.repeat(np.arange(len(own)), len(kept))
                many = lambda value, kind: pa.array(np.full(len(each), value), kind)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(own[each])), pa.array(np.tile(kept + 1, len(own)), pa.int32()), many(n, pa.int64()),
                    deviations(x).take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(explained, len(own))), many(error, pa.float64()),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
