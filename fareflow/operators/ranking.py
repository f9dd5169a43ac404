"""Sorts, limits and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Global ascending sort (a range-partitioned sort, not one task)."""
    return df.orderBy(*keys)


def sort_by_measure_desc(df: DataFrame, measure: str, *tiebreak: Column | str) -> DataFrame:
    """Global sort by a measure, largest first, then the tie-breaking keys."""
    return df.orderBy(F.col(measure).desc(), *tiebreak)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-task top-n and a
    final merge, never a full sort."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark keep only each task's local top ``k`` per
    group before the shuffle, so a huge group sends at most ``k`` rows per
    task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def rows_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """``columns`` of the rows of ``df`` where ``condition`` holds.

    Equivalent to ``df.where(condition).select(*columns)``, but written as a
    generator over a one-element array. A filter would be pushed below the
    projection that produced ``df`` and every column reference in the
    condition replaced by its defining expression, so a line split once per
    row would be split again for every field the condition reads. The
    generator keeps the per-row work computed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def top_row_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order`` (ties broken by the later
    order columns); each task forwards one candidate per group."""
    return top_k_per_group(df, keys, order, 1, "__rn").drop("__rn")
