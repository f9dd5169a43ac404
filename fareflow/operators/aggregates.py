"""Grouped aggregates.

Every aggregate here is decomposable, so Spark computes a partial result in
each map task and shuffles only one row per group and task: a group holding a
third of all rows costs no more shuffle than any other. Nothing gathers a
group's rows into a list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import money_sum


def group_avg(df: DataFrame, keys: Sequence[Column | str], cols: dict[str, Column | str]) -> DataFrame:
    """Arithmetic means per key: ``{output_name: column}``."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(name) for name, c in cols.items()])


def group_count(df: DataFrame, keys: Sequence[Column | str], name: str = "count") -> DataFrame:
    """Row count per single or composite key (NULL is a key value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_max(df: DataFrame, keys: Sequence[Column | str], col: Column | str, name: str) -> DataFrame:
    """Maximum per key."""
    return df.groupBy(*keys).agg(F.max(col).alias(name))


def group_argmax(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] = ()) -> DataFrame:
    """Per key, the values of the row that is largest by ``order``.

    ``order`` compares lexicographically (the first column, then the next to
    break ties), so the choice is deterministic. Implemented as ``max`` of a
    struct: a partial aggregate, one candidate per group and task.
    """
    best = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in (*order, *payload)])


def group_count_avg(df: DataFrame, keys: Sequence[Column | str], col: str, count_name: str, avg_name: str) -> DataFrame:
    """Count and mean in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(col).alias(avg_name))


def group_sums(df: DataFrame, keys: Sequence[Column | str], cols: dict[str, str]) -> DataFrame:
    """Exact money sums per key: ``{output_name: column}``, in cents."""
    return df.groupBy(*keys).agg(*[money_sum(c).alias(name) for name, c in cols.items()])


def category_counts(
    df: DataFrame,
    categories: dict[str, Column],
    label: str = "category",
    value: str = "count",
    fixed: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Count rows per category, every category present (0 when none).

    ``categories`` maps a label to a boolean condition; the conditional
    counts are one ungrouped aggregate (a single scan, one partial row per
    task), then unpivoted to one row per label. ``fixed`` adds constant
    string columns in front, e.g. a table name.
    """
    counts = df.agg(
        *[F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(name) for name, cond in categories.items()]
    )
    long = counts.unpivot([], list(categories), label, value)
    fixed = list(fixed)
    return long.select(*[F.lit(v).alias(k) for k, v in fixed], label, value)
