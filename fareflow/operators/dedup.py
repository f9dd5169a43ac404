"""Exact de-duplication of rows.

Two rows are the same when every column is equal, NULL equal to NULL. The
grouping combines copies inside each map task before the shuffle, so a row
repeated a million times crosses the network once per task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, values as they came.

    ``-0.0`` equals ``0.0``, and Spark writes both as ``0.0`` in grouping keys.
    So that a refund's ``-0.0`` isn't changed where no equal row holds ``0.0``,
    the smallest sign mask of a group's rows (a bit for each float column that
    holds ``-0.0``, 62 columns to a mask) is carried along and put back.
    """
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df.distinct()
    # The cotangent is one over the tangent: minus infinity for -0.0.
    negative_zero = lambda c: (F.col(c) == 0) & (F.cot(F.col(c).cast("double")) < 0)
    masks = []
    for start in range(0, len(floats), 62):
        bits = [F.when(negative_zero(c), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, c in enumerate(floats[start : start + 62])]
        masks.append(F.min(reduce(add, bits)).alias(f"__mask{start // 62}"))
    grouped = df.groupBy(*df.columns).agg(*masks)

    def restored(c: str) -> Column:
        if c not in floats:
            return F.col(c)
        mask, bit = divmod(floats.index(c), 62)
        was_negative = F.col(f"__mask{mask}").bitwiseAND(F.lit(1 << bit)) != 0
        return F.when(was_negative, F.lit(-0.0).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)

    return grouped.select(*map(restored, df.columns))


def row_counts(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``, ``distinct_rows`` and ``repeated_rows``."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))
