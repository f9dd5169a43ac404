"""Money expressions.

Charges arrive as doubles. Sums are taken exactly in cents: each amount is
rounded half-up to whole cents (the same rounding as a cast to
``decimal(18,2)``) and the cents are added as 64-bit integers, so a billion
amounts give the same total in any order and on any partitioning, and the
aggregation stays on Spark's fast primitive path (a ``decimal(18,2)`` sum
widens to ``decimal(28,2)``, which Spark adds as arbitrary-precision
objects). The total is turned back into ``decimal(18,2)`` once per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions._cols import as_col

MONEY_TYPE = "decimal(18,2)"


def money(c: Column | str) -> Column:
    """An amount as an exact ``decimal(18,2)``."""
    return as_col(c).cast(MONEY_TYPE)


def cents(c: Column | str) -> Column:
    """An amount in whole cents (``bigint``), rounded half away from zero.

    ``rint(x * 100)`` is exact unless ``x * 100`` sits near half a cent,
    where the binary product can fall on either side of the tie; only those
    values take Spark's decimal rounding of the amount as written, which
    agrees with a cast to ``decimal(18,2)``.
    """
    x = as_col(c)
    scaled = x * 100
    nearest = F.rint(scaled)
    exact_tie = F.round(F.round(x, 2) * 100)
    return F.when(F.abs(scaled - nearest) < 0.49, nearest).otherwise(exact_tie).cast("bigint")


def from_cents(c: Column | str) -> Column:
    """Whole cents back to an exact ``decimal(18,2)`` amount."""
    return (as_col(c).cast("decimal(18,0)") / F.lit(100)).cast(MONEY_TYPE)


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum in cents; NULLs skipped, NULL when all are NULL."""
    return from_cents(F.sum(cents(c)))
