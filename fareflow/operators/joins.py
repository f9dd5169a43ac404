"""Joins of trip facts to dimensions.

The zone lookup is small, but "small" is checked, not assumed: a dimension is
broadcast only after a bounded look shows that it has at most ``max_rows`` rows
and that these hold at most ``BROADCAST_BYTES`` of values.
Beyond that the join is left to Spark's shuffle join, where adaptive
execution splits skewed partitions (one pickup zone, an airport, can hold a
tenth of all trips).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000
# Most bytes of values, as text, in a dimension that is broadcast.
BROADCAST_BYTES = 64 << 20

# Zone attributes attached to a trip end, and the snake_case names they get.
ZONE_ATTRIBUTES = {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash")


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` is small in rows and in bytes; reads at most ``max_rows + 1`` rows."""
    width = reduce(add, [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)).cast("long") for c in df.columns])
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return size["rows"] <= max_rows and size["bytes"] <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is small enough for that."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attributes: dict[str, str] | None = None,
    prefix: str = "",
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Attach dimension attributes to facts by an equi-join.

    ``attributes`` maps dimension columns to output names (each prefixed with
    ``prefix``); by default all non-key columns keep their names. With the
    default inner join, NULL and unmatched keys drop out.
    """
    if attributes is None:
        attributes = {c: c for c in dim.columns if c != dim_key}
    key = "__dim_key"
    side = dim.select(
        F.col(dim_key).alias(key), *[F.col(c).alias(prefix + name) for c, name in attributes.items()]
    )
    side = bounded_broadcast(side, max_broadcast_rows)
    return fact.join(side, fact[fact_key] == side[key], how).drop(key)


def origin_destination_join(
    trips: DataFrame,
    zones: DataFrame,
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
    attributes: dict[str, str] | None = None,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join the zone lookup twice, as pickup and as dropoff.

    Adds ``pickup_<attr>`` and ``dropoff_<attr>`` columns (by default
    borough, zone and service_zone). With ``how="inner"`` a trip with a NULL
    or unmatched id at either end drops out. The lookup's size is checked
    once and both joins share the decision.
    """
    attributes = attributes or ZONE_ATTRIBUTES
    side = zones.select(F.col("LocationID").alias("__k"), *[F.col(c).alias(n) for c, n in attributes.items()])
    small = fits_broadcast(side, max_broadcast_rows)

    def end(prefix: str) -> DataFrame:
        s = side.select(F.col("__k").alias(f"__{prefix}_k"), *[F.col(n).alias(f"{prefix}_{n}") for n in attributes.values()])
        return F.broadcast(s) if small else s

    pu, do = end("pickup"), end("dropoff")
    out = trips.join(pu, trips[pickup_key] == pu["__pickup_k"], how)
    out = out.join(do, out[dropoff_key] == do["__dropoff_k"], how)
    return out.drop("__pickup_k", "__dropoff_k")


def limited_lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, n: int = 50, strategy: str | None = None) -> DataFrame:
    """Join facts to only the first ``n`` dimension rows by key; all columns.

    The limited side is broadcast if it is small enough for that, unless a
    ``strategy`` (see ``lookup_join_with_strategy``) is named.
    """
    first = dim.orderBy(F.col(dim_key).asc_nulls_last()).limit(n)
    if strategy:
        return lookup_join_with_strategy(fact, first, fact_key, dim_key, strategy)
    return fact.join(bounded_broadcast(first), fact[fact_key] == first[dim_key], "inner")


def lookup_join_with_strategy(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    strategy: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """An inner equi-join with the caller's choice of algorithm.

    ``strategy`` is ``broadcast``, ``merge`` or ``shuffle_hash``; all give the
    same rows. A broadcast is refused
    for a dimension that is too large for it.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {JOIN_STRATEGIES}")
    if strategy == "broadcast" and not fits_broadcast(dim, max_broadcast_rows):
        raise ValueError("the dimension is too large to broadcast")
    hinted = dim.hint(strategy)
    return fact.join(hinted, fact[fact_key] == hinted[dim_key], "inner")


def rows_at_group_max(df: DataFrame, keys: Iterable[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` equals its group's maximum; ties all kept.

    Rows with a NULL key or NULL measure give nothing. Written as
    ``rank() == 1`` so Spark trims each map task to its local leaders before
    the shuffle (a partial window group limit): the shuffle carries only
    candidate rows, never a whole group.
    """
    keys = list(keys)
    ok = F.col(measure).isNotNull()
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.where(ok).withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")
