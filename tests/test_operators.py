"""Generic operators on small hand-made tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fareflow.operators import (
    bounded_broadcast,
    category_counts,
    group_argmax,
    group_avg,
    group_count,
    group_count_avg,
    group_max,
    group_sums,
    limited_lookup_join,
    rows_at_group_max,
    sort_by_measure_desc,
    top_n,
    top_row_per_group,
)


def table(spark):
    return spark.createDataFrame(
        [("a", 1.0, 10.0), ("a", 3.0, 5.0), ("a", 3.0, 7.0), ("b", 2.0, 1.0), (None, 4.0, 2.0)],
        "k string, x double, y double",
    )


def test_grouped_aggregates(spark):
    df = table(spark)
    assert {r.k: r.m for r in group_avg(df, ["k"], {"m": "x"}).collect()} == {"a": 7 / 3, "b": 2.0, None: 4.0}
    assert {r.k: r.n for r in group_count(df, ["k"], "n").collect()} == {"a": 3, "b": 1, None: 1}
    assert {r.k: r.m for r in group_max(df, ["k"], "x", "m").collect()} == {"a": 3.0, "b": 2.0, None: 4.0}
    both = {r.k: (r.n, r.m) for r in group_count_avg(df, ["k"], "y", "n", "m").collect()}
    assert both["a"] == (3, 22 / 3)
    sums = {r.k: r.s for r in group_sums(df, ["k"], {"s": "y"}).collect()}
    assert sums["a"] == Decimal("22.00")


def test_argmax_breaks_ties_by_the_next_column(spark):
    got = {r.k: (r.x, r.y) for r in group_argmax(table(spark), ["k"], ["x", "y"]).collect()}
    assert got["a"] == (3.0, 7.0)
    top = {r.k: (r.x, r.y) for r in top_row_per_group(table(spark), ["k"], [F.col("x").desc(), F.col("y")]).collect()}
    assert top["a"] == (3.0, 5.0)


def test_rows_at_group_max_keeps_ties_and_drops_null_keys(spark):
    got = sorted((r.k, r.y) for r in rows_at_group_max(table(spark), ["k"], "x").collect())
    assert got == [("a", 5.0), ("a", 7.0), ("b", 1.0)]


def test_category_counts_lists_every_category(spark):
    df = table(spark)
    got = {r["category"]: r["count"] for r in category_counts(df, {"big": F.col("x") > 2, "none": F.col("x") > 100}).collect()}
    assert got == {"big": 3, "none": 0}


def test_sorts_and_limits(spark):
    df = table(spark)
    assert [r.x for r in sort_by_measure_desc(df, "x", "y").collect()] == [4.0, 3.0, 3.0, 2.0, 1.0]
    assert [r.y for r in top_n(df, [F.col("y").desc()], 2).collect()] == [10.0, 7.0]


def test_limited_join_and_bounded_broadcast(spark):
    facts = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    dim = spark.createDataFrame([(i, f"z{i}") for i in range(10, 0, -1)], "LocationID long, name string")
    joined = limited_lookup_join(facts, dim, "id", "LocationID", n=3)
    assert sorted(r.id for r in joined.collect()) == [1, 2, 3]
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    small = bounded_broadcast(dim, max_rows=10)
    large = bounded_broadcast(dim, max_rows=5)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()
