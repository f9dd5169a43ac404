"""Graph iterations against dense linear algebra, and sketches against
exact answers within their stated bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from fareflow import queries as q
from fareflow.operators import graph
from fareflow.operators.graph import modularity_communities, pagerank
from fareflow.storage import stored
from tests.compare import duckdb_rows


def dense_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        passed = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = (1 - damping) / n + damping * (passed + r[out == 0].sum() / n)
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_with_dangling_node(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 4, 5), (1, 4, 1), (4, 4, 0)]
    edges = [e for e in edges if e[2] > 0] + [(5, 1, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = dense_pagerank(edges)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6)


def test_pagerank_that_does_not_converge_is_an_error(spark):
    df = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 1, 1)], "src long, dst long, weight long")
    with pytest.raises(RuntimeError):
        pagerank(df, damping=0.99999, max_iter=10).count()


def test_communities_around_a_hub(spark):
    """Three made-up groups of five, and a hub with a strong link to every node."""
    inside = [(5 * g + i, 5 * g + j, 10) for g in range(3) for i in range(5) for j in range(i)]
    df = spark.createDataFrame(inside + [(99, i, 12) for i in range(15)] + [(4, 5, 1)], "src long, dst long, weight long")
    rows = modularity_communities(df).collect()
    found = {r.node: r.community for r in rows}
    assert all(len({found[5 * g + i] for i in range(5)}) == 1 for g in range(3))
    assert len({found[0], found[5], found[10]}) == 3
    share, inner, total = {}, 0, 0
    for a, b, w in [tuple(r) for r in df.collect()]:
        total += w
        inner += w * (found[a] == found[b])
        for node in (a, b):
            share[found[node]] = share.get(found[node], 0) + w
    assert math.isclose(rows[0].modularity, inner / total - sum((s / 2 / total) ** 2 for s in share.values()), abs_tol=1e-9)


def test_two_linked_nodes_are_one_community(spark):
    df = spark.createDataFrame([(1, 2, 3)], "src long, dst long, weight long")
    assert {(r.node, r.community) for r in modularity_communities(df).collect()} == {(1, 1), (2, 1)}


def test_many_nodes_that_prefer_one_hub_join_it_in_few_rounds(spark, monkeypatch):
    """A made-up dense graph: all links are close to chance, those to the hub a little above."""
    tables = []
    monkeypatch.setattr(graph, "stored", lambda df: tables.append(1) or stored(df))
    links = [(i, j, 100) for i in range(1, 41) for j in range(1, i)] + [(0, i, 650) for i in range(1, 41)]
    rows = modularity_communities(spark.createDataFrame(links, "src long, dst long, weight long")).collect()
    assert {(r.node, r.community) for r in rows} == {(i, 0) for i in range(41)}
    assert len(tables) <= 60


def test_misplaced_nodes_move_to_their_own_group(spark):
    """Two made-up groups of five; a node of each starts in the other."""
    links = [(5 * g + i, 5 * g + j, 1.0) for g in range(2) for j in range(5) for i in range(j)] + [(4, 5, 1.0)]
    degree = {n: sum(w for a, b, w in links if n in (a, b)) for n in range(10)}
    start = [(n, {0: 9, 9: 0}.get(n, 9 * (n > 4)), degree[n]) for n in range(10)]
    members, modularity = graph._moved_nodes(
        spark.createDataFrame(start, "node long, community long, degree double"),
        spark.createDataFrame(links, "a long, b long, w double"),
        21.0,
    )
    assert {(r.node, r.community) for r in members.collect()} == {(n, 9 * (n > 4)) for n in range(10)}
    assert math.isclose(modularity, 20 / 21 - 2 * 0.5**2)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_sampled_revenue_is_within_its_error(spark, data_root, size):
    d = os.path.join(data_root, size)
    estimates = {r.borough: r for r in q.sampled_borough_revenue(spark, d).collect()}
    _, exact = duckdb_rows(d, "SELECT Borough, sum(total_amount) FROM yellow_trips JOIN taxi_zones ON PULocationID = LocationID GROUP BY 1")
    assert set(estimates) == {b for b, _ in exact}
    for borough, revenue in exact:
        assert abs(estimates[borough].estimated_revenue - revenue) <= 4 * estimates[borough].standard_error + 0.01


def test_approximate_answers_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.vendor_id: r.distinct_pairs for r in q.approx_distinct_zone_pairs(spark, d).collect()}
    _, exact = duckdb_rows(
        d,
        "SELECT VendorID, count(DISTINCT (PULocationID, DOLocationID)) FILTER "
        "(WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL) FROM yellow_trips GROUP BY 1",
    )
    for vendor, n in exact:
        assert abs(got[vendor] - n) <= 0.05 * n
    _, durations = duckdb_rows(
        d,
        "SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) h, list((epoch_us(tpep_dropoff_datetime) - "
        "epoch_us(tpep_pickup_datetime)) / 60e6 ORDER BY (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))) "
        "FROM gps_trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY 1",
    )
    medians = {r.hour_of_day: r for r in q.approx_duration_median_by_hour(spark, d).collect()}
    for hour, values in durations:
        n = len(values)
        row = medians[hour]
        assert row.trips == n
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, row.median_min, rel_tol=1e-12, abs_tol=1e-12)]
        assert any(abs(r - math.ceil(n / 2)) <= 0.01 * n for r in ranks)


def test_sampled_revenue_estimate_is_close(spark):
    from pyspark.sql import functions as F

    from fareflow.plans.approx import sampled_borough_revenue
    from tests.rows import zone_rows

    # Made-up trips: 40,000 fares between $5 and $55 over two boroughs.
    trips = spark.range(40_000).select(
        (F.col("id") % 2 + 1).alias("PULocationID"),
        (F.lit(5.0) + (F.col("id") * 7919 % 5000) / 100.0).alias("total_amount"),
    )
    zones = zone_rows(spark, [(1, "North", "A", "Core Zone"), (2, "South", "B", "Core Zone")])
    exact = {r.PULocationID: r.s for r in trips.groupBy("PULocationID").agg(F.sum("total_amount").alias("s")).collect()}
    est = {r.borough: r for r in sampled_borough_revenue(trips, zones, fraction=0.05).collect()}
    for zone_id, borough in ((1, "North"), (2, "South")):
        row = est[borough]
        assert row.sampled_trips > 500
        assert abs(row.estimated_revenue - exact[zone_id]) <= 5 * row.standard_error


def test_distance_quantiles_within_rank_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.borough: r for r in q.approx_trip_distance_quantiles(spark, d).collect()}
    _, lists = duckdb_rows(
        d,
        "SELECT z.Borough, list(trip_distance ORDER BY trip_distance) FROM yellow_trips t "
        "JOIN taxi_zones z ON t.PULocationID = z.LocationID WHERE trip_distance IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {b for b, _ in lists}
    for borough, values in lists:
        n = len(values)
        for qv, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[borough], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - math.ceil(qv * n)) for r in ranks) <= 0.01 * n, (borough, name)
