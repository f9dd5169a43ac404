"""Graph views of zone-to-zone traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.graph import modularity_communities, pagerank


def zone_flow_edges(trips: DataFrame) -> DataFrame:
    """Directed zone-to-zone edges weighted by trip count (repeats counted),
    over trips with two different, known ids."""
    kept = trips.where(
        F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
        & (F.col("PULocationID") != F.col("DOLocationID"))
    )
    return kept.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def zone_flow_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones on the trip graph: how strongly traffic flows in."""
    ranks = pagerank(zone_flow_edges(trips), damping=damping)
    return ranks.select(F.col("node").alias("location_id"), "rank")


def zone_communities(trips: DataFrame) -> DataFrame:
    """Communities of zones that exchange more trips than chance would give.

    Columns: ``location_id``, ``community`` (its smallest zone id),
    ``community_size`` and ``modularity`` of the partition.
    """
    found = modularity_communities(zone_flow_edges(trips))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return found.join(sizes, "community").select(
        F.col("node").alias("location_id"), "community", "community_size", "modularity"
    )


ZONE_FLOW_EDGES_SQL = """
SELECT PULocationID AS src, DOLocationID AS dst, count(*) AS weight FROM yellow_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID GROUP BY 1, 2
"""
