"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has two long columns ``a`` and ``b``; direction, repetition and
    self-links don't matter. Returns ``node`` and ``root``, one row per node.

    Each node points to a parent. In every pass a node and its parent take the
    smallest parent seen at their neighbours, then pointers are shortened, so
    the number of passes grows with the logarithm of a chain's length. All
    steps are joins and partial aggregates; a hub costs one partial row per
    task. Passes run until nothing changes.
    """
    both = stored(
        links.select("a", "b").where(F.col("a") != F.col("b"))
        .select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        .distinct()
    )
    parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                          .select("node", F.least("node", "near").alias("root")))
    while True:
        seen = (
            both.join(parents.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("seen"))
        )
        offers = parents.join(seen, "node").select(
            F.inline(F.array(
                F.struct("node", F.least("root", "seen").alias("to")),
                F.struct(F.col("root").alias("node"), F.least("root", "seen").alias("to")),
            ))
        )
        hooked = offers.groupBy("node").agg(F.min("to").alias("to"))
        up = hooked.select(F.col("node").alias("to"), F.col("to").alias("top"))
        new = stored(
            hooked.join(up, "to").select("node", F.col("top").alias("root"))
            .join(parents.withColumnRenamed("root", "old"), "node")
        )
        changed = new.where(F.col("root") != F.col("old")).limit(1).count()
        parents = new.select("node", "root")
        if not changed:
            return parents
