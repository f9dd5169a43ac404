"""Iterative graph algorithms over edge DataFrames.

The graph is given as weighted edges; every iteration is a join of the
current node values with the edges and an aggregate by node, so the work is
spread by node like any other join. The edge table is materialised once in
the checkpoint folder, partitioned by source node, and the node values are
checkpointed every few iterations, so neither the plan nor recovery after a
lost executor grows with the number of iterations. The driver only ever sees
a couple of scalars per checkpoint (the convergence check).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.storage import cut_lineage, stored

# Cut lineage every this many iterations.
CHECKPOINT_EVERY = 10


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 400,
) -> DataFrame:
    """PageRank of the nodes of a weighted directed graph.

    ``edges`` has columns ``src``, ``dst`` and ``weight``. A node passes its
    rank along its out-edges in proportion to weight; a node without
    out-edges spreads its rank evenly over all nodes; the result is the fixed
    point ``r = (1 - d) / N + d * passed`` with ranks summing to 1.

    Spreading dangling rank evenly only rescales the solution of
    ``x = (1 - d) / N + d * P^T x`` (dangling rows of ``P`` left empty), so
    the iteration runs on ``x`` with no per-iteration global sum, and ``x`` is
    normalised once at the end. Convergence (L1 change below ``tol``) is
    checked when lineage is cut, every ``CHECKPOINT_EVERY`` iterations.
    Returns ``node`` and ``rank``.
    """
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = cut_lineage(
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
        .repartition("src")
    )
    nodes = cut_lineage(
        links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n

    # Links stay partitioned by source: each iteration moves only the rank
    # vector to them and the per-destination sums away from them.
    def step(x: DataFrame) -> DataFrame:
        passed = (
            links.join(x.select(F.col("node").alias("src"), "x"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("passed"))
        )
        return nodes.join(passed, "node", "left").select(
            "node", (F.lit(teleport) + damping * F.coalesce("passed", F.lit(0.0))).alias("x")
        )

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    checked = x
    for i in range(1, max_iter + 1):
        x = step(x)
        if i % CHECKPOINT_EVERY == 0 or i == max_iter:
            x = cut_lineage(x)
            prev = x
            # One more step from the checkpoint measures the change per step.
            nxt = step(prev).withColumnRenamed("x", "nx")
            delta, total = prev.join(nxt, "node").agg(F.sum(F.abs(F.col("nx") - F.col("x"))), F.sum("x")).first()
            checked = prev
            if delta < tol * total:
                break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} iterations (damping {damping})")
    total = checked.agg(F.sum("x")).first()[0]
    return checked.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Communities of an undirected weighted graph by greedy modularity.

    ``edges`` has ``src``, ``dst`` and ``weight`` (direction and self-links
    don't matter). Every node starts alone. Two communities gain by merging
    when the weight between them exceeds what their total weights would give
    by chance, so a hub that links to everything draws nobody in particular.

    In each round a fair half of the communities, chosen by a hash, may join
    the other half. Each turns to the partner with the highest gain, if that is
    in the other half. A partner takes several at once, from the highest gain
    down, as long as each still gains with all those before it in. So every
    round raises modularity and merges a good share of what can be merged, also
    where all are linked and prefer the same hub; the rounds end when no merger
    gains. Then single nodes move to communities that suit them better (see
    ``_moved_nodes``). Returns ``node``, ``community`` (its smallest node) and
    ``modularity`` of the whole partition.
    """
    ends = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), F.col("weight").cast("double").alias("w")
    )
    links = between = stored(ends.groupBy("a", "b").agg(F.sum("w").alias("w")))
    total = links.agg(F.sum("w")).first()[0] or 1.0
    # Weight of all link ends that lie in each community.
    nodes = degrees = stored(_both_ways(links).groupBy("a").agg(F.sum("w").alias("degree")))
    members = nodes.select(F.col("a").alias("node"), F.col("a").alias("community"))
    for turn in count():
        other = degrees.select(F.col("a").alias("b"), F.col("degree").alias("degree_b"))
        gains = _both_ways(between).join(degrees, "a").join(other, "b").withColumn(
            "gain", _gain(F.col("w"), F.col("degree"), F.col("degree_b"), total)
        ).where("gain > 1e-12")
        best = stored(
            gains.groupBy("a").agg(F.max(F.struct("gain", (-F.col("b")).alias("b"), "w", "degree", "degree_b")).alias("best"))
            .select("a", "best.*").withColumn("b", -F.col("b"))
        )
        if best.isEmpty():
            break
        moves = stored(_mergers(best, between, total, turn))
        if moves.isEmpty():
            continue

        def moved(df: DataFrame, column: str) -> DataFrame:
            return df.join(moves, df[column] == moves["old"], "left").withColumn(column, F.coalesce("new", column)).drop("old", "new")

        members = moved(members, "community")
        if turn % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            members = stored(members)
        degrees = stored(moved(degrees, "a").groupBy("a").agg(F.sum("degree").alias("degree")))
        merged = moved(moved(between, "a"), "b").where("a != b")
        between = stored(
            merged.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("w").alias("w"))
        )
    members = stored(members.join(nodes.withColumnRenamed("a", "node"), "node"))
    members, modularity = _moved_nodes(members, links, total)
    named = members.join(members.groupBy("community").agg(F.min("node").alias("first")), "community")
    return named.select("node", F.col("first").alias("community"), F.lit(modularity).alias("modularity"))


def _both_ways(links: DataFrame) -> DataFrame:
    """Every link once from each of its ends."""
    return links.select(F.inline(F.array(F.struct("a", "b", "w"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "w"))))


def _gain(w: Column, degree: Column, other: Column, total: float) -> Column:
    """What modularity gains when two groups linked by ``w`` become one."""
    return w / total - degree * other / (2 * total * total)


def _mergers(best: DataFrame, between: DataFrame, total: float, turn: int) -> DataFrame:
    """Which communities (``old``) join their best partner (``new``) this turn."""

    def may_join(c: str) -> Column:
        return F.pmod(F.xxhash64(c, F.lit(turn)), F.lit(2)) == 1

    asked = best.where(may_join("a") & ~may_join("b"))
    # Links among those who ask the same partner count for the later in the queue.
    first = asked.select("a", F.col("b").alias("partner"), F.col("gain").alias("gain_a"))
    second = asked.select(F.col("a").alias("b"), F.col("b").alias("partner"), F.col("gain").alias("gain_b"))
    among = between.join(first, "a").join(second, ["b", "partner"]).groupBy(
        F.when(F.col("gain_a") < F.col("gain_b"), F.col("a")).otherwise(F.col("b")).alias("a")
    ).agg(F.sum("w").alias("w_before"))
    queue = Window.partitionBy("b").orderBy(F.desc("gain"), "a")
    before = queue.rowsBetween(Window.unboundedPreceding, -1)
    left = _gain(
        F.col("w") + F.coalesce("w_before", F.lit(0.0)),
        F.col("degree"),
        F.col("degree_b") + F.coalesce(F.sum("degree").over(before), F.lit(0.0)),
        total,
    )
    lowest = F.min("left").over(queue.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        asked.join(among, "a", "left").withColumn("left", left).withColumn("lowest", lowest)
        .where("lowest > 1e-12").select(F.col("a").alias("old"), F.col("b").alias("new"))
    )


def _moved_nodes(members: DataFrame, links: DataFrame, total: float) -> tuple[DataFrame, float]:
    """Move single nodes to the linked community where modularity gains most.

    Mergers are never undone, so some nodes end up beside the wrong ones. In
    each round a fair half of the nodes may move, all at once, and in the next
    the other half. A round that lowers modularity doesn't count. When both
    halves in turn add less than a hundredth to it, the search ends. Returns
    the members and their modularity.
    """

    def modularity(members: DataFrame) -> float:
        a = members.select(F.col("node").alias("a"), "community")
        b = members.select(F.col("node").alias("b"), "community")
        inside = links.join(a, "a").join(b, ["b", "community"]).agg(F.coalesce(F.sum("w"), F.lit(0.0)).alias("inside"))
        degrees = members.groupBy("community").agg(F.sum("degree").alias("degree"))
        chance = degrees.agg(F.coalesce(F.sum(F.col("degree") ** 2), F.lit(0.0)).alias("chance"))
        found = inside.crossJoin(chance).first()
        return found.inside / total - found.chance / (4 * total * total)

    reached, settled = modularity(members), 0
    for turn in count():
        own = members.select("node", F.col("community").alias("own"), "degree")
        degrees = members.groupBy("community").agg(F.sum("degree").alias("degree_c"))
        near = _both_ways(links).join(members.select(F.col("node").alias("b"), "community"), "b")
        # A node may always stay, even without a link into its own community.
        choices = near.select(F.col("a").alias("node"), "community", "w").union(
            members.select("node", "community", F.lit(0.0))
        ).groupBy("node", "community").agg(F.sum("w").alias("w"))
        stays = F.col("community") == F.col("own")
        others = F.col("degree_c") - F.when(stays, F.col("degree")).otherwise(0.0)
        valued = choices.join(own, "node").join(degrees, "community").withColumn(
            "gain", _gain(F.col("w"), F.col("degree"), others, total)
        )
        best = valued.groupBy("node", "own", "degree").agg(
            F.max(F.struct("gain", (-F.col("community")).alias("c"))).alias("best"),
            F.max(F.when(stays, F.col("gain"))).alias("stay"),
        )
        may_move = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
        moves = may_move & (F.col("best.gain") > F.col("stay") + 1e-12)
        tried = stored(best.select("node", F.when(moves, -F.col("best.c")).otherwise(F.col("own")).alias("community"), "degree"))
        now = modularity(tried)
        added = now - reached
        if added > 0:
            members, reached = tried, now
        settled = settled + 1 if added <= 0.01 * abs(reached) else 0
        if settled == 2:
            return members, reached
