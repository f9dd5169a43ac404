"""Near-duplicate embeddings by neighbour descent.

Equal vectors are one node. Every node keeps a list of its nearest nodes. The
lists start from random cells: hyperplanes cut the space, and nodes in the same
cell are compared. Then they are refined through neighbours of neighbours until
they gain no more links. Lists have few places for neighbours that only show
the way, and are enlarged for as long as their last entry is still a link.

A sample of nodes is compared with all others to measure the recall; below the
target, more cells are cut and the descent goes on.

Nodes with very many links are crowded: they are compared with each other in
blocks, so their links are counted exactly without being listed. That work grows
with the square of a label's crowded nodes, not of its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components
from fareflow.storage import cut_lineage, stored

# Vectors of a block at least, and rows and columns of one matrix product.
BLOCK_VECTORS = 1024
# Blocks of a label, unless that makes them larger than so many bytes.
BLOCKS, BLOCK_BYTES = 16, 32 << 20

# Nodes of a cell: on average at most, and at most before it is split at random.
MEAN_CELL, MOST_CELL = 512, 2048
# Share of pairs right at the threshold that may never share a cell, and cuts
# whose cells are compared at a time.
MISSED, CUTS_AT_ONCE = 1e-4, 16
# Places of a list for neighbours that are no links, and with links.
WAY_PLACES, PLACES = 8, 64
# Neighbours whose cosine is so far below the threshold still show the way.
WAY_COSINE = 0.1
# Nodes with so many links are crowded.
CROWDED = 32
# Nodes whose links are all known, to measure the recall, and its target.
AUDIT_NODES, RECALL = 4096, 0.99


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``kind`` (label and length) and ``unit`` (doubles).

    Vectors that can link with nothing are left out: those without an id or a
    label, null, empty or zero ones, and those with a null or non-finite
    component.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, values in zip(*(c.to_pylist() for c in batch.columns)):
                if vec_id is None or label is None or not values or None in values:
                    continue
                x = np.array(values, np.float64)
                top = np.abs(x).max()
                if not np.isfinite(top) or top == 0:
                    continue
                x = x / top  # keeps squares in range
                x /= np.sqrt(x @ x)
                rows.append((vec_id, f"{label}/{len(x)}", x.tobytes()))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, [pa.int64(), pa.string(), pa.binary()])], ["vec_id", "kind", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).mapInArrow(
        scale, "vec_id long, kind string, unit binary"
    )


def _matrix(units: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist())).reshape(len(units), -1)


def _nodes(units: DataFrame) -> DataFrame:
    """Each distinct vector of a kind: ``node`` (its smallest id), ``copies``,
    and ``bits``, the hyperplanes that cut its kind into cells."""
    nodes = units.groupBy("kind", "unit").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / MEAN_CELL))).cast("int").alias("bits")
    return nodes.join(nodes.groupBy("kind").agg(bits), "kind")


def _cell_neighbours(nodes: DataFrame, cuts: range, way: float) -> DataFrame:
    """The nearest nodes ``b`` of each node ``a`` in its cell of every cut."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            codes = []
            for unit, bits in zip(batch["unit"].to_pylist(), batch["bits"].to_pylist()):
                x = np.frombuffer(unit)
                if (len(x), bits) not in planes:
                    planes[len(x), bits] = np.stack([np.random.default_rng([cut, len(x)]).standard_normal((bits, len(x))) for cut in cuts])
                codes.append((planes[len(x), bits] @ x > 0) @ (1 << np.arange(bits)))
            yield batch.select(["kind", "node", "unit"]).append_column("codes", pa.array(codes, pa.list_(pa.int64())))

    def compare(table: pa.Table) -> pa.Table:
        ids, x = table["node"].to_numpy(), _matrix(table["unit"])
        cosines = x @ x.T
        np.fill_diagonal(cosines, -2)
        near = np.argpartition(cosines, -min(PLACES, len(ids)), axis=1)[:, -PLACES:]
        cosine = np.take_along_axis(cosines, near, 1)
        i, j = np.nonzero(cosine >= way)
        return pa.table({"a": ids[i], "b": ids[near[i, j]], "cosine": cosine[i, j]})

    coded = nodes.select("kind", "node", "unit", "bits").mapInArrow(code, "kind string, node long, unit binary, codes array<long>")
    dealt = coded.select("kind", "node", "unit", F.posexplode("codes").alias("cut", "code"))
    cell = ["kind", "cut", "code"]
    large = dealt.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_CELL)
    parts = F.coalesce(F.ceil(F.col("n") / MOST_CELL), F.lit(1))
    split = dealt.join(large, cell, "left").withColumn("part", F.pmod(F.xxhash64("node", F.col("cut") + cuts.start), parts))
    return split.select(*cell, "part", "node", "unit").groupBy(*cell, "part").applyInArrow(compare, "a long, b long, cosine double")


def _lists(found: DataFrame, threshold: float) -> DataFrame:
    """The nearest ``b`` of every ``a``, as many as its list has places for."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    ranked = found.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("place", place).where(F.col("place") <= PLACES)
    return ranked.where((F.col("place") <= WAY_PLACES) | (F.col("cosine") >= threshold))


def _crowded(lists: DataFrame, threshold: float) -> DataFrame:
    """``node`` of every crowded node."""
    links = lists.where(F.col("cosine") >= threshold).groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    return links.where(F.col("n") >= CROWDED).select("node")


def _neighbours_of_neighbours(lists: DataFrame, nodes: DataFrame, threshold: float, way: float) -> DataFrame:
    """Nodes on the lists of those that a node lists, in both directions.

    Crowded nodes are passed through, but don't search themselves.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, cosine = [], [], []
            for node, unit, ids, units in zip(*(c.to_pylist() for c in batch.columns)):
                to = np.frombuffer(b"".join(units)).reshape(len(ids), -1) @ np.frombuffer(unit)
                near = (to >= way) & (np.array(ids) != node)
                a += [node] * int(near.sum())
                b += np.array(ids)[near].tolist()
                cosine += to[near].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a + b, pa.int64()), pa.array(b + a, pa.int64()), pa.array(cosine * 2, pa.float64())], ["a", "b", "cosine"])

    own = nodes.select("node", "unit")
    entry = F.collect_list(F.struct("b", "unit")).alias("entries")  # at most PLACES
    through = lists.join(own.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("b")).agg(entry)
    searching = lists.select(F.col("a").alias("node"), "b").join(_crowded(lists, threshold), "node", "left_anti").join(own, "node")
    met = searching.join(through, "b").select("node", "unit", "entries.b", "entries.unit")
    return met.toDF("node", "unit", "ids", "units").mapInArrow(compare, "a long, b long, cosine double")


def _links_of_sample(nodes: DataFrame, threshold: float) -> dict[int, int]:
    """How many nodes each node of a sample links with, from comparing it with all."""
    sample = nodes.select("kind", "node", "unit").orderBy(F.xxhash64("node"), "node").limit(AUDIT_NODES).collect()
    kinds: dict[str, list[Row]] = {}
    for row in sample:
        kinds.setdefault(row.kind, []).append(row)
    known = {kind: ([r.node for r in rows], np.stack([np.frombuffer(r.unit) for r in rows])) for kind, rows in kinds.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = {kind: np.zeros(len(ids), np.int64) for kind, (ids, _) in known.items()}
        for batch in batches:
            of = np.array(batch["kind"].to_pylist())
            for kind in set(of.tolist()) & set(known):
                x = _matrix(batch["unit"].filter(pa.array(of == kind)))
                for at in range(0, len(x), BLOCK_VECTORS):
                    n[kind] += (known[kind][1] @ x[at : at + BLOCK_VECTORS].T >= threshold).sum(1)
        ids = [i for own, _ in known.values() for i in own]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate([*n.values(), []]).astype(np.int64))], ["node", "n"])

    counts = nodes.select("kind", "unit").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    return {r.node: r.n - 1 for r in counts.collect() if r.n > 1}


def _recall(lists: DataFrame, links: dict[int, int], threshold: float) -> float:
    """Mean share of its links that a sampled node lists: the lower one of
    nodes with few links and nodes with more, so neither hides the other."""
    if not links:
        return 1.0
    sample = lists.sparkSession.createDataFrame([(i,) for i in links], "a long")
    listed = lists.where(F.col("cosine") >= threshold).join(F.broadcast(sample), "a").groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    found = {r.a: r.n for r in listed.collect()}
    shares = [(n, 1.0 if found.get(i, 0) >= CROWDED else found.get(i, 0) / n) for i, n in links.items()]
    sides = [s for n, s in shares if n <= 4], [s for n, s in shares if n > 4]
    return min(sum(side) / len(side) for side in sides if side)


def neighbour_lists(nodes: DataFrame, threshold: float) -> DataFrame:
    """``a``, ``b`` and ``cosine``: links and near misses of every node."""
    bits = nodes.agg(F.max("bits")).first()[0] or 0
    together = (1 - math.acos(threshold) / math.pi) ** bits
    cuts = 1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))
    way, links = threshold - WAY_COSINE, _links_of_sample(nodes, threshold)
    lists, done = nodes.sparkSession.createDataFrame([], "a long, b long, cosine double, place int"), 0
    while True:
        for first in range(done, done + cuts, CUTS_AT_ONCE):
            found = _cell_neighbours(nodes, range(first, min(first + CUTS_AT_ONCE, done + cuts)), way)
            lists = stored(_lists(found.unionByName(lists.drop("place")), threshold))
        linked, before = lists.where(F.col("cosine") >= threshold).count(), 0
        while linked > 1.001 * before:
            more = _neighbours_of_neighbours(lists, nodes, threshold, way)
            lists = stored(_lists(lists.drop("place").unionByName(more), threshold))
            linked, before = lists.where(F.col("cosine") >= threshold).count(), linked
        if _recall(lists, links, threshold) >= RECALL:
            return lists
        done += cuts


def _block_pairs(nodes: DataFrame) -> DataFrame:
    """Each node once for every block of its kind that its own block meets."""
    n, size = F.count(F.lit(1)), F.max(F.octet_length("unit"))
    blocks = F.greatest(F.least(F.ceil(n / BLOCK_VECTORS), F.lit(BLOCKS)), F.ceil(n * size / BLOCK_BYTES))
    dealt = nodes.join(nodes.groupBy("kind").agg(blocks.cast("int").alias("blocks")), "kind")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = dealt.select("kind", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "node", "copies", "unit")
    return met.select("kind", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "node", "copies", "unit")


def _connect(links: np.ndarray, rows: np.ndarray, columns: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Joins the groups that ``links`` connect; returns the links it took.

    In every pass each row and column takes one link to another group, so the
    number of groups that still have such links halves at least.
    """
    taken = []
    while True:
        apart = links & (group[rows][:, None] != group[columns])
        i, j = np.flatnonzero(apart.any(1)), np.flatnonzero(apart.any(0))
        if not len(i):
            return taken
        for a, b in zip(rows[np.r_[i, apart[:, j].argmax(0)]], columns[np.r_[apart[i].argmax(1), j]]):
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                taken.append((a, b))


def _links_in_blocks(pairs: DataFrame, threshold: float) -> DataFrame:
    """Rows with ``n``, vectors that the node ``a`` links with in one pair of
    blocks, and rows with ``b``, links that connect what all links connect."""

    def compare(table: pa.Table) -> pa.Table:
        ids, block, copies, units = table["node"].to_numpy(), table["block"].to_numpy(), table["copies"].to_numpy(), _matrix(table["unit"])
        own, other = np.flatnonzero(block == table["x"][0].as_py()), np.flatnonzero(block == table["y"][0].as_py())
        one = table["x"][0] == table["y"][0]
        n, group, taken = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for i in range(0, len(own), BLOCK_VECTORS):
            for j in range(i if one else 0, len(other), BLOCK_VECTORS):
                rows, columns = own[i : i + BLOCK_VECTORS], other[j : j + BLOCK_VECTORS]
                links = units[rows] @ units[columns].T >= threshold
                if one and i == j:
                    links = np.triu(links, 1)  # each pair once
                if links.any():
                    n[rows] += links @ copies[columns]
                    n[columns] += copies[rows] @ links
                    taken += _connect(links, rows, columns, group)
        linked, (a, b) = np.flatnonzero(n), np.array(taken, np.int64).reshape(-1, 2).T
        none = lambda k: pa.nulls(k, pa.int64())
        counts = pa.table({"a": ids[linked], "b": none(len(linked)), "n": n[linked]})
        return pa.concat_tables([counts, pa.table({"a": ids[a], "b": ids[b], "n": none(len(a))})])

    return pairs.groupBy("kind", "x", "y").applyInArrow(compare, "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Components of vectors linked by cosine similarity.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Vectors link when their labels and lengths are equal and their
    cosine in double precision is at least ``threshold``. Nodes find at least
    the share ``RECALL`` of their links on average, measured on a sample; no
    pair below the threshold is linked. Returns one row per input row:
    ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether that is the row's own). Vectors that can't link
    (see ``unit_vectors``) are alone. Rows that repeat an id count as one
    vector, that with the smallest ``kind`` and ``unit``.
    """
    one = F.min(F.struct("kind", "unit")).alias("v")
    units = stored(unit_vectors(vectors).groupBy("vec_id").agg(one).select("vec_id", "v.kind", "v.unit"))
    nodes = stored(_nodes(units))
    lists = neighbour_lists(nodes, threshold)

    crowded = stored(_crowded(lists, threshold))
    in_blocks = cut_lineage(_links_in_blocks(_block_pairs(nodes.join(crowded, "node")), threshold))
    # Lists of other nodes hold all their links, those with crowded nodes too.
    listed = lists.where(F.col("cosine") >= threshold).select("a", "b").join(crowded.withColumnRenamed("node", "a"), "a", "left_anti")
    to_crowded = listed.join(crowded.withColumnRenamed("node", "b"), "b", "left_semi").select(F.col("b").alias("a"), F.col("a").alias("b"))
    copies = nodes.select(F.col("node").alias("b"), F.col("copies").alias("n"))
    counted = listed.unionByName(to_crowded).join(copies, "b").select("a", "n").unionByName(in_blocks.where("n is not null").select("a", "n"))
    counts = counted.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    roots = connected_components(listed.unionByName(in_blocks.where("b is not null").select("a", "b")))

    found = nodes.select("kind", "unit", "node", "copies").join(counts, "node", "left").join(roots, "node", "left").where("copies > 1 or others > 0")
    known = units.join(found, ["kind", "unit"]).select(
        "vec_id", F.coalesce("root", "node").alias("root"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("root", "vec_id")
    return vectors.select(F.col("vec_id").cast("long")).join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
