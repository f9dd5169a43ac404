"""Exact Jaccard similarity join of documents on word shingles.

Two documents whose shingle sets have a Jaccard similarity of at least the
threshold must share a shingle among the first ``n - ceil(threshold * n) + 1``
of each set, whatever the (common) order. Rare shingles come first in that
order, so passages that many documents share hardly ever make candidates.

A *tile* is the documents of one size band that share such a shingle. In a
tile every document is first compared with one leader only; most near copies
join there. What a tile still holds of different, unconnected groups is
compared in memory, and only pairs across those groups that may link come out,
so a family of near copies never turns into a table of all its pairs, and no
link that would connect two groups is missed.

Each comparison first bounds the overlap from above with hashed bitmaps,
``(|x| + |y| - differing bits) / 2``, and only pairs that could pass are
settled exactly by intersecting their sorted shingle arrays, made again from
the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components
from fareflow.llm.text import lower_words, slices
from fareflow.operators.joins import bounded_broadcast
from fareflow.storage import cut_lineage

# Counters of the frequency sketch, and the pieces it travels in.
SKETCH_SLOTS, SKETCH_CHUNKS = 1 << 20, 64
# 64-bit words of a document's bitmap.
BITMAP_WORDS = 16
# Sets of a tile in one block.
BLOCK_SETS = 2048
# Word hashes kept by a worker.
KEPT_WORDS = 400_000
# Shingles of texts that are kept while pairs are settled.
KEPT_SHINGLES = 2_000_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (xor-shifts and odd multipliers)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = lower_words(text) if text else []
    if not words:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(own))
    value = np.full(len(own) - width + 1, width, np.uint64)
    for i in range(width):
        value = _mix(value ^ own[i : len(own) - width + 1 + i])
    return np.unique(value)


def _sketch(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents' shingles fall on each slot; a table of fixed size
    that orders shingles by frequency (the order affects speed, not results)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SKETCH_SLOTS, np.int64)
        for batch in slices(batches):
            found = [shingles(t, width) for t in batch.column(0).to_pylist()]
            slots += np.bincount((np.concatenate(found) % SKETCH_SLOTS).astype(np.int64), minlength=SKETCH_SLOTS)
        parts = [p.astype("<u4").tobytes() for p in np.split(np.minimum(slots, 2**32 - 1), SKETCH_CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_CHUNKS), pa.int32()), pa.array(parts)], ["chunk", "slots"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(part, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["chunk", "slots"]
        )

    schema = "chunk int, slots binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(16, "chunk").mapInArrow(add, schema).collect()
    total = np.zeros(SKETCH_SLOTS, np.int64)
    for row in rows:
        total.reshape(SKETCH_CHUNKS, -1)[row.chunk] = np.frombuffer(row.slots, np.int64)
    return np.minimum(total, 2**32 - 1).astype(np.uint32)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, key of the set, its first shingles, its bitmap."""
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = sketch.value
        for batch in slices(batches):
            sizes, keys, first, bitmaps = [], [], [], []
            for text in batch.column(1).to_pylist():
                own = shingles(text, width)
                n = len(own)
                sizes.append(n)
                keys.append(xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63 if n else None)
                kept = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((own, frequency[own % SKETCH_SLOTS]))[:kept] if n else []
                first.append(own[order].view(np.int64))
                bits = np.bincount((own >> np.uint64(20)) % np.uint64(64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
                bitmaps.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(bitmaps, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key", "first", "bitmap"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, key long, first array<long>, bitmap array<long>"
    )


def _packed_texts(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """A compressed text for each set in ``wanted`` (``key`` and ``doc_id``, the
    smallest document with that set). It takes a third of the room of the
    shingles, which are random numbers, and gives them again at any time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            keys = [xxhash.xxh3_64_intdigest(shingles(t, width).tobytes()) - 2**63 for t in texts]
            own = [pack((t or "").encode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array(own, pa.binary())], ["doc_id", "key", "own"])

    ids = bounded_broadcast(wanted.select("doc_id").distinct())
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    # A repeated id can bring other texts along; only wanted sets stay, once each.
    return cut_lineage(
        texts.mapInArrow(read, "doc_id long, key long, own binary")
        .join(wanted, ["doc_id", "key"], "left_semi").drop("doc_id").dropDuplicates(["key"])
    )


def _settle(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, ``own_a``, ``own_b``) that link."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Many pairs share a text; those met last are kept.
        unpack, known, held = zstandard.ZstdDecompressor().decompress, {}, 0
        for batch in slices(batches):
            keep = []
            for pair in zip(*(batch.column(c).to_pylist() for c in ("a", "own_a", "b", "own_b"))):
                if held > KEPT_SHINGLES:
                    known, held = {}, 0
                for key, packed in (pair[:2], pair[2:]):
                    if key not in known:
                        known[key] = shingles(unpack(packed).decode("utf-8"), width)
                        held += len(known[key])
                x, y = known[pair[0]], known[pair[2]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(exact, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents link when ``100 * |x and y| >= percent * |x or y|`` over their
    distinct runs of ``width`` words. Documents with equal sets are one node
    of the graph, however many there are. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable
    by links. A null or wordless text has no shingles and no links. Rows that
    repeat an id are handled by their texts and keep their rows. 64-bit hashes
    stand for words, shingles and sets.
    """
    signed = cut_lineage(_signatures(docs, width, percent))
    named = signed.where("n_shingles > 0").withColumnRenamed("n_shingles", "n")
    sets = cut_lineage(named.groupBy("key").agg(F.min("doc_id").alias("doc_id")))
    bitmaps = cut_lineage(named.select("key", "n", "bitmap").dropDuplicates(["key"]))
    tiles = _tiles(named.select("key", "n", "first").dropDuplicates(["key"]), percent)

    def linked(pairs: DataFrame) -> DataFrame:
        near = cut_lineage(pairs)
        wanted = near.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(sets, "key").select("key", "doc_id")
        texts = _packed_texts(docs, wanted, width)
        full = (
            near.join(texts.select(F.col("key").alias("a"), F.col("own").alias("own_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("own").alias("own_b")), "b")
        )
        return cut_lineage(_settle(full, width, percent))

    links = linked(_may_pass(_leader_pairs(tiles, percent), bitmaps, percent))
    roots = connected_components(links)
    links = links.union(linked(_other_pairs(tiles, roots, bitmaps, percent)))
    roots = connected_components(links)

    grouped = signed.select("doc_id", "n_shingles", "key").join(
        roots.select(F.col("node").alias("key"), "root"), "key", "left"
    ).select("doc_id", "n_shingles", F.coalesce("root", "key").alias("root"))
    smallest = (
        sets.join(roots.select(F.col("node").alias("key"), "root"), "key", "left")
        .groupBy(F.coalesce("root", "key").alias("root")).agg(F.min("doc_id").alias("component_id"))
    )
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _tiles(prints: DataFrame, percent: int) -> DataFrame:
    """Rows (tile, size band, key, size, place) of sets that share a shingle
    among their first, with the number of sets in the tile (``company``) and
    over all shingles of the set (``known``).

    The shingles of a shared passage mostly bring the same sets together; they
    are one tile, in which a set stands at the place of its earliest shingle.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent)).cast("int")
    rows = prints.select("key", F.col("n").cast("int"), F.posexplode("first").alias("place", "shingle"))
    # One shuffle: rows meet by shingle, and those without company go at once.
    sharing = Window.partitionBy("shingle")
    met = rows.select(
        "key", "n", "place", F.count(F.lit(1)).over(sharing).alias("company"), F.bit_xor("key").over(sharing).alias("members")
    ).where("company > 1").select("key", "n", "place", "company", F.xxhash64("members", "company").alias("tile"))
    own = met.repartition("key").groupBy("key", "n", "company", "tile").agg(F.min("place").alias("place"), F.sum("company").alias("known"))
    return cut_lineage(own.withColumn("known", F.sum("known").over(Window.partitionBy("key"))).withColumn("band", band))


def _compatible(percent: int) -> F.Column:
    """Whether sizes and places leave room for the threshold: with a first
    common shingle at those places, the overlap is at most what follows."""
    least = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent) - 1e-9)
    return (
        (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        & (F.col("n_a") - F.col("place_a") >= least) & (F.col("n_b") - F.col("place_b") >= least)
    )


def _leader_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Each set with the leader of its tile, and with the next band's leader.

    The leader is the set with the most company over all its tiles. In a
    family of edited copies that is the text they were made from: every edit
    takes company away, and copies resemble it more than each other.
    """
    row = F.struct("key", "n", "place")
    leaders = tiles.groupBy("tile", "band").agg(F.max_by(row, F.struct("known", "key")).alias("first"))
    leaders = leaders.select("tile", "band", F.col("first.key").alias("a"), F.col("first.n").alias("n_a"), F.col("first.place").alias("place_a"))
    near = leaders.unionByName(leaders.withColumn("band", F.col("band") - 1))
    members = tiles.select("tile", "band", F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    pairs = members.join(near, ["tile", "band"]).where(F.col("a") != F.col("b")).where(_compatible(percent))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _other_pairs(tiles: DataFrame, roots: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs of a tile's sets that no chain of links connects yet and that
    their bitmaps don't rule out.

    Only tiles that hold several groups are looked at. Large ones are cut into
    blocks in order of size; a task compares two blocks at a time in memory and
    gives out nothing but the pairs that remain.
    """
    rows = tiles.join(roots.select(F.col("node").alias("key"), "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    mixed = rows.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("tile")
    rows = rows.join(mixed, "tile", "left_semi").join(bitmaps.select("key", "bitmap"), "key")
    blocks = F.ceil(F.col("company") / BLOCK_SETS).cast("int")
    own = F.pmod(F.col("key"), blocks).cast("int")
    # Block i meets every block j: as the first of the pair if i <= j, else as the second.
    ends = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(own, j).alias("x"), F.greatest(own, j).alias("y")))
    dealt = rows.select("tile", F.inline(ends), own.alias("block"), "key", "root", "n", "place", "bitmap")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, given = None, [], set()
        for batch in batches:
            for tile, x, y, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (tile, x, y) != now:
                    given.update(_near_in_tile(held, percent))
                    now, held = (tile, x, y), []
                held.append(row)
            if len(given) > 100_000:
                yield _pairs(given)
                given = set()
        given.update(_near_in_tile(held, percent))
        yield _pairs(given)

    keys = ["tile", "x", "y"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def _pairs(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _near_in_tile(rows: list[list], percent: int) -> set[tuple[int, int]]:
    """Pairs of rows (block, key, root, size, place, bitmap) of two blocks, or
    of one with itself, that could reach the threshold and aren't connected."""
    if len(rows) < 2:
        return set()
    block, key, root, n, place, bitmap = (np.array(c) for c in zip(*rows))
    first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    found = set()
    for i in first:
        j = second[(root[second] != root[i]) & ((key[second] > key[i]) | (block[second] != block[i]))]
        total = n[j] + n[i]
        least = -(-percent * total // (100 + percent))
        differing = np.bitwise_count(bitmap[j] ^ bitmap[i]).sum(1, dtype=np.int64)
        near = np.minimum(np.minimum(n[j] - place[j], n[i] - place[i]), (total - differing) // 2) >= least
        found.update((min(int(key[i]), int(k)), max(int(key[i]), int(k))) for k in key[j[near]])
    return found


def _may_pass(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs whose bitmaps don't rule out the threshold."""
    end = lambda s: bitmaps.select(F.col("key").alias(s), F.col("n").alias(f"n_{s}"), F.col("bitmap").alias(f"bits_{s}"))
    differing = sum(
        (F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BITMAP_WORDS)), F.lit(0)
    )
    total = F.col("n_a") + F.col("n_b")
    most = F.floor((total - differing) / 2)
    return pairs.join(end("a"), "a").join(end("b"), "b").where(100 * most >= percent * (total - most)).select("a", "b")
