"""Packing documents into training sequences of a fixed number of tokens.

Documents become pieces of at most one sequence; full pieces are sequences of
their own. The rest are packed by best-fit decreasing: pieces from long to
short, each into the open sequence with the least room that still holds it.
Pieces are dealt evenly to groups of a few thousand, each packed by one task;
what a group leaves in badly filled sequences is dealt and packed again, so
that the total comes close to packing everything together while no task ever
sees more than its group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import slices
from fareflow.llm.tokens import encoder
from fareflow.storage import cut_lineage

# Pieces that one task packs at a time.
GROUP_PIECES = 4096
# A sequence with more than this share of free places is packed again.
LOOSE_SHARE = 1 / 256

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Every document's ids, then ``end_id``, cut into pieces of ``capacity``.

    ``docs`` has ``doc_id`` and ``text``. With ``keep_ids`` the ids themselves
    come along as ``ids`` (little-endian unsigned 32-bit numbers).
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            n = 6 if keep_ids else 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:n], kinds[:n])], names[:n])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECE_SCHEMA + (", ids binary" if keep_ids else "")
    )


class OpenSequences:
    """Open sequences by the room left in them.

    A segment tree over room 0..capacity counts the open sequences below each
    node, so the tightest one with enough room is found, taken and put back in
    a number of steps logarithmic in the capacity.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def add(self, sequence: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The open sequence with the least room of at least ``length``."""
        at = length + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: everything larger lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of every piece, in the order given."""
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    opened, n = OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = opened.take_tightest(lengths[i])
        if found is None:
            found, n = (n, capacity), n + 1
        own, room = found
        sequence[i], offset[i] = own, capacity - room
        if room > lengths[i]:
            opened.add(own, room - lengths[i])
    return sequence, offset


def _pack_groups(pieces: DataFrame, groups: int, capacity: int, turn: int) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``room`` (left in the sequence)."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "room")]

    def pack(table: pa.Table) -> pa.Table:
        # The order of rows in a group must not decide where a piece goes.
        table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        lengths = table.column("length").to_pylist()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        first = (2 * table.column("group")[0].as_py() + turn) << 32
        return table.select(columns).append_column("sequence_id", pa.array(np.asarray(sequence, np.int64) + first)) \
            .append_column("offset", pa.array(offset, pa.int64())) \
            .append_column("room", pa.array(capacity - filled[sequence], pa.int64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    dealt = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(pack, schema + ", sequence_id long, offset long, room long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Places every token of every document in sequences of ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, a null
    text counts as empty (one piece with the end id alone), a repeated row is
    packed as often as it comes, and no rows give no rows. Returns one row per
    piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` (unique, not consecutive) and ``offset``; sequences are
    filled without gaps from offset 0. Results don't depend on partitioning.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity, end_id, keep_ids))
    short = pieces.where(F.col("length") < capacity)
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    groups = -(-short.count() // GROUP_PIECES)
    packed = cut_lineage(_pack_groups(short, max(groups, 1), capacity, turn=0))
    loose = F.col("room") > capacity * LOOSE_SHARE
    again = packed.where(loose)
    regroups = -(-again.count() // GROUP_PIECES)
    repacked = _pack_groups(again, max(regroups, 1), capacity, turn=1)
    return full.unionByName(packed.where(~loose).drop("room")).unionByName(repacked.drop("room"))
