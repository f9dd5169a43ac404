"""Phrases whose words stand together more often than chance has it.

All counts of one, two and three words are kept as streams in *prefix order*
(by first, second, third word) and then in *suffix order* (by last word first).
In either order a phrase directly follows what it extends. So one pass over a
sorted stream merges the counts in lockstep: it gives every phrase the counts of
its beginnings (or endings), and that of its most frequent extension. Nothing is
looked up in a hash table, and a stream may be as long as it likes.

Counting comes first: each task counts a stretch of text exactly, and sends
sorted, compressed runs of counts to the tasks that add them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.text import slices
from fareflow.storage import cut_lineage

# Words that a task counts at a time (their numbers must fit 21 bits), and the
# bytes they may have.
STRETCH_WORDS, STRETCH_BYTES = 1 << 20, 64 << 20
_BITS = 21
# Bytes of text whose phrases are added up in one group, about.
GROUP_BYTES = 4 << 20
# Bytes of one text that are cut into words at a time.
_WINDOW = 1 << 22

# Phrases don't cross these; every other white space only separates words. The
# byte 255, which no text holds, marks the places.
_BREAK = b"\xff"
_CLEAN = bytes.maketrans(b".,;:!?\n\v\f\r\t", _BREAK * 10 + b" ")


class _Numbers(dict):
    """Numbers for the words of a stretch, in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of a text, with A-Z in lower case and ``_BREAK`` between
    pieces, in lists of bounded length."""
    data = text.encode("utf-8", "replace").lower().translate(_CLEAN)
    start = 0
    while start < len(data):
        end = len(data)
        if end - start > _WINDOW:
            end = data.find(b" ", start + _WINDOW)
            end = len(data) if end < 0 else end
        yield data[start:end].replace(_BREAK, b" \xff ").split()
        start = end


class _Stretch:
    """The words of many texts by language, and their counts."""

    def __init__(self, groups: int):
        self.groups = groups
        self.clear()

    def clear(self) -> None:
        self.numbers, self.words, self.bytes, self.parts = _Numbers({_BREAK: 0}), 0, 0, {}

    def add(self, lang: str, text: str) -> Iterator[pa.RecordBatch]:
        """Takes in a text, and gives out the counts whenever there are enough."""
        tail: list[bytes] = []
        for words in _word_lists(text):
            for at in range(0, len(words), STRETCH_WORDS // 2):
                own = words[at : at + STRETCH_WORDS // 2]
                if self.words + len(own) > STRETCH_WORDS or self.bytes > STRETCH_BYTES:
                    yield from self.counts()
                # Two words from before complete the phrases across a cut; they
                # themselves have been counted.
                line = np.fromiter(map(self.numbers.__getitem__, [*tail, *own, _BREAK]), np.int64, len(tail) + len(own) + 1)
                counted = np.ones(len(line), bool)
                counted[: len(tail)] = False
                self.parts.setdefault(lang, []).append((line, counted))
                self.words += len(own)
                self.bytes += sum(map(len, own))
                tail = [*tail, *own][-2:]

    def counts(self) -> Iterator[pa.RecordBatch]:
        """Rows (group, lang, phrases, counts) of everything taken in."""
        # Number 0 is the break, whose byte sorts last; words follow from 1.
        met = pa.array(list(self.numbers), pa.binary())
        order = pc.sort_indices(met).to_numpy().astype(np.int64)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(1, len(order) + 1)
        place[0] = 0
        words = met.take(pa.array(np.append(0, order[:-1])))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
        inner, last = pc.binary_join_element_wise(words, b" ", b""), pc.binary_join_element_wise(words, b"\n", b"")
        for lang, parts in self.parts.items():
            line, counted = place[np.concatenate([p[0] for p in parts])], np.concatenate([p[1] for p in parts])
            codes, whole = line, counted & (line > 0)
            for n in (1, 2, 3):
                if n > 1:  # one word more, after each of the others
                    codes, whole = codes[:-1] << _BITS | line[n - 1 :], whole[1:] & (line[: 1 - n] > 0)
                found, many = np.unique(codes[whole], return_counts=True)
                if len(found):
                    places = [found >> (_BITS * i) & ((1 << _BITS) - 1) for i in reversed(range(n))]
                    yield self._runs(lang, places, many, hashes, inner, last)
        self.clear()

    def _runs(self, lang: str, places: list[np.ndarray], many: np.ndarray, hashes: np.ndarray, inner: pa.Array, last: pa.Array) -> pa.RecordBatch:
        """Phrases given by the places of their words, one run for each group."""
        mixed = np.zeros(len(many), np.uint64)
        for own in places:
            mixed = (mixed ^ hashes[own]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        group = (mixed % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        texts = pc.binary_join_element_wise(*[inner.take(pa.array(own[order])) for own in places[:-1]], last.take(pa.array(places[-1][order])), b"")
        offsets, data = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1], texts.buffers()[2]
        many, (groups, starts) = many[order].astype("<u4"), np.unique(group[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        phrases = [pa.compress(data[int(offsets[a]) : int(offsets[b])], "zstd", asbytes=True) for a, b in zip(starts, ends)]
        sizes = [int(offsets[b] - offsets[a]) for a, b in zip(starts, ends)]
        counts = [pa.compress(many[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(starts, ends)]
        return pa.RecordBatch.from_arrays(
            [pa.array(groups), pa.array([lang] * len(groups), pa.string()), pa.array(ends - starts), pa.array(sizes, pa.int64()), pa.array(phrases, pa.binary()), pa.array(counts, pa.binary())],
            ["group", "lang", "n", "bytes", "phrases", "counts"],
        )


def _add_up(runs: pa.Table, least: int) -> pa.Table:
    """The phrases of one group that occur at least ``least`` times, and for
    each language a row without words: how many words the group has."""
    by_lang: dict[str, list[pa.Table]] = {}
    for lang, n, size, phrases, counts in zip(*(runs[c].to_pylist() for c in ("lang", "n", "bytes", "phrases", "counts"))):
        data = pa.decompress(phrases, size, "zstd")
        ends = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1).astype(np.int32)
        own = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.tobytes()), data])
        many = np.frombuffer(pa.decompress(counts, 4 * n, "zstd"), "<u4").astype(np.int64)
        by_lang.setdefault(lang, []).append(pa.table({"phrase": own, "f": many}))
    rows = []
    for lang, parts in by_lang.items():
        total = pa.concat_tables(parts).group_by("phrase", use_threads=False).aggregate([("f", "sum")])
        single = pc.invert(pc.match_substring(total["phrase"], b" "))
        rows.append((lang, None, None, None, pc.sum(pc.if_else(single, total["f_sum"], 0)).as_py()))
        frequent = total.filter(pc.greater_equal(total["f_sum"], least))
        for phrase, f in zip(frequent["phrase"].to_pylist(), frequent["f_sum"].to_pylist()):
            words = phrase[:-1].decode("utf-8").split(" ")
            rows.append((lang, *words, *[None] * (3 - len(words)), f))
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), [*[pa.string()] * 4, pa.int64()])], ["lang", "w1", "w2", "w3", "f"])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``w1``, ``w2``, ``w3`` and ``f`` of all phrases of one to
    three words that occur at least ``least`` times, and rows without words
    whose ``f`` add up to the number of words in a language.

    Each task counts in stretches, so a phrase or language that fills a third
    of the corpus comes down to one number per stretch before it is shuffled.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    groups = 1 + size // GROUP_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = _Stretch(groups)
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from stretch.add(lang, text)
        yield from stretch.counts()

    runs = docs.mapInArrow(count, "group long, lang string, n long, bytes long, phrases binary, counts binary")
    return runs.groupBy("group").applyInArrow(lambda table: _add_up(table, least), "lang string, w1 string, w2 string, w3 string, f long")


def _merge_in_order(counts: DataFrame, order: list[str], names: tuple[str, str]) -> DataFrame:
    """One pass over ``counts`` sorted by ``lang`` and the columns ``order``.

    A row's phrase is read in that order: from its first word on, or from its
    last. Adds the counts of its first word (``names[0]``) and of its first two
    (``names[1]``), if it has more, and raises ``longer`` to the count of its
    most frequent extension by one word.
    """
    keys = ["lang", *order]
    ordered = counts.repartitionByRange(*keys[:3]).sortWithinPartitions(*keys)
    ordered = cut_lineage(ordered.withColumn("part", F.spark_partition_id()))
    # Phrases with the same first two words lie in one partition. The count of
    # the first word alone may lie in one before: the last one of each is known.
    last = F.max(F.when(F.col(order[1]).isNull(), F.struct("lang", order[0], "f")))
    ends = {r.part: (r.last["lang"], r.last[order[0]], r.last["f"]) for r in ordered.groupBy("part").agg(last.alias("last")).where("last is not null").collect()}
    kept = [c for c in counts.columns if c != "longer"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = ends.get(max((p for p in ends if p < TaskContext.get().partitionId()), default=None))
        two, held, longer = None, None, 0
        for batch in slices(batches):
            columns = {c: batch.column(c).to_pylist() for c in batch.schema.names}
            done = []
            rows = zip(columns["lang"], *(columns[c] for c in order), columns["f"], columns["longer"], zip(*(columns[c] for c in kept)))
            for lang, x, y, z, f, most, row in rows:
                if z is not None:
                    done.append((*row, one[2], two, most))
                    longer = max(longer, f)
                    continue
                if held:
                    done.append((*held[0], held[1], None, max(held[2], longer)))
                    held = None
                if y is None:
                    one = (lang, x, f)
                    done.append((*row, None, None, most))
                else:
                    two, held, longer = f, (row, one[2], most), 0
            yield _rows(done, schema)
        if held:
            yield _rows([(*held[0], held[1], None, max(held[2], longer))], schema)

    schema = counts.select(*kept).schema.add(names[0], "long").add(names[1], "long").add("longer", "long")
    return ordered.mapInArrow(merge, schema)


def _rows(rows: list[tuple], schema) -> pa.RecordBatch:
    kinds = [pa.string() if f.dataType.simpleString() == "string" else pa.int64() for f in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], schema.names)


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of every language.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are
    ignored, and so are null and empty texts. A phrase lies between two of
    ``.,;:!?`` or line ends and counts wherever it occurs, repeated rows and
    overlaps included. Its score is ``1000000 * a * a / (l * r)``, rounded
    down, with its own count ``a`` and those of its two parts, cut where the
    score is lowest (the first such place). Phrases that occur fewer than
    ``least`` times are left out, as are those that stand inside one longer
    phrase in ``covered_percent`` of their places or more. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``; ties go to the more frequent, then to the smaller phrase.
    """
    counts = cut_lineage(phrase_counts(docs, least))
    words = counts.where("w1 is null").groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = counts.where("w1 is not null").withColumn("longer", F.lit(0).cast("long"))
    forward = _merge_in_order(phrases, ["w1", "w2", "w3"], ("first", "first_two"))
    # The same phrases from their last word on.
    ends = forward.withColumns({
        "z1": F.coalesce("w3", "w2", "w1"), "z2": F.when(F.col("w3").isNotNull(), F.col("w2")).when(F.col("w2").isNotNull(), F.col("w1")),
        "z3": F.when(F.col("w3").isNotNull(), F.col("w1")),
    })
    both = _merge_in_order(ends, ["z1", "z2", "z3"], ("last", "last_two")).where("w2 is not null")

    def cut(left: str, right: str) -> Column:
        # Products pass 64 bits, decimals hold them.
        a, l, r = (f"cast({c} as decimal(15,0))" for c in ("f", left, right))
        return F.struct(F.expr(f"({a} * {a} * 1000000) div ({l} * {r})").alias("score"), F.expr(left).alias("l"), F.expr(right).alias("r"))

    scored = both.withColumn("early", cut("first", "coalesce(last_two, last)")).withColumn("late", F.when(F.col("w3").isNotNull(), cut("first_two", "last")))
    best = F.when(F.col("late.score") < F.col("early.score"), F.col("late")).otherwise(F.col("early"))
    found = scored.where(100 * F.col("longer") < covered_percent * F.col("f")).select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("f").alias("a"), best.alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
