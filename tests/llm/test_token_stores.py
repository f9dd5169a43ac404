"""Training-order shards and token rollups: round trips and repeats."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm.packing import best_fit_decreasing, pack_documents
from fareflow.llm.token_counts import commit_batch, compact, count_tokens, signed, token_totals
from fareflow.llm.tokens import encoder
from fareflow.llm.training_order import _shards_from, read_training_order, training_slots, write_training_order


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1000, 70_000])
def test_slots_are_a_permutation(total):
    slots = training_slots(np.arange(total), total, key=9)
    assert sorted(slots.tolist()) == list(range(total))
    assert total < 1000 or (slots != training_slots(np.arange(total), total, key=10)).mean() > 0.9


def test_shards_hold_the_stream(spark, scratch, path):
    texts = [None, "", "a b c", "word " * 700, *("text %d of many" % i for i in range(300))]
    spark.createDataFrame([(t, 1) for t in texts], "text string, slot int").repartition(4).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    total = write_training_order(docs, f"{scratch}/shards", path, length=16, key=3, shard_sequences=10)
    rows = {r.slot: np.frombuffer(r.ids, "<u2") for r in read_training_order(spark, f"{scratch}/shards", 16, 10).collect()}
    assert sorted(rows) == list(range(total))
    got = np.concatenate([rows[s] for s in training_slots(np.arange(total), total, 3).tolist()])
    stored = [r.text for r in docs.collect()]
    stream = np.concatenate([np.append(np.frombuffer(ids, "<u4"), 1) for ids in encoder(path).encode(stored)])
    assert len(got) - len(stream) in range(16) and (got[len(stream) :] == 1).all()
    # Partitions may be read in another order than rows are collected, so whole documents are compared.
    documents = lambda ids: sorted(tuple(d) for d in np.split(ids, np.flatnonzero(ids == 1) + 1))
    assert documents(got[: len(stream)]) == documents(stream)
    later = read_training_order(spark, f"{scratch}/shards", 16, 10, first_slot=25)
    assert sorted(r.slot for r in later.collect()) == list(range(25, total))
    numbers = {int(f.rsplit("/", 1)[1].split("-")[1]) for f in later.inputFiles()}
    assert numbers == set(range(2, -(-total // 10)))


def test_names_of_later_shards():
    def chosen(first, shard):
        options = _shards_from(first)[len("part-{") : -len("}-*")].split(",")
        return any(re.fullmatch(o, f"{shard:05d}") for o in options)

    shards = [0, 1, 9, 10, 99, 100, 12_344, 12_345, 12_346, 19_999, 20_000, 99_999, 100_000, 1_234_567]
    for first in shards:
        assert [s for s in shards if chosen(first, s)] == [s for s in shards if s >= first]


def test_large_ids_raise(spark, scratch, path):
    docs = spark.createDataFrame([("a",)], "text string")
    with pytest.raises(Exception, match="doesn't fit 16 bits"):
        write_training_order(docs, f"{scratch}/shards", path, end_id=65_536)


def test_no_documents_no_shards(spark, scratch, path):
    assert write_training_order(spark.createDataFrame([], "text string"), f"{scratch}/shards", path) == 0
    assert read_training_order(spark, f"{scratch}/shards").count() == 0


def test_packing(spark, path):
    texts = [None, "", "one", *("word " * n for n in (5, 14, 15, 16, 40, 3, 3, 3, 7, 8))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(2, "one", 0)], "doc_id long, text string, length int")
    rows = pack_documents(docs, path, capacity=16, keep_ids=True).collect()
    filled = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 16
    for i, text in enumerate(texts):
        own = sorted((r.piece, r.start, bytes(r.ids)) for r in rows if r.doc_id == i and i != 2)
        if own:
            assert b"".join(x[2] for x in own) == encoder(path).encode([text])[0] + b"\1\0\0\0"
    assert len([r for r in rows if r.doc_id == 2]) == 2
    assert pack_documents(docs.limit(0), path).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    lengths = list(np.random.default_rng(1).integers(1, 100, 500))
    sequence, offset = best_fit_decreasing(lengths, 100)
    rooms, expected = [], []
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        rooms.remove(min(fits)) if fits else None
        room = min(fits) if fits else 100
        expected.append((i, 100 - room))
        rooms.append(room - lengths[i])
    assert [offset[i] for i, _ in expected] == [o for _, o in expected] and max(sequence) + 1 == len(rooms)


def test_rollups(spark, scratch, path):
    rows = [(i, "a b c " * (i % 4), "hot" if i % 3 else None, "en", 9) for i in range(60)] + [(60, None, "hot", "en", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    counts = count_tokens(docs, {"v1": path, "v2": path})
    commit_batch(signed(counts, 1), scratch, "1")
    gone = counts.where("doc_id < 10")
    revised = count_tokens(docs.where("doc_id >= 50").withColumn("text", F.lit("a")), {"v1": path, "v2": path})
    for _ in range(2):  # the second commit of a batch changes nothing
        commit_batch(signed(gone, -1).union(signed(counts.where("doc_id >= 50"), -1)).union(signed(revised, 1)), scratch, "2")
    expected = {}
    for i, text, source, _, _ in rows[10:]:
        n, tokens = expected.get(source, (0, 0))
        expected[source] = (n + 1, tokens + (1 if i >= 50 else len((text or "").split())))
    got = {(r.source, r.tokenizer_version): (r.documents, r.tokens) for r in token_totals(spark, scratch).collect()}
    assert got == {(s, v): t for s, t in expected.items() for v in ("v1", "v2")}


def test_compaction_keeps_totals(spark, scratch):
    """Totals before, between and after compactions; a late attempt with an older clock changes nothing."""
    changes = lambda n: spark.createDataFrame([("web", None, "v1", 1, n), (None, "en", "v1", 1, 2 * n)], "source string, lang string, tokenizer_version string, documents long, tokens long")
    totals = lambda: sorted((r.tokens, r.documents) for r in token_totals(spark, scratch).collect())
    assert totals() == []
    compact(spark, scratch)
    commit_batch(changes(1), scratch, "a")
    commit_batch(changes(10), scratch, "b")
    assert totals() == [(11, 2), (22, 2)]
    compact(spark, scratch)
    # An attempt at a batch that is summed already, by a writer whose clock is a year slow.
    changes(1000).write.parquet(f"{scratch}/deltas/late")
    spark.sql("select 'a' batch_id, 'late' attempt, current_timestamp() - interval 1 year at").write.mode("append").parquet(f"{scratch}/commits")
    commit_batch(changes(1000), scratch, "b")
    assert totals() == [(11, 2), (22, 2)]
    commit_batch(changes(100), scratch, "c")
    assert totals() == [(111, 3), (222, 3)]
    compact(spark, scratch)
    compact(spark, scratch)
    assert totals() == [(111, 3), (222, 3)]
    # Batches in the totals are read from there alone.
    assert not [f for f in token_totals(spark, scratch).inputFiles() if "/deltas/" in f]
    commit_batch(spark.createDataFrame([("web", None, "v1", -3, -111)], changes(1).schema), scratch, "d")
    assert totals() == [(222, 3)]


def test_a_faster_writer_wins(spark, scratch):
    """While one writer sums its changes, another commits the same batch."""
    rows = lambda n: spark.createDataFrame([("web", "en", "v1", 1, n)], "source string, lang string, tokenizer_version string, documents long, tokens long")

    class Slow:
        sparkSession = spark

        def groupBy(self, *keys):
            commit_batch(rows(5), scratch, "a")
            return rows(700).groupBy(*keys)

    commit_batch(Slow(), scratch, "a")
    assert [r.tokens for r in token_totals(spark, scratch).collect()] == [5]
    assert spark.read.parquet(f"{scratch}/commits").count() == 1
