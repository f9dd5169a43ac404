"""Mixing: targets by repeated resharing, shares, order and repeatability."""

import pytest
from pyspark.sql import functions as F

from fareflow.llm.mixing import mix_documents, mixing_schedule, source_targets, word_count


def reshared(sizes, weights, passes=3):
    """Targets by sharing out what capped sources leave, until none is above."""
    left, capped = float(sum(sizes)), set()
    while True:
        w = sum(x for i, x in enumerate(weights) if i not in capped)
        share = {i: left * x / w for i, x in enumerate(weights) if i not in capped}
        over = [i for i, t in share.items() if t > passes * sizes[i]]
        if not over:
            return [share.get(i, passes * sizes[i]) for i in range(len(sizes))]
        capped |= set(over)
        left = sum(sizes) - sum(passes * sizes[i] for i in capped)


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 5, 1000, 20, 3, 4000], [7], [10, 1, 1, 1, 1], [0, 50, 3]])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    got = [r.target for r in source_targets(table).orderBy("source").collect()]
    assert got == pytest.approx(reshared(sizes, [1 + i % 3 for i in range(len(sizes))]))


def made_up(spark, n=3000):
    # A hot source, a null one and a tiny one; sizes 0 to 60.
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 31 == 1, None).when(F.col("id") < 30, "tiny").otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    return spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"), F.repeat(F.lit("wörd \t"), (F.hash("id") % 61 + 61).cast("int") % 61).alias("text"), F.lit(9).alias("size"))


def test_sources_meet_their_targets(spark):
    docs = made_up(spark)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = mixing_schedule(sized).collect()
    assert len(rows) == 3000 and all(0 <= r.copies <= 3 for r in rows)
    taken = {}
    for r in rows:
        taken.setdefault((r.source, r.target), []).append(r.copies * r.size)
    for (_, target), sizes in taken.items():
        assert abs(sum(sizes) - target) <= 61
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing_schedule(sized.repartition(7)).collect()), key=str)


def test_mix_keeps_rows_and_interleaves(spark):
    docs = made_up(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    copies = {r.doc_id: r.copies for r in mixing_schedule(docs.withColumn("size", word_count(F.col("text")))).collect()}
    assert len(rows) == sum(copies.values())
    # Each tenth of the order holds about the same share of the hot source while all sources last.
    tenths = [sum(r.source == "hot" for r in rows[i : i + 200]) for i in range(0, 1000, 200)]
    assert max(tenths) - min(tenths) < 60


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a b", "x"), (2, "", "x")], "doc_id long, text string, source string")
    assert mixing_schedule(docs.withColumn("size", word_count(F.col("text")))).count() == 4
    assert mix_documents(docs.limit(0)).count() == 0
