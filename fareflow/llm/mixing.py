"""Mixing sources to target weights by weighted fair queueing.

Every document of a source, in shuffled order, gets a virtual finish time: the
words of its source up to and including it, divided by the source's weight.
Sorting all documents by that time interleaves the sources by weight, and
cutting the order at a total budget gives each source its share. A source that
runs out starts again, up to a number of passes; from then on the others share
what is left, by weight.

The time at which the budget is used up follows from the sources' sizes alone,
so the cut needs no running total over the whole corpus. Running totals within
a source are taken in slices of a few thousand documents, so a source that
holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.text import WORD_PATTERN
from fareflow.operators.joins import bounded_broadcast
from fareflow.storage import cut_lineage

# Documents of one source in one running total.
SLICE_DOCUMENTS = 4096


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), budget_share: float = 1.0, passes: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` of every source.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources
    in the order of their names (null last) take ``weights`` in turn. Targets
    are in proportion to weight and add up to the budget, except that none
    exceeds ``passes`` times its source's size; what that leaves over goes to
    the others by weight.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # Sources in the order in which they run out. If only those before one have
    # run out, the others reach time "cut" when the budget is used up; that
    # holds for the first source that lasts so long, whose cut is the largest.
    ends = F.col("source_size") * passes / F.col("weight")
    before = Window.orderBy("ends", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum(F.col("source_size") * passes).over(before), F.lit(0))
    active = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    budget = F.sum("source_size").over(everything) * budget_share
    timed = ranked.withColumn("ends", ends).withColumn("cut", (budget - spent) / active)
    cut = F.coalesce(F.max(F.when(F.col("cut") <= F.col("ends"), F.col("cut"))).over(everything), F.max("ends").over(everything))
    return timed.withColumn("cut", cut).select(
        "source", "source_size", "weight", F.least(F.col("weight") * F.col("cut"), F.col("source_size").cast("double") * passes).alias("target")
    )


def mixing_schedule(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), budget_share: float = 1.0, passes: int = 3, seed: int = 0) -> DataFrame:
    """How often each document enters the mix, and when.

    ``docs`` has ``doc_id``, ``source`` and ``size``; its other columns come
    along, but for those named here. Adds ``source_size``, ``weight``,
    ``target``, ``copies`` (0 to ``passes``) and ``finish``, the virtual finish
    time of the first copy; copy ``k`` finishes ``k * source_size / weight``
    later. The document at which a source reaches its target is taken when
    that brings the source closer to it. The shuffle is a hash of ``doc_id``
    and ``seed``, so reruns agree; repeated rows count one by one; a null
    source is a source; documents of size 0 come in as often as their place says.
    """
    added = ["source_size", "weight", "target", "copies", "finish"]
    docs = docs.select([c for c in docs.columns if c not in added])
    slices = max(1, -(-docs.count() // SLICE_DOCUMENTS))
    place = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(seed))
    slice_no = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(seed + 1)), F.lit(slices))
    dealt = docs.withColumn("_place", place).withColumn("_slice", slice_no)
    by_slice = cut_lineage(dealt.groupBy("source", "_slice").agg(F.sum("size").alias("words")))
    targets = source_targets(by_slice.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget_share, passes)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.withColumn("_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = bounded_broadcast(cut_lineage(
        starts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select(F.col("source").alias("_source"), F.col("_slice").alias("_own"), "_before", "source_size", "weight", "target")
    ))
    within = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_sum", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_own"))
    )
    end = F.col("_before") + F.col("_sum")
    room = (F.col("target") - end + F.col("size") / 2) / F.col("source_size")
    copies = F.when(F.col("source_size") == 0, 1).otherwise(F.greatest(F.lit(0), F.least(F.lit(passes), F.floor(room) + 1)))
    return placed.select(
        *docs.columns, "source_size", "weight", "target", copies.cast("int").alias("copies"), (end / F.col("weight")).alias("finish")
    )


def mix_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out, in mixing order.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns come
    back unchanged. See ``mixing_schedule`` for the parameters.
    """
    names = docs.columns
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*names).alias("_row"))
    timed = mixing_schedule(rows, **how).where("copies > 0").select(
        "_row", "finish", (F.col("source_size") / F.col("weight")).alias("lap"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    return timed.orderBy(F.col("finish") + F.col("copy") * F.col("lap"), "_row.doc_id").select("_row.*")
