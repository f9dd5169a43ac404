"""Stages of the corpus pipeline on small made-up documents."""

from corpus_pipeline import keep_one_of_similar


def test_one_of_similar_with_repeated_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (3, two), (4, two), (4, three), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (3, two), (4, three), (5, None), (5, None), (6, "")], key=str)
