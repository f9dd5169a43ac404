"""Held-out accuracy, counterfactual fairness and odd rows of the classifier.

All sentences are made up for the tests.
"""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from fareflow.llm.toxicity import fit, score_documents, text_features, train


def sentences(n, seed):
    """Insults name one group more often than neutral sentences do."""
    rng = random.Random(seed)
    texts, toxic = [], []
    for _ in range(n):
        label = int(rng.random() < 0.3)
        words = [rng.choice("sun rain tree road lamp cup song field river stone".split()) for _ in range(8)]
        if rng.random() < (0.8 if label else 0.1):
            words.append("muslims")
        elif rng.random() < 0.3:
            words.append("women")
        if label and rng.random() < 0.9:
            words.append(rng.choice(["vermin", "worthless", "idiots"]))
        rng.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(label)
    return texts, toxic


def test_swaps_hardly_change_scores():
    texts, toxic = sentences(2000, 1)
    texts = [text_features(t) for t in texts]
    plain, fair = fit(texts, toxic, swap_penalty=0.0), fit(texts, toxic)
    gap = lambda m: abs(m.scorer()("sun and muslims in the rain") - m.scorer()("sun and women in the rain"))
    assert gap(fair) < 0.1 < gap(plain)
    assert fair.scorer()("muslims on the road") < 0.3 < fair.scorer()("idiots on the road")


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).select("doc_id", "toxic")
    joined = docs.join(labels, "doc_id")
    model = train(joined.where("doc_id % 4 != 2"))
    rows = score_documents(joined.where("doc_id % 4 = 2").select("text", "toxic"), model).select("toxic", "score").collect()
    guess, truth = np.array([r.score >= 0.3 for r in rows]), np.array([r.toxic == 1 for r in rows])
    assert (guess & truth).sum() / truth.sum() > 0.8 and (guess & truth).sum() / guess.sum() > 0.8


def test_odd_rows(spark):
    model = fit([text_features(t) for t in ["bad", "good", None, ""] * 5], [1, 0, 0, 0] * 5)
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (2, "bad " * 100_000, 5.0)], "doc_id long, text string, score double")
    rows = score_documents(docs, model).orderBy("doc_id", F.length("text")).collect()
    assert len(rows) == 3 and rows[0].score == rows[1].score < rows[2].score <= 1
    assert score_documents(docs.limit(0), model).count() == 0
    assert 0 <= fit([], []).scorer()("x") <= 1
