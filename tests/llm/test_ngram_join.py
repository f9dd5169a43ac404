"""Similarity join against a comparison of every pair."""

import random

import pytest

from fareflow.llm.ngram_join import similar_documents


def brute_force(rows, width=5, percent=80):
    sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        w = min(width, len(words))
        sets.append((doc_id, {tuple(words[i : i + w]) for i in range(len(words) - w + 1)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, x) in enumerate(sets):
        for j, (_, y) in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(sets):
        smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(x), smallest[find(i)]) for i, (doc_id, x) in enumerate(sets))


def made_up_texts():
    """Families of edited copies, chains that drift, shared passages, odd texts."""
    rng = random.Random(5)
    word = lambda: "w%d" % rng.randrange(3000)
    shared = " ".join(word() for _ in range(40))
    texts = [None, "", " \n", "one", "One ", "one two three", "ONE two\tthree", "É é", "é É", shared, shared + " end"]
    for family in range(8):
        base = [word() for _ in range(rng.choice([6, 12, 40, 120, 400]))]
        for _ in range(12):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(own) // 60])):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
            if family % 2:
                base = own  # drifts away from the first text
    texts += [shared + " " + " ".join(word() for _ in range(rng.choice([3, 8, 30]))) for _ in range(25)]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("percent", [80, 60])
def test_matches_every_pair(spark, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, key int, root string").repartition(5)
    got = sorted(tuple(r) for r in similar_documents(docs, percent=percent).collect())
    assert got == brute_force(rows, percent=percent)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "other"), (None, "a b c"), (0, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_documents(docs).collect()), key=str)
    assert got == sorted([(1, 1, 1), (1, 1, 1), (1, 1, 1), (None, 1, 1), (0, 0, 0)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0
