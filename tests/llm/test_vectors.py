"""Vector search and near-duplicates against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm.near_vectors import near_duplicate_vectors
from fareflow.llm.vector_search import top_inner_products


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: a large family, pairs, ties, and ones that can't count."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((900, 12))
    x[:200] = x[0] + 0.05 * rng.standard_normal((200, 12))
    x[300:340] = x[400:440] * 2
    x[500:520] = x[520]
    rows = [(int(i * 5), [float(c) for c in np.float32(v)], int(i % 97 == 0), "other") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1e300] * 12]
    return rows + [(10_000 + i, v, 0, "other") for i, v in enumerate(odd)] + [(10_100, rows[0][1], None, "other")]


SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def test_near_duplicates(spark, vectors):
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(4)).collect()}
    assert len(got) == len(vectors)
    unit = {}
    for i, v, label, _ in vectors:
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            x = np.array(v) / max(map(abs, v))
            unit[i] = (label, x / np.linalg.norm(x))
    expected = {i: [j for j, (m, y) in unit.items() if j != i and m == label and x @ y >= 0.93] for i, (label, x) in unit.items()}
    assert {i: got[i].n_links for i in got} == {i: len(expected.get(i, [])) for i in got}
    for i, near in expected.items():
        assert all(got[i].component_id == got[j].component_id for j in near)
    assert all(r.component_id <= r.vec_id and r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_families_near_each_other(spark):
    """Made-up vectors: two families of 30 near copies each, all of them linked."""
    rng = np.random.default_rng(5)
    centre, step = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    x = np.repeat([centre, 0.95 * centre + (1 - 0.95**2) ** 0.5 * step], 30, 0) + 0.001 * rng.standard_normal((60, 64))
    got = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(x)], SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_pairs_beside_a_large_family(spark):
    """Made-up vectors: a family of 500 near copies, 1,000 pairs and 2,500 single ones."""
    rng = np.random.default_rng(6)
    x = rng.standard_normal((5000, 64))
    x[:500] = x[0] + 0.02 * rng.standard_normal((500, 64))
    x[2000:3000] = x[1000:2000] + 0.3 * rng.standard_normal((1000, 64))
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(x)], SCHEMA)).collect()}
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = x @ x.T >= 0.93
    assert links[range(1000, 2000), range(2000, 3000)].sum() > 900
    assert [got[i].n_links for i in range(5000)] == (links.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(5000)] == links.argmax(1).tolist()


@pytest.mark.parametrize("k", [1, 10])
def test_top_inner_products(spark, vectors, k):
    vectors = [v for v in vectors if v[0] != 10_006]  # its scores don't fit a long
    got = top_inner_products(spark.createDataFrame(vectors, SCHEMA).repartition(4), F.col("vec_id") % 100 == 0, k)
    whole = {i: np.floor(1024 * np.array((v + [0] * 12)[:12])) for i, v, _, _ in vectors if v is not None and None not in v and np.isfinite(v).all()}
    expected = [
        (i, rank + 1, j, score)
        for i in whole if i % 100 == 0
        for rank, (score, j) in enumerate(sorted(((int(whole[i] @ y), j) for j, y in whole.items() if j != i), key=lambda s: (-s[0], s[1]))[:k])
    ]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (1, [1.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in top_inner_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 1024)]
    for none in (top_inner_products(few.limit(0), F.lit(True)), near_duplicate_vectors(few.limit(0))):
        assert none.count() == 0
