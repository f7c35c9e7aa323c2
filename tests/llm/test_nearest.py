"""Nearest neighbours against all distances of made-up vectors."""

import numpy as np

from crawlkit.llm import nearest
from crawlkit.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, code int, chunk int"


def test_against_all_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 300)
    monkeypatch.setattr(nearest, "QUERIES", 7)
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((20, 24))[rng.integers(20, size=1500)] + 0.3 * rng.standard_normal((1500, 24))).astype(np.float32)
    vectors[100:160] = vectors[200]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [float("inf")] + [1.0] * 23), (5400, [None] + [1.0] * 23), (5500, [1.0]), (5600, []), (None, [1.0] * 24)]
    rows = [(i, v.tolist(), 1, 1, 1) for i, v in enumerate(vectors)] + [(i, v, None, 1, 1) for i, v in odd]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows + rows[:50], SCHEMA), "vec_id % 100 = 0").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = vectors.astype(float)
    assert set(got) == set(range(0, 1500, 100))
    hits = 0
    for q, found in got.items():
        score = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), score)) if i != q][:10]
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(abs(score[i] - s) < 1e-12 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(best))
    assert hits >= 0.99 * 10 * len(got)


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0], 1, 1, 1), (1, [1.0, 0.0], 1, 1, 1), (2, [4.0, 4.0], 1, 1, 1)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 100 = 0").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 0.0), (0, 2, 2, 5.0)]
    assert nearest_neighbours(spark.createDataFrame(rows[:1], SCHEMA), "vec_id % 100 = 0").collect() == []
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), "vec_id % 100 = 0").collect() == []
