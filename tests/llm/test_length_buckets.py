"""Bucket limits against all choices, and batches of made-up texts."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from crawlkit.llm.length_buckets import best_limits, pack_by_length


def test_limits_have_the_least_padding():
    rng = np.random.default_rng(3)
    for n in range(1, 9):
        lengths, counts = np.sort(rng.choice(50, n, replace=False)) + 1, rng.integers(1, 20, n)
        cost = lambda limits: sum(c * min(x for x in limits if x >= a) for a, c in zip(lengths, counts, strict=True))
        every = [(*some, lengths[-1]) for k in range(3) for some in combinations(lengths[:-1], k)]
        assert cost(best_limits(lengths, counts, 3)) == min(map(cost, every))


def test_batches(spark, monkeypatch):
    monkeypatch.setattr("crawlkit.llm.numbering.PART_ROWS", 40)
    texts = ["é" * (i * i % 977) for i in range(500)] + [None, "", "x" * 100_000] + ["same"] * 300
    docs = spark.createDataFrame([(i % 700, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, bucket int").repartition(4)
    rows = pack_by_length(docs, buckets=6, budget=5000).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == sorted((i % 700, len((t or "").encode()) + 1) for i, t in enumerate(texts))
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches[r.bucket, r.padded_length, r.batch].append(r.slot)
    assert len({b for b, _, _ in batches}) == len({p for _, p, _ in batches}) == 6
    for (_, padded, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * padded <= 5000 or len(slots) == 1
    for bucket in {b for b, _, _ in batches}:
        numbers = sorted(n for b, _, n in batches if b == bucket)
        assert numbers == list(range(len(numbers)))
    assert pack_by_length(docs.limit(0)).collect() == []
