"""Shards hold every row once, evenly and in a random order that does not depend on the partitions."""

import zlib
from collections import Counter

from crawlkit.llm import shards
from crawlkit.llm.shards import write_shards


def test_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 3000)
    texts = [None, "", "é" * 5000, "x" * 200_000] + [f"text {i % 300}" for i in range(996)]
    rows = [(i if i % 50 else None, t, 3, "b") for i, t in enumerate(texts)] + [(7, "again", 3, "b")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, bucket string")
    got = write_shards(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _, _ in rows)
    assert all(r.size == len((r.text or "").encode()) + 1 and r.text_crc32 == zlib.crc32((r.text or "").encode()) for r in got)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert Counter(map(tuple, write_shards(docs.repartition(2)).collect())) == Counter(map(tuple, got))
    places = {r.doc_id: (r.slot, r.shard) for r in got if r.doc_id}
    assert sum(places[i] < places[i + 1] for i in range(51, 98)) not in (0, 47)


def test_empty_table(spark):
    assert write_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
