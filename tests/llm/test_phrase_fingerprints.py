import random

import pytest
from pyspark.sql import functions as F

from crawlkit.llm.phrase_fingerprints import fingerprint_texts, likeness, phrases

WORDS = ["river", "stone", "lantern", "of", "the", "and", "walks", "slowly", "garden", "été", "north", "seven", "in", "window"]


def prose(rng: random.Random, size: int) -> str:
    own = rng.sample(WORDS, 6) + ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(60)]
    return " ".join(rng.choice(own) for _ in range(size))


def common_share(a: str, b: str) -> float:
    x, y = set(phrases(a)), set(phrases(b))
    return len(x & y) / len(x | y) if x | y else 1.0


def test_phrases_are_the_shortest_new_runs():
    assert phrases("aababcabcd") == ["a", "ab", "abc", "abcd"]
    assert phrases("") == []
    assert "".join(phrases("to be or not to be, to be or not")) == "to be or not to be, to be or no"


def test_likeness_estimates_the_common_phrases(spark):
    rng = random.Random(2)
    pairs = []
    for i in range(60):
        a, b = prose(rng, 400), prose(rng, 400)
        pairs.append((i, a, a[:len(a) * i // 60] + b[len(a) * i // 60:]))
    got = fingerprint_texts(spark.createDataFrame(pairs, "doc_id long, text string, other string"), {"text": "a", "other": "b"})
    found = {r.doc_id: r.near for r in got.select("doc_id", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = [found[i] - common_share(a, b) for i, a, b in pairs]
    assert max(map(abs, errors)) < 0.12 and abs(sum(errors) / len(errors)) < 0.02


def test_null_empty_repeated_and_very_long_texts(spark):
    texts = [None, "", "x", "x", "a" * 300_000, "a" * 300_000, "𝒳é\0 \n"]
    rows = [(i, x, f"own {i}") for i, x in enumerate(texts)] + [(None, "x", "own")]
    got = fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), {"text": "cells"}).collect()
    by_id = {r.doc_id: r.cells for r in got}
    assert by_id[0] == by_id[1] and by_id[2] == by_id[3] == by_id[None] and by_id[4] == by_id[5]
    assert len({by_id[i] for i in (0, 2, 4, 6)}) == 4 and {len(x) for x in by_id.values()} == {640}
    assert {r.fingerprint for r in got} == {*(f"own {i}" for i in range(len(texts))), "own"}
    near = spark.createDataFrame(got).select(likeness(F.col("cells"), F.lit(by_id[0])).alias("near"), "doc_id").collect()
    assert {r.doc_id: r.near for r in near} == {i: float(i in (0, 1)) for i in [*range(len(texts)), None]}


@pytest.mark.parametrize("columns", [{"text": "cells"}])
def test_an_empty_table(spark, columns):
    assert fingerprint_texts(spark.createDataFrame([], "doc_id long, text string"), columns).collect() == []
