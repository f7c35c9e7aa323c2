"""Repeated passages planted in made-up texts."""

import random

from crawlkit.llm.repeated_passages import drop_repeated_passages


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_first_occurrence_stays_and_later_ones_go(spark):
    rng = random.Random(1)
    passages = [words(rng, n) for n in (50, 51, 64, 150, 700)]
    short = words(rng, 49)
    rows, want = [], {}
    for i in range(60):
        left, right = words(rng, rng.randrange(0, 90)), words(rng, rng.randrange(1, 90))
        passage = [*passages, short, []][i % 7]
        rows.append((i, " ".join([*left, *passage, *right])))
        want[i] = " ".join([*left, *right]) if i >= 7 and i % 7 < 5 else rows[-1][1]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, copy int, first int").repartition(5)
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_words - r.n_dropped == len(want[i].split()) for i, r in got.items())


def test_repeats_beyond_a_common_passage(spark):
    """The last document of each group repeats the first one whole, and the second in part."""
    rng = random.Random(3)
    first, later = [], []
    for i in range(0, 120, 3):
        passage, start = words(rng, 90), words(rng, 20)
        first.append((i, " ".join(start + passage)))
        later += [(1000 + i, " ".join(words(rng, 40) + passage)), (1001 + i, " ".join(start + passage))]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(first + later, 3), "doc_id long, text string")  # the first ones apart
    got = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert all(got[i] == text for i, text in first)
    assert all(got[i] == ("" if i % 3 == 2 else " ".join(text.split()[:40])) for i, text in later)


def test_odd_rows(spark):
    rng = random.Random(2)
    text = "\n".join(words(rng, 120))
    rows = [(3, text), (3, text), (4, text), (None, None), (5, None), (6, ""), (7, " \n "), (8, "é " * 49), (None, "x " + text[:20])]
    got = sorted(((r.doc_id, r.text) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(3, text), (3, text), (4, ""), *rows[3:]], key=str)
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_long_text(spark):
    text = " ".join(map(str, range(300_000)))
    rows = drop_repeated_passages(spark.createDataFrame([(1, text), (2, "a " + text + " b")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dropped for r in rows} == {1: 0, 2: 300_000}
