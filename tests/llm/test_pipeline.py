"""All stages of the corpus pipeline over made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    """All words and the phone number are made up for the test."""
    rng = random.Random(9)
    words = lambda n: " ".join(f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}{rng.choice('bdgkmp')}" for _ in range(n))
    passage, copied = words(80), words(200)
    texts = [copied, copied, copied + " more", f"{words(60)} {passage}", f"{passage} {words(70)}", f"{words(30)} +1 555 010 9999 {words(9)}", "12 34", None, ""]
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert sorted(docs.columns) == sorted(corpus_pipeline.COLUMNS)
    got = {r.doc_id: r for r in docs.collect()}
    assert set(got) == {0, 3, 4, 5} and docs.count() == 4
    assert got[0].text == copied and got[3].text == texts[3]
    assert got[4].text == texts[4].removeprefix(passage + " ")
    assert got[5].text == texts[5].replace("+1 555 010 9999", "<PHONE>")
    assert all(r.lang == "en" and r.n_chars == len(r.text) for r in got.values())
    assert {r.doc_id for r in corpus_pipeline.packed(spark, docs, scratch).collect()} == set(got)


def test_documents_stay_when_none_has_a_language(spark, scratch):
    rows = [(1, "some words", None, "s", 10), (2, "12 34", None, "s", 5), (3, None, None, "s", 0), (4, "ⵜⴰⵎⴰⵣⵉⵖⵜ", None, "s", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(tuple, corpus_pipeline.with_language(spark, docs, scratch).collect())) == [rows[0], rows[3]]


def test_near_duplicates_with_shared_and_missing_ids(spark, scratch):
    """Two texts share id 1, one of them a copy of a text under id 0; others have no id."""
    copied, own, lost, alone = (" ".join(f"{name}{i}" for i in range(60)) for name in ("copied", "own", "lost", "alone"))
    rows = [(0, copied), (1, copied), (1, own), (1, own), (None, lost), (None, lost), (None, lost + " more"), (None, alone), (None, copied), (2, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.without_near_duplicates(spark, docs, scratch).collect()]
    assert len(got) == 5 and {(0, copied), (1, own), (None, alone), (2, None)} < set(got)
    assert sum(t in (lost, lost + " more") for _, t in got) == 1


def test_batches_follow_the_language_of_the_text(spark, scratch):
    """Two made-up languages with letters of their own; text 0 carries the label of the other one."""
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    texts = [text("abcdefg" if i % 2 else "mnopqrs") for i in range(40)]
    rows = [(i, t, "xx" if i % 2 or i == 0 else "yy", "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.with_language(spark, docs, scratch)
    assert {r.doc_id: r.lang for r in found.collect()} == {i: "xx" if i % 2 else "yy" for i in range(40)}
    batches = {}
    for r in corpus_pipeline.packed(spark, found, scratch).collect():
        batches.setdefault((r.group, r.bucket, r.batch), []).append(r.doc_id)
    assert sorted(sum(batches.values(), [])) == list(range(40))
    assert all({i % 2 for i in ids} == {int(group == "xx")} for (group, _, _), ids in batches.items())
