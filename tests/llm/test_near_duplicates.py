"""Near-duplicate groups against all pairs of made-up texts."""

import random
import re

import numpy as np
import pytest

from crawlkit.llm import near_duplicates as nd


def brute_force(rows):
    """(doc_id, n_shingles, component_id) from comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((d, len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def made_up_texts(seed, groups=12, copies=9):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.choice([3, 5, 7, 40, 120, 300]))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text) + (" " + passage if rng.random() < 0.3 else ""))
    return texts


@pytest.mark.parametrize("leaders", [512, 8])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, leaders):
    """With few leaders a turn, blocks take several turns and parts; the result stays."""
    monkeypatch.setattr(nd, "LEADERS", leaders)
    monkeypatch.setattr(nd, "PART", 4 * leaders)
    texts = made_up_texts(leaders) + [None, "", " \n\t", "One", "one", "ONE two", "É a b c d e", "é a b c d e", "a\x0bb\x1cc", "A b\x1cc"]
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(5, texts[0]), (5, texts[0]), (None, texts[1]), (None, None)]
    docs = spark.createDataFrame([(d, t, 1, 2, 3) for d, t in rows], "doc_id long, text string, component_id int, block int, set int")
    got = sorted((tuple(r) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_long_text(spark):
    text = " ".join(str(i) for i in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, "x" * 1_000_000)], "doc_id long, text string")
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()} == {
        (1, 199_996, 1), (2, 199_997, 1), (3, 1, 3)}


def test_codes_of_numbers_keep_their_order():
    numbers = np.unique(np.concatenate([np.arange(1, 3000), 2 ** np.arange(40), 3 ** np.arange(24)]))
    codes = nd.held_code(numbers)
    assert (np.diff(codes.astype(int)) >= 0).all() and (codes[:127] == numbers[:127]).all()
    assert (np.diff(nd.doublings(codes)) >= 0).all() and (nd.doublings(codes[:2999]) == np.floor(np.log2(numbers[:2999]))).all()


def test_rows_do_not_multiply_with_buckets(spark):
    """Texts that share tokens in nearly all buckets are sent in a row for each bucket and group, not for each text."""
    texts = made_up_texts(4, groups=40, copies=20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for bits in (0, 3):
        assert nd.shared_tokens(nd.dealt_tokens(docs, 5, bits), bits).count() <= 2 ** bits * 2 ** (bits + 1)
