import random

import pytest

from crawlkit.llm.spelling_variants import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one edit turns a into b, by trying all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], ratio: int) -> set:
    forms, rows = {}, set()
    for w, n in counts.items():
        around = sorted((-counts[x], x) for x in counts if near(w, x))
        forms[w] = (len(around), *((around[0][1], -around[0][0]) if around and -around[0][0] >= ratio * n else (None, None)))
    for w, n in counts.items():
        root = w
        while forms[root][1]:
            root = forms[root][1]
        rows.add((w, n, forms[w][0], forms[w][1], forms[w][2], root))
    return rows


@pytest.mark.parametrize("ratio", [2, 10])
def test_equals_comparing_all_pairs(spark, ratio):
    rng = random.Random(5)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(1, 5))) for _ in range(220)} | {"aaaa", "aaaaa", "𝒳a", "𝒳b", "a a"}
    counts = {w: rng.choice([1, 2, 3, 20, 40, 400]) for w in sorted(words)}
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 1), ("", 2), ("", 3)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n int"), min_chars=1, ratio=ratio)
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == expected({w: n for w, n in counts.items() if n > 1}, ratio)


def test_forms_lead_to_the_last_one(spark):
    counts = {"wordabcdefg": 5000, "wordabcdef": 400, "wordabcde": 30, "wordabcd": 2, "short": 9, "single-word": 1}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    got = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame(rows, "spelt string"), "spelt").collect()}
    assert got == {"wordabcdefg": (None, "wordabcdefg"), "wordabcdef": ("wordabcdefg", "wordabcdefg"), "wordabcde": ("wordabcdef", "wordabcdefg"),
                   "wordabcd": ("wordabcde", "wordabcdefg")}


def test_an_empty_table_and_very_long_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    long = "x" * 3000
    got = spelling_variants(spark.createDataFrame([(long,), (long,), (long + "y",), (long + "y",)], "word string"))
    assert sorted(r.n_near for r in got.collect()) == [1, 1]
