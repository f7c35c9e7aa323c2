import random
import re
from collections import Counter, defaultdict

import pytest

from crawlkit.llm import collocations as module
from crawlkit.llm.collocations import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def expected(docs: list[tuple], least: int, top: int, most: int = 5) -> set:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    rows = set()
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {(q[i:j], f[q]) for q in frequent for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q)}
        scored = []
        for p in frequent:
            if (p, f[p]) not in inside:
                score, _, l, r = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        rows |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return rows


def made_up_texts(seed: int, size: int) -> list[tuple]:
    """Random words with some fixed phrases among them, in two languages and none."""
    rng = random.Random(seed)
    fixed = ["Red brick WALL", "one two three four five six", "ÄRGER über", "b b b b b b b", "on the\tother  hand"]
    texts = []
    for i in range(size):
        words = [rng.choice(fixed) if rng.random() < 0.1 else f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 60))]
        texts.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" "] * 9 + [", ", ".\n", "\r"]) for w in words)))
    return texts + [("en", None), ("fr", ""), ("de", " \t."), (None, "red brick wall " * 200)]


@pytest.mark.parametrize(("least", "top", "share"), [(5, 1000, 1 / 16), (5, 4, 1 / 64), (2, 25, 1 / 3), (9, 1, 1 / 16)])
def test_equals_counting_all_phrases(spark, monkeypatch, least, top, share):
    monkeypatch.setattr(module, "SHARE", share)
    docs = made_up_texts(least * top, 300)
    table = spark.createDataFrame([(lang, text, 7) for lang, text in docs], "lang string, text string, score int").repartition(3)
    assert set(map(tuple, collocations(table, min_count=least, top=top).collect())) == expected(docs, least, top)


def test_tables_without_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([("en", "too few words"), (None, None)], "lang string, text string")).collect() == []
