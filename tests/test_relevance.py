"""Ranking by relevance and term counts against plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from crawlkit.operators import relevance
from crawlkit.operators.relevance import best_documents
from crawlkit.plans import documents, records


def ranked(queries: dict, docs: dict, k: int) -> dict:
    """(document, score) of the k best documents of each query, every pair scored in full."""
    holders, mean = Counter(t for terms in docs.values() for t in set(terms)), sum(map(len, docs.values())) / max(1, len(docs))
    out = {}
    for query, asked in queries.items():
        scores = defaultdict(float)
        for doc, terms in docs.items():
            times = Counter(terms)
            for t in sorted(set(asked or ()) & times.keys()):
                weight = math.log(1 + (len(docs) - holders[t] + 0.5) / (holders[t] + 0.5))
                scores[doc] += weight * 2.2 * times[t] / (times[t] + 1.2 * (0.25 + 0.75 * len(terms) / mean))
        best = sorted((-round(s, 6), doc) for doc, s in scores.items())[:k]
        if best:
            out[query] = [(doc, -s) for s, doc in best]
    return out


def same(rows, want: dict) -> None:
    got = defaultdict(list)
    for query, rank, doc, score in sorted(tuple(r) for r in rows):
        got[query].append((doc, score))
        assert rank == len(got[query])
    assert got.keys() == want.keys()
    for query, best in want.items():
        assert [doc for doc, _ in got[query]] == [doc for doc, _ in best]
        assert [s for _, s in got[query]] == pytest.approx([s for _, s in best], abs=2e-6)


@pytest.mark.parametrize(("n", "k"), [(0, 3), (6, 10), (400, 1), (400, 5)])
def test_best_documents_of_all_pairs(spark, scratch, n, k):
    rng = random.Random(n + k)
    words = lambda most: [f"w{min(60, int(rng.paretovariate(0.7)))}" for _ in range(rng.randint(0, most))]
    docs = {f"d{i:03}": words(40) for i in range(n)}
    docs |= {f"copy{i}": docs["d001"] for i in range(12) if n}
    queries = {i: words(6) for i in range(60)} | {100: None, 101: ["unknown"], 102: ["w1"], 103: ["w1", "w1", "w2"]}
    got = best_documents(spark.createDataFrame(list(queries.items()), "query long, terms array<string>"),
                         spark.createDataFrame(list(docs.items()), "doc string, terms array<string>"), k, f"{scratch}/r")
    same(got.collect(), ranked(queries, docs, k))


def test_best_documents_in_several_tasks_without_broadcasts(spark, scratch, monkeypatch):
    monkeypatch.setattr(relevance, "OCCURRENCES", 1000, raising=False)
    monkeypatch.setattr(relevance, "QUERIES", 30, raising=False)
    plans, write = [], relevance.write_parquet
    monkeypatch.setattr(relevance, "write_parquet", lambda df, path: plans.append(df._jdf.queryExecution().toString()) or write(df, path))
    rng = random.Random(5)
    words = lambda most: [f"w{rng.randint(0, 30)}" for _ in range(rng.randint(0, most))]
    docs, queries = {f"d{i:03}": words(20) for i in range(200)}, {i: words(6) for i in range(60)}
    got = best_documents(spark.createDataFrame(list(queries.items()), "query long, terms array<string>"),
                         spark.createDataFrame(list(docs.items()), "doc string, terms array<string>"), 7, f"{scratch}/r")
    same(got.collect(), ranked(queries, docs, 7))
    assert not any("BroadcastHashJoin" in p for p in (*plans, got._jdf.queryExecution().toString()))


def terms(text: str | None) -> list[str]:
    out = []
    for run in re.findall(r"[一-鿿㐀-䶿々〇]+|[^\W_一-鿿㐀-䶿々〇]+", (text or "").lower()):
        out += [run[i:i + 2] for i in range(len(run) - 1)] if re.match(r"[一-鿿㐀-䶿々〇]", run) else [run] * (len(run) > 1)
    return out


def test_articles_for_questions(spark, sf001):
    articles = {r.url_object_id: terms(r.title) + terms(r.content) for r in records.build_articles(spark, sf001, write_tables=False).collect()}
    questions = {r.question_id: terms(r.title) for r in records.build_questions(spark, sf001, write_tables=False).collect()}
    same(documents.articles_for_questions(spark, sf001).collect(), ranked(questions, articles, 10))


def test_word_cloud_terms(spark, sf001):
    want = set()
    for kind, table in zip(("article", "question", "job"), documents.record_tables(spark, sf001), strict=True):
        number, held = Counter(), Counter()
        for r in table.collect():
            content = r.job_desc if kind == "job" else r.content
            found = Counter(terms(r.title) + terms(re.sub("&[A-Za-z0-9#]+;", " ", content or "")))
            number += found
            held.update(found.keys())
        best = sorted(number.items(), key=lambda x: (-x[1], x[0]))[:50]
        want |= {(kind, i, t, n, held[t]) for i, (t, n) in enumerate(best, 1)}
    assert {tuple(r) for r in documents.word_cloud_terms(spark, sf001, 50).collect()} == want
