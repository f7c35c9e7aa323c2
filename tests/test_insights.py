"""Influence, medians and topic experts against plain Python."""

import json
import random
import statistics
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from crawlkit.operators import graph
from crawlkit.operators.graph import influence
from crawlkit.plans import insights, records


def solved(edges: set) -> dict:
    nodes = sorted({x for e in edges for x in e})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    passed = np.full((n, n), 1 / n)
    for x in {a for a, _ in edges}:
        to = [b for a, b in edges if a == x]
        passed[:, at[x]] = 0
        passed[[at[b] for b in to], at[x]] = 1 / len(to)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


def test_influence_solves_the_equations(spark, scratch):
    rng = random.Random(3)
    edges = {(f"u{rng.randint(0, 25)}", f"u{int(rng.paretovariate(0.6)) % 40}") for _ in range(140)} | {("a", "a"), ("b", "hub"), ("lone", "end")}
    got = {r.node: r.score for r in influence(spark.createDataFrame(sorted(edges), "src string, dst string"), f"{scratch}/i").collect()}
    want = solved(edges)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-6
    assert all(abs(got[x] / want[x] - 1) < 1e-3 for x in want)
    assert influence(spark.createDataFrame([], "src string, dst string"), f"{scratch}/none").collect() == []


def test_exact_medians(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["x", None, ""]), rng.choice([None, 1.0, 2.0, 2.5, 7.0, 90.0])) for _ in range(300)] + [("none", None), ("one", 4.0)]
    values = defaultdict(list)
    for group, v in rows:
        if v is not None:
            values[group].append(v)
    got = insights.exact_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r.g: r["median"] for r in got} == {g: statistics.median(v) for g, v in values.items()}


def test_job_market_adds_up_to_all_jobs(spark, sf001):
    jobs = [(r.job_city and r.job_city.strip(), r.work_years and r.work_years.strip(), (r.salary or "").strip().lower()) for r in
            records.build_jobs(spark, sf001, write_tables=False).collect()]
    groups = defaultdict(list)
    for city, years, salary in jobs:
        groups[city, years].append([int(x.removesuffix("k")) for x in salary.split("-")] if salary.count("k") == 2 else None)
    want = {}
    for key, ranges in groups.items():
        priced = [r for r in ranges if r]
        want[key] = (len(ranges), len(priced), *(statistics.median(r[i] for r in priced) if priced else None for i in (0, 1)))
    got = insights.job_market_summary(spark, sf001).collect()
    assert {(r.job_city, r.work_years): (r.jobs, r.priced, r.median_low, r.median_high) for r in got} == want


@pytest.mark.parametrize("top", [2, 10])
def test_topic_experts(spark, sf001, top):
    pages = duckdb.connect().sql(f"""SELECT DISTINCT fetched_at, response_id, body FROM '{sf001}/captures.parquet'
                                     WHERE route = 'answers' AND status BETWEEN 200 AND 299 AND body IS NOT NULL""").fetchall()
    answers = {}
    for fetched_at, response_id, body in sorted(pages):
        try:
            data = json.loads(body)["data"] or []
        except (ValueError, KeyError, TypeError):
            continue
        for a in data:
            answers[a["id"]] = ((a.get("question") or {}).get("id"), (a.get("author") or {}).get("url_token"), a.get("voteup_count") or 0)
    topics = {r.question_id: {t.strip() for t in (r.topics or "").split(",")} - {""} for r in records.build_questions(spark, sf001, write_tables=False).collect()}
    names = {r.url_token: r.name for r in records.build_users(spark, sf001, write_tables=False).collect()}
    votes = defaultdict(lambda: defaultdict(list))
    for question, token, up in answers.values():
        for topic in topics.get(question, ()) if token else ():
            votes[topic][token].append(up)
    want = {(topic, i, token, names.get(token), len(v), sum(v)) for topic, by in votes.items()
            for i, (token, v) in enumerate(sorted(by.items(), key=lambda x: (-sum(x[1]), x[0]))[:top], 1)}
    assert {tuple(r) for r in insights.topic_experts(spark, sf001, top).collect()} == want


def test_influence_broadcasts_nothing(spark, scratch, monkeypatch):
    plans, write = [], graph.write_parquet
    monkeypatch.setattr(graph, "write_parquet", lambda df, path: plans.append(df._jdf.queryExecution().toString()) or write(df, path))
    influence(spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "src string, dst string"), f"{scratch}/i")
    assert len(plans) > 2 and not any("BroadcastHashJoin" in p for p in plans)
