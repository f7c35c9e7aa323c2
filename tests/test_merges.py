"""Keyed merges: results do not depend on row order, batch split or repeats."""

import datetime as dt
import random

from crawlkit.operators.merge import keep_first_by_key, keep_latest_by_key, upsert_by_key
from crawlkit.plans.merges import delta_from_previous

T = dt.datetime(2024, 1, 1)
VERSIONS = [(42, T + dt.timedelta(hours=1), 1, "old", "a", 1),
            (42, T + dt.timedelta(hours=2), 2, "mid", "b", 5),
            (42, T + dt.timedelta(hours=3), 3, "new", None, 4)]
DDL = "question_id long, fetched_at timestamp, response_id long, title string, content string, answers_count long"


def test_merges_match_their_rule_in_any_order(spark):
    for seed in range(3):
        rows = VERSIONS + VERSIONS[:1]
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, DDL).repartition(3)
        first = keep_first_by_key(df, ["question_id"], ["title", "content", "answers_count"]).first()
        last = keep_latest_by_key(df, ["question_id"], ["title", "content", "answers_count"]).first()
        up = upsert_by_key(df, ["question_id"], ["title"], ["content", "answers_count"]).first()
        assert (first.title, first.content, first.answers_count) == ("old", "a", 1)
        assert (last.title, last.content, last.answers_count) == ("new", None, 4)
        assert (up.title, up.content, up.answers_count) == ("old", None, 4)


def test_bucketed_delta_equals_plain_lag(spark, scratch):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2]), T + dt.timedelta(minutes=rng.randrange(0, 600)), i,
             rng.choice([None, 1, 2, 3, 10])) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, fetched_at timestamp, response_id long, v long")
    got = {r.response_id: r.v_delta for r in delta_from_previous(
        df, "k", "v", ("fetched_at", "response_id"), f"{scratch}/ranged").collect()}
    want = {}
    for k in (1, 2):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        prev = None
        for i, r in enumerate(seq):
            want[r[2]] = None if i == 0 or r[3] is None or prev is None else r[3] - prev
            prev = r[3]
    assert got == want


def test_question_count_history_equals_a_sorted_walk(spark, sf001):
    from crawlkit.plans import merges, records

    v = records.question_versions(spark, sf001).filter("question_id IS NOT NULL").select(
        "question_id", "response_id", "fetched_at", "answers_count", "watch_user_count").dropDuplicates(["response_id"])
    rows = v.collect()
    want = {}
    by_q = {}
    for r in rows:
        by_q.setdefault(r.question_id, []).append(r)
    for seq in by_q.values():
        seq.sort(key=lambda r: (r.fetched_at, r.response_id))
        prev = None
        for i, r in enumerate(seq):
            delta = None if i == 0 or r.answers_count is None or prev is None else r.answers_count - prev
            want[r.response_id] = (r.question_id, r.fetched_at, r.answers_count, r.watch_user_count, delta)
            prev = r.answers_count
    got = {r.response_id: (r.question_id, r.fetched_at, r.answers_count, r.watch_user_count, r.answers_delta)
           for r in merges.question_count_history(spark, sf001).collect()}
    assert got == want
    assert max(len(s) for s in by_q.values()) > 20


def test_members_are_marked_whatever_their_number(spark):
    from crawlkit.operators.merge import mark_members

    ids = spark.range(0, 40_000, 2).withColumnRenamed("id", "k")
    marked = mark_members(spark.range(50_000).withColumnRenamed("id", "k"), ids, "k", "known")
    assert marked.where("k < 40000 and k % 2 = 0 and not known").count() == 0
    assert marked.where("known").count() < 20_000 + 20
    assert "Exchange hashpartitioning(k" not in marked._jdf.queryExecution().toString()
