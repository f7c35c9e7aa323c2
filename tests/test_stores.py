"""Stored tables after several runs."""

import datetime as dt
from collections import defaultdict

import pytest
from made_up_tables import write_tables
from pyspark.sql import functions as F

from crawlkit.operators.merge import merge_run, upsert_by_key
from crawlkit.plans import merges, stores

DAY = dt.datetime(2024, 1, 1)


def test_any_split_into_runs_gives_the_same_table(spark):
    rows = [(k, DAY + dt.timedelta(days=(k * 7 + v * 5) % 11), v, f"a{v}", None if v % 3 else f"b{v}") for k in range(6) for v in range(5)]
    versions = spark.createDataFrame(rows, "id int, fetched_at timestamp, response_id int, a string, b string")
    want = sorted(map(tuple, upsert_by_key(versions, ["id"], ["a"], ["b"]).collect()))
    for split in ("response_id > 2", "response_id <= 2", "true", "id = 3"):
        stored = merge_run(None, versions.where(split), "id", ["a"], ["b"], 1)
        once = merge_run(stored, versions.where(f"not ({split})"), "id", ["a"], ["b"], 2)
        again = merge_run(once, versions.where(f"not ({split})"), "id", ["a"], ["b"], 2)
        assert sorted(map(tuple, once.select("id", "first.a", "last.b").collect())) == want
        assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))


@pytest.mark.parametrize("cutoff", ["2024-01-01 00:00:00", "2023-03-01 12:00:00"])
def test_sql_tables_equal_the_upserts(spark, sf001, cutoff):
    got = defaultdict(dict)
    for r in stores.update_sql_tables(spark, sf001, cutoff=cutoff).collect():
        got[r.kind][r.id] = (r.url, r.content, r.action)
    for kind, upsert, key, content in (("questions", merges.upsert_questions, "question_id", "content"), ("answers", merges.upsert_answers, "answer_id", "content"),
                                       ("jobs", merges.upsert_jobs, "job_id", "job_desc")):
        want = {str(r[key]): (r.url, r[content]) for r in upsert(spark, sf001).collect()}
        assert {k: v[:2] for k, v in got[kind].items()} == want
        versions = stores.record_versions(spark, sf001)[kind][0].groupBy(F.col(key).cast("string").alias("k")).agg(
            F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).collect()
        limit = dt.datetime.fromisoformat(cutoff)
        assert {r.k: "kept" if r.last < limit else "inserted" if r.first >= limit else "updated" for r in versions} == {k: v[2] for k, v in got[kind].items()}


def test_a_backfill_replaces_nothing(spark, sf001, scratch):
    limit = dt.datetime.fromisoformat(stores.CUTOFF)
    want = {}
    for kind, (versions, key, order) in stores.record_versions(spark, sf001).items():
        rows = defaultdict(list)
        for r in versions.select(key, *order).distinct().collect():
            rows[str(r[key])].append(tuple(r[c] for c in order))
        for k, found in rows.items():
            newer = [v for v in found if v[0] >= limit]
            want[kind, k] = (min(newer or found)[1], 1 if newer else 2)
    first = {(r.kind, r.doc_id): (r.response_id, r.run) for r in stores.backfill_collections(spark, sf001, scratch).collect()}
    assert first == want
    again = stores.backfill_collections(spark, sf001, scratch).collect()
    assert len(again) == len(want) and {(r.kind, r.doc_id): (r.response_id, r.run) for r in again} == want


def test_pool_takes_the_latest_check_and_listing(spark, scratch):
    def page(*rows):
        cells = "".join(f"<tr><td>{ip}</td><td>{port}</td><td>c</td><td>a</td><td>t</td><td>{kind}</td><td class='bar' title='{speed}秒'></td></tr>" for ip, port, kind, speed in rows)
        return f"<table id='ip_list'><tr><th>ip</th></tr>{cells}</table>"

    captures = [(1, "https://list.example.net/1", None, "proxy_list", 200, page(("1.1.1.1", "80", "HTTP", 1), ("2.2.2.2", "80", "HTTP", 2)), DAY + dt.timedelta(2)),
                (2, "https://list.example.net/2", None, "proxy_list", 200, page(("1.1.1.1", "80", "OLD", 9), ("3.3.3.3", "81", "HTTP", 3)), DAY)]
    checks = [(1, "1.1.1.1", "80", 500, DAY), (2, "1.1.1.1", "80", 300, DAY + dt.timedelta(1)), (3, "2.2.2.2", "80", 200, DAY), (4, "2.2.2.2", "80", None, DAY),
              (5, "3.3.3.3", "80", 200, DAY), (6, " 3.3.3.3", "81", 200, DAY), (7, "3.3.3.3", None, 200, DAY)]
    write_tables(spark, scratch, captures=captures + captures[:1], listed_checks=checks)
    got = stores.refresh_endpoint_pool(spark, scratch, f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [("1.1.1.1", "80", "HTTP", 1.0, 300, DAY + dt.timedelta(1))]
