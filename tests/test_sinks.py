"""Sinks write and read back without loss."""

import datetime as dt
import json

import pytest
from made_up_tables import write_tables

from crawlkit.plans import merges, records, sinks
from crawlkit.sinks import files as K


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_jsonl_round_trip(spark, sf001, scratch):
    got = sinks.write_jsonl_records(spark, sf001, out_dir=scratch)
    want = records.build_articles(spark, sf001)
    assert rows(got, ["url_object_id", "title", "content"]) == rows(want, ["url_object_id", "title", "content"])
    text = open(next(__import__("glob").iglob(f"{scratch}/articles/*.json")), encoding="utf-8").read()
    assert "\\u" not in text


def test_json_arrays_hold_each_record_once(spark, sf001, scratch):
    qs = records.build_questions(spark, sf001)
    K.write_json_arrays(qs, f"{scratch}/q", "question_id", max_records=10)
    back = K.read_json_arrays(spark, f"{scratch}/q", qs.schema)
    assert back.count() == qs.count() == back.select("question_id").distinct().count()
    assert rows(back, qs.columns) == rows(qs, qs.columns)


def test_bulk_pairs(spark, sf001, scratch):
    got = sinks.write_search_bulk(spark, sf001, out_dir=scratch)
    assert got.count() == got.select("index", "id").distinct().count() > 0


def answers_page(response_id, minute, *answers):
    """A made-up API page of (id, content, votes)."""
    data = [{"id": i, "url": f"https://qa.example.com/answers/{i}", "question": {"id": 1}, "content": c, "voteup_count": v} for i, c, v in answers]
    return (response_id, "https://qa.example.com/api/answers", None, "answers", 200, json.dumps({"data": data}), dt.datetime(2024, 1, 1, 0, minute))


def test_exported_rows_are_inserted_or_updated(spark, scratch):
    """A second export over other captures keeps earlier rows and refreshes those it meets again."""
    first = write_tables(spark, f"{scratch}/a", captures=[answers_page(1, 0, (7, "old", 1), (8, "stays", 2))])
    second = write_tables(spark, f"{scratch}/b", captures=[answers_page(2, 5, (7, None, 9), (9, "new", 3))])
    counts = [{r["table"]: r["rows"] for r in sinks.export_sql_rows(spark, d, out_dir=f"{scratch}/out").collect()} for d in (first, second)]
    assert counts == [{"jobbole": 0, "question": 0, "answer": 2, "lagou_job": 0}, {"jobbole": 0, "question": 0, "answer": 3, "lagou_job": 0}]
    stored = spark.read.parquet(f"{scratch}/out/answer/export=1")
    assert rows(stored.selectExpr("answer_id", "coalesce(content, '-') content", "voteup_count", "minute(crawl_time) m"),
                ["answer_id", "content", "voteup_count", "m"]) == [(7, "-", 9, 0), (8, "stays", 2, 0), (9, "new", 3, 5)]


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_collections_refuse_stored_keys(spark, scratch, fmt):
    """Even an earlier version does not replace a document that a former run stored."""
    first = write_tables(spark, f"{scratch}/a", captures=[answers_page(1, 5, (7, "first", 1))])
    second = write_tables(spark, f"{scratch}/b", captures=[answers_page(2, 0, (7, "late", 9), (9, "new", 3))])
    merges.write_collections(spark, first, f"{scratch}/out", fmt)
    got = merges.write_collections(spark, second, f"{scratch}/out", fmt)
    assert rows(got, ["kind", "doc_id", "response_id"]) == [("answers", "7", 1), ("answers", "9", 2)]
