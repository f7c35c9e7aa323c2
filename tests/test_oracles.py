"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from crawlkit.plans import crawl, endpoints, merges, records, reports
from crawlkit.streaming import jobs as streams

CASES = {
    "url_id": (reports.url_id, reports.URL_ID_SQL),
    "crawl_status_by_route_day": (reports.crawl_status_by_route_day, reports.CRAWL_STATUS_BY_ROUTE_DAY_SQL),
    "failed_url_stats": (reports.failed_url_stats, reports.FAILED_URL_STATS_SQL),
    "rejects_report": (reports.rejects_report, reports.REJECTS_REPORT_SQL),
    "ingest_captures": (reports.ingest_captures, reports.INGEST_CAPTURES_SQL),
    "scan_collection": (reports.scan_collection, reports.INGEST_CAPTURES_SQL),
    "keep_first_by_key": (merges.keep_first_by_url, merges.KEEP_FIRST_BY_URL_SQL),
    "keep_latest_by_key": (merges.keep_latest_by_url, merges.KEEP_LATEST_BY_URL_SQL),
    "seed_frontier": (crawl.seed_frontier, crawl.SEED_FRONTIER_SQL),
    "dedup_requests": (crawl.dedup_requests, crawl.DEDUP_REQUESTS_SQL),
    "unseen_requests": (crawl.unseen_requests, crawl.UNSEEN_REQUESTS_SQL),
    "build_answers": (records.build_answers, records.BUILD_ANSWERS_SQL),
    "build_users": (records.build_users, records.BUILD_USERS_SQL),
    "write_collections": (merges.write_collections, merges.WRITE_COLLECTIONS_SQL),
    "expand_api_requests": (crawl.expand_api_requests, crawl.EXPAND_API_REQUESTS_SQL),
    "stream_dedup_urls": (streams.stream_dedup_urls, streams.STREAM_DEDUP_URLS_SQL),
    "upsert_answers": (merges.upsert_answers, merges.UPSERT_ANSWERS_SQL),
    "format_times": (reports.format_times, reports.FORMAT_TIMES_SQL),
    "build_follow_graph": (crawl.build_follow_graph, crawl.FOLLOW_EDGES_SQL),
    "follow_degrees": (crawl.follow_degrees, crawl.FOLLOW_DEGREES_SQL),
    "next_page_json": (crawl.next_page_json, crawl.NEXT_PAGE_JSON_SQL),
    "endpoint_health_summary": (endpoints.endpoint_health_summary, endpoints.ENDPOINT_HEALTH_SUMMARY_SQL),
    "page_range_seeds": (endpoints.page_range_seeds, endpoints.PAGE_RANGE_SEEDS_SQL),
    "answer_stats_by_question": (reports.answer_stats_by_question, reports.ANSWER_STATS_BY_QUESTION_SQL),
}
TABLES = ("captures", "seen_requests", "start_urls", "endpoint_checks")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01"])
def test_query_matches_sql(spark, data_root, name, sf):
    d = f"{data_root}/{sf}"
    fn, sql = CASES[name]
    df = fn(spark, d)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    want = sorted((tuple(norm(v) for v in r) for r in con.sql(
        f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()), key=key)
    assert cols == df.columns
    assert got == want


def test_odd_tables(spark, data_root):
    d = f"{data_root}/odd"
    for name in ("crawl_status_by_route_day", "rejects_report", "keep_latest_by_key", "dedup_requests",
                 "answer_stats_by_question", "unseen_requests", "failed_url_stats", "build_answers",
                 "build_users", "upsert_answers", "write_collections", "expand_api_requests",
                 "stream_dedup_urls", "format_times", "build_follow_graph", "follow_degrees", "next_page_json"):
        fn, sql = CASES[name]
        got = sorted((tuple(norm(v) for v in r) for r in fn(spark, d).collect()), key=key)
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
        want = sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=key)
        assert got == want, name
