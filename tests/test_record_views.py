"""Queries that reshape the record tables, restated in plain Python over those tables."""

import duckdb
import pytest

from crawlkit.plans import documents, merges, records, reports


@pytest.fixture(scope="module")
def articles(spark, data_root):
    return records.build_articles(spark, f"{data_root}/sf0.01", write_tables=False).collect()


def test_asset_paths(spark, sf001, articles):
    want = {(a.url_object_id, u, f"images/article/{a.url_object_id}.{u.rpartition('.')[2]}" if "." in u else f"images/{a.url_object_id}.jpg")
            for a in articles for u in a.front_image_url or []}
    got = reports.asset_paths(spark, sf001).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_image_paths_come_from_the_last_successful_store(spark, sf001, articles):
    stored = dict(duckdb.connect().sql(f"SELECT url, path FROM '{sf001}/asset_results.parquet' WHERE ok AND path IS NOT NULL ORDER BY stored_at, path").fetchall())
    want = {(a.url_object_id, stored.get(a.front_image_url[-1]) if a.front_image_url else None) for a in articles}
    assert {tuple(r) for r in reports.attach_image_paths(spark, sf001).collect()} == want
    assert any(path for _, path in want)


def test_job_upsert_keeps_all_but_the_description(spark, sf001):
    versions = sorted(records.job_versions(spark, sf001).where("job_id is not null").collect(), key=lambda r: (r.fetched_at, r.response_id))
    first, last = {}, {}
    for r in versions:
        first.setdefault(r.job_id, r)
        last[r.job_id] = r.job_desc
    want = {(k, r.url, r.title, r.salary, r.job_city, r.company_name, r.crawl_time, last[k]) for k, r in first.items()}
    assert {tuple(r) for r in merges.upsert_jobs(spark, sf001).collect()} == want


def test_later_fields_drop_the_terms_of_earlier_ones(spark, sf001):
    plain = {(r["index"], r.id): r.suggests for r in documents.build_search_docs(spark, sf001).select("index", "id", "suggests").collect()}
    want = {}
    for key, suggests in plain.items():
        used, want[key] = set(), []
        for s in suggests:
            if terms := [t for t in s.input if t not in used]:
                want[key].append((terms, s.weight))
            used |= set(s.input)
    got = {(r["index"], r.id): [(s.input, s.weight) for s in r.suggests] for r in documents.token_difference(spark, sf001).collect()}
    assert got == want and any(len(x) < len(plain[k]) or x[-1][0] != plain[k][-1].input for k, x in want.items() if x)
