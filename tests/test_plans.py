"""Physical plans: JSON, merge and cleaning jobs stay in the JVM; HTML jobs make one Python pass."""

import pytest

from crawlkit.operators import records as R
from crawlkit.plans import crawl, merges, records, reports
from crawlkit.sources.tables import usable_pages

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas")


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name,build", [
    ("answers", lambda s, d: R.answer_records(usable_pages(s, d, ("answers",)))),
    ("users", lambda s, d: R.user_records(usable_pages(s, d, ("profile",)))),
    ("follows", crawl.follow_edges),
    ("next_page_json", crawl.next_page_json),
    ("keep_latest", merges.keep_latest_by_url),
    ("crawl_status", reports.crawl_status_by_route_day),
    ("rejects", reports.rejects_report),
    ("dedup_requests", crawl.dedup_requests),
    ("unseen_requests", crawl.unseen_requests),
])
def test_json_merge_and_report_plans_hold_no_python(spark, sf001, capsys, name, build):
    plan = plan_text(build(spark, sf001), capsys)
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name,build", [
    ("questions", records.question_versions),
    ("articles", records.article_versions),
    ("jobs", records.job_versions),
    ("links", crawl.link_rows),
])
def test_html_jobs_parse_each_page_once(spark, sf001, capsys, name, build):
    plan = plan_text(build(spark, sf001), capsys)
    assert plan.count("MapInArrow") == 1, name
    assert "PushedFilters: [IsNotNull(status)" in plan
