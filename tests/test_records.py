"""Record jobs end to end on small made-up captures, odd rows included."""

import datetime as dt

from made_up_tables import write_tables

from crawlkit.plans import crawl, merges, records, reports

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up pages shaped like the crawled sites.
ARTICLE = """<div class="entry-header"><h1>Spark &amp; SQL</h1></div>
<p class="entry-meta-hide-on-mobile"> 2017/05/12 · <a>IT</a><a> 2 评论 </a><a>Spark</a></p>
<div class="entry"><p>A &amp; <b>B</b></p></div>
<span class="vote-post-up"><h10>3</h10></span><span class="bookmark-btn"> 收藏</span>
<a href="#article-comment"><span> 2 评论</span></a>"""
LISTING = """<div id="archive"><div class="post floated-thumb"><div class="post-thumb">
<a href="/1/"><img src="/a.png"></a><a href="/2/"></a></div></div>
<a class="next page-numbers" href="page/2/">next</a></div>"""
JOB = """<div class="job-name"><span>Data Engineer</span></div>
<dd class="job_request"><p><span class="salary">15k-25k</span><span>/北京 /</span><span>3-5年 /</span><span>本科 /</span><span>全职</span></p>
<p class="publish_time">09:30</p></dd><dd class="job-advantage"><p>Remote</p></dd>
<dd class="job_bt"><div><p>Build</p>
<p>tables</p></div></dd>
<div class="work_addr"><a>北京</a> -
 海淀区
 <a>查看地图</a></div>
<dl id="job_company"><dt><a href="/gongsi/9.html"><img alt=" Acme "></a></dt></dl>"""
ANSWERS = ('{"data": [{"id": 7, "url": "https://qa.example.com/answers/7", "question": {"id": 42}, "author": {}, '
           '"voteup_count": 5, "comment_count": 1, "created_time": 1500000000, "updated_time": 1500000060}], '
           '"paging": {"is_end": false, "next": "https://qa.example.com/answers?offset=20"}}')
PROFILE = '{"url_token": "u1", "name": "User", "follower_count": 2, "locations": [{"name": "X"}], "extra": 1}'
FOLLOWERS = '{"data": [{"url_token": "u2"}, {}, {"url_token": "u3"}], "paging": {"is_end": true, "next": "unused"}}'


def cap(rid, url, route, body, status=200, minutes=0, request_url=None):
    return (rid, url, request_url, route, status, body, T0 + dt.timedelta(minutes=minutes))


def tables(spark, scratch):
    caps = [
        cap(1, "https://blog.example.com/1/", "article", ARTICLE),
        cap(1, "https://blog.example.com/1/", "article", ARTICLE),  # an ingested copy
        cap(2, "https://blog.example.com/all/", "listing", LISTING, minutes=-5),
        cap(3, "https://work.example.com/jobs/77.html", "job", JOB),
        cap(4, "https://qa.example.com/api/answers", "answers", ANSWERS),
        cap(5, "https://qa.example.com/api/answers", "answers", "{bad"),
        cap(6, "https://qa.example.com/api/v4/members/u1", "profile", PROFILE),
        cap(7, "https://qa.example.com/api/v4/members/u1/followers", "followers", FOLLOWERS),
        cap(8, "https://blog.example.com/9/", "article", None, status=None),
        cap(9, "https://blog.example.com/404", None, "", status=404),
        cap(10, "https://blog.example.com/1/", "article", "<div class=\"entry-header\"><h1>Old", minutes=-60),
    ]
    return write_tables(spark, scratch, captures=caps)


def test_article_latest_version_with_listing_thumbnail(spark, scratch):
    d = tables(spark, scratch)
    rows = records.build_articles(spark, d).collect()
    assert len(rows) == 1
    a = rows[0].asDict()
    assert a["url_object_id"] == "4f90890821dffe83128c61bcb4fe5f50"
    assert (a["title"], a["created_time"], a["voteup_count"], a["fav_count"], a["comments_count"]) == (
        "Spark & SQL", dt.date(2017, 5, 12), 3, 0, 2)
    assert a["tags"] == "IT,,Spark" and a["content"] == "A &amp; B"
    assert a["front_image_url"] == ["https://blog.example.com/a.png"]


def test_job_fields(spark, scratch):
    j = records.build_jobs(spark, tables(spark, scratch)).first().asDict()
    assert (j["job_id"], j["job_city"], j["job_desc"], j["job_addr"], j["company_name"], j["company_url"]) == (
        77, "北京 ", "Buildtables", "北京 -海淀区", "Acme", "/gongsi/9.html")


def test_json_records_and_rejects(spark, scratch):
    d = tables(spark, scratch)
    ans = records.build_answers(spark, d).collect()
    assert [(r.answer_id, r.question_id, r.author_id, r.content) for r in ans] == [(7, 42, None, None)]
    u = records.build_users(spark, d).first().asDict()
    assert u["headline"] == "" and u["answer_count"] is None and u["locations"] == '[{"name":"X"}]'
    edges = sorted(tuple(r) for r in crawl.build_follow_graph(spark, d).collect())
    assert edges == [("u2", "u1"), ("u3", "u1")]
    nxt = crawl.next_page_json(spark, d).collect()
    assert [r.next_url for r in nxt] == ["https://qa.example.com/answers?offset=20"]
    rej = {(r.route, r.reason): r.n for r in reports.rejects_report(spark, d).collect()}
    assert rej == {("answers", "unparseable"): 1, ("article", "bad_status"): 1, (None, "no_route"): 1}


def test_listing_entries_and_next_page(spark, scratch):
    d = tables(spark, scratch)
    e = sorted(tuple(r) for r in crawl.extract_listing_entries(spark, d).collect())
    assert e == [(2, 0, "https://blog.example.com/1/", "https://blog.example.com/a.png"),
                 (2, 1, "https://blog.example.com/2/", "")]
    assert [r.next_url for r in crawl.next_page_html(spark, d).collect()] == ["https://blog.example.com/all/page/2/"]


def test_ingest_partitions_ids(spark, scratch):
    d = tables(spark, scratch)
    clean = {r.response_id for r in reports.ingest_captures(spark, d).collect()}
    assert clean == {1, 2, 3, 4, 5, 6, 7, 10}
    keep = merges.keep_latest_by_url(spark, d)
    one = keep.filter("url = 'https://blog.example.com/1/'").first()
    assert (one.response_id, one.versions) == (1, 2)


def test_ingest_rejects_carry_no_bodies_through_a_shuffle(spark, scratch, monkeypatch):
    plans = []
    write = reports.Run.write
    monkeypatch.setattr(reports.Run, "write", lambda self, df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(self, df, name))
    reports.ingest_captures(spark, tables(spark, scratch))
    exchanges = [line for plan in plans for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges
    for plan in plans:
        above_scan = plan.split("Exchange hashpartitioning")[0]
        assert "body" not in above_scan


def test_bad_answer_pages_go_to_rejects(spark, scratch):
    """Made-up API pages without a list of answers."""
    url = "https://qa.example.com/api/answers"
    bodies = ['{"data": []}', '{"data": {"id": 1}}', '{"paging": {}}', '{"data": "["}', "[1]", '{"data": null}']
    d = write_tables(spark, scratch, captures=[cap(i, url, "answers", body) for i, body in enumerate(bodies)])
    records.build_answers(spark, d, out_dir=f"{scratch}/out")
    assert {r.response_id for r in spark.read.parquet(f"{scratch}/out/rejects").collect()} == {1, 2, 3, 4, 5}


def test_jobs_prune_to_their_route_on_the_clean_table(spark, scratch, capsys):
    from crawlkit.sources.tables import usable_pages

    clean = f"{scratch}/clean"
    reports.ingest_captures(spark, tables(spark, scratch), out_dir=clean)
    pages = usable_pages(spark, clean, ("article",))
    capsys.readouterr()
    pages.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(route" in plan and "= article)" in plan
    assert {r.response_id for r in pages.collect()} <= {1, 2, 3, 4, 5, 6, 7, 10}
    assert pages.count() > 0


def test_failed_url_stats_with_and_without_failures(spark, scratch):
    d = tables(spark, scratch)
    row = reports.failed_url_stats(spark, d).collect()
    assert [tuple(r) for r in row] == [(1, "https://blog.example.com/404")]
    none = write_tables(spark, f"{scratch}/none", captures=[cap(1, "https://blog.example.com/1/", "article", ARTICLE)])
    assert [tuple(r) for r in reports.failed_url_stats(spark, none).collect()] == [(0, None)]
    # A URL failing many times, with copies, next to others: counted by capture, listed once, sorted.
    many = [cap(i, "https://x.example.com/b", None, "", status=404) for i in range(1, 40)]
    many += [cap(1, "https://x.example.com/b", None, "", status=404),
             cap(50, "https://x.example.com/a", None, "", status=404)]
    d2 = write_tables(spark, f"{scratch}/many", captures=many)
    assert [tuple(r) for r in reports.failed_url_stats(spark, d2).collect()] == \
        [(40, "https://x.example.com/a,https://x.example.com/b")]


def test_frontiers_from_made_up_pages(spark, scratch):
    """Requests that follow from a listing page, an answer page and links to a question, written out by hand."""
    ask = "https://ask.example.org"
    page = f'<a href="/question/5/log?sort=new">q</a><a href="{ask}/about#top">a</a><a href="http://ask.example.org/plain">p</a><a href="https://other.example.net/x">o</a>'
    d = write_tables(
        spark, scratch,
        captures=[cap(2, "https://blog.example.com/all/", "listing", LISTING), cap(4, "https://qa.example.com/api/answers", "answers", ANSWERS),
                  cap(11, f"{ask}/explore", "page", page), cap(11, f"{ask}/explore", "page", page)],
        start_urls=[("https://blog.example.com/all/", "listing", False), (f"{ask}/login", "page", True), (f"{ask}/old", "page", False)],
        seen_requests=[(f"{ask}/old#part", T0), ("https://blog.example.com/2/", None)],
        allowed_domains=[("blog", "example.com"), ("qa", "ask.example.org")])
    union = sorted((r.source_response_id, r.route, r.url) for r in crawl.union_frontier(spark, d).collect())
    assert union == [
        (2, "article", "https://blog.example.com/1/"), (2, "article", "https://blog.example.com/2/"),
        (2, "listing", "https://blog.example.com/all/page/2/"), (4, "answers", "https://qa.example.com/answers?offset=20"),
        (11, "page", f"{ask}/about#top"), (11, "page", "https://other.example.net/x"), (11, "question", f"{ask}/question/5")]
    frontier = sorted((r.url, r.route, r.dont_filter) for r in crawl.next_frontier(spark, d).collect())
    assert frontier == [
        (f"{ask}/about", "page", False), (f"{ask}/login", "page", True), (f"{ask}/question/5", "question", False),
        ("https://blog.example.com/1/", "article", False), ("https://blog.example.com/all/", "listing", False),
        ("https://blog.example.com/all/page/2/", "listing", False)]


def test_article_upsert_keeps_first_values_and_refreshes_content(spark, scratch):
    later = ARTICLE.replace("Spark &amp; SQL", "Renamed").replace("A &amp;amp; B", "C")
    d = write_tables(spark, scratch, captures=[
        cap(1, "https://blog.example.com/1/", "article", ARTICLE), cap(2, "https://blog.example.com/all/", "listing", LISTING),
        cap(3, "https://blog.example.com/1/", "article", later, minutes=9)])
    row = merges.upsert_articles(spark, d).collect()
    last = records.build_articles(spark, d).first()
    assert [(r.title, r.front_image_url, r.content) for r in row] == [("Spark & SQL", "https://blog.example.com/a.png", last.content)]


def test_frontier_routes_links_of_all_pages(spark, scratch):
    """Ordinary links on blog pages are followed, and the earliest capture of a link decides on its route."""
    blog, ask = "https://blog.example.com", "https://ask.example.org"
    d = write_tables(
        spark, scratch,
        captures=[cap(1, f"{blog}/1/", "article", f'<a href="/tag/x">t</a><a href="{blog}/go?to={ask}/question/5">g</a><a href="{ask}/question/6/log">q</a>'),
                  cap(2, f"{blog}/all/", "listing", LISTING), cap(3, f"{blog}/early", "page", f'<a href="{blog}/2/">early</a>', minutes=-5)],
        start_urls=[], seen_requests=[], allowed_domains=[("blog", "example.com"), ("qa", "ask.example.org")])
    frontier = {r.url: r.route for r in crawl.next_frontier(spark, d).collect()}
    assert frontier == {f"{blog}/tag/x": "page", f"{blog}/go?to={ask}/question/5": "page", f"{ask}/question/6": "question", f"{blog}/1/": "article",
                        f"{blog}/2/": "page", f"{blog}/all/page/2/": "listing"}


def test_pages_reached_from_any_capture(spark, scratch):
    ask = "https://ask.example.org"
    d = write_tables(
        spark, scratch,
        captures=[cap(1, f"{ask}/api/answers", "answers", f"<p><a href='{ask}/topic/1'>t</a></p>"),
                  cap(2, f"{ask}/topic/1", None, f'<a href="{ask}/x{ask}/question/7/a">x</a><a href="{ask}/question/8/a">y</a>')],
        start_urls=[(f"{ask}/api/answers", "answers", False)], allowed_domains=[("qa", "ask.example.org")])
    assert {r.url: r.depth for r in crawl.reachable_pages(spark, d).collect()} == {
        f"{ask}/api/answers": 0, f"{ask}/topic/1": 1, f"{ask}/x{ask}/question/7/a": 2, f"{ask}/question/8": 2}


def test_the_first_rule_routes_a_job_link(spark):
    rows = [(1, i, u) for i, u in enumerate(["/jobs/5.html?from=/gongsi/1", "/gongsi/2?next=/zhaopin/a", "/jobs/6.html", "/topic/3/jobs/7.html", "/other"])]
    from crawlkit.operators.links import route_by_rules

    got = {r.pos: r.route for r in route_by_rules(spark.createDataFrame(rows, "response_id long, pos int, url string")).collect()}
    assert got == {0: "company", 1: "listing", 2: "job", 3: "listing"}
