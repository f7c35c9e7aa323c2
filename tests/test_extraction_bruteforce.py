"""Record extraction against a brute-force reading of the captured pages.

The pages of each route share one fixed layout, so plain regular expressions
over complete pages (those ending in ``</html>``) restate every field rule
without an HTML parser.  The Spark extraction must agree with them on every
complete page of the sf0.01 tables and of the small odd tables (nulls,
repeats, repeated keys), field by field.
"""

import datetime as dt
import html
import re

import duckdb
import pytest

from crawlkit.operators import records as R
from crawlkit.sources.tables import usable_pages

TAG = re.compile(r"</?[^ >/][^>]*>")
DATE = re.compile(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}")
VOID = {"img", "br", "hr", "input", "meta", "link"}


def first_int(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+", text.split("\n", 1)[0])
    return int(m.group(0)) if m else 0


def strip_tags(s):
    return None if s is None else TAG.sub("", s)


def one(pattern, body, flags=0):
    m = re.search(pattern, body, flags)
    return None if m is None else m.group(1)


def text_nodes(fragment):
    """Direct text nodes of an element's inner HTML (depth 0), decoded, empty ones skipped."""
    out, depth = [], 0
    for part in re.split(r"(<[^>]+>)", fragment):
        if part.startswith("</"):
            depth -= 1
        elif part.startswith("<"):
            name = re.match(r"<([a-zA-Z0-9]+)", part).group(1).lower()
            if name not in VOID and not part.endswith("/>"):
                depth += 1
        elif part and depth == 0:
            out.append(html.unescape(part))
    return out


def nonempty(v):
    return v if v else None


def article(body, fetched_day):
    meta = one(r'<p class="entry-meta-hide-on-mobile">(.*?)</p>', body, re.S)
    meta_text = None if meta is None else "".join(text_nodes(meta))
    tags = [html.unescape(t) for t in re.findall(r"<a[^>]*>(.*?)</a>", meta or "", re.S)]
    tags = ["" if "评论" in t else t for t in tags]
    date = DATE.search(meta_text or "")
    created = fetched_day
    if date:
        try:
            created = dt.datetime.strptime(date.group(0), "%Y/%m/%d").date()
        except ValueError:
            created = fetched_day
    content = one(r'(<div class="entry">.*?</div>)', body, re.S)
    title = one(r'<div class="entry-header"><h1>(.*?)</h1>', body, re.S)
    return {
        "title": nonempty(html.unescape(title) if title is not None else None),
        "created_time": created,
        "voteup_count": first_int(nonempty_text(one(r'<span class="vote-post-up"><h10>(.*?)</h10>', body, re.S))),
        "comments_count": first_int(nonempty_text(
            one(r'<a href="#article-comment"><span>(.*?)</span>', body, re.S))),
        "fav_count": first_int(nonempty_text(one(r'<span class="bookmark-btn">(.*?)</span>', body, re.S))),
        "tags": ",".join(tags) if tags else None,
        "content": strip_tags(content),
    }


def nonempty_text(s):
    return None if s is None else html.unescape(s)


def board_counts(values):
    vals = [v.strip() for v in values if v.strip()]
    first = int(vals[0]) if vals else None
    second = int(vals[1]) if len(vals) == 2 else 0
    return first, second


def question(body):
    if "QuestionHeader-title" in body:
        title = one(r'<h1 class="QuestionHeader-title">(.*?)</h1>', body, re.S)
        content = one(r'(<div class="QuestionHeader-detail">.*?</div>)', body, re.S)
        answers = one(r'<h4 class="List-headerText"><span>(.*?)</span>', body, re.S)
        comments = one(r'<div class="QuestionHeader-actions"><button>(.*?)</button>', body, re.S)
        board = [html.unescape(v) for v in re.findall(r'<div class="NumberBoard-value">(.*?)</div>', body, re.S)]
        block = one(r'<div class="Popover">((?:<div>.*?</div>)*)</div>', body, re.S) or ""
        topics = [html.unescape(t) for t in re.findall(r"<div>(.*?)</div>", block, re.S)]
    else:
        title = one(r'<div id="zh-question-title"><h2>(?:<a[^>]*>|<span>)(.*?)</(?:a|span)>', body, re.S)
        content = one(r'(<div id="zh-question-detail">.*?</div>)', body, re.S)
        answers = one(r'<h3 id="zh-question-answer-num">(.*?)</h3>', body, re.S)
        comments = one(r'<div id="zh-question-meta-wrap"><a name="addcomment">(.*?)</a>', body, re.S)
        board = [html.unescape(v) for v in re.findall(
            r'<div class="zh-question-followers-sidebar"><div><a><strong>(.*?)</strong>', body, re.S)]
        block = one(r'<div class="zm-tag-editor-labels">(.*?)</div>', body, re.S) or ""
        topics = [html.unescape(t) for t in re.findall(r"<a[^>]*>(.*?)</a>", block, re.S)]
    watch, click = board_counts(board)
    return {
        "title": nonempty(html.unescape(title) if title is not None else None),
        "content": strip_tags(content),
        "answers_count": first_int(nonempty_text(answers)),
        "comments_count": first_int(nonempty_text(comments)),
        "watch_user_count": watch,
        "click_count": click,
        "topics": ",".join(topics) if topics else None,
    }


def job(body):
    req = one(r'<dd class="job_request"><p>(.*?)</p>', body, re.S) or ""
    spans = [html.unescape(s) for s in re.findall(r"<span[^>]*>(.*?)</span>", req, re.S)]
    desc = one(r'<dd class="job_bt">.*?(<div>.*?</div>)', body, re.S)
    addr = one(r'(<div class="work_addr">.*?</div>)', body, re.S)
    alt = one(r'<dl id="job_company"><dt><a href="[^"]*"><img alt="(.*?)"', body, re.S)
    lines = [ln.strip() for ln in strip_tags(addr).split("\n")] if addr is not None else None
    return {
        "title": nonempty(nonempty_text(one(r'<div class="job-name"><span>(.*?)</span>', body, re.S))),
        "salary": nonempty(nonempty_text(one(r'<span class="salary">(.*?)</span>', body, re.S))),
        "job_city": spans[1].replace("/", "") if len(spans) > 1 else None,
        "work_years": spans[2].replace("/", "") if len(spans) > 2 else None,
        "degree_need": spans[3].replace("/", "") if len(spans) > 3 else None,
        "job_type": spans[4] if len(spans) > 4 else None,
        "publish_time": nonempty(nonempty_text(one(r'<p class="publish_time">(.*?)</p>', body, re.S))),
        "job_desc": None if desc is None else strip_tags(desc.replace("\n", "").strip()),
        "job_addr": None if lines is None else "".join(ln for ln in lines if ln != "查看地图"),
        "company_name": None if alt is None else html.unescape(alt).replace("\n", "").strip(),
        "company_url": nonempty_text(one(r'<dl id="job_company"><dt><a href="([^"]*)"', body, re.S)),
    }


def endpoints(body):
    rows = re.findall(r"<tr[^>]*>(.*?)</tr>", body, re.S)[1:]
    out = []
    for pos, row in enumerate(rows, start=1):
        nodes = []
        for cell in re.findall(r"<td[^>]*>(.*?)</td>", row, re.S):
            nodes.extend(text_nodes(cell))
        title = one(r'class="bar" title="([^"]*)"', row)
        speed = None
        if title is not None:
            try:
                speed = float(html.unescape(title).split("秒", 1)[0])
            except ValueError:
                speed = None
        out.append((pos, nodes[0] if len(nodes) > 0 else None, nodes[1] if len(nodes) > 1 else None,
                    nodes[5] if len(nodes) > 5 else None, speed))
    return out


def complete_pages(data_dir, route):
    return duckdb.sql(f"""
        SELECT DISTINCT response_id, body, CAST(timezone('UTC', fetched_at) AS DATE) AS day
        FROM read_parquet('{data_dir}/captures.parquet')
        WHERE route = '{route}' AND status BETWEEN 200 AND 299 AND body IS NOT NULL
          AND rtrim(body) LIKE '%</html>'""").fetchall()


def spark_rows(spark, data_dir, route, fn, cols):
    df = fn(usable_pages(spark, data_dir, (route,)))
    return {r["response_id"]: r.asDict() for r in df.select("response_id", *cols).collect()}


def compare(expected, got, cols):
    bad = []
    for rid, want in expected.items():
        row = got.get(rid)
        assert row is not None, rid
        for c in cols:
            w, g = want[c], row[c]
            if isinstance(w, float) and g is not None:
                ok = abs(w - g) < 1e-9
            else:
                ok = w == g
            if not ok:
                bad.append((rid, c, w, g))
    assert not bad, bad[:5]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return f"{data_root}/{request.param}"


def test_articles_equal_brute_force(spark, sf):
    pages = complete_pages(sf, "article")
    assert len(pages) > 5
    expected = {rid: article(body, day) for rid, body, day in pages}
    cols = list(next(iter(expected.values())))
    compare(expected, spark_rows(spark, sf, "article", R.article_records, cols), cols)


def test_questions_equal_brute_force(spark, sf):
    pages = complete_pages(sf, "question")
    assert len(pages) > 5
    expected = {rid: question(body) for rid, body, _ in pages}
    cols = list(next(iter(expected.values())))
    compare(expected, spark_rows(spark, sf, "question", R.question_records, cols), cols)


def test_jobs_equal_brute_force(spark, sf):
    pages = complete_pages(sf, "job")
    assert len(pages) > 5
    expected = {rid: job(body) for rid, body, _ in pages}
    cols = list(next(iter(expected.values())))
    compare(expected, spark_rows(spark, sf, "job", R.job_records, cols), cols)


def test_endpoints_equal_brute_force(spark, sf):
    pages = complete_pages(sf, "proxy_list")
    assert len(pages) > 5
    want = sorted((rid, *row) for rid, body, _ in pages for row in endpoints(body))
    ids = {rid for rid, _, _ in pages}
    df = R.endpoint_records(usable_pages(spark, sf, ("proxy_list",))).dropDuplicates(["response_id", "row_pos"])
    got = sorted(tuple(r) for r in df.select("response_id", "row_pos", "ip", "port", "proxy_type", "speed").collect()
                 if r["response_id"] in ids)
    assert got == want


ANCHOR = re.compile(r"<a\b([^>]*)>", re.I)
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|\bhref\b""", re.I)


def page_links(url, body):
    """Every anchor with an href outside scripts and comments, resolved against the page URL."""
    from urllib.parse import urljoin

    text = re.sub(r"<!--.*?-->", "", body, flags=re.S)
    text = re.sub(r"<(script|style)\b[^>]*>.*?</\1\s*>", "", text, flags=re.S | re.I)
    out = []
    for attrs in ANCHOR.findall(text):
        m = HREF.search(attrs)
        if m is None:
            continue
        raw = next((g for g in m.groups() if g is not None), "")
        out.append(urljoin(url, html.unescape(raw)))
    return out


def test_link_graph_equals_brute_force(spark, sf):
    from crawlkit.plans import crawl

    pages = duckdb.sql(f"""
        SELECT DISTINCT response_id, url, body FROM read_parquet('{sf}/captures.parquet')
        WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
          AND (route IS NULL OR route NOT IN ('answers', 'followers', 'profile'))
          AND rtrim(body) LIKE '%</html>'""").fetchall()
    assert len(pages) > 20
    want = sorted((rid, pos, u) for rid, url, body in pages for pos, u in enumerate(page_links(url, body)))
    ids = {rid for rid, _, _ in pages}
    got = sorted((r["response_id"], r["pos"], r["url"])
                 for r in crawl.build_link_graph(spark, sf).collect() if r["response_id"] in ids)
    assert got == want


def test_listing_entries_and_next_page_equal_brute_force(spark, sf):
    from urllib.parse import urljoin

    from crawlkit.plans import crawl

    pages = duckdb.sql(f"""
        SELECT DISTINCT response_id, url, body FROM read_parquet('{sf}/captures.parquet')
        WHERE route = 'listing' AND status BETWEEN 200 AND 299 AND body IS NOT NULL
          AND rtrim(body) LIKE '%</html>'""").fetchall()
    assert len(pages) > 5
    entries, nexts = [], []
    for rid, url, body in pages:
        thumbs = re.findall(r'<div class="post floated-thumb"><div class="post-thumb">(<a [^>]*>.*?</a>)', body, re.S)
        for pos, a in enumerate(thumbs):
            href = html.unescape(one(r'<a [^>]*href="([^"]*)"', a))
            img = one(r'<img [^>]*src="([^"]*)"', a)
            img = "" if not img else urljoin(url, html.unescape(img))
            entries.append((rid, pos, urljoin(url, href), img))
        nxt = one(r'<a class="next page-numbers" href="([^"]*)"', body)
        if nxt:
            nexts.append((rid, urljoin(url, html.unescape(nxt))))
    ids = {rid for rid, _, _ in pages}
    got = sorted(tuple(r) for r in crawl.extract_listing_entries(spark, sf).collect() if r["response_id"] in ids)
    assert got == sorted(entries)
    got_next = sorted(tuple(r) for r in crawl.next_page_html(spark, sf).collect() if r["response_id"] in ids)
    assert got_next == sorted(nexts)


def test_rich_text_images_equal_brute_force(spark, sf):
    from crawlkit.plans import crawl

    pages = complete_pages(sf, "question")
    want = []
    for rid, body, _ in pages:
        block = one(r'<div class="CopyrightRichText-richText">(.*?)</div>', body, re.S) or ""
        for pos, tag in enumerate(re.findall(r"<img\b[^>]*>", block)):
            src = one(r'data-original="([^"]*)"', tag)
            want.append((rid, pos, None if src is None else html.unescape(src)))
    assert want
    ids = {rid for rid, _, _ in pages}
    got = sorted((tuple(r) for r in crawl.extract_image_urls(spark, sf).collect() if r["response_id"] in ids),
                 key=lambda t: (t[0], t[1]))
    assert got == sorted(want, key=lambda t: (t[0], t[1]))


def test_reachable_pages_equal_a_walk_over_regex_links(spark, sf):
    from collections import deque

    from crawlkit.plans import crawl

    def canonical(url):
        nf = url.split("#", 1)[0]
        if "?" not in nf:
            return nf
        base, query = nf.split("?", 1)

        def by_name_then_value(p):
            name = p.split("=", 1)[0]
            return name, p[len(name):], p

        return base + "?" + "&".join(sorted(query.split("&"), key=by_name_then_value))

    def host(url):
        m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", url)
        return m.group(1).lower() if m else None

    domains = [d.lower() for (d,) in duckdb.sql(f"SELECT domain FROM read_parquet('{sf}/allowed_domains.parquet')")
               .fetchall()]
    question = re.compile(r"^(.*ask.example.org/question/([0-9]+))(/|$)")
    pages = duckdb.sql(f"""
        SELECT DISTINCT response_id, url, body FROM read_parquet('{sf}/captures.parquet')
        WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
          AND (route IS NULL OR route NOT IN ('answers', 'followers', 'profile'))""").fetchall()
    adj = {}
    for _, url, body in pages:
        for link in page_links(url, body):
            h = host(link)
            if not link.startswith("https") or h is None or not any(h == d or h.endswith("." + d) for d in domains):
                continue
            m = question.match(link)
            adj.setdefault(canonical(url), set()).add(canonical(m.group(1) if m else link))
    starts = [canonical(u) for (u,) in duckdb.sql(f"SELECT url FROM read_parquet('{sf}/start_urls.parquet')")
              .fetchall()]
    want = {s: 0 for s in starts}
    todo = deque(want)
    while todo:
        a = todo.popleft()
        for b in adj.get(a, ()):
            if b not in want:
                want[b] = want[a] + 1
                todo.append(b)
    got = {r.url: r.depth for r in crawl.reachable_pages(spark, sf).collect()}
    assert len(want) > 100
    assert got == want


def test_link_reports_equal_brute_force(spark, sf):
    from crawlkit.plans import crawl

    pages = duckdb.sql(f"""
        SELECT DISTINCT response_id, url, body FROM read_parquet('{sf}/captures.parquet')
        WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
          AND (route IS NULL OR route NOT IN ('answers', 'followers', 'profile'))""").fetchall()
    links = [(url, link) for _, url, body in pages for link in page_links(url, body)]

    def canonical(url):
        nf = url.split("#", 1)[0]
        if "?" not in nf:
            return nf
        base, query = nf.split("?", 1)
        return base + "?" + "&".join(sorted(query.split("&"), key=lambda p: (p.split("=", 1)[0], p)))

    linking = {}
    for src, link in links:
        if link.startswith("https"):
            linking.setdefault(canonical(link), set()).add(src)
    ranked = sorted(((-len(v), k) for k, v in linking.items()))[:100]
    want = [(i + 1, k, -n) for i, (n, k) in enumerate(ranked)]
    got = [tuple(r) for r in crawl.top_linked_pages(spark, sf).orderBy("rank").collect()]
    assert got == want

    exact = {}
    for src, link in links:
        exact.setdefault(re.match(r"^[a-z]+://([^/?#:]+)", src).group(1).lower(), set()).add(link)
    est = {r.src_host: r.targets for r in crawl.approx_distinct_link_targets(spark, sf).collect()}
    assert set(est) == set(exact)
    for h, targets in exact.items():
        assert abs(est[h] - len(targets)) <= max(2, 0.06 * len(targets)), h


def test_link_filters_and_routes_equal_python_rules(spark, sf):
    from crawlkit.plans import crawl

    links = [tuple(r) for r in crawl.build_link_graph(spark, sf).collect()]  # (response_id, src_url, pos, url)
    domains = [d.lower() for (d,) in duckdb.sql(f"SELECT domain FROM read_parquet('{sf}/allowed_domains.parquet')")
               .fetchall()]

    def host(url):
        m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", url or "")
        return m.group(1).lower() if m else None

    https = sorted(t for t in links if t[3].startswith("https"))
    assert sorted(tuple(r) for r in crawl.filter_https(spark, sf).collect()) == https

    allowed = sorted((rid, pos, url) for rid, _, pos, url in links
                     if host(url) and any(host(url) == d or host(url).endswith("." + d) for d in domains))
    assert sorted(tuple(r) for r in crawl.filter_allowed_domains(spark, sf).collect()) == allowed

    q = re.compile(r"^(.*ask.example.org/question/([0-9]+))(/|$)")
    routed = []
    for rid, src, pos, url in https:
        if host(src) != "ask.example.org":
            continue
        m = q.match(url)
        routed.append((rid, pos, m.group(1), "question", int(m.group(2))) if m else (rid, pos, url, "page", None))
    assert sorted(tuple(r) for r in crawl.route_question_links(spark, sf).collect()) == sorted(routed)

    rules = [("job", r"/jobs/[0-9]+\.html"), ("company", r"/gongsi/"), ("listing", r"/zhaopin/|/topic/")]
    first = {}
    for rid, _, pos, url in links:
        if host(url) != "hire.example.org":
            continue
        route = next((name for name, pat in rules if re.search(pat, url)), None)
        if route and ((rid, url) not in first or pos < first[(rid, url)][1]):
            first[(rid, url)] = (route, pos)
    want = sorted((rid, url, route, pos) for (rid, url), (route, pos) in first.items())
    assert sorted(tuple(r) for r in crawl.route_by_rules(spark, sf).collect()) == want


def test_endpoint_order_and_picks_equal_python(spark, sf):
    from crawlkit.plans import endpoints as PE
    from crawlkit.plans.records import endpoint_rows

    rows = [tuple(r) for r in endpoint_rows(spark, sf).select("ip", "port", "proxy_type", "speed").collect()]
    assert rows

    def order(r):
        return (r[3] is not None, r[3] if r[3] is not None else 0.0, r[0] or "", r[1] or "")

    want = sorted(rows, key=order)
    got = [tuple(r) for r in PE.sort_by_latency(spark, sf).orderBy("rank").collect()]
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [order(g[1:]) for g in got] == [order(w) for w in want]
    assert sorted(g[1:] for g in got) == sorted(rows)
    top = [tuple(r) for r in PE.top_k_fastest(spark, sf).orderBy("rank").collect()]
    assert [(t[1], t[2], t[3]) for t in top] == [(g[1], g[2], g[4]) for g in got[:100]]
    pick = PE.pick_from_top_k(spark, sf).collect()
    assert len(pick) == 1 and pick[0].proxy in {f"http://{g[1]}:{g[2]}" for g in got[:10]}
    ip = rows[0][0]
    kept = sorted(tuple(r) for r in PE.delete_by_key(spark, sf, ip=ip).collect())
    assert kept == sorted(r for r in rows if r[0] != ip)
    sample = [tuple(r) for r in PE.sample_rows(spark, sf, n=5, seed=3).collect()]
    assert len(sample) == min(5, len(rows)) and all(sample.count(s) <= rows.count(s) for s in sample)
