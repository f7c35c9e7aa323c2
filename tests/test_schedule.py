"""Failing URLs, recrawl times and open API requests against plain Python."""

import datetime as dt
import json
import random
from collections import defaultdict

import duckdb
from made_up_tables import write_tables

from crawlkit.plans import schedule

DAY = dt.datetime(2024, 1, 1)


def walk(rows: list[tuple]) -> tuple[set, set]:
    """Results of both schedules by walking the captures (response_id, url, route, status, body, fetched_at) of each URL in order."""
    urls = defaultdict(list)
    for r in sorted(set(rows), key=lambda r: (r[5], r[0])):
        urls[r[1]].append(r)
    failing, due = set(), set()
    for url, captures in urls.items():
        failures, success, bodies, times = 0, None, [], []
        for _, _, _, status, body, at in captures:
            if status is not None and 200 <= status <= 299 and body is not None:
                failures, success = 0, at
                bodies.append(body)
                times.append(at)
            else:
                failures += 1
        if failures:
            failing.add((url, captures[-1][2], captures[-1][3], failures, success))
        else:
            changes = sum(a != b for a, b in zip(bodies, bodies[1:]))
            wait = (times[-1] - times[0]) // dt.timedelta(microseconds=1) // (1_000_000 * (changes + 1))
            due.add((url, captures[-1][2], len(bodies), changes, times[-1], wait, times[-1] + dt.timedelta(seconds=wait)))
    return failing, due


def check(spark, folder, rows):
    failing, due = walk(rows)
    assert {tuple(r) for r in schedule.failing_urls(spark, folder).collect()} == failing
    assert {tuple(r) for r in schedule.recrawl_schedule(spark, folder).collect()} == due


def test_schedules_of_the_given_captures(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.sql(f"SELECT response_id, url, route, status, body, fetched_at::timestamp FROM '{sf001}/captures.parquet'").fetchall()
    check(spark, sf001, rows)


def test_schedules_with_a_hot_url(spark, scratch):
    rng = random.Random(8)
    rows = [(i, rng.choice(["hot"] * 6 + ["a", "b", "c", "d"]), rng.choice(["page", None]), rng.choice([200, 200, 299, 404, None]),
             rng.choice(["x", "y", "", None]), DAY + dt.timedelta(seconds=rng.randint(0, 400))) for i in range(300)]
    captures = [(i, url, None, route, status, body, at) for i, url, route, status, body, at in rows]
    write_tables(spark, scratch, captures=captures + captures[:40])
    check(spark, scratch, rows)


def test_open_api_requests(spark, scratch):
    api = "https://ask.example.org/api/v4/"
    followers = json.dumps({"data": [{"url_token": "ann"}, {"url_token": None}, {"url_token": ""}, {"url_token": "Bob"}], "paging": {
        "is_end": False, "next": f"{api}members/zoe/followers?limit=5&offset=20"}})
    profile = json.dumps({"url_token": "zoe"})
    rows = [(1, f"{api}members/zoe/followers?offset=0", None, "followers", 200, followers, DAY),
            (2, f"{api}members/zoe?include=all", None, "profile", 200, profile, DAY),
            (3, f"{api}members/ann", None, "profile", 500, None, DAY),
            (4, f"{api}questions/7/answers?offset=x", None, "answers", 200, "{broken", DAY)]
    write_tables(spark, scratch, captures=rows + rows, seen_requests=[(f"{api}members/zoe/followees?limit=1#top", None)])
    got = {(r.path, r.page_offset, r.route) for r in schedule.next_api_frontier(spark, scratch).collect()}
    assert got == {(f"{api}members/zoe/followers", 20, "followers"), (f"{api}members/Bob", 0, "profile")}


def test_images_to_download(spark, scratch):
    page = lambda *images: '<div id="archive"><div class="floated-thumb">' + "".join(
        f'<div class="post-thumb"><a href="/p/{i}"><img src="{x}"></a></div>' for i, x in enumerate(images)) + "</div></div>"
    answer = lambda *images: '<div class="CopyrightRichText-richText">' + "".join(f'<img data-original="{x}">' for x in images) + "<img></div>"
    blog, ask = "https://blog.example.org/all/", "https://ask.example.org/question/1"
    captures = [(1, blog, None, "listing", 200, page("/a.jpg", "", "data:image/png;base64,xx", "/stored.jpg"), DAY),
                (2, f"{blog}2", None, "listing", 200, page("/a.jpg", "/a.jpg", "/once.jpg"), DAY),
                (3, blog, None, "listing", 200, page("/a.jpg"), DAY),
                (4, ask, None, "question", 200, answer("//blog.example.org/a.jpg", "q.png", ""), DAY),
                (5, ask, None, "question", 404, answer("/gone.png"), DAY)]
    site, later = "https://blog.example.org", DAY + dt.timedelta(hours=1)
    results = [(f"{site}/a.jpg", False, None, DAY), (f"{site}/a.jpg", False, None, DAY), (f"{site}/a.jpg", True, None, later),
               (f"{site}/stored.jpg", True, "full/1.jpg", DAY), (f"{site}/stored.jpg", False, None, later), (f"{site}/once.jpg", None, None, DAY)]
    write_tables(spark, scratch, captures=captures + captures[:2], asset_results=results)
    assert {tuple(r) for r in schedule.next_image_downloads(spark, scratch).collect()} == {
        (f"{site}/a.jpg", "thumbnail", 3, 2, later), (f"{site}/once.jpg", "thumbnail", 1, 1, DAY),
        ("https://ask.example.org/question/q.png", "question", 1, 0, None)}
