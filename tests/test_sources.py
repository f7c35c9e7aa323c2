"""Capture tables read from JSON lines and from folders of saved pages."""

import os

from crawlkit.operators import records as R
from crawlkit.sources.responses import read_capture_json, read_saved_pages
from crawlkit.sources.tables import CAPTURES

# Made-up blog pages saved as files.
PAGE = """<html><body><div class="entry-header"><h1>Title {n}</h1></div>
<p class="entry-meta-hide-on-mobile"> 2020/01/0{n} · <a>Spark</a></p><div class="entry"><p>Body {n}</p></div>
</body></html>"""


def test_saved_pages_read_as_captures(spark, scratch):
    root = f"{scratch}/saved"
    os.makedirs(f"{root}/posts")
    for n in (1, 2):
        with open(f"{root}/posts/{n}.html", "w", encoding="utf-8") as f:
            f.write(PAGE.format(n=n))
    with open(f"{root}/posts/notes.txt", "w") as f:
        f.write("not a page")
    caps = read_saved_pages(spark, root, "article", url_prefix="https://blog.example.com/")
    assert [f.name for f in caps.schema.fields] == CAPTURES.names
    got = R.article_records(caps.select("response_id", "url", "fetched_at", "body"))
    rows = sorted((r["url"], r["title"], str(r["created_time"]), r["content"]) for r in got.collect())
    assert rows == [("https://blog.example.com/posts/1.html", "Title 1", "2020-01-01", "Body 1"),
                    ("https://blog.example.com/posts/2.html", "Title 2", "2020-01-02", "Body 2")]


def test_json_lines_read_with_the_declared_schema(spark, scratch):
    path = f"{scratch}/caps.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"response_id": 7, "url": "https://ask.example.org/q", "route": "question", "status": 200, '
                '"body": "<h1>问</h1>", "fetched_at": "2024-01-02T03:04:05Z", "extra": 1}\n')
    df = read_capture_json(spark, path)
    r = df.first()
    assert df.schema == CAPTURES
    assert (r["response_id"], r["body"], r["request_url"], str(r["fetched_at"])) == \
        (7, "<h1>问</h1>", None, "2024-01-02 03:04:05")
