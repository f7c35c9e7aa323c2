"""Main text of made-up pages."""

import time

import pytest

from crawlkit.llm.main_text import extract_main_text, main_text

PROSE = [f"Sentence {i} of this page is long enough, and it has marks; so it reads as prose." for i in range(12)]
BODY = "".join(f"<p>{x}</p>" for x in PROSE)
MENU = "<nav><a href=/>Home</a> <a href=/a>About</a></nav>"


@pytest.mark.parametrize("page", [
    f'<body><div class="content-sidebar-wrap">{MENU}{BODY}</div></body>',
    f'<body><div class="site has-sidebar">{MENU}<main>{BODY}</main><div class="sidebar"><p>Some links, and more.</p></div></div></body>',
    f'<body><form action="./page.aspx">{MENU}<div>{BODY}</div></form></body>',
    f'<body><svg class="icon"/><article>{BODY}</article><svg><text>drawn</text></svg></body>',
    f'<body>{MENU}<article>{BODY}</article><aside class="related"><article><p>{PROSE[0]}</p></article></aside></body>',
])
def test_wrappers_keep_their_article(page):
    assert main_text(page) == " ".join(PROSE)


def test_all_prose_without_lists_of_links():
    links = "<ul>" + "".join(f"<li><a href=/{i}>Page {i}</a></li>" for i in range(5)) + "</ul>"
    intro, body = " ".join(PROSE[:2]), " ".join(PROSE[2:])
    page = f"<body>{MENU}<div class=post><h1>Title</h1><div>{intro}</div><ul><li>one</li></ul>{links}<div>{body}</div></div><div>Imprint</div></body>"
    assert main_text(page) == f"Title {intro} one {body}"
    assert main_text(f"<body><article><h1>Title</h1>{BODY}{links}</article></body>") == " ".join(["Title", *PROSE])


@pytest.mark.parametrize("link", ["<a href=/o'neill>who</a>", '<a title=5" href=/x>who</a>', "<a href='/o\"neill' data-x=\"it's > that\">who</a>", "<a href= '/x'>who</a>"])
def test_quotes_in_attributes_cost_no_text(link):
    assert main_text(f"<body><article>{BODY}<p>Ask {link} now. It's late, isn't it?</p></article></body>") == " ".join([*PROSE, "Ask who now. It's late, isn't it?"])


@pytest.mark.parametrize("outer", ["article", "div"])
def test_titles_stay_and_adverts_and_comments_go(outer):
    page = (f'<body>{MENU}<{outer}><div class="entry-header"><h1>Title</h1></div><div class="adBox"><p>Buy this, now. It is cheap!</p></div>{BODY}</{outer}>'
            '<ol class="commentlist"><li><p>A reader wrote this, and more.</p></li></ol></body>')
    assert main_text(page) == " ".join(["Title", *PROSE])


@pytest.mark.parametrize("piece", ["<a ", "<svg ", "<b>x", "<!", "</", "<a b='", "<div><p>", "<script>", "<li>a, b.", "<a b=", "<"])
def test_long_broken_pages_take_seconds(piece):
    start = time.monotonic()
    assert main_text(f"<body><article>{BODY}</article>" + piece * (1_000_000 // len(piece))).startswith(PROSE[0])
    assert time.monotonic() - start < 40


def test_null_empty_repeated_and_clashing_rows(spark):
    page, long = f"<article>{BODY}</article>", f"<article>{BODY * 2000}</article>"
    rows = [(1, None, "u", "old"), (2, "", "u", "old"), (3, page, None, None), (3, page, None, None), (None, long, "u", "x"), (4, "<nav>Menu</nav>", "u", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, url string, text string")).collect()
    prose = " ".join(PROSE)
    assert sorted(((r.page_id or 0), r.text, r.url or "") for r in got) == sorted(
        [(1, "", "u"), (2, "", "u"), (3, prose, ""), (3, prose, ""), (0, " ".join([prose] * 2000), "u"), (4, "", "u")])
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
