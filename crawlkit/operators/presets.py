"""Field rules of the three crawled sites and the proxy list site.

Each preset is a tuple of ``Field``/``Scope`` declarations consumed by
``operators.extract.extract_fields``.  They are plain data so a user can
declare rules for another site without writing a parser.
"""

from __future__ import annotations

from crawlkit.functions.html import Field, Scope, Step, sel

S = Step

# Blog detail page.
ARTICLE = (
    Field("title", (sel(S(classes=("entry-header",)), S(tag="h1")),)),
    Field("meta_text", (sel(S(tag="p", classes=("entry-meta-hide-on-mobile",))),)),
    Field("vote_text", (sel(S(classes=("vote-post-up",)), S(tag="h10")),)),
    Field("comment_text", (sel(S(tag="a", attrs=(("href", "#article-comment"),)), S(tag="span")),)),
    Field("fav_text", (sel(S(classes=("bookmark-btn",))),)),
    Field("tag_texts", (sel(S(tag="p", classes=("entry-meta-hide-on-mobile",)), S(tag="a")),)),
    Field("content_html", (sel(S(tag="div", classes=("entry",))),), take="html"),
)

# Blog listing page: one record per post anchor, plus the next-page link.
LISTING = (
    Scope(
        "entries",
        sel(S(id="archive"), S(classes=("floated-thumb",)), S(classes=("post-thumb",)), S(tag="a")),
        (Field("href", ((),), take="attr", attr="href"),
         Field("href_abs", ((),), take="attr", attr="href", resolve=True),
         Field("img", (sel(S(tag="img")),), take="attr", attr="src"),
         Field("img_abs", (sel(S(tag="img")),), take="attr", attr="src", resolve=True)),
    ),
    Field("next_href", (sel(S(classes=("next", "page-numbers"))),), take="attr", attr="href"),
    Field("next_abs", (sel(S(classes=("next", "page-numbers"))),), take="attr", attr="href", resolve=True),
)

# Q&A question page, new layout.
QUESTION_NEW = (
    Field("title", (sel(S(tag="h1", classes=("QuestionHeader-title",))),)),
    Field("content_html", (sel(S(classes=("QuestionHeader-detail",))),), take="html"),
    Field("answers_text", (sel(S(classes=("List-headerText",)), S(tag="span")),)),
    Field("comments_text", (sel(S(classes=("QuestionHeader-actions",)), S(tag="button")),)),
    Field("board_texts", (sel(S(classes=("NumberBoard-value",))),)),
    Field("topic_texts", (sel(S(classes=("QuestionHeader-topics",)), S(classes=("Popover",)), S(tag="div")),)),
)

# Q&A question page, old layout.
QUESTION_OLD = (
    Field("title", (sel(S(id="zh-question-title"), S(tag="h2"), S(tag="a")),
                    sel(S(id="zh-question-title"), S(tag="h2"), S(tag="span")))),
    Field("content_html", (sel(S(id="zh-question-detail")),), take="html"),
    Field("answers_text", (sel(S(id="zh-question-answer-num")),)),
    Field("comments_text", (sel(S(id="zh-question-meta-wrap"), S(tag="a", attrs=(("name", "addcomment"),))),)),
    Field("board_texts", (sel(S(id="zh-question-side-header-wrap")),
                          sel(S(attrs=(("class", "zh-question-followers-sidebar"),)),
                              S(tag="div", child=True), S(tag="a", child=True), S(tag="strong", child=True)))),
    Field("topic_texts", (sel(S(classes=("zm-tag-editor-labels",)), S(tag="a")),)),
)

# Rich-text images on question pages (lazy-load URL in data-original).
QUESTION_IMAGES = (
    Field("image_urls", (sel(S(classes=("CopyrightRichText-richText",)), S(tag="img")),),
          take="attr", attr="data-original"),
    Field("image_urls_abs", (sel(S(classes=("CopyrightRichText-richText",)), S(tag="img")),),
          take="attr", attr="data-original", resolve=True),
)


def _job_span(n: int) -> Field:
    names = {2: "city_text", 3: "years_text", 4: "degree_text", 5: "type_text"}
    return Field(names[n], (sel(S(classes=("job_request",)), S(tag="p", child=True),
                                S(tag="span", nth=n, child=True)),))


# Job board detail page.
JOB = (
    Field("title", (sel(S(classes=("job-name",)), S(tag="span")),)),
    Field("salary", (sel(S(classes=("salary",))),)),
    _job_span(2), _job_span(3), _job_span(4), _job_span(5),
    Field("publish_time", (sel(S(classes=("publish_time",))),)),
    Field("job_advantage", (sel(S(classes=("job-advantage",)), S(tag="p")),)),
    Field("desc_html", (sel(S(classes=("job_bt",)), S(tag="div")),), take="html"),
    Field("addr_html", (sel(S(classes=("work_addr",))),), take="html"),
    Field("company_name_raw", (sel(S(id="job_company"), S(tag="dt"), S(tag="a"), S(tag="img")),),
          take="attr", attr="alt"),
    Field("company_url", (sel(S(id="job_company"), S(tag="dt"), S(tag="a")),), take="attr", attr="href"),
)

# Proxy list page: one record per table row; text nodes of the cells are numbered.
# A 'span.next_page' element marks the last listing page; its rows are still kept.
PROXY_LIST = (
    Scope(
        "rows",
        sel(S(id="ip_list"), S(tag="tr")),
        (Field("cell_texts", (sel(S(tag="td")),), take="texts"),
         Field("bar_titles", (sel(S(classes=("bar",))),), take="attr", attr="title")),
    ),
    Field("end_marker", (sel(S(tag="span", classes=("next_page",))),), take="html"),
)

# Every anchor with an href, made absolute against the page URL.
LINKS = (
    Field("hrefs", (sel(S(tag="a", attrs=(("href", None),))),), take="attr", attr="href", resolve=True),
)
