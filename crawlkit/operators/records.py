"""Record extraction: page tables in, typed record tables out.

HTML jobs make one ``extract_fields`` pass and then clean the raw matches with
native expressions; JSON jobs use ``from_json`` only, so their plans hold no
Python at all.  Every record keeps ``response_id`` and ``fetched_at`` of its
capture, which order versions for the keyed merges.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.functions import text as C
from crawlkit.functions.urls import MEMBER_LIST, first_digits, url_id
from crawlkit.operators import presets as P
from crawlkit.operators.extract import extract_fields

NEW_LAYOUT_MARK = "QuestionHeader-title"


def _prefixed(spec, prefix: str):
    return tuple(dataclasses.replace(f, name=prefix + f.name) for f in spec)


def article_records(pages: DataFrame) -> DataFrame:
    """One article per blog detail capture (thumbnail not attached yet)."""
    x = extract_fields(pages, P.ARTICLE)
    return x.select(
        "response_id", "fetched_at", "url", *([c for c in ("request_url",) if c in x.columns]),
        url_id(F.col("url")).alias("url_object_id"),
        C.first_non_empty(F.col("title")).alias("title"),
        C.parse_date_or_default(F.get("meta_text", 0), F.col("fetched_at")).alias("created_time"),
        C.first_int(F.get("vote_text", 0)).alias("voteup_count"),
        C.first_int(F.get("comment_text", 0)).alias("comments_count"),
        C.first_int(F.get("fav_text", 0)).alias("fav_count"),
        C.join_values(C.blank_comment_tags(F.col("tag_texts"))).alias("tags"),
        C.strip_tags(F.get("content_html", 0)).alias("content"),
        F.get("content_html", 0).alias("content_html"),
        F.get("fav_text", 0).alias("fav_text"),
        F.get("meta_text", 0).alias("meta_text"),
    )


QUESTION_SPEC = _prefixed(P.QUESTION_NEW, "n_") + _prefixed(P.QUESTION_OLD, "o_")


def question_records(pages: DataFrame) -> DataFrame:
    """One question per capture, reading whichever page layout the body uses.

    Captures whose URL has no digit run get a NULL ``question_id``; callers
    send them to rejects.
    """
    x = extract_fields(pages.withColumn("is_new", F.col("body").contains(NEW_LAYOUT_MARK)), QUESTION_SPEC)

    def pick(name: str) -> Column:
        return F.when(F.col("is_new"), F.col("n_" + name)).otherwise(F.col("o_" + name))

    watch, click = C.positional_counts(pick("board_texts"))
    return x.select(
        "response_id", "fetched_at", "url",
        first_digits(F.col("url")).alias("question_id"),
        C.first_non_empty(pick("title")).alias("title"),
        C.strip_tags(F.get(pick("content_html"), 0)).alias("content"),
        C.first_int(F.get(pick("answers_text"), 0)).alias("answers_count"),
        C.first_int(F.get(pick("comments_text"), 0)).alias("comments_count"),
        watch.alias("watch_user_count"),
        click.alias("click_count"),
        C.join_values(pick("topic_texts")).alias("topics"),
        C.crawl_second(F.col("fetched_at")).alias("crawl_time"),
        F.col("is_new"),
    )


def job_records(pages: DataFrame) -> DataFrame:
    """One job posting per job detail capture, fields cleaned."""
    x = extract_fields(pages, P.JOB)
    return x.select(
        "response_id", "fetched_at", "url",
        first_digits(F.col("url")).alias("job_id"),
        url_id(F.col("url")).alias("url_object_id"),
        C.first_non_empty(F.col("title")).alias("title"),
        C.first_non_empty(F.col("salary")).alias("salary"),
        C.remove_slashes(F.get("city_text", 0)).alias("job_city"),
        C.remove_slashes(F.get("years_text", 0)).alias("work_years"),
        C.remove_slashes(F.get("degree_text", 0)).alias("degree_need"),
        F.get("type_text", 0).alias("job_type"),
        C.first_non_empty(F.col("publish_time")).alias("publish_time"),
        C.first_non_empty(F.col("job_advantage")).alias("job_advantage"),
        C.strip_tags(C.strip_newlines(F.get("desc_html", 0))).alias("job_desc"),
        C.clean_address(F.get("addr_html", 0)).alias("job_addr"),
        C.strip_newlines(F.get("company_name_raw", 0)).alias("company_name"),
        F.get("company_url", 0).alias("company_url"),
        C.crawl_second(F.col("fetched_at")).alias("crawl_time"),
    )


def endpoint_records(pages: DataFrame) -> DataFrame:
    """One endpoint per proxy table row after the header row; duplicates kept.

    Rows of a page showing the last-page marker are kept too, flagged by
    ``is_last_page`` so a caller can leave them out.
    """
    x = extract_fields(pages, P.PROXY_LIST)
    rows = x.select("response_id", "fetched_at", (F.size("end_marker") > 0).alias("is_last_page"),
                    F.posexplode("rows").alias("row_pos", "row"))
    bar = F.get(F.col("row.bar_titles"), 0)
    return rows.filter(F.col("row_pos") > 0).select(
        "response_id", "row_pos",
        F.get(F.col("row.cell_texts"), 0).alias("ip"),
        F.get(F.col("row.cell_texts"), 1).alias("port"),
        F.get(F.col("row.cell_texts"), 5).alias("proxy_type"),
        bar.alias("speed_text"),
        C.parse_latency(bar).alias("speed"),
        "is_last_page",
    )


def listing_records(pages: DataFrame) -> DataFrame:
    """Post anchors and next-page links of blog listing captures, one row per capture."""
    return extract_fields(pages, P.LISTING)


def listing_entries(listing: DataFrame) -> DataFrame:
    """One row per post anchor: absolute post URL and thumbnail ('' when missing)."""
    e = listing.select("response_id", "fetched_at", "url", F.posexplode("entries").alias("pos", "e"))
    img = F.get(F.col("e.img"), 0)
    return e.select(
        "response_id", "fetched_at", "url", "pos",
        F.get(F.col("e.href_abs"), 0).alias("post_url"),
        F.when(img.isNull() | (img == ""), F.lit("")).otherwise(F.get(F.col("e.img_abs"), 0)).alias("thumb_url"),
    )


def next_page_html(listing: DataFrame) -> DataFrame:
    """The first next-page link of each listing capture, when its href is not empty."""
    href = F.get("next_href", 0)
    return listing.filter(href.isNotNull() & (href != "")).select(
        "response_id", F.get("next_abs", 0).alias("next_url"))


def image_records(pages: DataFrame) -> DataFrame:
    """One row per rich-text image of a question capture, with its lazy-load URL as given and made absolute."""
    x = extract_fields(pages, P.QUESTION_IMAGES)
    images = x.select("response_id", "url", F.posexplode(F.arrays_zip("image_urls", "image_urls_abs")).alias("pos", "i"))
    return images.select("response_id", "url", "pos", F.col("i.image_urls").alias("image_url"), F.col("i.image_urls_abs").alias("image_abs"))


def link_records(pages: DataFrame) -> DataFrame:
    """Every anchor href of every page made absolute, in document order, duplicates kept."""
    x = extract_fields(pages, P.LINKS)
    keep = [c for c in x.columns if c not in ("url", "hrefs")]
    return x.select(*keep, F.col("url").alias("src_url"), F.posexplode("hrefs").alias("pos", "url"))


def followed_links(pages: DataFrame) -> DataFrame:
    """Every anchor of every page with its place in a listing: `is_post` for post anchors, `is_next` for the next-page link.

    One pass reads links and listing fields. `pages` needs the column route; only listing captures have posts and next pages.
    """
    x = extract_fields(pages, P.LINKS + P.LISTING)
    href, listing = F.get("next_href", 0), F.coalesce(F.col("route") == "listing", F.lit(False))
    links = x.select("response_id", "fetched_at", F.col("url").alias("src_url"), listing.alias("listing"), F.flatten("entries.href_abs").alias("posts"),
                     F.when(href != "", F.get("next_abs", 0)).alias("next"), F.posexplode("hrefs").alias("pos", "url"))
    return links.select("response_id", "fetched_at", "src_url", "pos", "url", (F.col("listing") & F.array_contains("posts", F.col("url"))).alias("is_post"),
                        (F.col("listing") & F.coalesce(F.col("url") == F.col("next"), F.lit(False))).alias("is_next"))


# JSON API bodies.

ANSWER_PAGE = ("data array<struct<id:long,url:string,question:struct<id:long>,author:struct<id:string>,"
               "content:string,voteup_count:long,comment_count:long,created_time:long,updated_time:long>>, "
               "paging struct<is_end:boolean,next:string>")
FOLLOWER_PAGE = "data array<struct<url_token:string>>, paging struct<is_end:boolean,next:string>"
PAGING_ONLY = "paging struct<is_end:boolean,next:string>"
PROFILE_TEXT = ("name", "headline", "description", "user_type", "avatar_url")
PROFILE_COUNTS = ("answer_count", "articles_count", "follower_count", "following_count", "voteup_count",
                  "thanked_count", "favorited_count")
PROFILE_JSON = ("educations", "locations", "employments", "business")
PROFILE = ", ".join(["url_token string"] + [f"{c} string" for c in PROFILE_TEXT]
                    + [f"{c} long" for c in PROFILE_COUNTS] + [f"{c} string" for c in PROFILE_JSON])


def is_json_object(body: Column) -> Column:
    """True when the whole body is one well-formed JSON object."""
    return F.json_object_keys(body).isNotNull()


def answer_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` with a non-null id, from pages that are JSON objects."""
    j = pages.filter(is_json_object(F.col("body"))).select(
        "response_id", "fetched_at", F.from_json("body", ANSWER_PAGE).alias("j"))
    a = j.select("response_id", "fetched_at", F.posexplode("j.data").alias("pos", "a")).filter(
        F.col("a.id").isNotNull())
    return a.select(
        "response_id", "fetched_at", "pos",
        F.col("a.id").alias("answer_id"),
        F.col("a.url").alias("url"),
        F.col("a.question.id").alias("question_id"),
        F.col("a.author.id").alias("author_id"),
        F.col("a.content").alias("content"),
        F.col("a.voteup_count").alias("voteup_count"),
        F.col("a.comment_count").alias("comments_count"),
        F.timestamp_seconds(F.col("a.created_time")).alias("created_time"),
        F.timestamp_seconds(F.col("a.updated_time")).alias("updated_time"),
        C.crawl_second(F.col("fetched_at")).alias("crawl_time"),
    )


def user_records(pages: DataFrame) -> DataFrame:
    """The seventeen declared profile fields of each profile capture with a url_token."""
    j = pages.filter(is_json_object(F.col("body"))).select(
        "response_id", "fetched_at", F.from_json("body", PROFILE).alias("u"))
    return j.filter(F.col("u.url_token").isNotNull()).select(
        "response_id", "fetched_at",
        F.col("u.url_token").alias("url_token"),
        *[F.coalesce(F.col(f"u.{c}"), F.lit("")).alias(c) for c in PROFILE_TEXT],
        *[F.col(f"u.{c}").alias(c) for c in PROFILE_COUNTS],
        *[F.col(f"u.{c}").alias(c) for c in PROFILE_JSON],
    )


def follow_edges(pages: DataFrame) -> DataFrame:
    """Directed (follower, followee) edges of follower and followee list captures, with repeats."""
    j = pages.filter(is_json_object(F.col("body"))).select(
        "response_id",
        F.regexp_extract("url", MEMBER_LIST, 1).alias("owner"),
        F.regexp_extract("url", MEMBER_LIST, 2).alias("direction"),
        F.from_json("body", FOLLOWER_PAGE).alias("j"))
    t = j.filter(F.col("owner") != "").select(
        "response_id", "owner", "direction", F.explode("j.data.url_token").alias("token"))
    t = t.filter(F.col("token").isNotNull() & (F.col("token") != ""))
    followers = F.col("direction") == "followers"
    return t.select(
        "response_id",
        F.when(followers, F.col("token")).otherwise(F.col("owner")).alias("follower"),
        F.when(followers, F.col("owner")).otherwise(F.col("token")).alias("followee"),
    )


def next_page_json(pages: DataFrame) -> DataFrame:
    """Next API page of answer and follower lists until the end flag says stop.

    Answer lists go on when ``is_end`` is false or null, follower lists only
    when it is exactly false.
    """
    j = pages.filter(is_json_object(F.col("body"))).select(
        "response_id", "route", F.from_json("body", PAGING_ONLY).alias("j"))
    is_end = F.col("j.paging.is_end")
    go_on = F.when(F.col("route") == "answers", ~F.coalesce(is_end, F.lit(False))).otherwise(
        F.coalesce(~is_end, F.lit(False)))
    return j.filter(go_on & F.col("j.paging.next").isNotNull()).select(
        "response_id", "route", F.col("j.paging.next").alias("next_url"))
