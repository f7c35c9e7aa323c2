"""Crawl graph jobs: links, routing, request dedup, the next frontier and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions.urls import canonical_url, host, question_page
from crawlkit.operators import links as L
from crawlkit.operators import records as R
from crawlkit.operators.graph import chain_shortcuts, reachable, shortest_depths
from crawlkit.plans import records as PR
from crawlkit.plans.run import Run
from crawlkit.sources.tables import JSON_ROUTES, read_captures, read_table, usable_pages

QA_DOMAIN = "ask.example.org"
JOBS_DOMAIN = "hire.example.org"
FRONTIER_ROUTES = ("question", "page", "listing", "article")
DEFAULT_USER = "lantern-moth"


def html_pages(spark: SparkSession, data_dir: str, routes: tuple[str, ...] | None = None) -> DataFrame:
    """Usable captures of ``routes``, or without ``routes`` every usable capture not of a JSON API route.

    A capture without a route is not an API response, so it counts as HTML;
    if its body is JSON after all it simply has no anchors.
    """
    df = read_captures(spark, data_dir)
    cond = df["status"].between(200, 299) & df["body"].isNotNull()
    cond = cond & (df["route"].isin(*routes) if routes
                   else df["route"].isNull() | ~df["route"].isin(*JSON_ROUTES))
    return df.filter(cond).select("response_id", "url", "fetched_at", "route", "body")


def link_copies(spark: SparkSession, data_dir: str, routes: tuple[str, ...] | None = None) -> DataFrame:
    """Link rows of usable HTML captures; those of a repeated capture repeat, for jobs that reduce to distinct values."""
    return R.link_records(html_pages(spark, data_dir, routes).drop("route"))


def link_rows(spark: SparkSession, data_dir: str, routes: tuple[str, ...] | None = None) -> DataFrame:
    """Link rows of usable HTML captures, each capture once (copies dropped on the small rows)."""
    links = link_copies(spark, data_dir, routes)
    return links.dropDuplicates(["response_id", "pos"]).select("response_id", "fetched_at", "src_url", "pos", "url")


def build_link_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every anchor href of every usable HTML capture, resolved against the page URL."""
    run = Run(spark, "build_link_graph", out_dir)
    return run.write(link_rows(spark, data_dir).select("response_id", "src_url", "pos", "url"), "links")


def filter_https(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows whose resolved URL starts with 'https'."""
    return L.filter_https(link_rows(spark, data_dir)).select("response_id", "src_url", "pos", "url")


def filter_allowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows whose host is an allowed domain of any crawler or a subdomain of one."""
    kept = L.filter_allowed_domains(link_rows(spark, data_dir), read_table(spark, data_dir, "allowed_domains"))
    return kept.select("response_id", "pos", "url")


def route_question_links(spark: SparkSession, data_dir: str, domain: str = QA_DOMAIN) -> DataFrame:
    """Https links found on Q&A pages, cut to question URLs and routed."""
    links = L.filter_https(link_rows(spark, data_dir)).filter(host(F.col("src_url")) == domain)
    return L.route_question_links(links, domain).select("response_id", "pos", "target", "route", "question_id")


def route_by_rules(spark: SparkSession, data_dir: str, domain: str = JOBS_DOMAIN) -> DataFrame:
    """Job board links routed by the ordered listing/company/job rules."""
    links = link_rows(spark, data_dir).filter(host(F.col("url")) == domain)
    return L.route_by_rules(links).select("response_id", "url", "route", "pos")


def seed_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.seed_frontier(read_table(spark, data_dir, "start_urls"))


def unseen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start requests not seen in earlier runs, plus those that bypass dedup."""
    return L.unseen_requests(read_table(spark, data_dir, "start_urls"),
                             read_table(spark, data_dir, "seen_requests")).select("url", "route", "dont_filter")


def dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier requests reduced to one row per canonical URL."""
    return L.dedup_requests(read_table(spark, data_dir, "seen_requests"))


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.listing_records(usable_pages(spark, data_dir, ("listing",)))


def written_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of all listing pages as a written table, for jobs that read entries and next pages from one pass."""
    return Run(spark, "listings").write(listing_pages(spark, data_dir), "listings")


def extract_listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post anchor of each listing capture (once per capture)."""
    e = R.listing_entries(listing_pages(spark, data_dir)).dropDuplicates(["response_id", "pos"])
    return e.select("response_id", "pos", "post_url", "thumb_url")


def next_page_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.next_page_html(listing_pages(spark, data_dir)).dropDuplicates(["response_id"])


def next_page_json(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = usable_pages(spark, data_dir, ("answers", "followers"), extra=("route",))
    return R.next_page_json(pages).dropDuplicates(["response_id"])


def extract_image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy-load URLs of rich-text images on question pages."""
    imgs = R.image_records(usable_pages(spark, data_dir, ("question",)))
    return imgs.select("response_id", "pos", "image_url").dropDuplicates(["response_id", "pos"])


def union_frontier(spark: SparkSession, data_dir: str, domain: str = QA_DOMAIN) -> DataFrame:
    """Detail, next-page, API and question requests in one frontier, duplicates kept."""
    listing = written_listings(spark, data_dir)
    entries = R.listing_entries(listing).dropDuplicates(["response_id", "pos"]).select(
        F.col("response_id").alias("source_response_id"), F.col("post_url").alias("url"),
        F.lit("article").alias("route"))
    nxt = R.next_page_html(listing).dropDuplicates(["response_id"]).select(
        F.col("response_id").alias("source_response_id"), F.col("next_url").alias("url"),
        F.lit("listing").alias("route"))
    api = next_page_json(spark, data_dir).select(
        F.col("response_id").alias("source_response_id"), F.col("next_url").alias("url"), "route")
    q = route_question_links(spark, data_dir, domain).select(
        F.col("response_id").alias("source_response_id"), F.col("target").alias("url"), "route")
    return L.union_frontier(entries, nxt, api, q)


def _allowed(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return L.filter_allowed_domains(df, read_table(spark, data_dir, "allowed_domains"))


def frontier_candidates(spark: SparkSession, data_dir: str, domain: str = QA_DOMAIN) -> DataFrame:
    """Routed https links to allowed hosts, with the time of the capture they were found on.

    Post anchors of listing pages route to 'article' and their next-page links to 'listing'; question URLs are cut and
    route to 'question'; every other link routes to 'page'.
    """
    links = L.filter_https(R.followed_links(html_pages(spark, data_dir, FRONTIER_ROUTES)))
    cut = question_page(F.col("url"), domain)
    is_question = ~F.col("is_post") & ~F.col("is_next") & (cut != "")
    route = F.when(F.col("is_post"), "article").when(F.col("is_next"), "listing").when(is_question, "question").otherwise("page")
    return _allowed(links.select(F.when(is_question, cut).otherwise(F.col("url")).alias("url"), route.alias("route"), "fetched_at"), spark, data_dir)


def next_frontier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  domain: str = QA_DOMAIN) -> DataFrame:
    """Next crawl frontier: start URLs and routed links, seen URLs dropped, one row per canonical URL."""
    run = Run(spark, "next_frontier", out_dir)
    starts = read_table(spark, data_dir, "start_urls")
    seeds = starts.filter(~F.col("dont_filter")).select(
        "url", "route", F.lit(0).alias("stage"), F.lit(None).cast("timestamp").alias("fetched_at"))
    links = frontier_candidates(spark, data_dir, domain).select("url", "route", F.lit(1).alias("stage"), "fetched_at")
    cands = seeds.unionByName(links).withColumn("canonical", canonical_url(F.col("url")))
    seen = read_table(spark, data_dir, "seen_requests").select(canonical_url(F.col("url")).alias("canonical")) \
        .distinct()
    # One row per URL before the join, so a URL that every page links does not reach it once per link.
    first = cands.groupBy("canonical").agg(
        F.min_by("route", F.struct("stage", "fetched_at", "route")).alias("route"))
    fresh = first.join(seen, "canonical", "left_anti")
    out = fresh.select(F.col("canonical").alias("url"), "route", F.lit(False).alias("dont_filter")).unionByName(
        starts.filter(F.col("dont_filter")).select("url", "route", "dont_filter"))
    return run.write(out, "frontier")


def page_edges(spark: SparkSession, data_dir: str, domain: str = QA_DOMAIN) -> DataFrame:
    """(src, dst, is_next) between canonical URLs: https links of usable captures to allowed hosts, question links cut.

    `is_next` marks steps from a listing page to the next one. API responses count too, if their text holds anchors.
    """
    pages = usable_pages(spark, data_dir, None, extra=("route",))
    pages = pages.filter(~F.coalesce(F.col("route").isin(*JSON_ROUTES), F.lit(False)) | F.col("body").rlike("(?i)<a[^a-z]"))
    links = _allowed(L.filter_https(R.followed_links(pages)), spark, data_dir)
    cut = question_page(F.col("url"), domain)
    dst = F.when(cut != "", cut).otherwise(F.col("url"))
    return links.select(canonical_url(F.col("src_url")).alias("src"), canonical_url(dst).alias("dst"), "is_next")


def reachable_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_depth: int | None = None) -> DataFrame:
    """Pages reachable from the start URLs, with their minimum depth.

    Listing pagination makes chains as long as a listing has pages, and a
    level-by-level walk needs one round per page.  Shortcut edges along the
    next-page chains (each one a real path of ``w`` links, kept only where
    every step is a followed link) let the shortest-path rounds cross a chain
    of length L in O(log L) rounds; the depths are the same as a breadth-first
    walk's.
    """
    run = Run(spark, "reachable_pages", out_dir)
    edges = run.write(page_edges(spark, data_dir).groupBy("src", "dst").agg(F.max("is_next").alias("is_next")), "edges")
    shortcuts = chain_shortcuts(spark, edges.filter("is_next"), run.path("shortcuts"))
    weighted = edges.select("src", "dst", F.lit(1).alias("w")).unionByName(shortcuts)
    seeds = read_table(spark, data_dir, "start_urls").select(canonical_url(F.col("url")).alias("node"))
    found = shortest_depths(spark, weighted, seeds, run.path("rounds"), max_depth)
    return found.select(F.col("node").alias("url"), "depth")


def follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (follower, followee) pairs from follower and followee list captures."""
    pages = usable_pages(spark, data_dir, ("followers",))
    return R.follow_edges(pages).select("follower", "followee").distinct()


def build_follow_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    run = Run(spark, "build_follow_graph", out_dir)
    return run.write(follow_edges(spark, data_dir), "follows")


def follow_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower and followee counts per token of the follow graph."""
    e = follow_edges(spark, data_dir)
    ends = e.select(F.col("followee").alias("url_token"), F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        e.select(F.col("follower").alias("url_token"), F.lit(0).alias("a"), F.lit(1).alias("b")))
    return ends.groupBy("url_token").agg(F.sum("a").cast("long").alias("followers"),
                                         F.sum("b").cast("long").alias("following"))


def reachable_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    start: str = DEFAULT_USER, max_hops: int | None = None) -> DataFrame:
    """Tokens reachable from ``start`` along follow edges in both directions, with minimum hops."""
    run = Run(spark, "reachable_users", out_dir)
    e = follow_edges(spark, data_dir)
    both = e.select(F.col("follower").alias("src"), F.col("followee").alias("dst")).unionByName(
        e.select(F.col("followee").alias("src"), F.col("follower").alias("dst")))
    seeds = spark.range(1).select(F.lit(start).alias("node"))
    found = reachable(spark, both, seeds, run.path("levels"), max_hops)
    return found.select(F.col("node").alias("url_token"), F.col("depth").alias("hops"))


def top_linked_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` canonical https URLs linked from the most distinct pages."""
    links = L.filter_https(link_copies(spark, data_dir))
    counts = links.select(canonical_url(F.col("url")).alias("url"), "src_url").distinct().groupBy("url").agg(
        F.count(F.lit(1)).alias("in_pages"))
    top = counts.orderBy(F.desc("in_pages"), F.asc("url")).limit(k)
    return top.select(F.row_number().over(_rank_window()).cast("int").alias("rank"), "url", "in_pages")


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.desc("in_pages"), F.asc("url"))


def approx_distinct_link_targets(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct link targets per source host (HyperLogLog++, mergeable across tasks)."""
    links = link_copies(spark, data_dir)
    return links.groupBy(host(F.col("src_url")).alias("src_host")).agg(
        F.approx_count_distinct("url", rsd).alias("targets"))



# Q&A API request templates: text before and after the record key.
ANSWERS_API = ("https://ask.example.org/api/v4/questions/", "/answers?limit=20&offset=0")
MEMBER_LISTS_API = ("https://ask.example.org/api/v4/members/", "?offset=0&limit=20")
MEMBER_LISTS = ("followers", "followees")


def expand_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """API follow-up requests: the first answer page per question, follower and followee lists per user."""
    qs = PR.build_questions(spark, data_dir, write_tables=False).select(
        F.col("question_id").cast("string").alias("source"))
    answers = qs.select("source", F.lit("answers").alias("kind"),
                        F.concat(F.lit(ANSWERS_API[0]), F.col("source"), F.lit(ANSWERS_API[1])).alias("url"))
    users = PR.build_users(spark, data_dir, write_tables=False).select(F.col("url_token").alias("source"))
    lists = users.select("source", F.explode(F.array(*[F.lit(k) for k in MEMBER_LISTS])).alias("kind"))
    lists = lists.select("source", "kind", F.concat(F.lit(MEMBER_LISTS_API[0]), F.col("source"), F.lit("/"),
                                                    F.col("kind"), F.lit(MEMBER_LISTS_API[1])).alias("url"))
    return answers.unionByName(lists).distinct()


# Reference SQL (DuckDB, tables registered as views under their names).
# Question ids come from the URLs of usable question captures, tokens from usable profile objects.
EXPAND_API_REQUESTS_SQL = f"""
WITH q AS (SELECT DISTINCT CAST(TRY_CAST(nullif(regexp_extract(url, '[0-9]+'), '') AS BIGINT) AS VARCHAR) AS source
           FROM captures WHERE route = 'question' AND status BETWEEN 200 AND 299 AND body IS NOT NULL),
u AS (SELECT DISTINCT url_token AS source FROM ({PR.BUILD_USERS_SQL}))
SELECT DISTINCT source, 'answers' AS kind,
       '{ANSWERS_API[0]}' || source || '{ANSWERS_API[1]}' AS url FROM q WHERE source IS NOT NULL
UNION
SELECT source, k.kind, '{MEMBER_LISTS_API[0]}' || source || '/' || k.kind || '{MEMBER_LISTS_API[1]}'
FROM u, (VALUES ('followers'), ('followees')) k(kind)
"""

SEED_FRONTIER_SQL = "SELECT url, route, 0 AS depth, dont_filter FROM start_urls"

DEDUP_REQUESTS_SQL = """
WITH u AS (SELECT split_part(url, '#', 1) AS nf, seen_at FROM seen_requests),
c AS (SELECT CASE WHEN position('?' IN nf) > 0
                  THEN split_part(nf, '?', 1) || '?' ||
                       array_to_string(list_sort(string_split(substr(nf, position('?' IN nf) + 1), '&')), '&')
                  ELSE nf END AS canonical_url, seen_at FROM u)
SELECT canonical_url, timezone('UTC', min(seen_at)) AS first_seen_at, count(*) AS n FROM c GROUP BY 1
"""

UNSEEN_REQUESTS_SQL = """
WITH s AS (SELECT url, route, dont_filter, split_part(url, '#', 1) AS nf FROM start_urls),
q AS (SELECT split_part(url, '#', 1) AS nf FROM seen_requests),
sc AS (SELECT url, route, dont_filter, CASE WHEN position('?' IN nf) > 0
         THEN split_part(nf, '?', 1) || '?' || array_to_string(list_transform(list_sort(list_transform(
              string_split(substr(nf, position('?' IN nf) + 1), '&'),
              lambda p: {'k': split_part(p, '=', 1), 'v': substr(p, length(split_part(p, '=', 1)) + 1), 'p': p})),
              lambda x: x.p), '&')
         ELSE nf END AS c FROM s),
qc AS (SELECT DISTINCT CASE WHEN position('?' IN nf) > 0
         THEN split_part(nf, '?', 1) || '?' || array_to_string(list_transform(list_sort(list_transform(
              string_split(substr(nf, position('?' IN nf) + 1), '&'),
              lambda p: {'k': split_part(p, '=', 1), 'v': substr(p, length(split_part(p, '=', 1)) + 1), 'p': p})),
              lambda x: x.p), '&')
         ELSE nf END AS c FROM q)
SELECT url, route, dont_filter FROM sc WHERE dont_filter OR c NOT IN (SELECT c FROM qc WHERE c IS NOT NULL)
"""

# Distinct follow edges of usable follower and followee list pages that are JSON objects.
FOLLOW_EDGES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (response_id) response_id,
         regexp_extract(url, '/members/([^/?#]+)/(followers|followees)', 1) AS owner,
         regexp_extract(url, '/members/([^/?#]+)/(followers|followees)', 2) AS direction, body
  FROM captures
  WHERE route = 'followers' AND status BETWEEN 200 AND 299 AND body IS NOT NULL
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
e AS (SELECT owner, direction, unnest(TRY_CAST(json_extract(body, '$.data') AS JSON[])) AS el FROM p),
t AS (SELECT owner, direction, el->>'url_token' AS token FROM e)
SELECT DISTINCT CASE WHEN direction = 'followers' THEN token ELSE owner END AS follower,
                CASE WHEN direction = 'followers' THEN owner ELSE token END AS followee
FROM t WHERE owner <> '' AND token IS NOT NULL AND token <> ''
"""

FOLLOW_DEGREES_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}),
ends AS (SELECT followee AS url_token, 1 AS a, 0 AS b FROM e UNION ALL SELECT follower, 0, 1 FROM e)
SELECT url_token, sum(a) AS followers, sum(b) AS following FROM ends GROUP BY url_token
"""

NEXT_PAGE_JSON_SQL = """
WITH p AS (
  SELECT DISTINCT ON (response_id) response_id, route,
         CASE WHEN json_valid(body) THEN body->'paging'->>'next' END AS next_url,
         CASE WHEN json_valid(body) THEN TRY_CAST(body->'paging'->>'is_end' AS BOOLEAN) END AS is_end
  FROM captures
  WHERE route IN ('answers', 'followers') AND status BETWEEN 200 AND 299 AND body IS NOT NULL
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
SELECT response_id, route, next_url FROM p
WHERE next_url IS NOT NULL
  AND CASE WHEN route = 'answers' THEN NOT coalesce(is_end, false) ELSE coalesce(is_end = false, false) END
"""
