"""Record jobs: captures in, latest-version record tables and rejects out.

Each ``build_*`` job extracts records from every usable capture of its route
once, writes them as a per-capture stage table, reduces them to the latest
version per key and writes the record table and its rejects.  The per-capture
stage is what the upsert and history jobs read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions import text as C
from crawlkit.operators import records as R
from crawlkit.operators.merge import keep_latest_by_key
from crawlkit.plans.run import Run
from crawlkit.sources.tables import usable_pages

ARTICLE_COLUMNS = ("url_object_id", "url", "title", "created_time", "front_image_url", "voteup_count",
                   "comments_count", "fav_count", "tags", "content")
QUESTION_COLUMNS = ("question_id", "url", "title", "content", "answers_count", "comments_count",
                    "watch_user_count", "click_count", "topics", "crawl_time")
ANSWER_COLUMNS = ("answer_id", "url", "question_id", "author_id", "content", "voteup_count", "comments_count",
                  "created_time", "updated_time", "crawl_time")
USER_COLUMNS = ("url_token",) + R.PROFILE_TEXT + R.PROFILE_COUNTS + R.PROFILE_JSON
JOB_COLUMNS = ("job_id", "url_object_id", "url", "title", "salary", "job_city", "work_years", "degree_need",
               "job_type", "publish_time", "job_advantage", "job_desc", "job_addr", "company_name", "company_url",
               "crawl_time")
REJECT_COLUMNS = ("response_id", "route", "stage", "reason", "url")


def _rejects(df: DataFrame, route: str, stage: str, reason) -> DataFrame:
    return df.select("response_id", F.lit(route).alias("route"), F.lit(stage).alias("stage"),
                     reason.alias("reason"), "url")


# Per-capture record stages.

def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows of every usable article capture (one per capture and copy)."""
    return R.article_records(usable_pages(spark, data_dir, ("article",), extra=("request_url",)))


def question_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.question_records(usable_pages(spark, data_dir, ("question",)))


def job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.job_records(usable_pages(spark, data_dir, ("job",)))


def answer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.answer_records(usable_pages(spark, data_dir, ("answers",)))


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_records(usable_pages(spark, data_dir, ("profile",)))


def listing_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post URL, the thumbnail of the earliest listing capture that links it."""
    entries = R.listing_entries(R.listing_records(usable_pages(spark, data_dir, ("listing",))))
    return entries.groupBy("post_url").agg(
        F.min_by(F.struct("thumb_url", "fetched_at", "response_id", "pos"),
                 F.struct("fetched_at", "response_id", "pos")).alias("t"))


def attach_listing_context(articles: DataFrame, versions: DataFrame, thumbs: DataFrame) -> DataFrame:
    """Set ``front_image_url`` from the earliest listing capture linking the post.

    A post is matched by its URL or any URL it was requested under, so a
    redirect from the ``http://`` form still finds its listing.  Both sides are
    reduced to one row per URL before the join, so a post captured many times
    does not multiply the join.
    """
    keys = versions.select("url_object_id", F.explode(F.array("url", "request_url")).alias("post_url")) \
        .filter(F.col("post_url").isNotNull()).distinct()
    chosen = keys.join(thumbs, "post_url").groupBy("url_object_id").agg(
        F.min_by(F.col("t.thumb_url"), F.struct("t.fetched_at", "t.response_id", "t.pos")).alias("thumb"))
    return articles.join(chosen, "url_object_id", "left").withColumn(
        "front_image_url", C.image_url_list(F.col("thumb"))).drop("thumb")


def build_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   write_tables: bool = True) -> DataFrame:
    """Blog articles, latest version per url_object_id, with listing thumbnails attached.

    With ``write_tables`` off (for jobs that only consume the records) the
    rejects and the article table are not written; the per-capture stage,
    which feeds two steps, still is.
    """
    run = Run(spark, "build_articles", out_dir)
    versions = run.write(article_versions(spark, data_dir), "article_versions")
    latest = keep_latest_by_key(versions, ["url_object_id"],
                                [c for c in ARTICLE_COLUMNS if c not in ("front_image_url",)])
    articles = attach_listing_context(latest, versions, listing_thumbnails(spark, data_dir))
    if not write_tables:
        return articles.select(*ARTICLE_COLUMNS)
    bad = versions.filter(F.col("title").isNull() & F.col("content_html").isNull())
    run.write(_rejects(bad, "article", "build_articles", F.lit("unparseable")), "rejects")
    return run.write(articles.select(*ARTICLE_COLUMNS), "articles")


def build_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    write_tables: bool = True) -> DataFrame:
    """Questions from both page layouts, latest version per question_id."""
    if not write_tables:
        keyed = question_versions(spark, data_dir).filter(F.col("question_id").isNotNull())
        return keep_latest_by_key(keyed, ["question_id"], QUESTION_COLUMNS).select(*QUESTION_COLUMNS)
    run = Run(spark, "build_questions", out_dir)
    versions = run.write(question_versions(spark, data_dir), "question_versions")
    keyed = versions.filter(F.col("question_id").isNotNull())
    latest = keep_latest_by_key(keyed, ["question_id"], QUESTION_COLUMNS)
    reason = F.when(F.col("question_id").isNull(), F.lit("no_question_id")).otherwise(F.lit("unparseable"))
    bad = versions.filter(F.col("question_id").isNull() | (F.col("title").isNull() & F.col("content").isNull()))
    run.write(_rejects(bad, "question", "build_questions", reason), "rejects")
    return run.write(latest.select(*QUESTION_COLUMNS), "questions")


def build_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  write_tables: bool = True) -> DataFrame:
    """Answers exploded from answer API pages, latest capture per answer_id."""
    pages = usable_pages(spark, data_dir, ("answers",))
    latest = keep_latest_by_key(R.answer_records(pages), ["answer_id"], ANSWER_COLUMNS,
                                order=("fetched_at", "response_id", "pos"))
    if not write_tables:
        return latest.select(*ANSWER_COLUMNS)
    run = Run(spark, "build_answers", out_dir)
    answers = F.from_json("body", "data array<string>")["data"]
    bad = pages.filter(~R.is_json_object(F.col("body")) | answers.isNull())
    run.write(_rejects(bad, "answers", "build_answers", F.lit("unparseable")), "rejects")
    return run.write(latest.select(*ANSWER_COLUMNS), "answers")


def build_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                write_tables: bool = True) -> DataFrame:
    """User profiles projected on the declared fields, latest capture per url_token."""
    pages = usable_pages(spark, data_dir, ("profile",))
    latest = keep_latest_by_key(R.user_records(pages), ["url_token"], USER_COLUMNS)
    if not write_tables:
        return latest.select(*USER_COLUMNS)
    run = Run(spark, "build_users", out_dir)
    token = F.get_json_object("body", "$.url_token")
    bad = pages.filter(~R.is_json_object(F.col("body")) | token.isNull())
    reason = F.when(~R.is_json_object(F.col("body")), F.lit("unparseable")).otherwise(F.lit("no_url_token"))
    run.write(_rejects(bad, "profile", "build_users", reason), "rejects")
    return run.write(latest.select(*USER_COLUMNS), "users")


def build_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               write_tables: bool = True) -> DataFrame:
    """Job postings with their field cleaning, latest capture per job_id."""
    if not write_tables:
        v = job_versions(spark, data_dir).filter(F.col("job_id").isNotNull())
        return keep_latest_by_key(v, ["job_id"], JOB_COLUMNS).select(*JOB_COLUMNS)
    run = Run(spark, "build_jobs", out_dir)
    versions = run.write(job_versions(spark, data_dir), "job_versions")
    latest = keep_latest_by_key(versions.filter(F.col("job_id").isNotNull()), ["job_id"], JOB_COLUMNS)
    return run.write(latest.select(*JOB_COLUMNS), "jobs")


def build_endpoints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Proxy endpoints from proxy list pages, appended to the endpoint store.

    Copies of one capture are dropped on the extracted rows (keyed by
    response id and row position), not on the page bodies.
    """
    run = Run(spark, "build_endpoints", out_dir)
    rows = R.endpoint_records(usable_pages(spark, data_dir, ("proxy_list",)))
    rows = rows.dropDuplicates(["response_id", "row_pos"])
    rows.select("response_id", "ip", "port", "proxy_type", "speed").write.mode("append").parquet(
        run.path("endpoints"))
    return spark.read.parquet(run.path("endpoints"))


def endpoint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint rows of every usable proxy list capture, once per capture (no store written)."""
    rows = R.endpoint_records(usable_pages(spark, data_dir, ("proxy_list",)))
    return rows.dropDuplicates(["response_id", "row_pos"])


# Reference SQL (DuckDB, tables registered as views under their names).
# One row per answer element of every usable answer page that is a JSON object.
ANSWER_ROWS_SQL = """
SELECT CAST(a->>'id' AS BIGINT) AS answer_id, a->>'url' AS url,
       CAST(a->'question'->>'id' AS BIGINT) AS question_id, a->'author'->>'id' AS author_id,
       a->>'content' AS content, CAST(a->>'voteup_count' AS BIGINT) AS voteup_count,
       CAST(a->>'comment_count' AS BIGINT) AS comments_count,
       timezone('UTC', to_timestamp(CAST(a->>'created_time' AS BIGINT))) AS created_time,
       timezone('UTC', to_timestamp(CAST(a->>'updated_time' AS BIGINT))) AS updated_time,
       date_trunc('second', timezone('UTC', fetched_at)) AS crawl_time, fetched_at, response_id, pos
FROM (
  SELECT j.response_id, j.fetched_at, u.pos, u.a
  FROM (SELECT DISTINCT ON (response_id) response_id, fetched_at, body FROM captures
        WHERE route = 'answers' AND status BETWEEN 200 AND 299 AND body IS NOT NULL
          AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) j,
       LATERAL (SELECT generate_subscripts(TRY_CAST(json_extract(j.body, '$.data') AS JSON[]), 1) - 1 AS pos,
                       unnest(TRY_CAST(json_extract(j.body, '$.data') AS JSON[])) AS a) u
) WHERE a->>'id' IS NOT NULL
"""

BUILD_ANSWERS_SQL = f"""
SELECT answer_id, url, question_id, author_id, content, voteup_count, comments_count,
       created_time, updated_time, crawl_time
FROM (SELECT *, row_number() OVER (PARTITION BY answer_id
                                   ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
      FROM ({ANSWER_ROWS_SQL}))
WHERE rn = 1
"""

# Profile fields of the latest usable profile capture per url_token; nested values as compact JSON text.
BUILD_USERS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (response_id) response_id, fetched_at, body FROM captures
  WHERE route = 'profile' AND status BETWEEN 200 AND 299 AND body IS NOT NULL
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
u AS (
  SELECT response_id, fetched_at, body->>'url_token' AS url_token,
         coalesce(body->>'name', '') AS name, coalesce(body->>'headline', '') AS headline,
         coalesce(body->>'description', '') AS description, coalesce(body->>'user_type', '') AS user_type,
         coalesce(body->>'avatar_url', '') AS avatar_url,
         CAST(body->>'answer_count' AS BIGINT) AS answer_count,
         CAST(body->>'articles_count' AS BIGINT) AS articles_count,
         CAST(body->>'follower_count' AS BIGINT) AS follower_count,
         CAST(body->>'following_count' AS BIGINT) AS following_count,
         CAST(body->>'voteup_count' AS BIGINT) AS voteup_count,
         CAST(body->>'thanked_count' AS BIGINT) AS thanked_count,
         CAST(body->>'favorited_count' AS BIGINT) AS favorited_count,
         CAST(nullif(body->'educations', 'null'::JSON) AS VARCHAR) AS educations,
         CAST(nullif(body->'locations', 'null'::JSON) AS VARCHAR) AS locations,
         CAST(nullif(body->'employments', 'null'::JSON) AS VARCHAR) AS employments,
         CAST(nullif(body->'business', 'null'::JSON) AS VARCHAR) AS business
  FROM p)
SELECT url_token, name, headline, description, user_type, avatar_url, answer_count, articles_count,
       follower_count, following_count, voteup_count, thanked_count, favorited_count,
       educations, locations, employments, business
FROM (SELECT *, row_number() OVER (PARTITION BY url_token ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM u WHERE url_token IS NOT NULL)
WHERE rn = 1
"""
