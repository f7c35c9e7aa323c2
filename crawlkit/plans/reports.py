"""Ingest, validation and crawl-health reports, and per-capture field views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions import text as C
from crawlkit.functions.urls import url_id as md5_id
from crawlkit.operators.merge import keep_latest_by_key, mark_members
from crawlkit.operators.records import is_json_object
from crawlkit.plans import records as PR
from crawlkit.plans.run import Run
from crawlkit.sources.tables import JSON_ROUTES, read_captures, read_table


def reject_reason(df: DataFrame, check_json: bool = False):
    """Why a capture is rejected, checked in order; NULL for a clean capture."""
    blank = F.col("body").isNull() | ~F.col("body").rlike(C.NOT_SPACE)
    reason = (F.when(F.col("route").isNull(), F.lit("no_route"))
              .when(F.col("status").isNull() | ~F.col("status").between(200, 299), F.lit("bad_status"))
              .when(blank, F.lit("no_body")))
    if check_json:
        reason = reason.when(F.col("route").isin(*JSON_ROUTES) & ~is_json_object(F.col("body")),
                             F.lit("unparseable"))
    return reason


def ingest_captures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read captures with the declared schema, drop copies, quarantine bad rows, write the clean table.

    Copies of a response are found on ids alone.  A table of bits, of a fixed
    size however many ids repeat, then splits the scan: only captures that may
    have copies are shuffled to keep one of each.  The clean table is
    written as ``captures.parquet`` in the run folder, partitioned by route: a
    folder holding it can be passed as ``data_dir`` to the other jobs, whose
    route filters then prune to the files of their route instead of scanning
    every capture.
    """
    run = Run(spark, "ingest_captures", out_dir)
    caps = read_captures(spark, data_dir)
    tagged = caps.withColumn("reason", reject_reason(caps))
    rejects = tagged.filter(F.col("reason").isNotNull()).select(
        "response_id", "route", F.lit("ingest_captures").alias("stage"), "reason", "url")
    run.write(rejects.dropDuplicates(["response_id"]), "rejects")
    clean = tagged.filter(F.col("reason").isNull()).select(*caps.columns)
    repeated = run.write(caps.groupBy("response_id").count().filter("count > 1").select("response_id"), "repeated")
    marked = mark_members(clean, repeated, "response_id", "may_repeat")
    once = marked.filter("may_repeat").dropDuplicates(["response_id"])
    clean = marked.filter("not may_repeat").unionByName(once).drop("may_repeat")
    clean.write.mode("overwrite").partitionBy("route").parquet(run.path("captures.parquet"))
    back = read_captures(spark, run.root)
    return back.select("response_id", "url", "request_url", "route", "status", "body", "fetched_at")


def rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected captures per route and reason.

    Reasons are computed before copies are dropped, so the shuffle carries
    only ids and short labels, never page bodies.
    """
    caps = read_captures(spark, data_dir)
    tagged = caps.select("response_id", "route", reject_reason(caps, check_json=True).alias("reason"))
    once = tagged.dropDuplicates(["response_id"])
    return once.filter(F.col("reason").isNotNull()).groupBy("route", "reason").agg(F.count(F.lit(1)).alias("n"))


def failed_url_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of 404 captures and their distinct URLs, sorted and comma-joined.

    The URL list is the result itself, so it ends in one row.  The capture
    count is a distinct count spread by response id.  URLs are made distinct
    first (map-side, so a URL failing very often is reduced in every task),
    then range-partitioned; each partition joins its sorted URLs and the
    last step only concatenates one piece per partition, in partition order,
    next to the one count row.
    """
    caps = read_captures(spark, data_dir).filter(F.col("status") == 404).select("response_id", "url")
    count = caps.agg(F.count_distinct("response_id").alias("n")).select(
        F.lit(-1).alias("part"), F.col("n").cast("long").alias("n"), F.lit(None).cast("string").alias("piece"))
    urls = caps.select("url").distinct().repartitionByRange("url")
    pieces = urls.groupBy(F.spark_partition_id().alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("url")), ",").alias("piece")).select(
        "part", F.lit(0).cast("long").alias("n"), "piece")
    total = count.unionByName(pieces).agg(
        F.sum("n").alias("failed_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("part") >= 0, F.struct("part", "piece")))), lambda x: x["piece"]), ",").alias("failed_urls"))
    return total.select(F.col("failed_count").cast("long").alias("failed_count"),
                        F.when(F.col("failed_count") > 0, F.col("failed_urls")).alias("failed_urls"))


def crawl_status_by_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crawl health per route: captures, distinct URLs, 2xx, errors and body characters."""
    caps = read_captures(spark, data_dir)
    slim = caps.select("response_id", "route", F.to_date("fetched_at").alias("day"), "url", "status",
                       F.length("body").alias("chars")).dropDuplicates(["response_id"])
    ok = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    return slim.groupBy("route", "day").agg(
        F.count(F.lit(1)).alias("captures"),
        F.countDistinct("url").alias("urls"),
        F.sum(ok.cast("long")).alias("ok"),
        F.sum((~ok).cast("long")).alias("errors"),
        F.coalesce(F.sum("chars").cast("long"), F.lit(0).cast("long")).alias("body_chars"),
    )


def url_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record id of every captured URL: hex MD5 of its UTF-8 text."""
    urls = read_captures(spark, data_dir).select("url").distinct()
    return urls.select("url", md5_id(F.col("url")).alias("url_object_id"))


def first_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite count text of each article capture and its first-integer reading."""
    v = PR.article_versions(spark, data_dir).select("response_id", F.col("fav_text").alias("text"))
    return v.dropDuplicates(["response_id"]).select("response_id", "text", C.first_int(F.col("text")).alias("n"))


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article content of each capture with markup deleted."""
    v = PR.article_versions(spark, data_dir).select("response_id", "content")
    return v.dropDuplicates(["response_id"]).select("response_id", F.col("content").alias("text"))


def parse_date_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication date of each article capture, or the capture date."""
    v = PR.article_versions(spark, data_dir).select("response_id", "created_time")
    return v.dropDuplicates(["response_id"])


def clean_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned work address of each job capture."""
    v = PR.job_versions(spark, data_dir).select("response_id", "job_addr")
    return v.dropDuplicates(["response_id"])


def format_times(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Answer creation and update times as 'yyyy-MM-dd HH:mm:ss' text."""
    a = PR.build_answers(spark, data_dir, write_tables=False)
    return a.select("answer_id", C.format_times(F.col("created_time"), tz=tz).alias("created_text"),
                    C.format_times(F.col("updated_time"), tz=tz).alias("updated_text"))


def asset_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image download manifest: a stored path per article cover URL."""
    a = PR.build_articles(spark, data_dir, write_tables=False).filter(F.size("front_image_url") > 0)
    e = a.select("url_object_id", F.explode("front_image_url").alias("image_url")).distinct()
    return e.select("url_object_id", "image_url",
                    C.asset_path(F.col("image_url"), F.col("url_object_id")).alias("path"))


def attach_image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's stored cover path: the latest successful store of its last cover URL."""
    a = PR.build_articles(spark, data_dir, write_tables=False).select(
        "url_object_id", F.try_element_at(F.col("front_image_url"), F.lit(-1)).alias("image_url"))
    assets = read_table(spark, data_dir, "asset_results").filter(
        F.coalesce(F.col("ok"), F.lit(False)) & F.col("path").isNotNull())
    stored = assets.groupBy("url").agg(F.max_by("path", F.struct("stored_at", "path")).alias("front_image_path"))
    j = a.join(stored, a["image_url"] == stored["url"], "left")
    return j.select("url_object_id", "front_image_path")


def answer_stats_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: distinct answers, total and best votes, total comments and the latest answer update.

    Answers are first reduced to their latest version, so an answer captured
    on several pages counts once with its newest figures.  Both steps are
    hash aggregations with map-side combining, so a question with very many
    answers is never gathered into one task.
    """
    latest = keep_latest_by_key(PR.answer_versions(spark, data_dir), ["answer_id"],
                                ["question_id", "voteup_count", "comments_count", "updated_time"],
                                order=("fetched_at", "response_id", "pos"))
    return latest.filter(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum("voteup_count").cast("long").alias("votes"),
        F.max("voteup_count").alias("top_votes"),
        F.sum("comments_count").cast("long").alias("comments"),
        F.max("updated_time").alias("last_updated"),
    )


def scan_collection(spark: SparkSession, data_dir: str, path: str | None = None, fmt: str = "parquet",
                    schema: str | None = None) -> DataFrame:
    """Read a stored collection back; without ``path`` the clean response table of an ingest run.

    ``schema`` declares the columns of formats that carry none, such as JSON, and saves a scan to infer them.
    """
    if path is None:
        return ingest_captures(spark, data_dir)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.format(fmt).load(path)


# Reference SQL (DuckDB, tables registered as views under their names) for the reports above.
URL_ID_SQL = "SELECT DISTINCT url, md5(url) AS url_object_id FROM captures"

CRAWL_STATUS_BY_ROUTE_DAY_SQL = """
WITH c AS (SELECT DISTINCT ON (response_id) * FROM captures)
SELECT route, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*) AS captures, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE status IS NULL OR status NOT BETWEEN 200 AND 299) AS errors,
       coalesce(sum(length(body)), 0) AS body_chars
FROM c GROUP BY ALL
"""

FAILED_URL_STATS_SQL = """
SELECT count(DISTINCT response_id) AS failed_count,
       CASE WHEN count(*) > 0 THEN string_agg(DISTINCT url, ',' ORDER BY url) END AS failed_urls
FROM captures WHERE status = 404
"""

REJECTS_REPORT_SQL = """
WITH c AS (SELECT DISTINCT ON (response_id) * FROM captures),
r AS (
  SELECT route, CASE
    WHEN route IS NULL THEN 'no_route'
    WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'bad_status'
    WHEN body IS NULL OR trim(body, E' \\t\\n\\r\\x0b\\x0c') = '' THEN 'no_body'
    WHEN route IN ('answers', 'followers', 'profile')
         AND NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) THEN 'unparseable'
  END AS reason
  FROM c)
SELECT route, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

INGEST_CAPTURES_SQL = """
SELECT response_id, url, request_url, route, status, body, timezone('UTC', fetched_at) AS fetched_at
FROM (SELECT DISTINCT ON (response_id) * FROM captures)
WHERE route IS NOT NULL AND status BETWEEN 200 AND 299 AND body IS NOT NULL
  AND trim(body, E' \\t\\n\\r\\x0b\\x0c') <> ''
"""

ANSWER_STATS_BY_QUESTION_SQL = """
WITH v AS (
  SELECT j.response_id, j.fetched_at, a.pos, a.value AS a
  FROM (SELECT DISTINCT ON (response_id) response_id, fetched_at, body FROM captures
        WHERE route = 'answers' AND status BETWEEN 200 AND 299 AND body IS NOT NULL
          AND json_valid(body) AND json_type(body) = 'OBJECT') j,
       LATERAL (SELECT generate_subscripts(CAST(json_extract(j.body, '$.data') AS JSON[]), 1) - 1 AS pos,
                       unnest(CAST(json_extract(j.body, '$.data') AS JSON[])) AS value) a
),
r AS (
  SELECT CAST(a->>'id' AS BIGINT) AS answer_id, CAST(a->'question'->>'id' AS BIGINT) AS question_id,
         CAST(a->>'voteup_count' AS BIGINT) AS voteup_count, CAST(a->>'comment_count' AS BIGINT) AS comments_count,
         to_timestamp(CAST(a->>'updated_time' AS BIGINT)) AS updated_time, fetched_at, response_id, pos
  FROM v WHERE a->>'id' IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY answer_id
                                              ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn FROM r)
  WHERE rn = 1
)
SELECT question_id, count(*) AS answers, sum(voteup_count) AS votes, max(voteup_count) AS top_votes,
       sum(comments_count) AS comments, timezone('UTC', max(updated_time)) AS last_updated
FROM latest WHERE question_id IS NOT NULL GROUP BY question_id
"""

FORMAT_TIMES_SQL = f"""
SELECT answer_id, strftime(created_time, '%Y-%m-%d %H:%M:%S') AS created_text,
       strftime(updated_time, '%Y-%m-%d %H:%M:%S') AS updated_text
FROM ({PR.BUILD_ANSWERS_SQL})
"""
