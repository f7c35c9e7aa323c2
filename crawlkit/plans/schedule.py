"""What to fetch next: failed URLs, pages due again, API requests still to make, images not stored yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators import records as R
from crawlkit.operators.merge import keep_latest_by_key
from crawlkit.plans import crawl
from crawlkit.plans.merges import with_previous
from crawlkit.plans.run import Run
from crawlkit.sources.tables import is_usable, read_captures, read_table, usable_pages, version


def capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(url, response_id, fetched_at, route, status, ok) of every capture once, without its body."""
    caps = read_captures(spark, data_dir)
    return caps.select("url", "response_id", "fetched_at", "route", "status", F.coalesce(is_usable(caps), F.lit(False)).alias("ok")).dropDuplicates(["response_id"])


def failing_urls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """URLs whose latest capture failed, with the number of failures since the last success.

    The latest capture and the last success of a URL come from one aggregation.  Only failed captures of URLs that
    still fail are then counted, each in its own task, so a URL that is captured very often needs no task of its own.
    """
    caps = Run(spark, "failing_urls", out_dir).write(capture_outcomes(spark, data_dir), "outcomes")
    last = caps.groupBy("url").agg(F.max_by(F.struct("route", "status", "ok"), version()).alias("last"), F.max(F.when(F.col("ok"), version())).alias("success"))
    failing = last.filter("not last.ok").select("url", F.col("last.route").alias("last_route"), F.col("last.status").alias("last_status"), "success")
    since = caps.filter("not ok").join(failing, "url").filter(F.col("success").isNull() | (version() > F.col("success")))
    return since.groupBy("url").agg(
        F.first("last_route").alias("route"), F.first("last_status").alias("last_status"), F.count("*").alias("failures"),
        F.first("success.fetched_at").alias("last_success_at"))


def recrawl_schedule(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each page is worth fetching again: it waits for as long as its content lasted so far, on average.

    Bodies are compared by their hashes, so none is shuffled.  URLs whose latest capture failed belong to `failing_urls`.
    """
    run = Run(spark, "recrawl_schedule", out_dir)
    caps = read_captures(spark, data_dir)
    every = run.write(caps.select("url", "response_id", "fetched_at", "route", F.coalesce(is_usable(caps), F.lit(False)).alias("ok"),
                                  F.xxhash64("body").alias("content")).dropDuplicates(["response_id"]), "captures")
    latest = keep_latest_by_key(every, ["url"], ["route", "ok"]).filter("ok").drop("ok")
    seen = with_previous(every.filter("ok"), "url", "content", ("fetched_at", "response_id"), run.path("ranged"))
    counts = seen.groupBy("url").agg(F.count("*").alias("captures"), F.count_if(F.col("content") != F.col("previous_content")).alias("changes"),
                                     F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last_fetched_at"))
    wait = F.expr("(unix_micros(last_fetched_at) - unix_micros(first)) div (1000000 * (changes + 1))")
    return latest.join(counts, "url").withColumn("wait_seconds", wait).select(
        "url", "route", "captures", "changes", "last_fetched_at", "wait_seconds",
        F.timestamp_micros(F.unix_micros("last_fetched_at") + F.col("wait_seconds") * 1_000_000).alias("due_at"))


MEMBER_PROFILE_API = ("https://ask.example.org/api/v4/members/", "?include=locations,employments,educations,business")


def request_key(url) -> list:
    """What makes API requests the same: the path, and the offset of the page."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    offset = F.regexp_extract(query, r"(?:^|&)offset=([0-9]+)(?:&|$)", 1)
    return [F.regexp_extract(url, r"^[^?#]*", 0).alias("path"), F.coalesce(offset.try_cast("long"), F.lit(0).cast("long")).alias("page_offset")]


def next_api_frontier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """API requests a crawl still has to make: answer pages, follow lists and the profiles of the users on them.

    Requests that were captured or seen before are left out, whatever their other parameters.
    """
    run = Run(spark, "next_api_frontier", out_dir)
    expanded = crawl.expand_api_requests(spark, data_dir).select(F.when(F.col("kind") == "answers", "answers").otherwise("followers").alias("route"), "url")
    further = crawl.next_page_json(spark, data_dir).select("route", F.col("next_url").alias("url"))
    lists = usable_pages(spark, data_dir, ("followers",)).filter(R.is_json_object(F.col("body")))
    token = lists.select(F.explode(F.from_json("body", R.FOLLOWER_PAGE)["data"]["url_token"]).alias("token")).filter("token != ''").distinct()
    profiles = token.select(F.lit("profile").alias("route"), F.concat(F.lit(MEMBER_PROFILE_API[0]), "token", F.lit(MEMBER_PROFILE_API[1])).alias("url"))
    wanted = expanded.unionByName(further).unionByName(profiles).select(*request_key(F.col("url")), "route", "url").groupBy("path", "page_offset").agg(
        F.min(F.struct("url", "route")).alias("first"))
    done = read_captures(spark, data_dir).select("url").unionByName(read_table(spark, data_dir, "seen_requests").select("url")).select(*request_key(F.col("url"))).distinct()
    return run.write(wanted.join(done, ["path", "page_offset"], "left_anti").select("path", "page_offset", "first.route", "first.url"), "frontier")


def next_image_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images of captured pages that are not stored yet, with the pages that show them and their failed attempts.

    Blog thumbnails and question pictures count. One successful attempt is enough, whatever came before or after it.
    """
    thumbs = R.listing_entries(crawl.listing_pages(spark, data_dir)).select(
        F.col("thumb_url").alias("image_url"), "url", F.lit(True).alias("thumbnail"))
    pictures = R.image_records(usable_pages(spark, data_dir, ("question",))).filter("image_url != ''").select(
        F.col("image_abs").alias("image_url"), "url", F.lit(False).alias("thumbnail"))
    shown = thumbs.unionByName(pictures).filter(F.col("image_url").rlike("^(?i)https?://")).groupBy("image_url", "url").agg(
        F.bool_or("thumbnail").alias("thumbnail"))
    images = shown.groupBy("image_url").agg(
        F.when(F.bool_or("thumbnail"), "thumbnail").otherwise("question").alias("source"), F.count("*").alias("pages"))
    attempts = read_table(spark, data_dir, "asset_results").distinct().groupBy(F.col("url").alias("image_url")).agg(
        F.coalesce(F.bool_or(F.col("ok") & F.col("path").isNotNull()), F.lit(False)).alias("stored"),
        F.count("*").alias("failed_attempts"), F.max("stored_at").alias("last_attempt_at"))
    return images.join(attempts, "image_url", "left").filter("stored is null or not stored").select(
        "image_url", "source", "pages", F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"), "last_attempt_at")
