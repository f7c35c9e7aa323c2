"""Keyed stores and SQL-style upserts over record versions, and count histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.functions import text as C
from crawlkit.functions.urls import first_digits
from crawlkit.operators.merge import keep_first_by_key, keep_latest_by_key, upsert_by_key
from crawlkit.plans import records as PR
from crawlkit.plans.run import Run
from crawlkit.session import write_parquet
from crawlkit.sinks.files import add_unstored
from crawlkit.sources.tables import read_captures


def _usable_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_captures(spark, data_dir)
    return df.filter(df["status"].between(200, 299) & df["body"].isNotNull())


def keep_first_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only store: the earliest usable capture of each URL; later ones are refused."""
    return keep_first_by_key(_usable_captures(spark, data_dir), ["url"], ["response_id", "fetched_at", "body"])


def keep_latest_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save-under-id store: the latest usable capture of each URL, with its number of versions.

    One aggregation: ``max_by`` and the distinct count are both reduced map-side,
    so the URL captured most often is never gathered whole into one task.
    """
    caps = _usable_captures(spark, data_dir)
    latest = keep_latest_by_key(caps, ["url"], ["response_id", "fetched_at", "body"])
    versions = caps.select("url", "response_id").distinct().groupBy("url").agg(F.count(F.lit(1)).alias("versions"))
    return latest.join(versions, "url")


ARTICLE_KEPT = ("title", "url", "created_time", "comments_count", "voteup_count", "tags")
ARTICLE_REFRESHED = ("content", "fav_count")


def upsert_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article versions merged as the SQL upsert does: first values kept, content and favourites refreshed."""
    # Written once: the merge and the thumbnails both read it, and pages are parsed for neither again.
    versions = Run(spark, "upsert_articles", out_dir).write(PR.article_versions(spark, data_dir), "article_versions")
    merged = upsert_by_key(versions, ["url_object_id"], ARTICLE_KEPT, ARTICLE_REFRESHED)
    with_thumb = PR.attach_listing_context(merged, versions, PR.listing_thumbnails(spark, data_dir))
    return with_thumb.select("url_object_id", "title", "url", "created_time",
                             C.first_or_empty(F.col("front_image_url")).alias("front_image_url"),
                             "comments_count", "voteup_count", "tags", "content", "fav_count")


QUESTION_KEPT = ("title", "topics", "url", "crawl_time")
QUESTION_REFRESHED = ("content", "answers_count", "comments_count", "watch_user_count", "click_count")


def upsert_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question versions merged: identity fields from the first version, content and counts from the last."""
    versions = PR.question_versions(spark, data_dir).filter(F.col("question_id").isNotNull())
    return upsert_by_key(versions, ["question_id"], QUESTION_KEPT, QUESTION_REFRESHED)


ANSWER_KEPT = ("url", "question_id", "author_id", "created_time", "crawl_time")
ANSWER_REFRESHED = ("content", "comments_count", "voteup_count", "updated_time")


def upsert_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer versions merged; refreshed fields take the latest value even when it is NULL."""
    return upsert_by_key(PR.answer_versions(spark, data_dir), ["answer_id"], ANSWER_KEPT, ANSWER_REFRESHED,
                         order=("fetched_at", "response_id", "pos"))


JOB_KEPT = ("url", "title", "salary", "job_city", "company_name", "crawl_time")
JOB_REFRESHED = ("job_desc",)


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job versions merged: everything from the first version except the refreshed description."""
    versions = PR.job_versions(spark, data_dir).filter(F.col("job_id").isNotNull())
    return upsert_by_key(versions, ["job_id"], JOB_KEPT, JOB_REFRESHED)


def with_previous(df: DataFrame, key: str, value: str, order: tuple[str, ...], path: str) -> DataFrame:
    """Add ``previous_<value>``: the value of the previous row of the same key, NULL in its first row.

    A plain window over ``key`` would put every row of a hot key in one task.
    Instead the rows are range-partitioned on (key, order), which splits even
    a single hot key evenly across tasks, and each row is tagged with its
    range partition; the tagged table is written to ``path`` so the tags are
    fixed.  Rows are then windowed within (key, partition); the first row of
    each such group takes its previous value from the last row of the same
    key in the nearest earlier partition, found by a second window over a
    table with one row per (key, partition).  Both windows stay bounded by
    the size of one range partition, however skewed the key.
    """
    tagged = df.repartitionByRange(key, *order).withColumn("_bucket", F.spark_partition_id())
    d = write_parquet(tagged, path)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    d = d.withColumn("_prev", F.lag(value).over(w_in)).withColumn("_rn", F.row_number().over(w_in))
    last = d.groupBy(key, "_bucket").agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    last = last.withColumn("_prev_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
    d = d.join(last.select(key, "_bucket", "_prev_bucket"), [key, "_bucket"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev"))
    return d.withColumn(f"previous_{value}", prev).drop("_bucket", "_prev", "_rn", "_prev_bucket")


def with_running_totals(df: DataFrame, key: str, values: tuple[str, ...], order: tuple[str, ...], path: str) -> DataFrame:
    """Add ``total_<value>`` for each value: its sum over the rows of the same key up to and including this one.

    Rows are range-partitioned as in ``with_previous``, so a hot key is summed in many tasks; each range then adds the
    totals of the ranges before it.
    """
    d = write_parquet(df.repartitionByRange(key, *order).withColumn("_bucket", F.spark_partition_id()), path)
    sums = d.groupBy(key, "_bucket").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "_bucket", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[F.sum(v).over(inside).alias(f"total_{v}") for v in values]).join(sums, [key, "_bucket"])
    return d.withColumns({f"total_{v}": F.col(f"total_{v}") + F.col(f"_{v}") for v in values}).drop("_bucket", *[f"_{v}" for v in values])


def delta_from_previous(df: DataFrame, key: str, value: str, order: tuple[str, ...], path: str) -> DataFrame:
    """Add ``<value>_delta``: the value minus that of the previous row of the same key."""
    before = f"previous_{value}"
    return with_previous(df, key, value, order, path).withColumn(f"{value}_delta", F.col(value) - F.col(before)).drop(before)


def question_count_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-question time series of counts across captures, with the change in answers."""
    run = Run(spark, "question_count_history", out_dir)
    v = PR.question_versions(spark, data_dir).filter(F.col("question_id").isNotNull()) \
        .select("question_id", "response_id", "fetched_at", "answers_count", "watch_user_count") \
        .dropDuplicates(["response_id"])
    h = delta_from_previous(v, "question_id", "answers_count", ("fetched_at", "response_id"), run.path("ranged"))
    return h.select("question_id", "response_id", "fetched_at", "answers_count", "watch_user_count",
                    F.col("answers_count_delta").alias("answers_delta"))


POSTING_FIELDS = ("title", "salary", "job_city", "work_years", "degree_need", "job_type")


def job_posting_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each version of every job posting, and from when to when it was online.

    A version lasts until a capture shows other values or finds the posting gone (status 404). A posting that comes back
    starts a new version. Failed captures and pages without a title tell nothing and are left out.
    """
    run, order = Run(spark, "job_posting_history", out_dir), ("fetched_at", "response_id")
    shown = PR.job_versions(spark, data_dir).filter("title is not null").select("job_id", *order, F.struct(*POSTING_FIELDS).alias("posting"))
    gone = read_captures(spark, data_dir).filter("route = 'job' and status = 404").select(
        first_digits(F.col("url")).alias("job_id"), *order, F.lit(None).cast(shown.schema["posting"].dataType).alias("posting"))
    seen = shown.unionByName(gone).filter("job_id is not null").dropDuplicates(["response_id"]).withColumn("state", F.struct("posting"))
    seen = with_previous(seen, "job_id", "state", order, run.path("ranged"))
    began = ~F.col("state").eqNullSafe(F.col("previous_state"))
    steps = seen.select("job_id", *order, "posting", began.cast("int").alias("runs"), (began & F.col("posting").isNotNull()).cast("int").alias("versions"))
    runs = run.write(with_running_totals(steps, "job_id", ("runs", "versions"), order, run.path("steps")).groupBy("job_id", "total_runs").agg(
        F.first("total_versions").cast("int").alias("version"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("captures"),
        F.first("posting").alias("posting")), "runs")
    ends = runs.select("job_id", (F.col("total_runs") - 1).alias("total_runs"), F.col("valid_from").alias("valid_to"))
    return runs.filter("posting is not null").join(ends, ["job_id", "total_runs"], "left").select(
        "job_id", "version", "valid_from", "valid_to", "captures", "posting.*")


def write_collections(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
                      ) -> DataFrame:
    """One collection folder per record kind, first version of each key kept; endpoints appended.

    A key that an earlier run stored under ``out_dir`` stays as it is; only new keys are added.
    """
    run = Run(spark, "write_collections", out_dir)
    kinds = {
        "articles": (PR.article_versions(spark, data_dir), "url_object_id", ("fetched_at", "response_id")),
        "questions": (PR.question_versions(spark, data_dir).filter(F.col("question_id").isNotNull()),
                      "question_id", ("fetched_at", "response_id")),
        "answers": (PR.answer_versions(spark, data_dir), "answer_id", ("fetched_at", "response_id", "pos")),
        "jobs": (PR.job_versions(spark, data_dir).filter(F.col("job_id").isNotNull()), "job_id",
                 ("fetched_at", "response_id")),
    }
    out = None
    for kind, (versions, key, order) in kinds.items():
        first = keep_first_by_key(versions, [key], [c for c in versions.columns if c != key], order=order)
        add_unstored(first, run.path(kind), key, fmt)
        back = spark.read.schema(first.schema).format(fmt).load(run.path(kind)).select(
            F.lit(kind).alias("kind"), F.col(key).cast("string").alias("doc_id"), "response_id")
        out = back if out is None else out.unionByName(back)
    PR.endpoint_rows(spark, data_dir).select("response_id", "ip", "port", "proxy_type", "speed") \
        .write.mode("append").format(fmt).save(run.path("endpoints"))
    return out


# Reference SQL (DuckDB, tables registered as views under their names) for the URL stores.
KEEP_FIRST_BY_URL_SQL = """
SELECT url, response_id, timezone('UTC', fetched_at) AS fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS rn
  FROM captures WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL) WHERE rn = 1
"""

KEEP_LATEST_BY_URL_SQL = """
SELECT url, response_id, timezone('UTC', fetched_at) AS fetched_at, body, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS rn,
         count(DISTINCT response_id) OVER (PARTITION BY url) AS versions
  FROM captures WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL) WHERE rn = 1
"""

UPSERT_ANSWERS_SQL = f"""
WITH v AS ({PR.ANSWER_ROWS_SQL})
SELECT f.answer_id, f.url, f.question_id, f.author_id, f.created_time, f.crawl_time,
       l.content, l.comments_count, l.voteup_count, l.updated_time
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY answer_id
                                                  ORDER BY fetched_at, response_id, pos) AS rn FROM v)
      WHERE rn = 1) f
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY answer_id
                                                  ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
                     FROM v) WHERE rn = 1) l USING (answer_id)
"""

# Kept (earliest) version per key of each record kind; keys come from the URL or the answer JSON.
WRITE_COLLECTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (response_id) response_id, route, url, fetched_at FROM captures
           WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL),
k AS (
  SELECT 'articles' AS kind, md5(url) AS doc_id, fetched_at, response_id, 0 AS pos FROM c WHERE route = 'article'
  UNION ALL
  SELECT 'questions', CAST(TRY_CAST(nullif(regexp_extract(url, '[0-9]+'), '') AS BIGINT) AS VARCHAR),
         fetched_at, response_id, 0 FROM c WHERE route = 'question'
  UNION ALL
  SELECT 'jobs', CAST(TRY_CAST(nullif(regexp_extract(url, '[0-9]+'), '') AS BIGINT) AS VARCHAR),
         fetched_at, response_id, 0 FROM c WHERE route = 'job'
  UNION ALL
  SELECT 'answers', CAST(answer_id AS VARCHAR), fetched_at, response_id, pos FROM ({PR.ANSWER_ROWS_SQL}))
SELECT kind, doc_id, response_id FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, doc_id ORDER BY fetched_at, response_id, pos) AS rn
  FROM k WHERE doc_id IS NOT NULL)
WHERE rn = 1
"""
