"""Jobs that bring stored tables up to date in several runs: SQL tables, document collections and the endpoint pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators import records as R
from crawlkit.operators.merge import VERSION_COLS, keep_first_by_key, merge_run
from crawlkit.plans import merges as PM
from crawlkit.plans import records as PR
from crawlkit.plans.run import Run
from crawlkit.sinks.files import add_unstored
from crawlkit.sources.tables import read_table, usable_pages

CUTOFF = "2024-01-01 00:00:00"  # UTC; parts the captures of the first run from those of the second
ANSWER_ORDER = (*VERSION_COLS, "pos")


def record_versions(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str, tuple[str, ...]]]:
    """Record versions by kind, with their key and the columns that order them; pages without a key are left out."""
    return {
        "articles": (PR.article_versions(spark, data_dir), "url_object_id", VERSION_COLS),
        "questions": (PR.question_versions(spark, data_dir).filter("question_id is not null"), "question_id", VERSION_COLS),
        "answers": (PR.answer_versions(spark, data_dir), "answer_id", ANSWER_ORDER),
        "jobs": (PR.job_versions(spark, data_dir).filter("job_id is not null"), "job_id", VERSION_COLS),
    }


MERGED_COLUMNS = {
    "articles": (PM.ARTICLE_KEPT, PM.ARTICLE_REFRESHED, "content"),
    "questions": (PM.QUESTION_KEPT, PM.QUESTION_REFRESHED, "content"),
    "answers": (PM.ANSWER_KEPT, PM.ANSWER_REFRESHED, "content"),
    "jobs": (PM.JOB_KEPT, PM.JOB_REFRESHED, "job_desc"),
}


def before(cutoff: str):
    return F.col("fetched_at") < F.lit(cutoff).cast("timestamp")


def update_sql_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Merge newly captured records into SQL tables that already hold rows, and tell what became of every row.

    The first run stores the captures before `cutoff` (UTC), the second merges all others.  Each run writes every
    table as ``<kind>/run=<n>``; the greatest number is the current table.  Returns kind, id, url, content and
    action per stored row: 'kept' if only the first run had versions of it, 'inserted' if only the second, else
    'updated'.  Thumbnails of articles come from other pages and are not stored here.
    """
    run, out = Run(spark, "update_sql_tables", out_dir), None
    for kind, (versions, key, order) in record_versions(spark, data_dir).items():
        kept, refreshed, content = MERGED_COLUMNS[kind]
        # Pages are parsed once; both runs read the written versions.
        versions = run.write(versions.select(*dict.fromkeys([key, *order, *kept, *refreshed])), f"versions/{kind}")
        stored = None
        for number, part in ((1, versions.filter(before(cutoff))), (2, versions.filter(~before(cutoff)))):
            stored = run.write(merge_run(stored, part, key, kept, refreshed, number, order), f"{kind}/run={number}")
        action = F.when(F.size("runs") == 2, "updated").when(F.array_contains("runs", 1), "kept").otherwise("inserted")
        rows = stored.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"), F.col("first.url").alias("url"),
                             F.col("last")[content].alias("content"), action.alias("action"))
        out = rows if out is None else out.unionByName(rows)
    return out


def backfill_collections(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Add older captures to document collections that already hold newer ones; stored documents are never replaced.

    The first run stores the captures from `cutoff` (UTC) on, the second, the backfill, all earlier ones.  Each adds
    the earliest version it has of every key that is not stored yet.  Endpoints are appended by both.  Returns kind,
    doc_id, response_id and run of every keyed document, read back from the collections.
    """
    run, out = Run(spark, "backfill_collections", out_dir), None
    for kind, (versions, key, order) in record_versions(spark, data_dir).items():
        versions = run.write(versions, f"versions/{kind}")
        for number, part in ((1, versions.filter(~before(cutoff))), (2, versions.filter(before(cutoff)))):
            first = keep_first_by_key(part, [key], [c for c in versions.columns if c != key], order).withColumn("run", F.lit(number))
            add_unstored(first, run.path(kind), key)
        rows = spark.read.schema(first.schema).parquet(run.path(kind)).select(
            F.lit(kind).alias("kind"), F.col(key).cast("string").alias("doc_id"), "response_id", "run")
        out = rows if out is None else out.unionByName(rows)
    pages = usable_pages(spark, data_dir, ("proxy_list",))
    for part in (pages.filter(~before(cutoff)), pages.filter(before(cutoff))):
        listed = R.endpoint_records(part).dropDuplicates(["response_id", "row_pos"])
        listed.select("response_id", "ip", "port", "proxy_type", "speed").write.mode("append").parquet(run.path("endpoints"))
    return out


def refresh_endpoint_pool(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listed endpoints whose latest health check succeeded, with type and speed from their latest listing.

    Appends the captured proxy lists to the stored collection ``endpoints``, reads it back and writes the refreshed
    ``pool``.  Listings and checks are reduced to one row per endpoint before they meet, so an endpoint that is
    checked very often does not burden one task.
    """
    run = Run(spark, "refresh_endpoint_pool", out_dir)
    pages = usable_pages(spark, data_dir, ("proxy_list",))
    times = pages.select("response_id", "fetched_at").distinct()
    listed = R.endpoint_records(pages).dropDuplicates(["response_id", "row_pos"]).join(times, "response_id")
    listed.select("ip", "port", "proxy_type", "speed", "fetched_at", "response_id", "row_pos").write.mode("append").parquet(run.path("endpoints"))
    pair, ok = ["ip", "port"], F.col("last.status").between(200, 300)
    latest = spark.read.schema(listed.select("ip", "port", "proxy_type", "speed", "fetched_at", "response_id", "row_pos").schema).parquet(
        run.path("endpoints")).dropna(subset=pair).groupBy(*pair).agg(
        F.max_by(F.struct("proxy_type", "speed"), F.struct("fetched_at", "response_id", "row_pos")).alias("listing"))
    checks = read_table(spark, data_dir, "listed_checks").dropna(subset=pair).groupBy(*pair).agg(
        F.max_by(F.struct("status", "checked_at"), F.struct("checked_at", "check_id")).alias("last"))
    return run.write(latest.join(checks.filter(ok), pair).select(
        *pair, "listing.proxy_type", "listing.speed", F.col("last.status").alias("last_status"), F.col("last.checked_at").alias("last_checked_at")), "pool")
