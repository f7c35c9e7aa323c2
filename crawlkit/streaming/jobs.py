"""Streaming jobs over captures: record tables, URL dedup and question upserts.

Captures are read as a file stream with the declared schema.  Progress is
kept in a checkpoint folder, so a stopped job resumes where it left off and
no capture is lost or merged twice; re-merging is harmless anyway because
every merge reduces by version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators import records as R
from crawlkit.operators.merge import keep_first_by_key, keep_latest_by_key
from crawlkit.plans import merges as PM
from crawlkit.plans import records as PR
from crawlkit.plans.run import Run
from crawlkit.sources.tables import CAPTURES, table_path
from crawlkit.streaming.keyed_table import KeyedTable, run_available

VER = ("fetched_at", "response_id")


def read_capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures under ``path`` (a folder, a glob or one file) as a stream, read with the declared schema."""
    # Late files count however old they are: by default a file a week older than the newest one is skipped silently.
    r = spark.readStream.schema(CAPTURES).option("maxFileAge", "36500d")
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single file: read it through a one-name glob so its folder can be the base path.
        folder, name = path.rsplit("/", 1)
        r = r.option("basePath", folder)
        path = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _usable(batch: DataFrame, route: str) -> DataFrame:
    ok = batch["status"].between(200, 299) & batch["body"].isNotNull() & (batch["route"] == route)
    return batch.filter(ok)


def _latest(keys: list[str], cols: tuple[str, ...]):
    def merge(df: DataFrame) -> DataFrame:
        return keep_latest_by_key(df, keys, [*cols, *VER], order=VER)
    return merge


def record_tables(spark: SparkSession, root: str) -> dict[str, tuple[KeyedTable, callable]]:
    """The article, question and job tables of a streaming run, with their batch extractors."""
    art_cols = tuple(c for c in PR.ARTICLE_COLUMNS if c not in ("url_object_id", "front_image_url"))
    q_cols = tuple(c for c in PR.QUESTION_COLUMNS if c != "question_id")
    j_cols = tuple(c for c in PR.JOB_COLUMNS if c != "job_id")

    def articles(b):
        v = R.article_records(_usable(b, "article").select("response_id", "url", "fetched_at", "body"))
        return v.select("url_object_id", *art_cols, *VER)

    def questions(b):
        v = R.question_records(_usable(b, "question").select("response_id", "url", "fetched_at", "body"))
        return v.filter(F.col("question_id").isNotNull()).select("question_id", *q_cols, *VER)

    def jobs(b):
        v = R.job_records(_usable(b, "job").select("response_id", "url", "fetched_at", "body"))
        return v.filter(F.col("job_id").isNotNull()).select("job_id", *j_cols, *VER)

    return {
        "articles": (KeyedTable(spark, f"{root}/articles", ["url_object_id"], _latest(["url_object_id"], art_cols)),
                     articles),
        "questions": (KeyedTable(spark, f"{root}/questions", ["question_id"], _latest(["question_id"], q_cols)),
                      questions),
        "jobs": (KeyedTable(spark, f"{root}/jobs", ["job_id"], _latest(["job_id"], j_cols)), jobs),
    }


def stream_captures_to_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the article, question and job tables current from a capture stream; return the questions."""
    run = Run(spark, "stream_captures_to_records", out_dir)
    tables = record_tables(spark, run.path("tables"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each table reads the batch's files for itself: keeping page bodies of a whole backlog would cost more.
        for table, extract in tables.values():
            table.merge_batch(extract(batch), batch_id)

    stream = read_capture_stream(spark, source or _source(data_dir), max_files_per_trigger)
    run_available(stream, process, run.path("checkpoint"))
    q = tables["questions"][0].read()
    if q is None:
        return spark.createDataFrame([], "question_id bigint, url string, title string, answers_count bigint, "
                                         "crawl_time timestamp")
    return q.select("question_id", "url", "title", "answers_count", "crawl_time")


def stream_dedup_urls(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct captured URL once, with its first capture time and number of captures.

    The stream keeps the exact set of (url, response_id) pairs in a keyed
    table, so copies arriving in different batches are counted once; the
    per-URL view aggregates that table.
    """
    run = Run(spark, "stream_dedup_urls", out_dir)
    pairs = KeyedTable(spark, run.path("pairs"), ["url", "response_id"],
                       lambda df: keep_first_by_key(df, ["url", "response_id"], ["fetched_at"], order=VER))

    def process(batch: DataFrame, batch_id: int) -> None:
        pairs.merge_batch(batch.select("url", "response_id", "fetched_at"), batch_id)

    stream = read_capture_stream(spark, source or _source(data_dir), max_files_per_trigger)
    run_available(stream, process, run.path("checkpoint"))
    table = pairs.read()
    if table is None:
        return spark.createDataFrame([], "url string, first_fetched_at timestamp, captures bigint")
    return table.groupBy("url").agg(F.min("fetched_at").alias("first_fetched_at"),
                                    F.count(F.lit(1)).alias("captures"))


def _upsert_merge(df: DataFrame) -> DataFrame:
    kept = [*PM.QUESTION_KEPT, "first_fetched_at", "first_response_id"]
    refreshed = [*PM.QUESTION_REFRESHED, "last_fetched_at", "last_response_id"]
    m = df.groupBy("question_id").agg(
        F.min_by(F.struct(*kept), F.struct("first_fetched_at", "first_response_id")).alias("_f"),
        F.max_by(F.struct(*refreshed), F.struct("last_fetched_at", "last_response_id")).alias("_l"))
    return m.select("question_id", *[F.col("_f")[c].alias(c) for c in kept],
                    *[F.col("_l")[c].alias(c) for c in refreshed])


def stream_upsert_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A question table merged by the SQL upsert rule as captures stream in, late ones included.

    Each row carries the version of its first and of its last capture, so a
    late capture is placed by its capture time, not by when it arrived.
    """
    run = Run(spark, "stream_upsert_questions", out_dir)
    table = KeyedTable(spark, run.path("questions"), ["question_id"], _upsert_merge)

    def process(batch: DataFrame, batch_id: int) -> None:
        v = R.question_records(_usable(batch, "question").select("response_id", "url", "fetched_at", "body"))
        v = v.filter(F.col("question_id").isNotNull()).select(
            "question_id", *PM.QUESTION_KEPT,
            F.col("fetched_at").alias("first_fetched_at"), F.col("response_id").alias("first_response_id"),
            *PM.QUESTION_REFRESHED,
            F.col("fetched_at").alias("last_fetched_at"), F.col("response_id").alias("last_response_id"))
        table.merge_batch(v, batch_id)

    stream = read_capture_stream(spark, source or _source(data_dir), max_files_per_trigger)
    run_available(stream, process, run.path("checkpoint"))
    q = table.read()
    cols = ("question_id", "title", "url", "topics", "crawl_time", "content", "answers_count", "comments_count",
            "watch_user_count", "click_count")
    if q is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(cols, ("bigint", "string", "string", "string", "timestamp", "string",
                                               "bigint", "bigint", "bigint", "bigint"))))
    return q.select(*cols)


def _source(data_dir: str) -> str:
    return table_path(data_dir, "captures")


# Reference SQL (DuckDB, tables registered as views under their names) of the URL stream's final result.
STREAM_DEDUP_URLS_SQL = """
SELECT url, timezone('UTC', min(fetched_at)) AS first_fetched_at, count(DISTINCT response_id) AS captures
FROM captures GROUP BY url
"""
