"""Jobs that write record tables to files or SQL tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators.merge import update_stored
from crawlkit.plans import merges as PM
from crawlkit.plans import records as PR
from crawlkit.plans.documents import search_docs
from crawlkit.plans.run import Run
from crawlkit.session import newest
from crawlkit.sinks import files as K
from crawlkit.sinks.jdbc import write_jdbc

ARTICLE_JSON_SCHEMA = ("url_object_id string, url string, title string, created_time string, "
                       "front_image_url array<string>, voteup_count bigint, comments_count bigint, "
                       "fav_count bigint, tags string, content string")


def write_jsonl_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Articles as UTF-8 JSON lines (replacing earlier output), read back."""
    run = Run(spark, "write_jsonl_records", out_dir)
    K.write_jsonl(PR.build_articles(spark, data_dir, write_tables=False), run.path("articles"))
    back = spark.read.schema(ARTICLE_JSON_SCHEMA).json(run.path("articles"))
    return back.select("url_object_id", "title", "created_time", "content")


def write_json_arrays(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_records: int = K.MAX_ARRAY_RECORDS) -> DataFrame:
    """Questions as bounded JSON array shards, read back one row per question."""
    run = Run(spark, "write_json_arrays", out_dir)
    qs = PR.build_questions(spark, data_dir)
    K.write_json_arrays(qs, run.path("questions"), "question_id", max_records)
    back = K.read_json_arrays(spark, run.path("questions"), qs.schema)
    return back.select("question_id", "title", "answers_count")


SEARCH_DOC_SCHEMA = ("id string, title string, url string, tags string, content string, created_time date, "
                     "suggests array<struct<input:array<string>,weight:int>>")


def write_search_bulk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search documents as bulk-load text, read back one row per action pair."""
    run = Run(spark, "write_search_bulk", out_dir)
    K.write_bulk(search_docs(spark, data_dir), run.path("bulk"))
    return K.read_bulk(spark, run.path("bulk"), SEARCH_DOC_SCHEMA).select("index", "id", "title")


SQL_TABLES = {
    "jobbole": ("url_object_id", PM.upsert_articles, PM.ARTICLE_REFRESHED),
    "question": ("question_id", PM.upsert_questions, PM.QUESTION_REFRESHED),
    "answer": ("answer_id", PM.upsert_answers, PM.ANSWER_REFRESHED),
    "lagou_job": ("job_id", PM.upsert_jobs, PM.JOB_REFRESHED),
}


def export_sql_rows(spark: SparkSession, data_dir: str, jdbc_url: str | None = None, out_dir: str | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Article, question, answer and job rows inserted into SQL tables, or updated where their key is stored.

    Every export is written as ``<table>/export=<number>`` under ``out_dir``; the highest number is the whole current
    table.  With ``jdbc_url`` the stored rows come from the SQL table instead, which must exist, and the merged rows
    replace it.  Should that write break off, the written export still holds all rows.  Returns the rows per table.
    """
    run = Run(spark, "export_sql_rows", out_dir)
    out = None
    for table, (key, build, refreshed) in SQL_TABLES.items():
        new, last = build(spark, data_dir), newest(spark, run.path(table), "export")
        if jdbc_url:
            new = update_stored(spark.read.jdbc(jdbc_url, table, properties=properties or {}), new, key, refreshed)
        elif last is not None:
            new = update_stored(spark.read.parquet(run.path(f"{table}/export={last}")), new, key, refreshed)
        rows = run.write(new, f"{table}/export={0 if last is None else last + 1}")
        if jdbc_url:
            write_jdbc(rows, jdbc_url, table, properties)
        summary = rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table"), F.lit(key).alias("key"), "rows")
        out = summary if out is None else out.unionByName(summary)
    return out
