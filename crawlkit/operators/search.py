"""Search and document-store preparation: search documents and store documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.functions import text as C
from crawlkit.functions.tokens import build_suggestions

# Index and document type of each record kind.
ARTICLE_INDEX = ("jobbole", "article")
QUESTION_INDEX = ("zhihu", "question")
JOB_INDEX = ("lagou", "job")

TITLE_WEIGHT = 10
TAGS_WEIGHT = 7

SEARCH_COLUMNS = ("index", "doc_type", "id", "title", "url", "tags", "content", "created_time", "suggests")


def job_tags(jobs: DataFrame):
    return F.concat_ws(",", jobs["job_city"], jobs["work_years"], jobs["job_type"])


def _doc(df: DataFrame, index: tuple[str, str], id_col, tags, content, created, dedupe: bool) -> DataFrame:
    return df.select(
        F.lit(index[0]).alias("index"), F.lit(index[1]).alias("doc_type"), id_col.alias("id"),
        F.col("title"), F.col("url"), tags.alias("tags"), content.alias("content"),
        created.alias("created_time"),
        build_suggestions([(F.col("title"), TITLE_WEIGHT), (tags, TAGS_WEIGHT)], dedupe).alias("suggests"),
    )


def article_search_docs(articles: DataFrame, dedupe_fields: bool = False) -> DataFrame:
    return _doc(articles, ARTICLE_INDEX, F.col("url_object_id"), F.col("tags"), F.col("content"),
                F.col("created_time"), dedupe_fields)


def question_search_docs(questions: DataFrame, dedupe_fields: bool = False) -> DataFrame:
    return _doc(questions, QUESTION_INDEX, F.col("question_id").cast("string"), F.col("topics"),
                F.col("content"), F.lit(None).cast("date"), dedupe_fields)


def job_search_docs(jobs: DataFrame, dedupe_fields: bool = False) -> DataFrame:
    # concat, not concat_ws: a missing company or description leaves the content NULL.
    content = F.concat(F.lit("「"), F.col("company_name"), F.lit("」"), F.col("job_desc"))
    return _doc(jobs, JOB_INDEX, F.col("url_object_id"), job_tags(jobs), content, F.lit(None).cast("date"),
                dedupe_fields)


def search_docs(articles: DataFrame, questions: DataFrame, jobs: DataFrame, dedupe_fields: bool = False) -> DataFrame:
    """Search documents of all three kinds in one table."""
    return (article_search_docs(articles, dedupe_fields)
            .unionByName(question_search_docs(questions, dedupe_fields))
            .unionByName(job_search_docs(jobs, dedupe_fields)))


def article_store_docs(articles: DataFrame) -> DataFrame:
    """Ten-field store documents: text date, tag-free trimmed content, cover URLs as a list."""
    return articles.select(
        F.col("url_object_id").alias("_id"), "title", "url",
        F.date_format("created_time", "yyyy-MM-dd").alias("created_time"),
        C.unicode_trim(C.strip_tags(F.col("content"))).alias("content"),
        "tags", "front_image_url", "comments_count", "fav_count", "voteup_count",
    )


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Bulk-load text: an action line naming index, type and id, then the document line."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_type").alias("_type"),
                                         F.col("id").alias("_id")).alias("index")))
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns if c not in ("index", "doc_type")]))
    return docs.select("index", F.concat(action, F.lit("\n"), body).alias("value"))
