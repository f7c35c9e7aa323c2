"""Search documents, suggestion terms and store documents built from the record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.functions.tokens import all_terms
from crawlkit.functions.tokens import analyze_tokens as terms_of
from crawlkit.functions.tokens import build_suggestions as suggestions
from crawlkit.operators import search as S
from crawlkit.operators.relevance import best_documents
from crawlkit.plans import records as PR
from crawlkit.plans.run import Run


def record_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest articles, questions and jobs, without writing the record tables or their rejects."""
    return (PR.build_articles(spark, data_dir, write_tables=False),
            PR.build_questions(spark, data_dir, write_tables=False),
            PR.build_jobs(spark, data_dir, write_tables=False))


def _titles_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, id, title, tags) of every article, question and job."""
    arts, qs, jobs = record_tables(spark, data_dir)
    return (arts.select(F.lit("article").alias("kind"), F.col("url_object_id").alias("id"), "title", "tags")
            .unionByName(qs.select(F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("id"),
                                   "title", F.col("topics").alias("tags")))
            .unionByName(jobs.select(F.lit("job").alias("kind"), F.col("url_object_id").alias("id"), "title",
                                     S.job_tags(jobs).alias("tags"))))


def analyze_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms of every record title."""
    return _titles_and_tags(spark, data_dir).select("kind", "id", terms_of(F.col("title")).alias("terms"))


def build_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted suggestions per record: title terms at weight 10, then tag terms at weight 7."""
    t = _titles_and_tags(spark, data_dir)
    return t.select("kind", "id", suggestions([(F.col("title"), S.TITLE_WEIGHT), (F.col("tags"), S.TAGS_WEIGHT)])
                    .alias("suggests"))


def search_docs(spark: SparkSession, data_dir: str, dedupe_fields: bool = False) -> DataFrame:
    arts, qs, jobs = record_tables(spark, data_dir)
    return S.search_docs(arts, qs, jobs, dedupe_fields)


def build_search_docs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search documents of all kinds, one per index and id, written as bulk-load files."""
    run = Run(spark, "build_search_docs", out_dir)
    docs = run.write(search_docs(spark, data_dir), "search_docs")
    S.bulk_lines(docs).write.mode("overwrite").partitionBy("index").text(run.path("bulk"))
    return docs


def token_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions with each field's terms minus those of earlier fields."""
    return search_docs(spark, data_dir, dedupe_fields=True).select("index", "id", "suggests")


def article_store_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-field document-store shape of the articles."""
    return S.article_store_docs(PR.build_articles(spark, data_dir, write_tables=False))


def articles_for_questions(spark: SparkSession, data_dir: str, top: int = 10, out_dir: str | None = None) -> DataFrame:
    """For every question the `top` blog articles whose title and content match its title best."""
    run = Run(spark, "articles_for_questions", out_dir)
    questions = PR.build_questions(spark, data_dir, write_tables=False).select(F.col("question_id").alias("query"), terms_of(F.col("title")).alias("terms"))
    articles = run.write(PR.build_articles(spark, data_dir, write_tables=False).select(
        F.col("url_object_id").alias("doc"), F.concat(all_terms(F.col("title")), all_terms(F.col("content"))).alias("terms")), "articles")
    return best_documents(questions, articles, top, run.path("relevance")).select(
        F.col("query").alias("question_id"), "rank", F.col("doc").alias("url_object_id"), "score")


CHARACTER_REFERENCE = "&[A-Za-z0-9#]+;"


def word_cloud_terms(spark: SparkSession, data_dir: str, top: int = 200) -> DataFrame:
    """The `top` most frequent terms of the titles and contents of each record kind, for a word cloud.

    A record's terms are sorted, so the first of equal ones also counts the record, and one aggregation gives both numbers.
    """
    articles, questions, jobs = record_tables(spark, data_dir)
    texts = articles.select(F.lit("article").alias("kind"), "title", "content").unionByName(
        questions.select(F.lit("question").alias("kind"), "title", "content")).unionByName(
        jobs.select(F.lit("job").alias("kind"), "title", F.col("job_desc").alias("content")))
    content = F.regexp_replace("content", CHARACTER_REFERENCE, " ")
    terms = texts.select("kind", F.array_sort(F.concat(all_terms(F.col("title")), all_terms(content))).alias("terms"))
    marked = F.transform("terms", lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(F.get("terms", i - 1))).cast("int").alias("new")))
    counts = terms.select("kind", F.explode(marked).alias("t")).groupBy("kind", "t.term").agg(
        F.count("*").alias("occurrences"), F.sum("t.new").alias("records"))
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("occurrences"), "term"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= top).select("kind", "rank", "term", "occurrences", "records")
