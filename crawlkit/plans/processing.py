"""Field processors and record stages applied to the blog article pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions import text as C
from crawlkit.functions.tokens import build_suggestions
from crawlkit.operators import presets as P
from crawlkit.operators import processors as PROC
from crawlkit.operators.extract import extract_fields
from crawlkit.plans import records as PR
from crawlkit.sources.tables import usable_pages


def extract_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw matches of the article fields, one array per field in document order, once per capture."""
    pages = usable_pages(spark, data_dir, ("article",))
    return extract_fields(pages, P.ARTICLE).dropDuplicates(["response_id"]).drop("url", "fetched_at")


def _blank_comment(x):
    return F.when(x.contains(C.COMMENT_WORD), F.lit("")).otherwise(x)


# The article loader's processors, as per-value functions and reducers.
ARTICLE_PROCESSORS = {
    "title": PROC.FieldProcessors("title"),
    "fav_count": PROC.FieldProcessors("fav_text", (C.first_int,), reducer=lambda a: F.get(a, 0)),
    "tags": PROC.FieldProcessors("tag_texts", (_blank_comment,), reducer=C.join_values),
    "content": PROC.FieldProcessors("content_html", (C.strip_tags,)),
    "tag_words": PROC.FieldProcessors("tag_texts", (lambda x: F.split(C.unicode_trim(x), r"\s+"),),
                                      reducer=None, returns_lists=(True,)),
}


def apply_field_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article fields after their value processors and reducers."""
    return PROC.apply_field_processors(extract_article_fields(spark, data_dir), ARTICLE_PROCESSORS,
                                       keep=("response_id",))


def _keep_titled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("title").isNotNull())


def _trim_content(df: DataFrame) -> DataFrame:
    return df.withColumn("content", C.unicode_trim(F.col("content")))


def _suggest(df: DataFrame) -> DataFrame:
    return df.withColumn("suggests", build_suggestions([(F.col("title"), 10), (F.col("tags"), 7)]))


# Record stages with their priorities; lowest runs first.
ARTICLE_STAGES = ((300, _suggest), (100, _keep_titled), (200, _trim_content))


def apply_record_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles run through the record stages in ascending priority."""
    return PROC.apply_record_stages(PR.build_articles(spark, data_dir, write_tables=False), ARTICLE_STAGES)
