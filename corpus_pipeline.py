"""From raw documents to packed training batches, one written table per stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the columns of the documents
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.languages import UNKNOWN, identify_languages, learn
from crawlkit.llm.length_buckets import pack_by_length
from crawlkit.llm.near_duplicates import near_duplicates
from crawlkit.llm.private_data import find_private_data, masked
from crawlkit.llm.repeated_passages import drop_repeated_passages
from crawlkit.session import run_dir, write_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SURE = 0.99  # score from which a found language replaces a given one


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and set the language that each text shows, which decides its batches.

    A given language stays unless the text clearly shows another; it is null if no document has one to learn from.
    """
    model = learn(docs)
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, more={c: F.col(c) for c in ("lang", "source", "n_chars")}, keep_text=True)
    guess = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return found.select("doc_id", "text", F.when(F.col("score") > SURE, F.col("lang_pred")).otherwise(F.coalesce("lang", guess)).alias("lang"),
                        "source", "n_chars")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, once: the one with the smallest id, then text hash; null ids come last.

    Different texts may share an id, so documents are told apart by id and text.
    """
    name = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"))
    named = docs.select(*COLUMNS, name.alias("name"))
    groups = near_duplicates(named, "name").withColumnRenamed("doc_id", "name")
    gone = groups.where("name != component_id").select("name").distinct()
    again = groups.where("name = component_id").groupBy("name").count().where("count > 1").select("name")
    kept = named.join(gone, "name", "left_anti")
    once = kept.join(again, "name", "left_semi").dropDuplicates(["name"])
    return kept.join(again, "name", "left_anti").unionByName(once).select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds; documents of which nothing stays go."""
    cut = drop_repeated_passages(docs, keep=("lang", "source"))
    return cut.where("n_dropped = 0 or n_dropped < n_words").select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def without_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind in place of every piece of personal data."""
    spans = find_private_data(docs).select(F.coalesce("doc_id", F.lit(0)).alias("key"), "text_hash", F.concat("base", "added").alias("spans")).where(
        "size(spans) > 0").dropDuplicates(["key", "text_hash"])
    rows = docs.select(*COLUMNS, F.coalesce("doc_id", F.lit(0)).alias("key"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("spans")))
    return rows.join(spans, ["key", "text_hash"], "left").select("doc_id", text.alias("text"), "lang", "source").withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put documents of one language and similar length into batches."""
    return pack_by_length(docs, group_col="lang")


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a folder. Every stage is written to the shared folder and read from there."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
