"""Every operator over the whole tables of a folder: `documents`, `pages` and `embeddings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.collocations import collocations
from crawlkit.llm.languages import identify_languages, learn
from crawlkit.llm.length_buckets import pack_by_length
from crawlkit.llm.main_text import extract_main_text
from crawlkit.llm.near_duplicates import near_duplicates
from crawlkit.llm.nearest import nearest_neighbours
from crawlkit.llm.pieces import encode_pieces
from crawlkit.llm.private_data import find_private_data, listed
from crawlkit.llm.repeated_passages import drop_repeated_passages
from crawlkit.llm.shards import write_shards


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its number of characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_pieces(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    return drop_repeated_passages(table(spark, data_dir, "documents"))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of documents of similar length for training on bytes."""
    return pack_by_length(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; `held_out` marks the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify_languages(docs, learn(docs.where(~held_out)), more={"held_out": held_out}).select("doc_id", "held_out", "lang_pred", "score", "spans")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what fixed patterns find, and all spans."""
    found = find_private_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 16 shuffled shards of equal row counts; the texts lie in the written shards."""
    shards = write_shards(table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(table(spark, data_dir, "documents"))
