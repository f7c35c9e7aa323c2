"""File sinks: JSON lines, bounded JSON array shards, bulk-load text and collection folders.

Every writer takes the output folder as an argument and writes with Spark's
own writers, so output is spread over tasks; nothing is gathered on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crawlkit.operators.search import bulk_lines

MAX_ARRAY_RECORDS = 10_000


def write_jsonl(df: DataFrame, path: str) -> None:
    """One UTF-8 JSON object per line (non-ASCII unescaped, dates as yyyy-MM-dd), replacing the folder."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def write_json_arrays(df: DataFrame, path: str, key: str, max_records: int = MAX_ARRAY_RECORDS) -> None:
    """Write ``df`` as files that each hold one JSON array of records.

    Records are hashed on ``key`` into enough shards that a shard holds about
    ``max_records`` records, so every array stays bounded as the table grows;
    each record lands in exactly one array.
    """
    n = df.count()
    shards = max(1, -(-n // max_records))
    shard = F.pmod(F.xxhash64(F.col(key)), F.lit(shards))
    arrays = df.withColumn("shard", shard).groupBy("shard").agg(
        F.to_json(F.collect_list(F.struct(*[F.col(c) for c in df.columns]))).alias("value"))
    arrays.write.mode("overwrite").partitionBy("shard").text(path)


def read_json_arrays(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``write_json_arrays`` back, one row per record."""
    return spark.read.schema(schema).option("multiLine", True).json(path).drop("shard")


def write_bulk(docs: DataFrame, path: str) -> None:
    """Bulk-load text: per document an action line naming index, type and id, then the document line."""
    bulk_lines(docs).write.mode("overwrite").partitionBy("index").text(path)


def read_bulk(spark: SparkSession, path: str, doc_schema: str) -> DataFrame:
    """Read bulk-load text back as (index, id, document fields) pairs.

    Files are laid out by index, so an action line and its document line are
    matched on (index, id) without relying on line order.
    """
    lines = spark.read.text(path)
    action = F.from_json("value", "index struct<_index:string,_type:string,_id:string>")
    parsed = lines.select("index", action.alias("a"), F.from_json("value", doc_schema).alias("d"))
    actions = parsed.filter(F.col("a.index").isNotNull()).select(
        "index", F.col("a.index._id").alias("id"), F.col("a.index._type").alias("doc_type"))
    docs = parsed.filter(F.col("a.index").isNull()).select("index", "d.*")
    return actions.join(docs, ["index", "id"])


def add_unstored(rows: DataFrame, path: str, key: str, fmt: str = "parquet") -> None:
    """Append the rows whose ``key`` the collection folder does not hold yet."""
    try:
        stored = rows.sparkSession.read.schema(rows.schema).format(fmt).load(path).select(key)
        rows = rows.join(stored, key, "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").format(fmt).save(path)
