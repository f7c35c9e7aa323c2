"""Shuffling a collection into shards of equal row counts with a two-pass external shuffle.

The first pass scatters rows by a seeded hash into buckets that fit into memory. The second shuffles each bucket with
the Fisher-Yates method. The buckets in turn are then one random order of all rows, and rows are dealt from it to the
shards one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.session import run_dir

BUCKET_BYTES = 16 << 20


def order_of(count: int, seed: int) -> np.ndarray:
    """A random order of `count` rows by the Fisher-Yates method: each place in turn swaps with a random one not before it."""
    order = np.arange(count)
    other = np.random.default_rng(seed).integers(order, count)
    for i, j in enumerate(other.tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def write_shards(docs: DataFrame, shards: int = 16, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", out_dir: str | None = None) -> DataFrame:
    """Write every row of `docs` to one of `shards` shards in random order and return the written table.

    Columns: doc_id, text, size (UTF-8 bytes of the text and 1), text_crc32, slot (from 0 without gaps in each shard) and
    shard, by which the Parquet folder under `out_dir` is partitioned. Row counts of shards differ by one at most. The same
    rows and seed give the same shards, whatever the partitions. A null text is kept and has size 1 and the checksum of an
    empty one; repeated rows are all kept. An empty table gives an empty one.
    """
    folder = run_dir(docs.sparkSession, "shards", out_dir)
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text).alias("text_crc32"))
    volume = rows.agg(F.sum("size")).first()[0] or 0
    buckets = int(volume // BUCKET_BYTES) + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"), F.lit(buckets)).cast("int")
    counts = {r["bucket"]: r["n"] for r in rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).toLocalIterator()}
    before = np.concatenate([[0], np.cumsum([counts.get(b, 0) for b in range(buckets)])])

    def shuffle(key: tuple, table: pa.Table) -> pa.Table:
        number = key[0].as_py()
        # Rows arrive in any order; sorting them first makes a task that runs again give the same result.
        table = table.drop_columns("bucket").sort_by([("doc_id", "ascending"), ("text_crc32", "ascending"), ("size", "ascending")])
        place = before[number] + np.arange(len(table))
        table = table.take(order_of(len(table), seed * 1_000_003 + number))
        return table.append_column("slot", pa.array(place // shards)).append_column("shard", pa.array((place % shards).astype(np.int32)))

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, size long, text_crc32 long, slot long, shard int"
    shuffled = rows.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(shuffle, schema)
    shuffled.write.mode("overwrite").option("compression", "zstd").partitionBy("shard").parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/shards")
