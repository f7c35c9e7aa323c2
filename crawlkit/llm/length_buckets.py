"""Packing of documents into batches of similar length.

The lengths of all documents form one histogram. Dynamic programming over it finds the bucket limits with the least
padding, and batches within a bucket hold as many padded documents as a token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.numbering import number_rows
from crawlkit.session import run_dir, write_parquet

DIGITS = 9  # leading binary digits of a length that the histogram keeps: limits exceed the best ones by 0.4 % at most


def rounded_up(length: Column) -> Column:
    """The length, rounded up to DIGITS binary digits, so that the histogram stays small whatever the longest text."""
    step = F.greatest(F.lit(0), F.floor(F.log2(length)).cast("int") - DIGITS + 1)
    unit = F.pow(F.lit(2.0), step).cast("long")
    return (F.ceil(length / unit) * unit).cast("long")


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper limits, at most `buckets`, with the least sum of count * limit over ascending lengths."""
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts.astype(float))])
    cost, choices = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        now, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        now[0] = 0
        for j in range(1, n + 1):  # the last bucket ends at length j - 1
            total = cost[:j] + lengths[j - 1] * (before[j] - before[:j])
            choice[j] = total.argmin()
            now[j] = total[choice[j]]
        cost = now
        choices.append(choice)
    out, j = [], n
    for choice in reversed(choices):
        if j:
            out.append(int(lengths[j - 1]))
            j = choice[j]
    return out[::-1]


def pack_by_length(docs: DataFrame, length: Column | None = None, buckets: int = 16, budget: int = 1 << 20, id_col: str = "doc_id",
                   text_col: str = "text", group_col: str | None = None, out_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, bucket, padded_length, batch, slot): where each row of `docs` goes.

    `length` counts a row's tokens; by default these are the UTF-8 bytes of the text and an end mark, so a null text has
    one. Buckets are numbered from 0 by length; batches from 0 within a bucket, slots from 0 within a batch. A batch holds
    at most `budget` tokens, padding included, or one document that is longer; no text is cut. Repeated rows are packed
    as often as they stand. An empty table gives none. With `group_col`, such as a language, a batch holds rows of one
    group alone: batches are numbered within group and bucket, and the column `group` follows; a null is a group too.
    """
    folder = run_dir(docs.sparkSession, "length_buckets", out_dir)
    length = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1 if length is None else length
    group = [] if group_col is None else [F.col(group_col).cast("string").alias("group")]
    rows = write_parquet(docs.select(F.col(id_col).alias("doc_id"), length.alias("n_tokens"), *group).select(
        "*", rounded_up(F.greatest("n_tokens", F.lit(1))).alias("step"), F.rand(7).alias("order")), f"{folder}/lengths")
    histogram = rows.groupBy("step").agg(F.count("*").alias("n")).orderBy("step").toPandas()
    if not len(histogram):
        return rows.select("doc_id", "n_tokens", *(F.lit(0).cast(t).alias(c) for c, t in
                                                   (("bucket", "int"), ("padded_length", "long"), ("batch", "long"), ("slot", "long"))), *(["group"] if group else []))
    limits = best_limits(histogram["step"].to_numpy(), histogram["n"].to_numpy(), buckets)
    bucket = sum((F.col("step") > limit).cast("int") for limit in limits)
    placed = rows.withColumn("bucket", bucket).withColumn("padded_length", F.element_at(F.array(*map(F.lit, limits)), F.col("bucket") + 1).cast("long"))
    each = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_length")))
    if group:  # groups are joined by name, which a null has none of
        placed = placed.withColumns({"known": F.col("group").isNotNull(), "name": F.coalesce("group", F.lit(""))})
    return number_rows(placed, ["known", "name", "bucket"] if group else ["bucket"], "order", int(histogram["n"].sum())).select(
        "doc_id", "n_tokens", "bucket", "padded_length", F.floor(F.col("number") / each).cast("long").alias("batch"), (F.col("number") % each).cast("long").alias("slot"),
        *(["group"] if group else []))
