"""Ranking documents by how well their terms match those of a query."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.session import write_parquet

SATURATION, LENGTH_SHARE = 1.2, 0.75  # how soon repeats of a term stop counting, and how much long documents lose
OCCURRENCES = 4_000_000  # of terms in a chunk of documents
QUERIES, FEWEST = 65_536, 512  # most queries of a block, and fewest that are worth a task of their own
ROUNDING = 1.1e-6  # scores are compared after rounding to six decimals


def weighted_terms(queries: DataFrame, documents: DataFrame, number: int) -> DataFrame:
    """(query, asked) with the distinct terms of each query that any of the `number` documents holds, and their weights.

    Both sides of the join grow with the texts, so it merges sorted rows; a broadcast would pass through the driver.
    """
    holders = documents.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    weight = F.log1p((number - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    terms = queries.filter(F.col("query").isNotNull()).select("query", F.explode(F.array_distinct("terms")).alias("term"))
    return terms.join(holders.select("term", weight.alias("weight")).hint("merge"), "term").groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("asked"))


def best_in(k: int, mean: float):
    """The k best documents of a chunk for each query of a block."""

    def search(queries: pa.Table, documents: pa.Table) -> pa.Table:
        found, scores = [np.empty(0, np.int64)], [np.empty(0)]
        if len(queries) and len(documents):
            documents = documents.sort_by("doc")  # of equal scores, the first is now that of the least doc
            asked, texts = queries["asked"].combine_chunks(), documents["terms"].combine_chunks()
            words, weights = asked.flatten().field("term").dictionary_encode(), asked.flatten().field("weight").to_numpy()
            wanted, ends = words.indices.to_numpy(), np.append(0, np.cumsum(pc.list_value_length(asked).to_numpy()))
            length = pc.fill_null(pc.list_value_length(texts), 0).to_numpy()
            size = -(-len(length) // k) * k
            term = pc.fill_null(pc.index_in(texts.flatten(), words.dictionary), -1).to_numpy().astype(np.int64)
            cells, times = np.unique((term * size + np.repeat(np.arange(len(length)), length))[term >= 0], return_counts=True)
            term, row = np.divmod(cells, size)
            part = times * (SATURATION + 1) / (times + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length[row] / mean))
            held = np.searchsorted(term, np.arange(len(words.dictionary) + 1))
            spans = [slice(*x) for x in pairwise(held)]
            common = {t: np.bincount(row[spans[t]], part[spans[t]], size) for t in np.flatnonzero(np.diff(held) > size / 4)}
            for at, end in pairwise(ends):
                score = np.zeros(size)
                for t, weight in zip(wanted[at:end], weights[at:end], strict=True):
                    if t in common:
                        score += weight * common[t]
                    else:
                        score[row[spans[t]]] += weight * part[spans[t]]
                floor = score.reshape(k, -1).max(1).min()  # k documents reach it, one in each part
                near = np.flatnonzero((score > 0) & (score >= floor - ROUNDING))
                found.append(near[np.argsort(-np.round(score[near], 6), kind="stable")[:k]])
                scores.append(score[found[-1]])
        query = np.repeat(np.arange(len(found) - 1), [len(x) for x in found[1:]])
        return pa.table({"query": queries["query"].take(pa.array(query, pa.int64())), "doc": documents["doc"].take(pa.array(np.concatenate(found))),
                         "score": np.concatenate(scores)})

    return search


def best_documents(queries: DataFrame, documents: DataFrame, k: int, path: str) -> DataFrame:
    """(query, rank, doc, score): the `k` best of documents(doc, terms) for each of queries(query, terms), ties by least doc.

    A document's score is the sum of its scores for the query's distinct terms (Okapi BM25), rounded to six decimals.
    Documents that share no term with a query are not returned for it, nor are null and empty queries.

    Every block of queries meets every chunk of documents in a task of its own, which scores all their pairs and keeps
    the `k` best of each query. Blocks and chunks have a greatest size, so larger tables give more tasks, not larger ones.
    """
    spark = documents.sparkSession
    total = documents.agg(F.count("*").alias("n"), F.avg(F.size("terms")).alias("length"), F.sum(F.size("terms")).alias("terms")).first()
    asked = write_parquet(weighted_terms(queries, documents, total["n"]), f"{path}/asked")
    count = asked.count()
    chunks = max(1, -(-(total["terms"] or 0) // OCCURRENCES))
    wanted = -(-2 * spark.sparkContext.defaultParallelism // chunks)
    blocks = max(1, -(-count // QUERIES), min(wanted, -(-count // FEWEST)))
    deal = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("block", deal("query", blocks)).withColumn("chunk", every(chunks))
    right = documents.filter(F.col("doc").isNotNull()).select("doc", "terms", deal("doc", chunks).alias("chunk"), every(blocks).alias("block"))
    kinds = f"query {queries.schema['query'].dataType.simpleString()}, doc {documents.schema['doc'].dataType.simpleString()}, score double"
    found = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(best_in(k, total["length"] or 1.0), kinds)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return found.withColumn("score", F.round("score", 6)).withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "rank", "doc", "score")
