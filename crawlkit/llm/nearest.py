"""Nearest neighbours by Euclidean distance with randomly rotated one-bit codes.

A vector's offset from the common centre is turned by a random rotation, and only the signs of its coordinates are kept,
packed as bits, with its length and the inner product of the code and the offset's direction. From these follow an
estimate of the distance to any query and a bound on its error. Only vectors that may be among the nearest by these
bounds are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.session import run_dir, write_parquet

CANDIDATES = 8192  # vectors of a chunk
QUERIES = 4096  # queries of a block
DEVIATIONS = 4.0  # of the error that the bounds allow for


def rotation(size: int, seed: int = 11) -> np.ndarray:
    turn, scale = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return turn * np.sign(np.diag(scale))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated offsets, their lengths, and the inner products of codes and directions."""
    offset = (vectors - centre) @ turn
    length = np.linalg.norm(offset, axis=1)
    fit = np.abs(offset).sum(1) / np.maximum(length, 1e-300) / np.sqrt(vectors.shape[1])
    return np.packbits(offset > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def bounds(codes: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds on the squared distances of rotated query offsets (rows) and coded vectors (columns)."""
    far = np.linalg.norm(queries, axis=1)
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size, dtype=np.float32)
    estimate = (queries.astype(np.float32) @ signs.T) / fit  # of the query's inner product with a direction
    error = far[:, None] * np.sqrt(np.maximum(0, 1 - fit**2)) / fit * DEVIATIONS / np.sqrt(max(1, size - 1)) + 1e-4 * far[:, None]
    plain = far[:, None] ** 2 + length**2
    return plain - 2 * length * (estimate + error), plain - 2 * length * (estimate - error)


def nearest_in(k: int, centre: np.ndarray, turn: np.ndarray):
    """The k nearest vectors of a chunk to each query of a block; both come as rows of one group."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        query = rows[rows["is_query"]]
        rest = rows[~rows["is_query"]]
        out = []
        if len(query) and len(rest):
            ids, vectors = rest["vec_id"].to_numpy(), np.stack(rest["vector"].to_numpy())
            codes = np.stack([np.frombuffer(x, np.uint8) for x in rest["code"]])
            length, fit = rest["length"].to_numpy(), rest["fit"].to_numpy()
            for at in range(0, len(query), 256):
                names = query["vec_id"].to_numpy()[at:at + 256]
                asked = np.stack(query["vector"].to_numpy()[at:at + 256])
                low, high = bounds(codes, length, fit, (asked - centre) @ turn, len(centre))
                own = names[:, None] == ids
                high[own] = np.inf
                most = np.partition(high, min(k, high.shape[1]) - 1, axis=1)[:, min(k, high.shape[1]) - 1]
                for name, vector, maybe in zip(names, asked, (low <= most[:, None]) & ~own, strict=True):
                    near = np.flatnonzero(maybe)
                    score = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
                    best = np.lexsort((ids[near], score))[:k]
                    out.append(pd.DataFrame({"query_id": name, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       out_dir: str | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest other vectors of each vector for which the SQL condition `queries` holds.

    score is the Euclidean distance in double precision and rank counts from 1; equal distances go by the smaller id.
    Queries with fewer than `k` other vectors get them all. Vectors that are null, empty, all zero or hold a null or
    non-finite component take no part, nor do those of another length than most, and rows with a null id. A repeated id is
    one vector, the smallest. Every block of queries meets every chunk of vectors; no vector is left unindexed.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "nearest", out_dir)
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    good = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.expr(queries).alias("asked"), F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & good)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], schema)
    size = sizes["size"]
    rows = rows.where(F.size("vector") == size).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    centre = np.array(rows.agg(F.array(*(F.avg(F.col("vector")[i]) for i in range(size)))).first()[0])
    turn = rotation(size)

    def add_codes(batches):
        for batch in batches:
            if len(batch):
                codes, length, fit = encode(np.stack(batch["vector"].to_numpy()), centre, turn)
                yield batch.assign(code=[x.tobytes() for x in codes], length=length, fit=fit)

    index = write_parquet(rows.mapInPandas(add_codes, "vec_id long, vector array<double>, asked boolean, code binary, length double, fit double"), f"{folder}/index")
    count = index.agg(F.count("*").alias("all"), F.count_if("asked").alias("asked")).first()
    chunks, blocks = -(-count["all"] // CANDIDATES), max(1, -(-count["asked"] // QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = index.withColumn("chunk", deal(chunks)).withColumn("block", every(blocks)).withColumn("is_query", F.lit(False))
    asked = index.where("asked").withColumn("block", deal(blocks)).withColumn("chunk", every(chunks)).withColumn("is_query", F.lit(True))
    found = held.unionByName(asked).drop("asked").groupBy("block", "chunk").applyInPandas(
        nearest_in(k, centre, turn), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
