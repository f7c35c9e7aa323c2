"""Connected components of a distributed edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crawlkit.session import write_parquet


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour: the larger ones, or the smaller ones and the node."""
    if large:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = sides.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node with an edge in edges(a, b); the component is its smallest node.

    Alternates the large-star and small-star steps, which keep components and shorten paths, until each node hangs on
    its component's smallest node. That takes a number of rounds that grows with the logarithm of the longest path.
    Minima combine before they are shuffled, so a node with very many edges does not burden one task. Every round is
    written to `folder`.
    """
    edges = write_parquet(edges.select("a", "b").where("a != b").distinct(), f"{folder}/edges-0")
    before = None
    for i in count(1):
        seen = Observation()
        found = star(star(edges, True), False).observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
        edges, now = write_parquet(found, f"{folder}/edges-{i}"), seen.get
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
