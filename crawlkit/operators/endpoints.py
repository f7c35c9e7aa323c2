"""Endpoint table operators: latency order, top-k, picks, samples, health and deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.session import write_parquet


def latency_order(nulls_first: bool = True) -> list[Column]:
    """Fastest first; unknown latency first by default; ties by ip then port."""
    speed = F.asc_nulls_first("speed") if nulls_first else F.asc_nulls_last("speed")
    return [speed, F.asc("ip"), F.asc("port")]


def global_rank(df: DataFrame, order: list[Column], path: str) -> DataFrame:
    """Add a 1-based ``rank`` in ``order`` without moving all rows into one partition.

    The rows are range-partitioned and sorted, each row is tagged with its
    partition and its position inside it, and the result is written to
    ``path`` so the tags are fixed.  Partition sizes (one row per partition)
    give each partition's starting offset; that small table is broadcast.
    """
    tagged = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    tagged = write_parquet(tagged, path)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return ranked.withColumn("rank", F.col("_off") + local + 1).drop("_pid", "_mid", "_off")


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with rank 1..k (planned as a bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def pick_from_top_k(df: DataFrame, seed: int, k: int = 10) -> DataFrame:
    """One of the ``min(k, n)`` fastest endpoints chosen by ``seed``, as 'http://ip:port'."""
    cands = top_k(df, k, latency_order())
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    chosen = cands.withColumn("_n", n).filter(
        F.col("rank") == F.pmod(F.xxhash64(F.lit(seed)), F.col("_n")) + 1)
    return chosen.select(F.concat(F.lit("http://"), F.col("ip"), F.lit(":"), F.col("port")).alias("proxy"))


def sample_rows(df: DataFrame, n: int, seed: int, identity: list[str]) -> DataFrame:
    """``min(n, rows)`` distinct rows, each equally likely, fixed by ``seed``.

    Rows are ordered by a seeded hash of their identity columns, so the
    choice is reproducible and a bounded top-n keeps only ``n`` rows per task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    return df.withColumn("_h", h).orderBy("_h", *identity).limit(n).drop("_h")


def healthy(status: Column) -> Column:
    """A health check passes with status 200 to 300 inclusive; NULL fails."""
    return F.coalesce(status.between(200, 300), F.lit(False))


def filter_healthy_endpoints(endpoints: DataFrame, checks: DataFrame) -> DataFrame:
    """Endpoint rows with at least one passing check on the same (ip, port); rows unchanged.

    Checks are first reduced to distinct passing (ip, port) pairs, so an
    address checked very often adds one key, not all of its checks, to the join.
    """
    ok = checks.filter(healthy(F.col("status"))).select("ip", "port").distinct()
    return endpoints.join(ok, ["ip", "port"], "left_semi")


def delete_by_key(endpoints: DataFrame, ip: str) -> DataFrame:
    """Every endpoint whose ip differs from ``ip``; rows with NULL ip are kept."""
    return endpoints.filter(F.col("ip").isNull() | (F.col("ip") != F.lit(ip)))


def endpoint_health_summary(checks: DataFrame) -> DataFrame:
    """Per (ip, port): checks, passing checks, rate, last check time and status."""
    return checks.groupBy("ip", "port").agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum(healthy(F.col("status")).cast("long")).alias("healthy"),
        F.max("checked_at").alias("last_checked_at"),
        F.max_by("status", F.struct("checked_at", "check_id")).alias("last_status"),
    ).withColumn("rate", F.col("healthy").cast("double") / F.col("checks")).select(
        "ip", "port", "checks", "healthy", "rate", "last_checked_at", "last_status")

