"""Endpoint jobs over the proxy endpoints extracted from proxy list captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators import endpoints as E
from crawlkit.plans.records import endpoint_rows
from crawlkit.plans.run import Run
from crawlkit.sources.tables import read_table

ENDPOINT_COLUMNS = ("ip", "port", "proxy_type", "speed")


def sort_by_latency(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    nulls_first: bool = True) -> DataFrame:
    """All endpoints ordered fastest first (unknown latency first), with their rank."""
    run = Run(spark, "sort_by_latency", out_dir)
    ranked = E.global_rank(endpoint_rows(spark, data_dir).select(*ENDPOINT_COLUMNS),
                           E.latency_order(nulls_first), run.path("sorted"))
    return ranked.select("rank", *ENDPOINT_COLUMNS)


def top_k_fastest(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` fastest endpoints in latency order."""
    top = E.top_k(endpoint_rows(spark, data_dir), k, E.latency_order())
    return top.select("rank", "ip", "port", "speed")


def pick_from_top_k(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """One of the ten fastest endpoints, chosen by ``seed``, as an HTTP proxy address."""
    return E.pick_from_top_k(endpoint_rows(spark, data_dir), seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 7) -> DataFrame:
    """``n`` endpoints drawn uniformly from the whole endpoint table, reproducibly for ``seed``."""
    rows = endpoint_rows(spark, data_dir)
    return E.sample_rows(rows, n, seed, ["response_id", "row_pos"]).select(*ENDPOINT_COLUMNS)


def filter_healthy_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints with at least one recorded passing health check."""
    return E.filter_healthy_endpoints(endpoint_rows(spark, data_dir),
                                      read_table(spark, data_dir, "endpoint_checks")).select(*ENDPOINT_COLUMNS)


def delete_by_key(spark: SparkSession, data_dir: str, ip: str = "198.18.0.1") -> DataFrame:
    """The endpoint table without any endpoint of address ``ip``."""
    return E.delete_by_key(endpoint_rows(spark, data_dir), ip).select(*ENDPOINT_COLUMNS)


def parse_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints with the raw latency text next to its parsed value in seconds."""
    return endpoint_rows(spark, data_dir).select("ip", "port", "speed_text", "speed")


def endpoint_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate and last check per endpoint from the recorded health checks."""
    return E.endpoint_health_summary(read_table(spark, data_dir, "endpoint_checks"))


def page_range_seeds(spark: SparkSession, data_dir: str, template: str = "https://proxies.example.net/nn/{}",
                     end: int | None = None) -> DataFrame:
    """Proxy listing page requests for pages 1 to ``end - 1``.

    Without ``end`` the range runs to the highest page number seen among the
    proxy list captures, plus one, so the range grows with the crawl.
    """
    from crawlkit.operators.links import page_range_seeds as seeds
    if end is None:
        caps = read_table(spark, data_dir, "captures")
        top = caps.filter(F.col("route") == "proxy_list").select(
            F.max(F.regexp_extract("url", r"/([0-9]+)$", 1).try_cast("int")).alias("m")).first()["m"]
        end = (top or 0) + 1
    return seeds(spark, template, end)


# Reference SQL (DuckDB, tables registered as views under their names).
ENDPOINT_HEALTH_SUMMARY_SQL = """
SELECT ip, port, count(*) AS checks,
       count(*) FILTER (WHERE status BETWEEN 200 AND 300) AS healthy,
       count(*) FILTER (WHERE status BETWEEN 200 AND 300) / count(*) AS rate,
       timezone('UTC', max(checked_at)) AS last_checked_at,
       arg_max_null(status, (checked_at, check_id)) AS last_status
FROM endpoint_checks GROUP BY ip, port
"""

# Proxy listing pages 1 .. the highest page number among proxy list captures (default template).
PAGE_RANGE_SEEDS_SQL = """
WITH m AS (SELECT max(TRY_CAST(nullif(regexp_extract(url, '/([0-9]+)$', 1), '') AS INTEGER)) AS top
           FROM captures WHERE route = 'proxy_list')
SELECT 'https://proxies.example.net/nn/' || CAST(t.i AS VARCHAR) AS url, 'proxy_list' AS route, 0 AS depth,
       false AS dont_filter
FROM m, range(1, coalesce(m.top, 0) + 1) t(i)
"""
