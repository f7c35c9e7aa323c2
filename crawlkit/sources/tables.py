"""Declared schemas and readers for the capture table and the crawl side tables.

Every read uses an explicit schema, so a scan never infers types and a column
that changes type upstream fails loudly instead of drifting.  Filters and
projections applied after these readers reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPTURES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ASSET_RESULTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("path", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
])

ENDPOINT_CHECKS = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("port", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("checked_at", T.TimestampType()),
])

LISTED_CHECKS = ENDPOINT_CHECKS  # checks of endpoints that proxy list pages show

SEEN_REQUESTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])

START_URLS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("dont_filter", T.BooleanType()),
])

ALLOWED_DOMAINS = T.StructType([
    T.StructField("spider", T.StringType()),
    T.StructField("domain", T.StringType()),
])

SCHEMAS = {
    "captures": CAPTURES,
    "asset_results": ASSET_RESULTS,
    "endpoint_checks": ENDPOINT_CHECKS,
    "listed_checks": LISTED_CHECKS,
    "seen_requests": SEEN_REQUESTS,
    "start_urls": START_URLS,
    "allowed_domains": ALLOWED_DOMAINS,
}

# Routes whose bodies are JSON API responses; every other route is HTML.
JSON_ROUTES = ("answers", "followers", "profile")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the crawl tables under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captures")


def is_ok_status(status: Column) -> Column:
    return status.between(200, 299)


def is_usable(df: DataFrame) -> Column:
    """A capture the extraction jobs read: 2xx status and a body."""
    return is_ok_status(df["status"]) & df["body"].isNotNull()


def version(fetched_at: Column | str = "fetched_at", response_id: Column | str = "response_id") -> Column:
    """Order of versions of one record: capture time, then response id."""
    return F.struct(F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at,
                    F.col(response_id) if isinstance(response_id, str) else response_id)


def usable_pages(spark: SparkSession, data_dir: str, routes: tuple[str, ...] | None,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable captures of the given routes, projected to what extraction needs.

    The route and status filters are pushed to the scan; the body column is
    read only for the rows that pass them.  Copies of a response are not
    removed here: the keyed merges downstream are insensitive to exact copies,
    and per-capture outputs drop them on their small extracted rows instead
    of shuffling page bodies.
    """
    df = read_captures(spark, data_dir)
    cond = is_usable(df)
    if routes is not None:
        cond = cond & df["route"].isin(*routes)
    return df.filter(cond).select("response_id", "url", "fetched_at", *extra, "body")
