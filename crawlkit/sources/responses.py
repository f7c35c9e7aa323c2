"""Capture tables from other stores: JSON lines and folders of saved pages.

Both readers return the capture table's declared columns, so every job
that reads captures can run on them.  Saved pages are read with Spark's
``binaryFile`` source, one file per row, split across tasks like any other
file scan; nothing is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.sources.tables import CAPTURES


def read_capture_json(spark: SparkSession, path: str) -> DataFrame:
    """Captures stored as JSON lines, read with the declared schema (timestamps as ISO text)."""
    return spark.read.schema(CAPTURES).json(path)


def read_saved_pages(spark: SparkSession, path: str, route: str, url_prefix: str | None = None,
                     pattern: str = "*.html", encoding: str = "UTF-8") -> DataFrame:
    """Saved response bodies under ``path`` as capture rows of ``route``.

    ``url`` is the file's path, or, with ``url_prefix``, the prefix followed
    by the path relative to ``path``.  ``response_id`` is a hash of the file
    path, ``status`` 200 and ``fetched_at`` the file's modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    url = F.col("path")
    if url_prefix is not None:
        # The part of the file path after the folder named by ``path`` (quoted literally in the pattern).
        folder = path.rstrip("/").rsplit("/", 1)[-1]
        rel = F.regexp_extract(F.col("path"), rf"/\Q{folder}\E/(.+)$", 1)
        url = F.concat(F.lit(url_prefix), rel)
    return files.select(
        F.xxhash64("path").alias("response_id"),
        url.alias("url"),
        F.lit(None).cast("string").alias("request_url"),
        F.lit(route).alias("route"),
        F.lit(200).alias("status"),
        F.decode(F.col("content"), encoding).alias("body"),
        F.col("modificationTime").alias("fetched_at"),
    )
