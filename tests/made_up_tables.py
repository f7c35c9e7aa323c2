"""Small made-up tables for tests."""

from crawlkit.sources.tables import SCHEMAS


def write_tables(spark, folder, **tables):
    """Write small made-up tables as ``<folder>/<name>.parquet`` with the declared schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
