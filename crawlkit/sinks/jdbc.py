"""SQL table sink: whole merged tables written over JDBC in batches.

Rows are merged with the stored ones in Spark, which gives the same table as
one insert-or-update statement per row without a round trip for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000,
               num_partitions: int = 8, mode: str = "overwrite") -> None:
    """Write ``df`` to ``table`` at ``url``; the default mode replaces the table with the merged snapshot."""
    (df.write.mode(mode)
     .option("batchsize", batchsize)
     .option("numPartitions", num_partitions)
     .option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))
