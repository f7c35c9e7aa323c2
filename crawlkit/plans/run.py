"""Output folders of one job run.

Each run writes under its own folder (``out_dir`` when given, else a fresh
folder inside the shared ``spark.checkpoint.dir``).  Intermediate tables that
feed several outputs are written once and read back, which both shares the
expensive HTML pass and cuts the lineage, so a lost executor recomputes from
the written table rather than from the raw captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit.session import run_dir, write_parquet


class Run:
    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.root = run_dir(spark, job, out_dir)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the run's table ``name`` (replacing it) and return it read back."""
        return write_parquet(df, self.path(name), partition_by=partition_by)
