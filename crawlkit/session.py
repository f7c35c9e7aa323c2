"""Session settings and the shared output folder of a run."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Page bodies can be 100 KB and more; keep Arrow batches to the HTML pass small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "crawlkit", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="crawlkit-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for one run of ``job``: under ``out_dir`` if given, else a new one in the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/crawlkit/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, cutting the lineage."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path).select(*df.columns)


def newest(spark: SparkSession, path: str, name: str) -> int | None:
    """The greatest number among the Parquet folders ``<path>/<name>=<number>``, by listing files; None without any."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return max((int(m[1]) for f in files if (m := re.search(rf"/{name}=(\d+)/[^/]*$", f))), default=None)
