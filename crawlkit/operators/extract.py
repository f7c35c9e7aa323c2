"""Generic selector extraction: one Arrow-batched pass per page table.

``extract_fields`` turns a table of pages into one array column per declared
field holding all matches in document order; every other input column passes
through unchanged and the body column is dropped.  This is the only Python
step of the HTML jobs: reducing, cleaning and keying are done afterwards with
native expressions, so Catalyst keeps optimising everything downstream.

Filters and projections do not pass through ``mapInArrow``, so callers select
and filter the capture table before calling this.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crawlkit.functions import html
from crawlkit.functions.html import Field, Scope, batch_extractor, ddl_type

# Ship the selector code with each task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(html)


def _spark_type(item) -> T.DataType:
    return T._parse_datatype_string(ddl_type(item))


def spread_for_python(pages: DataFrame) -> DataFrame:
    """Give a Python pass at least one task per core.

    A scan yields one task per file split, and a Parquet row group cannot be
    split, so a capture table written as a few large row groups would parse
    every page in a handful of tasks.  Only then are the rows spread
    round-robin over the cores; a large table already scans into many more
    tasks than there are cores and is passed through without a shuffle.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def extract_fields(pages: DataFrame, spec: tuple[Field | Scope, ...], body_col: str = "body",
                   url_col: str = "url", spread: bool = True) -> DataFrame:
    """Add one column per field or scope of ``spec``; ``body_col`` is consumed."""
    fields = [f for f in pages.schema.fields if f.name != body_col]
    for item in spec:
        fields.append(T.StructField(item.name, _spark_type(item)))
    if spread:
        pages = spread_for_python(pages)
    return pages.mapInArrow(batch_extractor(spec, body_col, url_col), T.StructType(fields))
