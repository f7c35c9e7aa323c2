"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 50_000


def number_rows(rows: DataFrame, groups: list[str], order: str, total: int) -> DataFrame:
    """`rows` with `number`, which counts from 0 within each group by `order`, a column of even values from 0 up to 1.

    Ranges of `order` cut every group into parts of about PART_ROWS rows at most. Parts are numbered each for itself and
    shifted by the sizes of the parts before. `rows` must read a written table, because it is read twice; `total` is its
    number of rows.
    """
    parts = max(1, -(-total // PART_ROWS))
    dealt = rows.withColumn("part", F.floor(F.col(order) * parts).cast("int"))
    sizes = dealt.groupBy(*groups, "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*groups, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy(*groups, "part").orderBy(order)) - 1
    return dealt.withColumn("place", place).join(shifts, [*groups, "part"]).withColumn("number", F.col("place") + F.col("shift")).drop("part", "place", "shift")
