"""Keyed merges of record versions: keep-first, keep-latest and SQL-style upserts.

Rows have no arrival order in Spark, so every merge orders versions by
``ver = struct(fetched_at, response_id[, pos])``.  All merges are one
aggregation with ``min_by``/``max_by``: both have partial (map-side)
aggregation, so a key holding a large share of all rows is reduced on every
map task before the shuffle and never gathered into one task.  Exact copies
of a capture carry the same ``ver``, so they cannot change any result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_COLS = ("fetched_at", "response_id")


def _ver(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _value_cols(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None) -> list[str]:
    return [c for c in (cols if cols is not None else df.columns) if c not in keys]


def keep_latest_by_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None,
                       order: Sequence[str] = VERSION_COLS) -> DataFrame:
    """One row per key from its greatest version (save-under-id semantics)."""
    vals = _value_cols(df, keys, cols)
    m = df.groupBy(*keys).agg(F.max_by(F.struct(*vals), _ver(order)).alias("_v"))
    return m.select(*keys, *[F.col("_v")[c].alias(c) for c in vals])


def keep_first_by_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None,
                      order: Sequence[str] = VERSION_COLS) -> DataFrame:
    """One row per key from its least version (insert-only semantics: later ones are refused)."""
    vals = _value_cols(df, keys, cols)
    m = df.groupBy(*keys).agg(F.min_by(F.struct(*vals), _ver(order)).alias("_v"))
    return m.select(*keys, *[F.col("_v")[c].alias(c) for c in vals])


def upsert_by_key(df: DataFrame, keys: Sequence[str], kept: Sequence[str], refreshed: Sequence[str],
                  order: Sequence[str] = VERSION_COLS) -> DataFrame:
    """Insert-or-update: ``kept`` columns from the first version, ``refreshed`` from the last.

    A refreshed column takes the latest version's value even when it is NULL.
    """
    m = df.groupBy(*keys).agg(
        F.min_by(F.struct(*kept), _ver(order)).alias("_f"),
        F.max_by(F.struct(*refreshed), _ver(order)).alias("_l"),
    )
    return m.select(*keys, *[F.col("_f")[c].alias(c) for c in kept],
                    *[F.col("_l")[c].alias(c) for c in refreshed])


def merge_run(stored: DataFrame | None, versions: DataFrame, key: str, kept: Sequence[str], refreshed: Sequence[str], run: int,
              order: Sequence[str] = VERSION_COLS) -> DataFrame:
    """Merge the record versions of one run into a stored table that remembers where its values come from.

    A stored row has its key, ``first`` (the ``kept`` values of the earliest version ever seen), ``last`` (the
    ``refreshed`` values of the latest) and ``runs``, the runs that held versions of it.  Versions are placed by
    capture time, whichever run brings them, so any split of the captures into runs gives the same values and
    merging a run again changes nothing.
    """
    parts = versions.groupBy(key).agg(
        F.min_by(F.struct(*order, *[c for c in kept if c not in order]), _ver(order)).alias("first"),
        F.max_by(F.struct(*order, *[c for c in refreshed if c not in order]), _ver(order)).alias("last")).withColumn("runs", F.array(F.lit(run)))
    if stored is None:
        return parts
    at = lambda side: F.struct(*[F.col(side)[c] for c in order])
    return stored.unionByName(parts).groupBy(key).agg(
        F.min_by("first", at("first")).alias("first"), F.max_by("last", at("last")).alias("last"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"))


def update_stored(stored: DataFrame, new: DataFrame, key: str, refreshed: Sequence[str]) -> DataFrame:
    """Insert-or-update of ``new`` rows into a stored table, both with one row per key.

    New keys are added.  Of stored ones only the ``refreshed`` columns take new values, NULL included.
    """
    cols = [c for c in new.columns if c != key]
    both = stored.select(key, F.struct(*cols).alias("_old")).join(new.select(key, F.struct(*cols).alias("_new")), key, "full")

    def value(c: str) -> Column:
        first, other = ("_new", "_old") if c in refreshed else ("_old", "_new")
        return F.when(F.col(first).isNotNull(), F.col(first)[c]).otherwise(F.col(other)[c]).alias(c)

    return both.select(key, *map(value, cols))


MEMBER_BITS = 1 << 28  # 32 MB


def mark_members(df: DataFrame, ids: DataFrame, col: str, name: str) -> DataFrame:
    """Add the boolean ``name``: true where ``df[col]`` is among ``ids[col]``, and for few other rows by chance.

    The ids become bits of a table of at most 32 MB, which is broadcast, so no row of ``df`` is shuffled.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(MEMBER_BITS)) + 1
    table = ids.select(place(F.col(col)).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    bit = F.bitmap_bit_position(place(F.col(col)))
    byte = F.conv(F.hex(F.substr("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = df.withColumn("_part", F.bitmap_bucket_number(place(F.col(col)))).join(F.broadcast(table), "_part", "left")
    return joined.withColumn(name, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("_part", "_bits")
