"""Search terms and weighted suggestions, computed as native array expressions.

The search server's analyzer is replaced by a corpus-wide column job: runs of
Han characters give overlapping two-character terms, runs of other letters or
digits give themselves lower-cased, and one-character terms are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Han runs, or runs of letters/digits that are not Han (Java regex).
TOKEN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"
HAN_RUN = r"^\p{IsHan}+$"

SUGGEST_TYPE = "array<struct<input:array<string>,weight:int>>"


def all_terms(text: Column) -> Column:
    """Every occurrence of a term longer than one character, in text order; [] for NULL."""
    runs = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)
    pieces = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(HAN_RUN),
            F.when(F.length(r) >= 2,
                   F.transform(F.sequence(F.lit(1), F.length(r) - 1), lambda i: F.substring(r, i, 2)))
            .otherwise(F.array().cast("array<string>")),
        ).otherwise(F.array(r)),
    )
    return F.filter(F.flatten(pieces), lambda t: F.length(t) > 1)


def analyze_tokens(text: Column) -> Column:
    """Distinct terms longer than one character, sorted by code point; [] for NULL."""
    return F.array_sort(F.array_distinct(all_terms(text)))


def build_suggestions(fields: list[tuple[Column, int]], dedupe_fields: bool = False) -> Column:
    """One {input, weight} entry per field in order; fields with no terms are left out.

    With ``dedupe_fields`` each field drops the terms used by earlier fields.
    """
    entries = []
    used = F.array().cast("array<string>")
    for text, weight in fields:
        terms = analyze_tokens(text)
        if dedupe_fields:
            terms = F.array_except(terms, used)
            used = F.array_union(used, terms)
        entries.append(F.struct(terms.alias("input"), F.lit(weight).cast("int").alias("weight")))
    return F.filter(F.array(*entries), lambda e: F.size(e["input"]) > 0).cast(SUGGEST_TYPE)
