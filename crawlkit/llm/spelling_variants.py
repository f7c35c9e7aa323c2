"""Spelling variants: words that differ by one inserted, deleted or replaced character, found by permuterm rotations.

A word gets a terminator, and all its rotations are sorted. Two words that differ in one character at one place have a
rotation that begins right behind this place, so these rotations are equal but for their last character. A word in which
the character is missing has a whole rotation equal to what they share. Every such shared beginning is a group; the words
of a group are all neighbours of each other. A group has at most one word for each character of the alphabet, and one
without, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from crawlkit.session import run_dir, write_parquet

END = "\0"  # terminator


def rotations(words: DataFrame) -> DataFrame:
    """(shared, last, word, n): each rotation of words(word, n), whole with last '', and split before its last character."""
    size = F.length("word")
    cuts = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("cut"))
    behind, before = F.substr("word", F.col("cut") + 1, F.length("word")), lambda n: F.substr("word", F.lit(1), n)
    whole = F.struct(F.concat(behind, F.lit(END), before(F.col("cut"))).alias("shared"), F.lit("").alias("last"))
    split = F.struct(F.concat(behind, F.lit(END), before(F.col("cut") - 1)).alias("shared"), F.substr("word", F.col("cut"), F.lit(1)).alias("last"))
    each = F.when(F.col("cut") > 0, F.array(whole, split)).otherwise(F.array(whole))
    return cuts.select("word", "n", F.inline(each))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) of the words that have neighbours: how many, and the one of largest n, then least text.

    Deleting any of several equal characters in a row gives the same word. Only the first of them counts, so that no pair
    of words counts twice.
    """
    group = Window.partitionBy("shared").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.partitionBy("shared").orderBy(F.desc("n"), "word"))
    short, again = F.col("last") == "", F.col("last") == F.right("shared", F.lit(1))
    number = lambda of: F.count(F.when(of, 1)).over(group)
    other: Column = F.struct("n", "word")
    scanned = rotations(words).select(
        "word", F.count("*").over(group).alias("members"), F.first(other).over(group).alias("first"), F.nth_value(other, 2).over(group).alias("second"),
        place.alias("place"), F.when(short, number(again)).when(again, number(short)).otherwise(0).alias("counted")).where("members > 1")
    best = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    return scanned.groupBy("word").agg(
        F.sum(F.col("members") - 1 - F.col("counted")).alias("n_near"), F.min(F.struct((-best["n"]).alias("n"), best["word"].alias("word"))).alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) of forms(word, form): the form that is reached by following forms to the last.

    Every turn doubles the distance. A form is always more frequent than its word, so there are no circles.
    """
    roots, turn = write_parquet(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn, moved = turn + 1, Observation()
        joined = roots.join(further, "root", "left").observe(moved, F.count("next").alias("n"))
        roots = write_parquet(joined.select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{turn}")
        if not moved.get["n"]:
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", min_chars: int = 7, min_count: int = 2, ratio: int = 10, out_dir: str | None = None) -> DataFrame:
    """Groups the different words of a table, one row for each occurrence, by spelling.

    Returns a row for each word of at least `min_chars` characters and `min_count` occurrences (n), case counts: word, n,
    n_near (its neighbours among these words), form (the neighbour of largest n, ties by least text, if it occurs `ratio`
    times as often or more, else null), form_n (its n) and root (the last form on the way over forms; the word itself if
    it has none). Null and empty words are left out, other columns are ignored, and an empty table gives no rows. `ratio`
    must be over 1. Words must not hold U+0000.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    folder = run_dir(words.sparkSession, "spelling_variants", out_dir)
    counted = words.select(F.col(word_col).alias("word")).where(F.length("word") >= max(1, min_chars)).groupBy("word").agg(F.count("*").alias("n"))
    counted = write_parquet(counted.where(F.col("n") >= min_count), f"{folder}/words")
    near = neighbours(counted)
    above = F.col("near_n") >= F.col("n") * ratio
    forms = write_parquet(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(above, F.col("near")).alias("form"),
        F.when(above, F.col("near_n")).alias("form_n")), f"{folder}/forms")
    roots = last_forms(forms.where("form is not null"), folder)
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
