"""Collocations: phrases of a few words that occur far more often than their parts would by chance.

A phrase of frequency a that is cut into parts of frequencies l and r scores floor(1000 * a * n / (l * r)) among n words;
the cut with the lowest score counts. As a is at most l and at most r, no phrase scores over 1000 * n / f, f being the
frequency of its first or of its last word. So the search is best-first:

1. The frontier holds the rarest words that can start or end a phrase; they have the highest bounds.
2. Phrases that start or end in the frontier are counted, one length after the other. A phrase grows only from one that is
   frequent itself.
3. Every part of a phrase between two words of the frontier, and every longer phrase around it, starts or ends in the
   frontier too. So its score is exact, and so is the test whether a longer phrase takes its place.
4. If the last phrase wanted of a language scores higher than the bound of all words outside the frontier, the language is
   settled. For all others the frontier grows.

Tasks know frequent phrases by the bits of a table of 8 MB at most. A bit that is set by chance only counts a phrase in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.llm.words import LOWER, Grams, Words, find_words, gram_starts, hash_words, look_up, mix, slices
from crawlkit.session import run_dir, write_parquet

MOST_BITS = 26  # of a hash, for its place in a table of known phrases
# Of all words, those that the first frontier covers, and times as many in each further one. Reading the texts costs more than counting a quarter.
SHARE, GROWTH = 1 / 4, 4
UNKNOWN = "und"


def byte_set(values: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


SPACES = byte_set(b" \t")
PIECE_ENDS = byte_set(b".,;:!?\n\x0b\x0c\r")


class Phrases:
    """Hashes of all runs of words of a batch; the same run has another hash in each language."""

    def __init__(self, words: Words, langs: list[str]) -> None:
        self.gram, self.doc = Grams(hash_words(words)), words.doc
        self.seeds = mix(np.array([crc32(x.encode()) for x in langs], np.uint64))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(self.gram(first, last + 1) ^ self.seeds[self.doc[first]])


def lower_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-cased words of a batch, and the number of the piece that each word lies in."""
    found = find_words(texts, PIECE_ENDS | SPACES)
    return found._replace(data=look_up(LOWER, found.data)), np.cumsum(look_up(PIECE_ENDS, found.data), dtype=np.int32)[found.start]


def texts_of(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Words first[i] to last[i] as text i, with one space between neighbours."""
    start, size = words.start[first], words.end[last] - words.start[first]
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    picked = words.data[np.arange(offsets[-1], dtype=np.int32) + np.repeat((start - offsets[:-1]).astype(np.int32), size)]
    found = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(picked)])
    narrow = np.cumsum(words.end - words.start + 1)
    even = np.array_equal(size, narrow[last] - narrow[first] + words.end[first] - words.start[first]) and not np.any(picked == ord("\t"))
    return found if even else pc.replace_substring_regex(found, "[ \t]+", " ")


def known_phrases(phrases: DataFrame) -> Broadcast:
    """A table with a bit for each hash, in which those of phrases(lang, phrase) are set; few others are, if MOST_BITS allow."""
    bits = min(MOST_BITS, max(15, (phrases.count() * 32).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch["phrase"], SPACES)
            hashes = Phrases(words, batch["lang"].to_pylist())(words.bounds[:-1], words.bounds[1:] - 1)
            yield pa.RecordBatch.from_arrays([pa.array((hashes >> np.uint64(64 - bits)).astype(np.int64) + 1)], ["place"])

    held = phrases.select("lang", "phrase").mapInArrow(places, "place long")
    parts = held.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in parts.collect():
        table[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table.reshape(-1))


def is_known(table: Broadcast, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (len(table.value) * 8 - 1).bit_length())
    return (table.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(docs: DataFrame, size: int, known: tuple[Broadcast, Broadcast, Broadcast] | None = None) -> DataFrame:
    """(lang, phrase, a): how often each phrase of `size` words occurs in docs(lang, text).

    `known` holds the frontier, the frequent words and the frequent phrases of one word less. With it, only phrases that
    can be frequent and start or end in the frontier are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words, piece = lower_words(batch["text"])
            hashes = Phrases(words, batch["lang"].to_pylist())
            first = gram_starts(words.bounds, size)[0]
            first = first[piece[first] == piece[first + size - 1]]
            if known:
                frontier, frequent, shorter = known
                every = np.arange(len(words.start))
                own = hashes(every, every)
                edge, common = is_known(frontier, own), is_known(frequent, own)
                first = first[(edge[first] | edge[first + size - 1]) & common[first] & common[first + size - 1]]
                if size > 2:
                    first = first[~edge[first] | is_known(shorter, hashes(first, first + size - 2))]
                    first = first[~edge[first + size - 1] | is_known(shorter, hashes(first + 1, first + size - 1))]
            found = hashes(first, first + size - 1)
            order = np.argsort(found)
            runs = np.flatnonzero(np.diff(found[order], prepend=~found[order[:1]]))
            first = first[order[runs]]
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(hashes.doc[first])), texts_of(words, first, first + size - 1),
                                              pa.array(np.diff(np.append(runs, len(order))))], ["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def part(first: Column | int, size: Column | int) -> Column:
    """`size` words of a phrase, from word `first` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def best_phrases(found: DataFrame, words: DataFrame, frontier: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language among found(lang, phrase, a) that start and end in the frontier."""
    size = F.size(F.split("phrase", " "))
    ends = frontier.select("lang", F.col("phrase").alias("end"))
    inner = found.withColumn("end", part(1, 1)).join(ends, ["lang", "end"], "left_semi").withColumn("end", part(-1, 1)).join(ends, ["lang", "end"], "left_semi")
    longer = found.where(size > 2).select("lang", "a", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"))
    cuts = inner.drop("end").join(longer, ["lang", "phrase", "a"], "left_anti").select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    counts = found.select("lang", "phrase", "a").unionByName(words.select("lang", "phrase", "a"))
    of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    score = F.expr("(1000 * cast(a as decimal(20,0)) * n) div (cast(l as decimal(20,0)) * r)")  # the products can pass 64 bits
    scored = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", place).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = 5, min_count: int = 100, top: int = 2000,
                 out_dir: str | None = None) -> DataFrame:
    """The `top` phrases of 2 to `max_words` words of each language that occur `min_count` times or more.

    Texts are lower-cased (A-Z), cut into pieces at . , ; : ! ? and line ends, and these into words at spaces and tabs;
    phrases lie within a piece. Returns lang, rank, phrase, a, l, r, n and score as above, by score, then a, then phrase. A
    phrase is left out if a phrase of one word more that holds it is as frequent. A null language is `und`. Null and empty
    texts have no words; a language without frequent phrases has no rows, as has an empty table. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "collocations", out_dir)
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    every = write_parquet(count_phrases(docs, 1), f"{folder}/words")
    totals, words = every.groupBy("lang").agg(F.sum("a").alias("n")), every.where(F.col("a") >= min_count)
    # The frequencies of each language's words in steps of a tenth, and the share of words in all steps before.
    rising = Window.partitionBy("lang").orderBy("step")
    steps = words.groupBy("lang", F.floor(F.log("a") * 10).alias("step")).agg(F.min("a").alias("least"), F.max("a").alias("most"), F.sum("a").alias("sum"))
    steps = write_parquet(steps.join(totals, "lang").withColumn("before", (F.sum("sum").over(rising) - F.col("sum")) / F.col("n")), f"{folder}/steps")
    waiting, share, results = steps.select("lang").distinct(), SHARE, []
    while not waiting.isEmpty():
        at = f"{folder}/{len(results)}"
        limits = steps.join(waiting, "lang").groupBy("lang", "n").agg(
            F.max(F.when(F.col("before") < share, F.col("most"))).alias("limit"), F.min(F.when(F.col("before") >= share, F.col("least"))).alias("next"))
        open_words = words.join(waiting, "lang", "left_semi")
        frontier = write_parquet(open_words.join(limits, "lang").where("a <= limit").select("lang", "phrase"), f"{at}/frontier")
        edge, frequent = known_phrases(frontier), known_phrases(open_words)
        tables = [edge, frequent, frequent]
        for size in range(2, max_words + 1):
            counted = count_phrases(docs.join(waiting, "lang", "left_semi"), size, (edge, frequent, tables[-1])).where(F.col("a") >= min_count)
            tables.append(known_phrases(write_parquet(counted, f"{at}/phrases/size={size}")))
        for table in {id(x): x for x in tables}.values():
            table.destroy()
        found = spark.read.schema("lang string, phrase string, a long").parquet(f"{at}/phrases")
        best = write_parquet(best_phrases(found, open_words, frontier, totals, top), f"{at}/best")
        last = best.where(F.col("rank") == top).select("lang", "score")
        bound = F.floor(F.lit(1000) * F.col("n") / F.col("next"))
        settled = write_parquet(limits.join(last, "lang", "left").where(F.col("next").isNull() | (F.col("score") > bound + 1)).select("lang"), f"{at}/settled")
        results.append(best.join(settled, "lang", "left_semi"))
        waiting = write_parquet(waiting.join(settled, "lang", "left_anti"), f"{at}/waiting")
        share *= GROWTH
    out = spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    for rows in results:
        out = out.unionByName(rows)
    return out
