"""Passages that occur more than once in a collection, found with a sparse suffix array over words.

Only suffixes that begin at content-selected positions are kept: at the smallest hash of 8 words in any window of 33
such positions. Equal passages select equal positions, and a passage of 50 words or more selects at least one whose next
18 words lie inside it. Suffixes are sorted by these words. Neighbours with the same ones are compared word by word to
the left and right, over the words that were packed with each suffix, and a match counts from `WORDS` words on.

Later occurrences, by document id and position, are marked; the first stays. Long repeats hold many kept suffixes, whose
marks join up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.words import Grams, find_words, gram_starts, hash_words, mix, slices

WORDS = 50
GRAM = 8
WINDOW = 33
LEAD = WORDS - WINDOW + 1
SIDE = WORDS - LEAD  # words packed on each side of the lead
BUCKET_BYTES = 16 << 20  # text behind one bucket of suffixes
RECORD = np.dtype([("lead", "<u8"), ("doc", "<i8"), ("copy", "<i8"), ("at", "<i4"), ("left", "<u2", SIDE), ("right", "<u2", SIDE)])


def running(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """best over values[i:i + size] for each i; windows at the end are shorter."""
    out, done = values.copy(), 1
    while done < size:
        step = min(done, size - done)
        out[:-step] = best(out[:-step], out[step:]) if len(out) > step else out[:-step]
        done += step
    return out


def selected(gram: Grams, bounds: np.ndarray) -> np.ndarray:
    """Content-selected word positions that have LEAD words before the end of their text."""
    total = int(bounds[-1])
    if not total:
        return np.zeros(0, np.int64)
    value = np.full(total, np.iinfo(np.uint64).max, np.uint64)
    start, _ = gram_starts(bounds, GRAM)
    value[start] = gram(start, start + GRAM)
    least = running(value, WINDOW, np.minimum)
    whole = np.zeros(total, bool)
    whole[gram_starts(bounds, WINDOW + GRAM - 1)[0]] = True
    least[~whole] = 0
    # A position is selected if it is the smallest of any whole window that it lies in.
    chosen = running(least[::-1], WINDOW, np.maximum)[::-1] == value
    inside = np.zeros(total, bool)
    inside[gram_starts(bounds, LEAD)[0]] = True
    return np.flatnonzero(chosen & inside)


def suffixes(ids: np.ndarray, copies: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Records of the kept suffixes of a batch."""
    words = find_words(texts)
    hashes = hash_words(words)
    gram = Grams(hashes)
    at = selected(gram, words.bounds)
    doc = np.searchsorted(words.bounds, at, "right") - 1
    out = np.zeros(len(at), RECORD)
    out["lead"], out["doc"], out["copy"], out["at"] = gram(at, at + LEAD), ids[doc], copies[doc], at - words.bounds[doc]
    small = np.concatenate([(hashes & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1), [np.uint16(0)]])  # 0: behind an end of the text
    side = np.arange(SIDE)
    left, right = at[:, None] - 1 - side, at[:, None] + LEAD + side
    out["left"] = small[np.where(left >= words.bounds[doc][:, None], left, -1)]
    out["right"] = small[np.where(right < words.bounds[doc + 1][:, None], right, -1)]
    return out


def repeats(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes that repeat an earlier one over WORDS words: their rows in `found`, and the first and last word of the repeat.

    Last come the rows that other suffixes can still add to or learn from: all but those of which every stretch of WORDS
    packed words around the lead repeats an earlier suffix.
    """
    order = np.lexsort((found["at"], found["copy"], found["doc"], found["lead"]))
    new = np.zeros(len(order), bool)  # repeated rows bring a suffix more than once
    new[:1] = True
    for name in ("lead", "doc", "copy", "at"):
        new[1:] |= found[name][order[1:]] != found[name][order[:-1]]
    order = order[new]
    useful = np.zeros(len(found), bool)
    useful[order] = True
    lead = found["lead"][order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = lead[1:] == lead[:-1]
    order = order[same[1:] | same[:-1]]
    rows = found[order]
    first, last = np.full(len(order), np.iinfo(np.int32).max), np.full(len(order), -1)
    unmatched = np.zeros(len(order), np.int32)  # stretches that no earlier suffix has
    power = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(2 * SIDE)], np.uint64)
    to_left, to_right = (np.zeros((len(order), SIDE + 1), np.uint64) for _ in range(2))
    np.cumsum(rows["left"] * power[:SIDE], axis=1, out=to_left[:, 1:])
    np.cumsum(rows["right"] * power[SIDE:], axis=1, out=to_right[:, 1:])
    for more in range(SIDE + 1):  # the repeat begins `more` words before the lead and ends SIDE - more behind it
        inside = np.flatnonzero(((rows["left"][:, more - 1] > 0) if more else True) & ((rows["right"][:, SIDE - more - 1] > 0) if more < SIDE else True))
        key = mix(rows["lead"][inside] ^ mix(to_left[inside, more] ^ mix(to_right[inside, SIDE - more])))
        by = np.argsort(key, kind="stable")
        again = inside[by[1:][key[by[1:]] == key[by[:-1]]]]
        unmatched[inside] += 1
        unmatched[again] -= 1
        first[again] = np.minimum(first[again], rows["at"][again] - more)
        last[again] = np.maximum(last[again], rows["at"][again] - more + WORDS)
    useful[order[unmatched == 0]] = False
    hit = np.flatnonzero(last >= 0)
    return order[hit], first[hit], last[hit], np.flatnonzero(useful)


def marks(found: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """The repeats in `found` as a table, and the rows of records to compare with those of other slices."""
    rows, first, last, useful = repeats(found)
    return pa.table({"doc": found["doc"][rows], "copy": found["copy"][rows], "first": first.astype(np.int32), "last": last.astype(np.int32)}), useful


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, copy, spans): word ranges to drop from the texts of docs(doc, copy, text) that repeat earlier ones."""
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(volume // BUCKET_BYTES) + 1
    span = "doc long, copy long, first int, last int"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffixes by bucket. What repeats within a slice is marked here, and a suffix that is a repeat on all sides is not
        sent: the earliest ones with the same words are, so that copies of a text are sent once a slice."""
        for batch in slices(batches, "text"):
            found = suffixes(batch["doc"].to_numpy(), batch["copy"].to_numpy(), batch["text"])
            table, useful = marks(found)
            found = found[useful]
            bucket = (found["lead"] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            data = [x.tobytes() for x in np.split(found[order], cuts[1:])] if len(cuts) else []
            packed = pa.table({"bucket": pa.array(bucket[order][cuts]), "suffixes": pa.array(data, pa.binary())})
            both = pa.concat_tables([packed, table], promote_options="default").select(["bucket", "suffixes", "doc", "copy", "first", "last"])
            yield from both.combine_chunks().to_batches()

    def match(table: pa.Table) -> pa.Table:
        if table["suffixes"].null_count:  # marked before
            return table.select(["doc", "copy", "first", "last"])
        return marks(np.frombuffer(b"".join(table["suffixes"].to_pylist()), RECORD))[0]

    packed = docs.mapInArrow(pack, f"bucket int, suffixes binary, {span}")
    # Marks travel with the suffixes but not in their groups.
    part = F.coalesce("bucket", -1 - F.pmod("copy", F.lit(16 * buckets)).cast("int"))
    spans = packed.groupBy(part.alias("part")).applyInArrow(match, span)
    return spans.groupBy("doc", "copy").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))


def cut_words(texts: pa.Array, spans: pa.Array) -> tuple[list[str | None], list[int], list[int]]:
    """Texts without the words of their spans, and the numbers of all and of dropped words."""
    words = find_words(texts)
    out, total, gone = [], np.diff(words.bounds).tolist(), []
    for i, (text, cuts) in enumerate(zip(texts, spans.to_pylist(), strict=True)):
        if not cuts:
            out.append(text.as_py())
            gone.append(0)
            continue
        keep = np.ones(total[i], bool)
        for cut in cuts:
            keep[cut["first"]:cut["last"]] = False
        start = np.append(words.start[words.bounds[i]:words.bounds[i + 1]], words.offsets[i + 1])
        change = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]])))
        data = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes()
        base = words.offsets[i]
        parts = [data[start[a] - base:start[b] - base] for a, b in zip(change[::2], change[1::2], strict=True)]
        out.append(b"".join(parts).decode().rstrip())
        gone.append(int((~keep).sum()))
    return out, total, gone


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text, n_words, n_dropped) of each row: its text without passages of 50 words or more that stand earlier.

    "Earlier" goes by id, then by position in the text, and holds within one text too. Rows equal in id and text are one
    document and get equal results; equal texts under other ids repeat each other, so only the first keeps its words.
    Words are compared exactly, case included, and the white space between them is not. A text without repeats comes
    back unchanged, a null one as null. Null ids come first and are told apart by their texts. `keep` names further
    columns to return.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *keep)
    rows = rows.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "copy": F.xxhash64("text")})
    spans = repeated_spans(rows.select("doc", "copy", "text"))
    names = ["doc_id", *keep]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, total, gone = cut_words(batch["text"], batch["spans"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                                             [*names, "text", "n_words", "n_dropped"])

    return rows.join(spans, ["doc", "copy"], "left").select(*names, "text", "spans").mapInArrow(
        cut, f"{schema}, text string, n_words long, n_dropped long")
