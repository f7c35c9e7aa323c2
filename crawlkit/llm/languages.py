"""Language identification of texts and of the spans within mixed-language texts.

Every word gets a score for each language from the frequencies of its letter n-grams. The scripts of its letters narrow
the languages that may claim it. A Viterbi search over the words of a text, with a penalty for each switch, labels
spans; the language of a text is the one that labels most of its letters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.words import Words, find_words, hash_words, mix, slices

# First and last code points of scripts.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0xAA), (0xBA, 0xBA), (0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x58F)],
    "hebrew": [(0x5D0, 0x5F4)],
    "arabic": [(0x620, 0x6FF), (0x750, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
UNKNOWN = "und"
BITS = 16
SIZES = (1, 2, 3, 4)  # letters of an n-gram
SWITCH = 8.0  # log-probability lost by changing the language between two words
STRANGE = -25.0  # of a word in a script that the language was never seen in

CATEGORY = np.frombuffer("".join(unicodedata.category(chr(x)) for x in range(0x110000)).encode(), "S1")[::2]
LETTER = CATEGORY == b"L"
# 0 for code points that are neither letters nor marks, such as accents and vowel signs; the last number is for all other scripts.
SCRIPT_OF = np.full(0x110000, len(SCRIPTS) + 1, np.uint8)
for number, ranges in enumerate(SCRIPTS.values(), 1):
    for low, high in ranges:
        SCRIPT_OF[low:high + 1] = number
SCRIPT_OF[~LETTER & (CATEGORY != b"M")] = 0


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # log-probability of each hashed n-gram in each language
    scripts: np.ndarray  # whether a language was seen in a script


class Letters(NamedTuple):
    """Letters of a batch of texts in order, lower-cased where that is one letter, with a mark between words."""

    hashes: np.ndarray  # a row for each n-gram size
    word: np.ndarray
    script: np.ndarray


def letters(words: Words) -> Letters:
    """N-grams that end at each letter of a batch. Words end at white space and other separators; what is no letter is passed over."""
    data = words.data
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(lead, len(data)))
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    first = padded[lead]
    code = np.where(first < 0x80, first, np.where(width == 2, (first & 31) << 6, np.where(width == 3, (first & 15) << 12, (first & 7) << 18)))
    for k, shifts in ((1, (0, 6, 12)), (2, (0, 6)), (3, (0,))):
        for w, shift in zip(range(k + 1, 5), shifts, strict=True):
            at = np.flatnonzero(width == w)
            code[at] |= (padded[lead[at] + k] & 63) << shift
    script = SCRIPT_OF[np.minimum(code, 0x10FFFF)]
    kept = script > 0
    code, script, lead = code[kept], script[kept], lead[kept]
    word = np.searchsorted(words.start, lead, "right") - 1
    spelled = np.zeros(len(words.start), bool)  # marks count in words with a letter
    spelled[word[LETTER[code]]] = True
    kept = spelled[word]
    code, script, word = code[kept], script[kept], word[kept]
    upper = (code >= 0x41) & (code <= 0x5A) | (code >= 0xC0) & (code <= 0xDE) & (code != 0xD7) | (code >= 0x410) & (code <= 0x42F)
    code[upper] += 32
    rows, key, size = [], np.zeros(len(code), np.uint64), len(code)
    for n in SIZES:
        part = np.zeros(size, np.uint64)
        back = np.arange(size) - (n - 1)
        inside = (back >= 0) & (word[np.maximum(back, 0)] == word)
        part[inside] = code[back[inside]]
        key = mix(key * np.uint64(0x100000001B3) + part + np.uint64(n))
        rows.append((key & np.uint64((1 << BITS) - 1)).astype(np.uint32))
    return Letters(np.array(rows), word, script)


def distinct_words(words: Words) -> tuple[Words, np.ndarray]:
    """Each different word of a batch once, and which of them every word is."""
    _, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
    size = (words.end - words.start)[first]
    end = np.cumsum(size)
    data = words.data[np.arange(end[-1] if len(end) else 0) + np.repeat(words.start[first] - end + size, size)]
    return Words(end - size, end, np.array([0, len(first)]), data, np.array([0, len(data)])), which


def learn(docs: DataFrame, lang: str = "lang", text: str = "text", rows_each: int = 2000) -> Model:
    """Fit the model on docs(lang, text), on about `rows_each` rows of each language, chosen by a hash of their texts.

    Only counts of fixed size reach the driver, one table for each language.
    """
    docs = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    known = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not known:
        return Model([], np.zeros((1 << BITS, 0)), np.zeros((len(SCRIPTS) + 2, 0), bool))
    languages = sorted(known)
    share = F.coalesce(*(F.when(F.col("lang") == x, F.lit(min(1.0, rows_each / known[x]))) for x in languages))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scripts = np.zeros((len(languages), 1 << BITS), np.int32), np.zeros((len(languages), len(SCRIPTS) + 2), np.int64)
        for batch in slices(batches, "text", 1 << 20):
            words = find_words(batch["text"])
            found = letters(words)
            own = np.array([languages.index(x) for x in batch["lang"].to_pylist()])[np.searchsorted(words.bounds, found.word, "right") - 1]
            for i in np.unique(own):
                grams[i] += np.bincount(found.hashes[:, own == i].reshape(-1), minlength=1 << BITS).astype(np.int32)
                scripts[i] += np.bincount(found.script[own == i], minlength=len(SCRIPTS) + 2)
        seen = np.flatnonzero(scripts.any(1))
        yield pa.RecordBatch.from_pydict({"language": pa.array(seen, pa.int32()), "grams": [grams[i].astype(np.int64).tobytes() for i in seen],
                                          "scripts": [scripts[i].tobytes() for i in seen]})

    def add(tables: pa.Table) -> pa.Table:
        total = lambda name: sum(np.frombuffer(x, np.int64) for x in tables[name].to_pylist()).tobytes()
        return pa.table({"language": tables["language"][:1], "grams": [total("grams")], "scripts": [total("scripts")]})

    grams, scripts, schema = np.zeros((len(languages), 1 << BITS)), np.zeros((len(languages), len(SCRIPTS) + 2)), "language int, grams binary, scripts binary"
    for row in sample.coalesce(32).mapInArrow(count, schema).groupBy("language").applyInArrow(add, schema).collect():
        grams[row["language"]], scripts[row["language"]] = np.frombuffer(row["grams"], np.int64), np.frombuffer(row["scripts"], np.int64)
    total = grams.sum(1, keepdims=True)
    scores = np.log((grams + 0.5) / (total + 0.5 * (1 << BITS)))
    return Model(languages, np.ascontiguousarray(scores.T.astype(np.float32)), (scripts > 0.001 * scripts.sum(1, keepdims=True)).T)


def word_scores(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its scores for each language against their mean, its number of letters, and whether any language
    was seen in its script."""
    words, which = distinct_words(words)
    found = letters(words)
    size = np.bincount(found.word, minlength=len(words.start))
    ends = np.cumsum(size)
    sums = np.zeros((len(found.word) + 1, len(model.languages)))
    np.cumsum(sum(model.scores[row] for row in found.hashes) / len(SIZES), axis=0, out=sums[1:])
    scores = sums[ends] - sums[ends - size]
    scores -= scores.mean(1, keepdims=True)
    script = np.append(found.script, 0)[ends - size]
    scores[~model.scripts[script] & (size > 0)[:, None]] += STRANGE
    return scores[which], size[which], model.scripts[script].any(1)[which]


def best_labels(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The language of each word on the best path of its text; all texts of a batch advance together."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    start, length = bounds[:-1][order], length[order]
    back = np.zeros(scores.shape, np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    most = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(most), "left")  # texts with more than i words
    for i in range(most):
        n = alive[i]
        best = total[:n].argmax(1)
        switched = total[np.arange(n), best] - SWITCH
        stay = total[:n] >= switched[:, None]
        back[start[:n] + i] = np.where(stay, np.arange(scores.shape[1]), best[:, None])
        total[:n] = np.where(stay, total[:n], switched[:, None]) + scores[start[:n] + i]
    out, now = np.zeros(len(scores), np.int16), total.argmax(1)
    for i in reversed(range(most)):
        n = alive[i]
        out[start[:n] + i] = now[:n]
        now[:n] = back[start[:n] + i, now[:n]]
    return out


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", more: dict[str, Column] | None = None,
                       keep_text: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of each row, the columns `more`, and the text if `keep_text`.

    score is the share of letters that lang_pred labels, times the confidence against the next language over the whole
    text; it lies between 0 and 1. spans lists (first word, word behind the last, language). A text that is null or has no
    letter is `und` with score 0 and no spans, as is every text under a model without languages. Letters of scripts that
    no language was seen in still get the least unlikely one, with a low score.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *(c.alias(n) for n, c in (more or {}).items()))
    kept = [c for c in rows.columns if keep_text or c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, "text", min(2 << 20, (16 << 20) // len(names))):  # every letter gets a score for each language
            words = find_words(batch["text"])
            count, none = batch.num_rows, len(model.languages)
            pred, score, cuts, labels = np.full(count, none), np.zeros(count), np.zeros(0, int), np.zeros(0, np.int16)
            if none and len(words.start):
                scores, size, known = word_scores(model, words)
                labels = best_labels(scores, words.bounds)
                doc = words.doc
                shares = np.bincount(doc * none + labels, weights=size, minlength=count * none).reshape(count, none)
                total = shares.sum(1)
                some = total > 0
                pred[some] = shares[some].argmax(1)
                seen = np.bincount(doc, weights=size * known, minlength=count)[some] / total[some]
                # Confidence: how far the words that lang_pred labels prefer it to the next language, per letter.
                own = labels == pred[doc]
                sums = np.array([np.bincount(doc[own], weights=scores[own, k], minlength=count) for k in range(none)], float).T
                at = np.arange(count)[some]
                mine = sums[at, pred[some]].copy()
                sums[at, pred[some]] = -np.inf
                lead = mine - sums[some].max(1) if none > 1 else np.full(len(at), 50.0)
                score[some] = np.clip(shares[at, pred[some]] / total[some] * seen / (1 + np.exp(-np.clip(lead, -50, 50))), 0, 1)
                cuts = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
                cuts = cuts[some[doc[cuts]]]
            ends = np.append(cuts, len(words.start))[1:] if len(cuts) else cuts
            doc = np.searchsorted(words.bounds, cuts, "right") - 1
            ends = np.minimum(ends, words.bounds[doc + 1])
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(doc, np.arange(count + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array((cuts - words.bounds[doc]).astype(np.int32)), pa.array((ends - words.bounds[doc]).astype(np.int32)),
                                            pa.array(names[labels[cuts]], pa.string())], ["first", "last", "lang"]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names[pred], pa.string()), pa.array(score), spans],
                                             [*kept, "lang_pred", "score", "spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept)
    return rows.mapInArrow(predict, f"{schema}, lang_pred string, score double, spans array<struct<first:int,last:int,lang:string>>")
