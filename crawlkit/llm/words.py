"""Words and word n-grams of whole Arrow batches of texts, as numpy arrays.

A word is a longest run of characters other than space and the control characters tab to carriage return. All of
these separators are single bytes in UTF-8, so words are found on the raw bytes of a batch without decoding it.
Every word and every n-gram gets a 64-bit hash from prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
STEP = 0xD6E8FEB86659FD93 | 1
WORD_SQL = r"[^\x20\x09-\x0D]+"

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
TOKEN_BITS = 52  # of a shingle's hash; the other bits of a sort key number the texts of a slice
MOST_ROWS = (1 << 64 - TOKEN_BITS) - 1


class Words(NamedTuple):
    """Words of a batch in text order; document i holds words[bounds[i]:bounds[i + 1]]."""

    start: np.ndarray  # first byte in data
    end: np.ndarray  # byte behind the last
    bounds: np.ndarray
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # first byte of each text, and the end

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used alone."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, modulo 2 ** 64. Worked out anew each time, so that tasks keep no tables."""

    def first(of: int, size: int) -> np.ndarray:
        out = np.full(size, of, np.uint64)
        out[:1] = 1
        return np.cumprod(out, dtype=np.uint64)

    return np.outer(first(pow(base, 1 << 12, 1 << 64), (n >> 12) + 1), first(base, 1 << 12)).reshape(-1)[:n]


def look_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """table[data] for bytes and a table of 256 bytes or booleans, several times as fast."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; a null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"") if texts.null_count else texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separator: np.ndarray = SEPARATOR) -> Words:
    """Words between the bytes for which `separator` is true."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = look_up(~separator, data)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] |= inside[first]
    start = np.flatnonzero(starts)
    ends = inside[:-1] & ~inside[1:]
    ends[first[1:] - 1] |= inside[first[1:] - 1]
    end = np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, offsets), data, offsets)


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A hash of each word's bytes."""
    data = look_up(LOWER, words.data) if lower else words.data
    power = powers(BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    back = powers(pow(BASE, -1, 2**64), len(data) + 1)
    return mix((sums[words.end] - sums[words.start]) * back[words.start])


class Grams:
    """Hashes of any run of words of a batch."""

    def __init__(self, hashes: np.ndarray) -> None:
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(STEP, n), out=self.sums[1:])
        self.back = powers(pow(STEP, -1, 2**64), n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def gram_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of `size` words that lie within one document, and the document of each."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - size + 1, 0))
    first = np.concatenate([[0], np.cumsum(np.maximum(np.diff(bounds) - size + 1, 0))])
    return np.arange(len(doc)) - first[doc] + bounds[doc], doc


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed `size`-word shingles of up to 4095 texts, sorted within each text, and the bounds of each text's set.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    words = find_words(texts)
    gram = Grams(hash_words(words, lower=True))
    start, doc = gram_starts(words.bounds, size)
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    hashes = np.concatenate([gram(start, start + size), gram(words.bounds[short], words.bounds[short + 1])])
    doc = np.concatenate([doc, short]).astype(np.uint64)
    keys = np.sort(doc << np.uint64(TOKEN_BITS) | hashes >> np.uint64(64 - TOKEN_BITS))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS))
    return keys & np.uint64((1 << TOKEN_BITS) - 1), bounds


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `most` bytes of the column's texts, or one row, and MOST_ROWS rows at most."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            to = min(at + MOST_ROWS, max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1))
            yield batch.slice(at, to - at)
            at = to
