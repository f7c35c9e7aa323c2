"""Fingerprints of texts from their Lempel-Ziv phrases, for a likeness as compressors see it.

A text is cut into phrases as a dictionary compressor does: each phrase is the shortest run of characters that is not in
the dictionary yet, and is then added. Texts that would help to compress each other have many phrases in common. The set
of phrases is hashed into cells; each cell keeps part of its least hash, and the share of equal cells estimates how many
of the phrases of two texts are common to both.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.words import mix, slices

CELLS = 240  # two bytes each; the share of equal cells has a standard error of 0.03 at most
EMPTY = 0xFFFF  # of a cell without phrases


def phrases(text: str) -> list[str]:
    """Phrases of a text in order. What is left at its end is an earlier phrase, or the start of one."""
    known, phrase = {}, ""
    for c in text:
        phrase += c
        if phrase not in known:
            known[phrase] = True
            phrase = ""
    return list(known)


def sketch(texts: Sequence[str]) -> np.ndarray:
    """A row of CELLS numbers for each text."""
    found = [phrases(x) for x in texts]
    size = np.array([len(p) for x in found for p in x], np.int64)
    cells = np.full(len(texts) * CELLS, EMPTY, np.uint16)
    if len(size):
        code = np.frombuffer("".join(p for x in found for p in x).encode("utf-32-le"), np.uint32).astype(np.uint64)
        start = np.cumsum(size) - size
        place = (np.arange(len(code)) - np.repeat(start, size)).astype(np.uint64)
        hashes = mix(np.add.reduceat(mix(code | place << np.uint64(21)), start))
        cell = np.repeat(np.arange(len(texts)), [len(x) for x in found]) * CELLS + (hashes % np.uint64(CELLS)).astype(np.int64)
        order = np.lexsort((hashes, cell))
        least = order[np.diff(cell[order], prepend=-1) != 0]
        cells[cell[least]] = mix(hashes[least]) % np.uint64(EMPTY)
    return cells.reshape(-1, CELLS)


def fingerprint_texts(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """`docs` with the fingerprint of a text in place of each text column; texts maps these to the new names.

    A fingerprint is a text of 640 characters. Equal texts have equal fingerprints, and a null text that of an empty one.
    Rows stay in order. Only the given columns are taken for texts; all others stay as they are.
    """
    kept = [f for f in docs.schema if f.name not in texts]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, str] = {}  # copies within a slice are parsed once, as are the texts of its last row and the next slice
        for batch in slices(batches, next(iter(texts)), 1 << 20):
            each = [[x or "" for x in batch[c].to_pylist()] for c in texts]
            new = list(dict.fromkeys(x for column in each for x in column if x not in last))
            known = last | {x: b64encode(cells).decode() for x, cells in zip(new, sketch(new), strict=True)}
            last = {column[-1]: known[column[-1]] for column in each}
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *(pa.array([known[x] for x in column], pa.string()) for column in each)],
                                             [*(f.name for f in kept), *texts.values()])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{x}` string" for x in texts.values())])
    return docs.mapInArrow(fingerprints, schema)


def equal_share(a: pd.Series, b: pd.Series) -> pd.Series:
    read = lambda x: np.frombuffer(b64decode("".join(x)), np.uint16).reshape(-1, CELLS)
    x, y = read(a), read(b)
    used = ((x != EMPTY) | (y != EMPTY)).sum(1)
    return pd.Series(np.where(used > 0, ((x == y) & (x != EMPTY)).sum(1) / np.maximum(used, 1), 1.0))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two fingerprinted texts have in common, from 0 to 1; 1 for equal texts, empty ones included."""
    return F.pandas_udf(equal_share, "double")(a, b)
