"""SentencePiece encoding and decoding of text columns with a batched Viterbi search.

Texts are cut into words, distinct words of a batch are grouped by length, and words of one length advance together
through the lattice of pieces: hashes of their substrings probe the sorted hashes of all pieces, and a maximum over
the pieces that end at a position is stored as its backpointer.

For a unigram model the maximum is that of the summed piece scores. A BPE model defines its encoding by the order of
merges instead. There a piece may follow the best path to its start only if no merge across the border comes before
those that built the two pieces; exactly one piece that ends at a position passes, so the same search gives the
encoding of the merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.words import BASE, mix, powers, slices, text_bytes

SPACE = "▁"  # how pieces write a space
FILTER_BITS = 21
PLACE_BITS = 18


def hashes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of data[start:end] for each pair."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(pow(BASE, -1, 2**64), len(data) + 1)[start])


class Lookup:
    """Values of 64-bit keys in a sorted array. The keys are hashes, so their leading bits tell the place within a few steps."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.uint64(0)), np.append(values[order], np.int32(-1))
        self.first = np.searchsorted(keys[order], np.arange(1 << PLACE_BITS, dtype=np.uint64) << np.uint64(64 - PLACE_BITS)).astype(np.int32)
        self.steps = int(np.diff(np.append(self.first, len(keys))).max())
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[keys & np.uint64((1 << FILTER_BITS) - 1)] = True

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(keys.size, -1, np.int32)
        maybe = np.flatnonzero(self.seen[keys.reshape(-1) & np.uint64((1 << FILTER_BITS) - 1)])
        some = keys.reshape(-1)[maybe]
        at = self.first[some >> np.uint64(64 - PLACE_BITS)]
        for _ in range(self.steps):
            hit = self.keys[at] == some
            out[maybe[hit]] = self.values[at[hit]]
            miss = np.flatnonzero(~hit & (self.keys[at] < some) & (at < len(self.keys) - 2))
            maybe, some, at = maybe[miss], some[miss], at[miss] + 1
            if not len(maybe):
                break
        return out.reshape(keys.shape)


class PieceModel:
    """Pieces of a SentencePiece model file as arrays. Ranks number normal pieces: characters first, then merges by score."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.unknown = model.unk_id()
        self.bytes = np.full(256, self.unknown, np.int32)
        for i in ids:
            if model.is_byte(i):
                self.bytes[int(model.id_to_piece(i)[3:5], 16)] = i
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        text = {i: model.id_to_piece(i).replace(SPACE, " ") for i in normal}
        normal.sort(key=lambda i: (len(text[i]) > 1, -model.get_score(i), i))
        self.ids = np.array(normal, np.int32)
        self.scores = np.array([model.get_score(i) for i in normal])
        self.texts = [text[i].encode() for i in normal]
        self.unigram = model_type(model) == 1
        ends = np.cumsum([0, *map(len, self.texts)])
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.longest = max(map(len, self.texts))
        self.find = Lookup(hashes_of(data, ends[:-1], ends[1:]), np.arange(len(normal), dtype=np.int32))
        self.output = [b""] * model.get_piece_size()
        for i in ids:
            self.output[i] = bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else (
                b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode())
        if not self.unigram:
            self.learn_merges([text[i] for i in normal])

    def learn_merges(self, texts: list[str]) -> None:
        """The two pieces whose merge makes each piece; a piece that merges never reach gets no place in the lattice."""
        rank = {t: r for r, t in enumerate(texts)}
        self.left, self.right = np.arange(len(texts), dtype=np.int32), np.arange(len(texts), dtype=np.int32)
        self.reached = np.ones(len(texts), bool)
        for r, t in enumerate(texts):
            parts = list(t)
            while len(parts) > 2:
                best, i = min((rank.get(a + b, r), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if best >= r:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2 and all(p in rank for p in parts):
                self.left[r], self.right[r] = rank[parts[0]], rank[parts[1]]
            elif len(t) > 1:
                self.reached[r] = False
        merged = np.flatnonzero(self.reached & (self.left != self.right) | self.reached & (np.array([len(t) for t in texts]) > 1))
        self.merges = Lookup(self.pair(self.left[merged], self.right[merged]), merged.astype(np.int32))

    @staticmethod
    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces a and b alone.

        Undoes the merges of both pieces from the last to the first. If two parts that then touch would have merged
        before the next merge inside, the border would not have lasted.
        """
        good = np.ones(len(a), bool)
        live, limit = np.arange(len(a)), np.full(len(a), np.iinfo(np.int32).max, np.int64)
        while len(live):
            both = self.merges(self.pair(a, b))
            bad = (both >= 0) & (both < limit)
            good[live[bad]] = False
            split_a, split_b = self.right[a] != a, self.left[b] != b
            first = split_a & (~split_b | (a > b))
            go = ~bad & (split_a | split_b)
            # Of two equal merges the left one comes first, so one on the right still allows a merge of the same rank.
            limit = np.where(first, a, b.astype(np.int64) + 1)[go]
            a, b = np.where(first, self.right[a], a)[go], np.where(first, b, self.left[b])[go]
            live = live[go]
        return good


def model_type(model) -> int:
    """1 for unigram, 2 for BPE: field 3 of the trainer's settings, which are field 2 of the model."""
    def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
        at = 0

        def number() -> int:
            nonlocal at
            out = shift = 0
            while True:
                byte = data[at]
                at, out, shift = at + 1, out | (byte & 127) << shift, shift + 7
                if byte < 128:
                    return out

        while at < len(data):
            key = number()
            if key & 7 == 0:
                yield key >> 3, number()
            else:
                size = {1: 8, 5: 4}.get(key & 7) or number()
                yield key >> 3, data[at:at + size]
                at += size

    trainer = next((x for k, x in fields(model.serialized_model_proto()) if k == 2), b"")
    return next((x for k, x in fields(trainer) if k == 3), 1)


def encode_words(model: PieceModel, data: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words of one length, one word after the other, and the number of ids of each."""
    count, most = len(start), min(size, model.longest)
    span = np.arange(size)
    block = data[start[:, None] + span].reshape(-1)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum((block.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(block)), out=sums[1:])
    back = powers(pow(BASE, -1, 2**64), len(block) + 1)
    row = np.arange(count) * size
    last = np.full((size + 1, count), -1, np.int32)  # the piece that ends at a position on the best path; -2: single bytes
    length = np.zeros((size + 1, count), np.int32)
    best = np.zeros((size + 1, count))
    floor = model.scores.min() - 10
    for end in range(1, size + 1):
        sizes = np.arange(1, min(most, end) + 1)
        begin = end - sizes
        piece = model.find(mix((sums[row + end] - sums[row[None] + begin[:, None]]) * back[row[None] + begin[:, None]]))
        k, w = np.nonzero(piece >= 0)
        p = piece[k, w]
        if model.unigram:
            total = np.full(piece.shape, -np.inf)
            total[k, w] = best[begin[k], w] + model.scores[p]
            pick = total.argmax(0)
            best[end] = total[pick, np.arange(count)]
            found = np.isfinite(best[end])
        else:
            before = last[begin[k], w]
            good = model.reached[p] & ((begin[k] == 0) | (before != -1))
            check = np.flatnonzero(good & (begin[k] > 0) & (before >= 0))
            good[check] = model.may_follow(before[check], p[check])
            pick = np.zeros(count, np.int64)
            found = np.zeros(count, bool)
            pick[w[good]], found[w[good]] = k[good], True
        last[end] = np.where(found, piece[pick, np.arange(count)], -1)
        length[end] = np.where(found, sizes[pick], 0)
        # A character without a piece stands as its bytes.
        following = block[row + end] if end < size else np.zeros(count, np.uint8)
        lost = np.flatnonzero(~found & ((following & 0xC0) != 0x80))
        if len(lost):
            wide = np.ones(len(lost), np.int32)
            for step in range(3):
                more = (wide == step + 1) & ((block[row[lost] + np.maximum(end - 1 - step, 0)] & 0xC0) == 0x80) & (end - 1 - step > 0)
                wide[more] += 1
            last[end, lost], length[end, lost] = -2, wide
            best[end, lost] = best[end - wide, lost] + floor
    ids = np.full((count, size), -1, np.int32)
    at, alive = np.full(count, size), np.arange(count)
    while len(alive):
        here = at[alive]
        piece, wide = last[here, alive], length[here, alive]
        whole = piece >= 0
        ids[alive[whole], here[whole] - 1] = model.ids[piece[whole]]
        for step in range(4):
            part = alive[~whole & (wide > step)]
            ids[part, at[part] - 1 - step] = model.bytes[block[row[part] + at[part] - 1 - step]]
        at[alive] = here - wide
        alive = alive[at[alive] > 0]
    kept = ids >= 0
    return ids[kept], kept.sum(1)


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Piece ids of each text."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(""), texts, " "))
    data, offsets = text_bytes(texts)
    # A word begins with its spaces; a line break, which no piece joins to anything, stands alone.
    space, line = data == 32, data == 10
    begins = space | line
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= line[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    size = np.diff(np.append(start, len(data)))
    _, first, inverse = np.unique(hashes_of(data, start, start + size) if len(start) else np.zeros(0), return_index=True, return_inverse=True)
    start_of, size_of = start[first], size[first]
    order = np.argsort(size_of, kind="stable")
    cuts = np.flatnonzero(np.diff(size_of[order], prepend=-1))
    found, counts = [np.zeros(0, np.int32)], np.zeros(len(first), np.int64)
    for group in np.split(order, cuts[1:]) if len(order) else []:
        ids, number = encode_words(model, data, start_of[group], int(size_of[group[0]]))
        found.append(ids)
        counts[group] = number
    ids = np.concatenate(found)
    begin = np.zeros(len(first), np.int64)
    begin[order] = np.cumsum(counts[order]) - counts[order]
    each = counts[inverse]
    ends = np.concatenate([[0], np.cumsum(each)])
    out = ids[np.arange(ends[-1]) - np.repeat(ends[:-1] - begin[inverse], each)]
    return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(start, offsets)].astype(np.int32)), pa.array(out))


def decode_ids(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """The text of each list of piece ids, without the space that encoding puts before it."""
    data = np.frombuffer(b"".join(model.output), np.uint8)
    ends = np.cumsum([0, *map(len, model.output)])
    flat, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    size = np.diff(ends)[flat]
    to = np.concatenate([[0], np.cumsum(size)])
    out = data[np.arange(to[-1]) - np.repeat(to[:-1] - ends[flat], size)].tobytes()
    cut = to[offsets]
    return pa.array([out[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cut, cut[1:], strict=False)], pa.string())


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, pieces, n_pieces, restored) of each row: the piece ids of its whole text, and whether they decode to it.

    The model file's path defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names; it is read once and
    sent to the tasks. A null or empty text has no pieces. Text is encoded as it is, without normalising; the character
    U+2581, by which pieces write a space, comes back as a space, and only texts with it are not restored.
    """
    if not model_path and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError("pass model_path, or set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model")
    model = PieceModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            ids = encode_texts(model.value, batch["text"])
            restored = pc.equal(decode_ids(model.value, ids), batch["text"].fill_null(""))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pc.list_value_length(ids), restored], ["doc_id", "pieces", "n_pieces", "restored"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>, n_pieces int, restored boolean")
