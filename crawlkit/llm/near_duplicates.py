"""Exact Jaccard join of documents on word shingles, filtered under several global token orders.

If two sets of sizes x and y reach the similarity, then under any one order of all tokens the first
x - ceil(t * x) + 1 tokens of the one and the first y - ceil(t * y) + 1 of the other have a token in common. So
documents are candidates only if they meet in these prefixes under every one of several orders:

1. Equal sets become one class, known by a fingerprint.
2. Tokens are dealt out by hash, and each class learns which of its tokens other classes hold and how many do. Rare
   tokens come first in all orders, so a class with too many tokens of its own has no partner and is done.
3. Under each order, prefix tokens tie classes to blocks. Linked classes share a block under every order, and the
   blocks of all orders are intersected.
4. Within a block, leaders are compared with all members by exact set sizes. A class already joined to the block's
   largest component needs no turn as leader, so a group of n copies costs about n comparisons, not n * n. Large
   blocks are dealt over several tasks and take several turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.components import connected_components
from crawlkit.llm.words import TOKEN_BITS, mix, shingle_sets, slices
from crawlkit.session import run_dir, write_parquet

BUCKET_BYTES = 16 << 20  # text behind one bucket of tokens
LEADERS = 512  # of a block in one turn
PART = 2048  # members of a block in one task
CELL = np.dtype([("token", "<u4"), ("held", "u1")])
EXACT = 128  # numbers of sets are exact below it, and in quarter steps of doubling from there
SEEN = 1 << 20  # sets that a task remembers, so that it deals out the tokens of equal ones once
ORDERS = (0x51ED270B9F3C2D15, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


def fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """values[bounds[i]:bounds[i + 1]] as the bytes of row i."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def held_code(number: np.ndarray) -> np.ndarray:
    """One byte for the number of sets that hold a token; greater numbers never have smaller codes."""
    return np.where(number < EXACT, number, np.minimum(EXACT + 4 * np.log2(np.maximum(number, EXACT) / EXACT), 255)).astype(np.uint8)


def doublings(code: np.ndarray) -> np.ndarray:
    """How often one doubles up to the number behind a code."""
    return np.where(code < EXACT, np.log2(np.clip(code, 1, EXACT)), np.log2(EXACT) + (code.astype(np.int32) - EXACT) // 4).astype(np.int32)


def set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, set, n_shingles) of each row of docs(doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            hashes, bounds = shingle_sets(batch["text"], size)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(fingerprints(hashes, bounds)), pa.array(np.diff(bounds))],
                ["doc_id", "set", "n_shingles"])

    return docs.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, set long, n_shingles long")


def dealt_tokens(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """Tokens of the sets by the leading bits of their hashes: a row holds those of many documents, packed as bytes.

    Most copies of a set in the same task are left out, which changes nothing: sets are counted once each.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches, "text", 1 << 20):
            hashes, bounds = shingle_sets(batch["text"], size)
            sets = fingerprints(hashes, bounds)
            if len(seen) > SEEN:
                seen.clear()
            fresh = np.array([x not in seen and not seen.add(x) for x in sets.tolist()], bool)
            doc = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(bounds))
            hashes, doc = hashes[fresh[doc]], doc[fresh[doc]]
            bucket = (hashes >> np.uint64(TOKEN_BITS - bits)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, doc, low = bucket[order], doc[order], hashes[order].astype(np.uint32)
            run = np.flatnonzero(np.diff(bucket, prepend=-1) | np.diff(doc, prepend=-1))  # tokens of one document in one bucket
            own = np.flatnonzero(np.diff(bucket[run], prepend=-1))
            runs = np.append(own, len(run))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[run[own]]), binaries(sets[doc[run]], runs),
                 binaries(np.diff(np.append(run, len(doc))).astype(np.int32), runs),
                 binaries(low, np.append(run[own], len(doc)))],
                ["bucket", "sets", "counts", "tokens"])

    return docs.select("text").mapInArrow(deal, "bucket int, sets binary, counts binary, tokens binary")


def set_group(bits: int) -> int:
    """How far to shift a set's fingerprint right for its group; there are twice as many groups as buckets."""
    return 63 - bits


def shared_tokens(dealt: DataFrame, bits: int) -> DataFrame:
    """Tokens that several sets hold, and in how many sets each is, sent back to the groups of these sets.

    A row holds what a bucket has for a whole group, packed as bytes, so more buckets do not mean more rows for each set.
    """

    def count_sets(key: tuple, table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        sets, inverse = np.unique(read("sets", np.int64), return_inverse=True)
        pairs = np.unique(np.repeat(inverse, read("counts", np.int32)).astype(np.uint64) | read("tokens", np.uint32).astype(np.uint64) << np.uint64(32))
        token, own = (pairs >> np.uint64(32)).astype(np.uint32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        starts = np.flatnonzero(np.diff(token.astype(np.int64), prepend=-1))
        number = np.diff(np.append(starts, len(token)))
        held = np.repeat(number, number)
        order = np.flatnonzero(held > 1)
        order = order[np.argsort(own[order], kind="stable")]
        own, cells = own[order], np.zeros(len(order), CELL)
        cells["token"], cells["held"] = token[order], held_code(held[order])
        first = np.flatnonzero(np.diff(own.astype(np.int64), prepend=-1))
        names = sets[own[first]]  # ascending, so those of a group stand together
        group = names >> np.int64(set_group(bits))
        rows = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
        ends = np.append(rows, len(names))
        return pa.table({"group": group[rows], "bucket": pa.array([key[0].as_py()] * len(rows), pa.int32()), "sets": binaries(names, ends),
                         "counts": binaries(np.diff(np.append(first, len(own))).astype(np.int32), ends),
                         "cells": binaries(cells, np.append(first, len(own))[ends])})

    return dealt.groupBy("bucket").applyInArrow(count_sets, "group long, bucket int, sets binary, counts binary, cells binary")


def promising_sets(shared: DataFrame, sizes: DataFrame, percent: int, bits: int) -> DataFrame:
    """(set, size, tokens) of the sets of sizes(set, size) that share `percent` % of their tokens or more with any others.

    `tokens` are the shared ones as numbers of 64 bits, of which the first eight tell how many sets hold the token.
    """

    def gather(shared: pa.Table, sizes: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(shared[name].to_pylist()), kind)
        sets, which = np.unique(read("sets", np.int64), return_inverse=True)
        cells, own = read("cells", CELL), np.repeat(which, read("counts", np.int32))
        bucket = np.repeat(shared["bucket"].to_numpy(), [len(x) // CELL.itemsize for x in shared["cells"].to_pylist()])
        known, size = sizes["set"].to_numpy(), sizes["size"].to_numpy()
        order = np.argsort(known)
        size = size[order[np.searchsorted(known, sets, sorter=order)]] if len(sets) else np.zeros(0, np.int64)
        number = np.bincount(own, minlength=len(sets))
        kept = number * 100 >= size * percent
        order = np.flatnonzero(kept[own])
        order = order[np.argsort(own[order], kind="stable")]
        tokens = cells["held"][order].astype(np.uint64) << np.uint64(56) | bucket[order].astype(np.uint64) << np.uint64(32) | cells["token"][order]
        return pa.table({"set": sets[kept], "size": size[kept], "tokens": binaries(tokens, np.append(0, np.cumsum(number[kept])))})

    sizes = sizes.withColumn("group", F.shiftright("set", set_group(bits)))
    return shared.groupBy("group").cogroup(sizes.groupBy("group")).applyInArrow(gather, "set long, size long, tokens binary")


def prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """(order, token, set): the shared tokens of each set's prefix under each order.

    All orders put rarer tokens first, in steps that double: orders differ in how they rank tokens of one step.
    """

    def first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, size, tokens in zip(*(batch[c].to_pylist() for c in ("set", "size", "tokens")), strict=True):
                tokens = np.frombuffer(tokens, np.uint64)
                held = (tokens >> np.uint64(56)).astype(np.uint8)
                most = size - -(-percent * size // 100) + 1 - (size - len(tokens))
                for i, seed in enumerate(ORDERS):
                    step = held if i == 0 else doublings(held)
                    first = tokens[np.lexsort((mix(tokens ^ np.uint64(seed)), step))[:most]].view(np.int64)
                    found.append((np.full(len(first), i, np.int32), first, np.full(len(first), name)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["order", "token", "set"])

    return sets.mapInArrow(first_tokens, "order int, token long, set long")


def blocks(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """(set, block, members): sets that are tied together by prefix tokens under every order, in blocks of two or more."""
    prefixes = write_parquet(prefix_tokens(sets, percent), f"{folder}/prefixes")
    first = prefixes.groupBy("order", "token").agg(F.min("set").alias("first"), F.count("*").alias("n")).where("n > 1")
    ties = write_parquet(prefixes.join(first, ["order", "token"]).where("set != first").select("order", "set", "first").distinct(),
                         f"{folder}/ties")
    edges = ties.select(F.struct("order", "set").alias("a"), F.struct("order", F.col("first").alias("set")).alias("b"))
    tied = write_parquet(connected_components(edges, f"{folder}/blocks").groupBy(F.col("node.set").alias("set")).agg(
        F.count("*").alias("orders"), F.xxhash64(F.sort_array(F.collect_list("component"))).alias("block")).where(
        F.col("orders") == len(ORDERS)).drop("orders"), f"{folder}/tied")
    return tied.join(tied.groupBy("block").agg(F.count("*").alias("members")).where("members > 1"), "block")


def compare(percent: int):
    """Links between the leaders and the members of one part of a block, as few as keep its components."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("set").reset_index(drop=True)
        tokens = [np.frombuffer(x, np.uint64) for x in part["tokens"]]
        own = np.repeat(np.arange(len(part)), [len(x) for x in tokens])
        values, ids = np.unique(np.concatenate(tokens), return_inverse=True)
        ends = np.cumsum([0, *(len(x) for x in tokens)])
        size, root, out = part["size"].to_numpy(), np.arange(len(part)), []
        inside = np.zeros(len(values), bool)
        for i in np.flatnonzero(part["leader"]):
            mine = ids[ends[i]:ends[i + 1]]
            inside[mine] = True
            both = np.bincount(own[inside[ids]], minlength=len(part))
            inside[mine] = False
            linked = np.flatnonzero((100 * both >= percent * (size + size[i] - both)) & (root != root[i]))
            for old in np.unique(root[linked]):
                out.append((i, linked[root[linked] == old][0]))
            root[np.isin(root, root[linked])] = root[i]
        names = part["set"].to_numpy()
        return pd.DataFrame({"a": names[[x for x, _ in out]], "b": names[[x for _, x in out]]}, dtype="int64")

    return links


def chosen(turn: int, waiting: str) -> Column:
    """Whether a set leads in a turn: about LEADERS of the `waiting` sets of each block do, chosen by hash."""
    return F.pmod(F.xxhash64("set", F.lit(turn)), F.lit(1 << 20)) * F.col(waiting) < F.lit(LEADERS << 20)


def linked_sets(members: DataFrame, percent: int, folder: str) -> DataFrame:
    """(set, component) of the sets of members(set, size, tokens, block, members) that link with another one.

    The first turn needs no join: small blocks are compared whole. Later turns read large blocks alone.
    """
    large = members.where(F.col("members") > LEADERS)
    rows = members.withColumn("leader", chosen(0, "members"))
    done = rows.where("leader").select("set")
    open_sets, links, named = None, None, None
    for turn in count():
        if turn:
            sizes = open_sets.groupBy("block", "component").agg(F.count("*").alias("n")).groupBy("block").agg(
                F.max_by("component", F.struct("n", "component")).alias("largest"))
            waiting = write_parquet(open_sets.join(done, "set", "left_anti").join(sizes, "block").where("component != largest").select("set", "block"),
                                    f"{folder}/waiting-{turn}")
            if waiting.isEmpty():
                return named
            share = waiting.groupBy("block").agg(F.count("*").alias("waiting"))
            leaders = write_parquet(waiting.join(share, "block").where(chosen(turn, "waiting")).select("set", "block"), f"{folder}/leaders-{turn}")
            if leaders.isEmpty():
                continue
            done = done.unionByName(leaders.select("set"))
            rows = large.join(leaders.select("block").distinct(), "block", "left_semi").join(
                leaders.select("set", F.lit(True).alias("leader")), "set", "left").withColumn("leader", F.coalesce("leader", F.lit(False)))
        parts = F.ceil(F.col("members") / PART).cast("int")
        dealt = rows.withColumn("part", F.explode(F.when(F.col("leader"), F.sequence(F.lit(0), parts - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("set"), parts).cast("int")))))
        found = write_parquet(dealt.groupBy("block", "part").applyInPandas(compare(percent), "a long, b long"), f"{folder}/links-{turn}")
        links = found if links is None else links.unionByName(found)
        named = connected_components(links, f"{folder}/turn-{turn}").withColumnRenamed("node", "set")
        if not turn and large.isEmpty():
            return named
        open_sets = write_parquet(large.select("set", "block").join(named, "set", "left").withColumn("component", F.coalesce("component", "set")),
                                  f"{folder}/open-{turn}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75,
                    out_dir: str | None = None) -> DataFrame:
    """Groups of documents whose sets of `size`-word shingles have a Jaccard similarity of `percent` / 100 or more.

    Returns doc_id, n_shingles (distinct shingles) and component_id (the smallest id that can be reached over links,
    the document's own included) for every row of `docs`, repeated rows too. A text with fewer words than `size` is one
    shingle. A null or blank text has none and links with nothing, equal to itself or not. A null id never names a
    component; a group with only null ids has a null one. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates", out_dir)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = write_parquet(set_sizes(docs, size), f"{folder}/sizes")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, int(volume // BUCKET_BYTES).bit_length())
    sizes = rows.groupBy("set").agg(F.first("n_shingles").alias("size"))
    shared = shared_tokens(dealt_tokens(docs, size, bits), bits)
    sets = write_parquet(promising_sets(shared, sizes, percent, bits), f"{folder}/sets")
    members = write_parquet(sets.join(blocks(sets, percent, folder), "set"), f"{folder}/members")
    classes = rows.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first_id")).join(
        linked_sets(members, percent, folder), "set", "left")
    groups = classes.where("component is not null").groupBy("component").agg(F.min("first_id").alias("least"))
    classes = classes.join(groups, "component", "left").select("set", F.coalesce("least", "first_id").alias("first_id"))
    return rows.join(classes, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))
