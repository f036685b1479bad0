"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` of 64 are found with a Gray-order hierarchical index. The bits
are first cut into ``max_bits + 2`` blocks. Two blocks at least are equal in every pair that links, so
each pair of blocks, with its value, names a bucket that can be searched on its own. In a bucket,
fingerprints are sorted by Gray rank, which puts those with few differing bits side by side. Each
run of ``FANOUT`` becomes a node that keeps the bits all its members share, and runs of nodes become
upper nodes. Two nodes are only opened if their shared bits differ in at most ``max_bits`` places.

Copies share a fingerprint and are searched once. A bucket with more fingerprints than ``BUCKET``
is dealt to several tasks, one for each pair of its parts. Tasks return the links of a spanning
forest, so their number never exceeds the number of fingerprints looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_slices
from tidemark.llm.components import connected_components

FANOUT = 16
BUCKET = 20_000
PAIRS = 1 << 20  # node pairs looked at together


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles: a bit is 1 if set in over half the hashes.

    A text of fewer words is one shingle; a text without words has fingerprint zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined, size = b" ".join(tokens), min(shingle_words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(tokens) - size + 1].tolist()
    ends, digest = ends[size - 1 :].tolist(), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["id", "print"])
    return run


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Where each value stands in the reflected Gray sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _runs(keys: np.ndarray, size: int) -> np.ndarray:
    """Starts of runs of equal ``keys``, cut after ``size`` items."""
    new = np.append(True, keys[1:] != keys[:-1])
    begin = np.flatnonzero(new)
    within = np.arange(len(keys)) - np.repeat(begin, np.diff(np.append(begin, len(keys))))
    return np.flatnonzero(within % size == 0)


def _upto(counts: np.ndarray) -> np.ndarray:
    """0 .. n-1 for each n of ``counts``, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def near_pairs(buckets: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in one bucket whose fingerprints differ in at most ``max_bits`` bits.

    Rows must be sorted by bucket and Gray rank. The hierarchy is searched from the top, nodes against nodes.
    """
    levels = [(buckets, np.full(len(prints), 2**64 - 1, np.uint64), prints, None)]
    while True:
        keys, mask, bits, _ = levels[-1]
        first = _runs(keys, FANOUT)
        if len(first) == len(keys):
            break
        differ = np.bitwise_or.reduceat(bits ^ np.repeat(bits[first], np.diff(np.append(first, len(bits)))), first)
        shared = np.bitwise_and.reduceat(mask, first) & ~differ
        levels.append((keys[first], shared, bits[first] & shared, np.append(first, len(keys))))
    roots = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, roots[i : i + PAIRS], roots[i : i + PAIRS]) for i in range(0, len(roots), PAIRS)]
    while waiting:
        level, a, b = waiting.pop()
        _, mask, bits, below = levels[level]
        near = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        step = max(1, PAIRS // FANOUT**2)
        for at in range(0, len(a), step):
            x, y = a[at : at + step], b[at : at + step]
            nx, ny = below[x + 1] - below[x], below[y + 1] - below[y]
            inner = _upto(nx * ny)
            wide = np.repeat(ny, nx * ny)
            left, right = np.repeat(below[x], nx * ny) + inner // wide, np.repeat(below[y], nx * ny) + inner % wide
            once = left <= right  # a node is also searched against itself
            waiting.append((level - 1, left[once], right[once]))


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions the least one it is tied to by the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root


def _search(max_bits: int):
    def links(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(prints), bucket))
        bucket, prints = bucket[order], prints[order]
        root = _forest(len(prints), near_pairs(bucket, prints, max_bits))
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[tied].view(np.int64)), pa.array(prints[root[tied]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; whole buckets are searched together, some 100,000 rows at a time."""
        bucket, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            bucket = np.append(bucket, np.asarray(batch.column(0)))
            prints = np.append(prints, np.asarray(batch.column(1)).view(np.uint64))
            if len(bucket) > 100_000 and (end := int(np.searchsorted(bucket, bucket[-1]))):
                yield links(bucket[:end], prints[:end])
                bucket, prints = bucket[end:], prints[end:]
        if len(bucket):
            yield links(bucket, prints)
    return run


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that tie together all within ``max_bits``."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(signed)])).alias("key"))
    keyed = keyed.select("print", "key.table", "key.value")
    # Counted by aggregation and joined: no task has to hold a whole bucket before it is dealt.
    rows = keyed.join(keyed.groupBy("table", "value").agg(F.count("*").alias("n")).where("n > 1"), ["table", "value"])
    parts = F.ceil(F.col("n") / BUCKET)
    own = F.pmod(F.xxhash64("print"), parts)
    dealt = (rows.select("print", "table", "value", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
             .select(F.xxhash64("table", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "print"))
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_search(max_bits), "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group whole texts whose fingerprints link, directly or through others.

    Returns the id, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the least id of the
    group, one row per input row. Null texts count as empty; all texts without words share fingerprint
    zero. Rows with equal ids are rows of their own. Null ids are never the least; a group of null ids
    has a null ``component_id``. Other columns are not looked at.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(rows.mapInArrow(_fingerprints(shingle_words), "id long, print long"), "fingerprints")
    distinct = rows.groupBy("print").agg(F.min("id").alias("least"))
    roots = connected_components(near_links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = rooted.join(groups, "root").select(F.col("print").alias("of"), "component_id")
    return rows.join(ids, rows["print"] == ids["of"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
