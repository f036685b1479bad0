"""Removal of long byte strings that occur more than once in a corpus.

The method is the longest previous factor: in suffix order, the nearest smaller position before
and after a suffix starts the longest earlier match. Only matches of ``min_bytes`` count, so
suffixes are ordered by the fingerprint of their first ``min_bytes`` bytes and then by position.
Suffixes that share those bytes are then neighbours, and the previous smaller position of each is the
earliest of them. A suffix alone with its fingerprint has no match.

A corpus has one suffix per byte, too many to sort. Three steps leave only those that can match:

1. Starts of neighbouring windows with the same smallest ``ANCHOR_BYTES``-byte fingerprint form a
   range. Equal windows have equal smallest fingerprints, so ranges whose smallest fingerprint is
   unique hold no repeats, unless they hold it twice.
2. Ranges with equal bytes repeat as a whole.
3. The rest, mostly ranges at the edges of repeats, are cut into slices of ``SLICE`` starts. A slice
   can only match where the bytes that all its windows share occur again; its suffixes are compared.

A passage can be in a third of all texts. Occurrences are therefore counted by aggregation, which combines within
tasks, and the counts are joined to the rows, where Spark can split a fingerprint that very many rows share.

Each step is stored, and what it shuffled is freed before the next one begins, so the disks hold one step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import common
from tidemark.llm.rolling import RollingPrints, sliding_min
from tidemark.operators.sizing import broadcast_if_small

SLICE = 16
CHUNK = 4 << 20  # bytes of a very long text looked at together
DEAL = 10_000  # rows of one fingerprint that a task is given

stored = partial(common.stored, free_shuffles=True)

RANGES = "id long, tag int, anchor long, content long, start long, n int, again boolean"
SLICES = "id long, tag int, core long, start long, prints array<long>"


def _ranges(min_bytes: int):
    anchor_bytes = min_bytes // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for at in range(0, len(data) - min_bytes + 1, CHUNK):
                    piece = data[at : at + CHUNK + min_bytes - 1]
                    prints = RollingPrints(piece)
                    small = prints.windows(anchor_bytes)
                    least = sliding_min(small, min_bytes - anchor_bytes + 1)
                    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
                    after = np.append(first[1:], len(least))
                    # Two windows of one range can only be equal if it starts over: a smallest
                    # fingerprint before its last start.
                    again = small[: len(least)] == least
                    again[after - 1] = False
                    rows.append(np.full(len(first), row))
                    parts.append((least[first], prints.of(first, after + min_bytes - 1), first + at, after - first,
                                  np.logical_or.reduceat(again, first)))
            if rows:
                rows = pa.array(np.concatenate(rows))
                anchor, content, start, n, again = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(anchor.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(start.astype(np.int64)), pa.array(n.astype(np.int32)), pa.array(again)],
                    ["id", "tag", "anchor", "content", "start", "n", "again"])
    return run


def _slices(min_bytes: int):
    anchor_bytes = min_bytes // 2

    def of_range(data: np.ndarray, at: int, n: int) -> Iterator[tuple]:
        """Slices of the windows that start in [at, at + n).

        Equal windows hold their first smallest fingerprint at the same distance from their start,
        so slices are cut by that distance.
        """
        prints = RollingPrints(data[at : at + n + min_bytes - 1])
        small = prints.windows(anchor_bytes)
        starts = np.arange(n)
        places = np.flatnonzero(small == small.min())
        place = places[np.searchsorted(places, starts)]
        cut = (place - starts) // SLICE
        each = prints.windows(min_bytes).view(np.int64)
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (cut[1:] != cut[:-1])))
        common = place[first] - SLICE * cut[first]
        cores = prints.of(common, common + min_bytes - SLICE + 1).view(np.int64)
        for core, a, b in zip(cores.tolist(), first.tolist(), [*first[1:].tolist(), n]):
            yield core, at + a, each[a:b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, out = np.frombuffer(batch.column(2)[row].as_buffer(), np.uint8), []
                for wanted in batch.column(3)[row].as_py():
                    for at in range(wanted["start"], wanted["start"] + wanted["n"], CHUNK):
                        out += of_range(data, at, min(CHUNK, wanted["start"] + wanted["n"] - at))
                cores, starts, prints = zip(*out)
                same = pa.array(np.full(len(out), row))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, prints)]).astype(np.int32)),
                                                 pa.array(np.concatenate(prints)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), pa.array(cores), pa.array(starts), lists],
                    ["id", "tag", "core", "start", "prints"])
    return run


def _join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join ``rows`` (with ``id``, ``tag`` and ``start``) to their group by ``key``.

    ``groups`` tells in ``times`` how many rows a key has. Those of a key with more than ``DEAL`` are dealt to several tasks.
    """
    groups = stored(groups.withColumn("parts", F.ceil(F.col("times") / DEAL)), "repeated-keys")
    many = groups.where("parts > 1").select(F.col("key").alias("of"), F.col("parts").alias("dealt"))
    rows = (rows.join(broadcast_if_small(many), F.col("key") == F.col("of"), "left")
            .withColumn("part", F.pmod(F.xxhash64("id", "tag", "start"), F.coalesce("dealt", F.lit(1)))).drop("of", "dealt"))
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    return rows.join(copies, ["key", "part"]).drop("part")


def _occur_again(rows: DataFrame, *key: str, keep_first: bool = False) -> DataFrame:
    """Rows whose ``key`` columns occur together more than once, with ``keep_first`` without the earliest place of each key.

    The columns of the key become one, ``key``, so that no value is moved twice.
    """
    place = F.struct("id", "tag", "start")
    rows = rows.withColumn("key", F.struct(*key)).drop(*key)
    found = rows.groupBy("key").agg(F.count("*").alias("times"), *([F.min(place).alias("earliest")] if keep_first else []))
    again = _join_groups(rows, found.where("times > 1"))
    return again.where(place != F.col("earliest")) if keep_first else again


def repeated_runs(docs: DataFrame, min_bytes: int = 400, keep_first: bool = False) -> DataFrame:
    """Maximal runs of bytes covered by strings of ``min_bytes`` that start more than once.

    ``docs`` has ``id``, ``tag`` (tells rows of one id apart) and ``data`` (binary). With
    ``keep_first``, the earliest occurrence by (id, tag, start) doesn't count. Returns ``id``,
    ``tag``, ``start`` and ``end``.
    """
    ranges = stored(docs.where(F.octet_length("data") >= min_bytes).mapInArrow(_ranges(min_bytes), RANGES), "ranges")
    anchors = ranges.groupBy(F.col("anchor").alias("key")).agg(F.count("*").alias("times"), F.max("again").alias("twice"))
    ranges = stored(_join_groups(ranges.withColumn("key", F.col("anchor")), anchors.where("times > 1 or twice"))
                    .select("id", "tag", "anchor", "content", "start", "n", "again", F.col("times").alias("near")), "repeated-ranges")

    # One range stands for all with the same bytes.
    alike = ranges.groupBy("anchor", "content").agg(
        F.count("*").alias("same"), F.min(F.struct("id", "tag", "start", "n", "again", "near")).alias("one"))
    wanted = (alike.where("one.near > same or one.again").groupBy("one.id", "one.tag")
              .agg(F.collect_list(F.struct("one.start", "one.n")).alias("wanted")))
    texts = docs.join(wanted, (docs["id"].eqNullSafe(wanted["id"])) & (docs["tag"] == wanted["tag"]))
    slices = stored(texts.select(docs["id"], docs["tag"], "data", "wanted").mapInArrow(_slices(min_bytes), SLICES), "slices")
    slices = stored(_occur_again(slices, "core").select("id", "tag", "key.core", "start", "prints"), "repeated-slices")
    suffixes = (slices.select("id", "tag", "core", "start", F.posexplode("prints").alias("at", "print"))
                .select("id", "tag", "core", "print", (F.col("start") + F.col("at")).alias("start")))

    whole = _occur_again(ranges.select("id", "tag", "anchor", "content", "start", "n"), "anchor", "content", keep_first=keep_first)
    matched = _occur_again(suffixes, "core", "print", keep_first=keep_first)
    covered = (whole.select("id", "tag", "start", (F.col("start") + F.col("n") + min_bytes - 1).alias("end"))
               .unionAll(matched.select("id", "tag", "start", (F.col("start") + min_bytes).alias("end"))))
    before = Window.partitionBy("id", "tag").orderBy("start", "end")
    runs = (covered
            .withColumn("reach", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("run", F.count_if(F.coalesce(F.col("start") > F.col("reach"), F.lit(True))).over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "tag", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("run"))
    return stored(runs, "repeated-runs")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_bytes: int = 400, keep_first: bool = True) -> DataFrame:
    """Cut repeated byte strings out of whole texts.

    Returns one row per input row: the id, ``n_bytes``, ``removed`` (sorted array of ``start``,
    ``end`` byte offsets) and ``kept`` (the remaining bytes; a cut can split a UTF-8 character).
    ``keep_first`` keeps the earliest occurrence, by id and offset; otherwise every one goes.

    Null texts count as empty, and texts under ``min_bytes`` stay whole. Rows with equal ids
    are texts of their own. Rows equal in id and text count as a repeat too; as nothing tells them
    apart, they lose the same bytes, and with ``keep_first`` each keeps what is earliest in one of them.
    Columns other than the id and the text are not looked at.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text).alias("tag"), text.cast("binary").alias("data"))
    runs = (repeated_runs(rows, min_bytes, keep_first).groupBy("id", "tag")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))
    found = rows.join(runs, rows["id"].eqNullSafe(runs["id"]) & (rows["tag"] == runs["tag"]), "left")
    size = F.octet_length("data").cast("long")
    # Each kept piece ends where a removed run starts, or at the end of the text.
    cut = F.aggregate("removed", F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at")), lambda done, run: F.struct(
        F.concat(done["kept"], _piece(done["at"], run["start"])).alias("kept"), run["end"].alias("at")))
    return found.select(
        rows["id"].alias(id_col), size.alias("n_bytes"),
        F.coalesce("removed", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("removed"),
        F.when(F.col("removed").isNull(), F.col("data"))
        .otherwise(F.concat(cut["kept"], _piece(cut["at"], size))).alias("kept"))


def _piece(start, end):
    return F.substring(F.col("data"), (start + 1).cast("int"), (end - start).cast("int"))
