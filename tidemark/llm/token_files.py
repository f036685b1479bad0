"""Token-id files: documents as ids in bit-plane-shuffled, compressed blocks, with an index.

A token file is a Parquet dataset. Each row is a chunk of whole documents:

- ``part``, ``chunk``: its place; ids run on from chunk to chunk and from part to part.
- ``n_ids``: its number of ids.
- ``planes``: its ids in blocks of ``BLOCK_IDS``. A block is transposed into its four byte planes, least
  significant first, and each plane is compressed with zstandard. Planes of equal block place follow
  each other, so the planes of block b are entries 4b to 4b + 3.
- ``documents``: the index, with each document's id and its first id's place and number of ids in the chunk.

Readers that need only the index don't read the planes. Spark's commit protocol keeps the parts of
lost or repeated tasks out of the dataset.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import text_slices
from tidemark.sources.workspace import run_dir

BLOCK_IDS = 1 << 16
CACHED_WORDS = 700_000

FILE_SCHEMA = ("part int, chunk int, n_ids long, planes array<binary>, "
               "documents array<struct<id: bigint, start: bigint, n: bigint>>")
_DOCUMENTS = pa.list_(pa.struct([("id", pa.int64()), ("start", pa.int64()), ("n", pa.int64())]))


# 1: ASCII letters and digits, 2: ASCII punctuation and controls, 0: white space and all other bytes.
_KIND = np.array([0 if b >= 128 or b == 32 or 9 <= b <= 13 else 1 if chr(b).isalnum() else 2 for b in range(256)], np.uint8)


class WordEncoder:
    """Token ids of whole texts, from the ids of their words.

    A tokenizer that lower-cases, drops white space and parts letters from punctuation gives a text the
    ids of its words one after another. So texts are first split at white space and before
    punctuation, and each distinct word is encoded once and then looked up.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self._ids(["Some, WORDS"]) != [sum(self._ids(["some", ",", "words"]), [])]:
            raise ValueError("the tokenizer must lower-case, drop white space and part letters from punctuation")
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known, self.flat, self.ends = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _words(self, text: bytes) -> list[bytes]:
        lower = text.lower()
        if any(s in lower for s in self.special):
            return text.split()  # special tokens mix letters and punctuation, and case matters in them
        kind = _KIND[np.frombuffer(lower, np.uint8)]
        before = np.flatnonzero((kind[:-1] == 1) & (kind[1:] == 2)) + 1
        return np.insert(np.frombuffer(lower, np.uint8), before, 32).tobytes().split()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        split = [self._words(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > CACHED_WORDS:
            self._forget()
            new = list(set().union(*split))
        if new:
            ids = self._ids([w.decode() for w in new])
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, size.sum()))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(size))
        last = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, last[-1])
        size = self.ends[words + 1] - self.ends[words]
        after = np.append(0, np.cumsum(size))
        out = self.flat[np.arange(after[-1]) + np.repeat(self.ends[words] - after[:-1], size)]
        return out, np.diff(np.append(0, after[last]))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, with the words it knows."""
    return WordEncoder(definition)


def pack_ids(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of ``ids``, block by block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[at : at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS))
    return [pack(plane.tobytes()) for block in blocks for plane in block.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def unpack_ids(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[at : at + 4]], axis=1).reshape(-1).view("<u4")
              for at in range(0, len(planes), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _chunks(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        chunk = 0
        for batch in batches:
            for rows, texts in text_slices(batch, "text", 2 << 20):
                ids, sizes = encoder.encode(texts)
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                index = [{"id": i, "start": e - n, "n": n}
                         for i, e, n in zip(rows.column(0).to_pylist(), np.cumsum(sizes).tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(ids)], pa.int64()),
                     pa.array([pack_ids(ids)], pa.list_(pa.binary())), pa.array([index], _DOCUMENTS)],
                    ["part", "chunk", "n_ids", "planes", "documents"])
                chunk += 1
    return run


def write_token_file(docs: DataFrame, definition: str, path: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> str:
    """Encode whole texts in ascending id order and write them as a token file; returns its path.

    ``definition`` is the JSON text of a tokenizer of the ``tokenizers`` library that lower-cases,
    drops white space and parts letters from punctuation. ``end_id`` follows each document. Null texts count as empty; null ids come first, rows with
    equal ids in the order of their texts. Without ``path``, a new folder is taken under the
    session's shared folder. Other columns are not looked at.
    """
    path = path or f"{run_dir(docs.sparkSession, 'token-file')}/ids"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(_chunks(definition, end_id), FILE_SCHEMA)
     .write.option("compression", "none").parquet(path))
    return path


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = unpack_ids(batch.column(1)[row].as_py()).tobytes()
            index = batch.column(2)[row].values
            start, n = (np.asarray(index.field(i)) for i in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [index.field(0), pa.array(start + batch.column(0)[row].as_py()), pa.array(n),
                 pa.array([ids[4 * a : 4 * b] for a, b in zip(start.tolist(), (start + n).tolist())], pa.binary())],
                ["id", "start", "n_tokens", "ids"])


def read_token_file(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a token file: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (binary: little-endian unsigned 32-bit integers)."""
    chunks = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row a part, not a document: the number of parts is that of the tasks that wrote the file.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select(F.col("part").alias("of"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = Window.partitionBy("part").orderBy("chunk")
    places = (chunks.select("part", "chunk", "n_ids").withColumn("at", F.sum("n_ids").over(within) - F.col("n_ids"))
              .join(before, F.col("part") == F.col("of")).select("part", "chunk", (F.col("at") + F.col("before")).alias("first")))
    return (chunks.join(places, ["part", "chunk"]).select("first", "planes", "documents")
            .mapInArrow(_documents, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col))
