"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.workspace import run_dir

# ASCII white space: what separates words. bytes.split() splits on the same six characters.
SPACE = "[\\x20\\x09-\\x0D]+"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = re.compile(r"[^\W\d_]")
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fold(key: Column, folds: int = 5) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds`` (null keys: fold 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def stored(df: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    The lineage ends there, so a lost executor costs no recomputation of what came before. With ``free_shuffles``, what the step
    shuffled leaves the disks once it is written, rather than when the driver next collects garbage.
    """
    path = f"{run_dir(df.sparkSession, job)}/part"
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into slices of about ``max_bytes`` of text, each with its texts as UTF-8 bytes.

    Null texts come as empty bytes. A text longer than the limit is a slice of its own.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(np.asarray(pa.compute.binary_length(texts), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + max_bytes
        end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()
        start = end


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs
