"""One-permutation MinHash fingerprints of texts.

The hashes of a text's word shingles are dealt to ``BINS`` bins by their top bits, and each bin keeps its least
hash. Empty bins are filled by optimal densification: each takes the value of one filled bin, picked by a fixed random
order of its own, so two texts that fill the same bins borrow alike. Of each value the low 8 bits are
stored. Two different values agree in these by chance in one of 256 cases, which the likeness corrects for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import lower_ascii, stored, words
from tidemark.operators.sizing import broadcast_if_small

BINS = 128
BIN_SHIFT = 57  # leaves the top 7 bits
BLOCK = 1024  # ids looked at together when documents are set beside their neighbours


def with_fingerprint(df: DataFrame, text_col: str, name: str, shingle_words: int = 5) -> DataFrame:
    """Add the fingerprint of ``text_col`` as an array of ``BINS`` bytes.

    Words are compared in lower case (A-Z). A text of fewer words than a shingle is one shingle; null
    texts and texts without words are an empty shingle. Equal texts have equal fingerprints.
    """
    hashed, least = f"{name}_words", f"{name}_least"
    n = F.size(hashed)
    shingles = F.when(n < shingle_words, F.array(F.xxhash64(hashed))).otherwise(F.transform(
        F.slice(hashed, F.lit(1), F.greatest(n - shingle_words + 1, F.lit(1))),
        lambda first, i: F.xxhash64(first, *[F.get(hashed, i + at) for at in range(1, shingle_words)])))
    # In sorted order the least hash of a bin is the first with its top bits. It is kept as bin * 256 + low bits.
    bin_of = lambda h: F.shiftrightunsigned(h, BIN_SHIFT)
    firsts = F.transform(
        F.filter(least, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(least, F.greatest(i - 1, F.lit(0)))))),
        lambda h: F.shiftleft(bin_of(h), 8).bitwiseOR(h.bitwiseAND(F.lit(255))).cast("int"))
    # An empty bin takes the filled bin that comes first in its own order of bins.
    empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform(least, lambda v: F.shiftright(v, 8)))
    borrowed = F.transform(empty, lambda b: F.shiftleft(b, 8).bitwiseOR(F.array_min(F.transform(least, lambda v: (
        F.shiftleft(F.hash(b, F.shiftright(v, 8)).cast("long"), 8).bitwiseOR(v.bitwiseAND(F.lit(255)).cast("long"))))).bitwiseAND(F.lit(255)).cast("int")))
    filled = F.transform(F.sort_array(F.concat(least, borrowed)), lambda v: (v.bitwiseAND(F.lit(255)) - 128).cast("tinyint"))
    # Each step uses the one before more than once; Spark then computes it once and doesn't repeat it for each element.
    return (df.withColumn(hashed, F.transform(words(lower_ascii(F.col(text_col))), lambda w: F.xxhash64(w)))
            .withColumn(least, F.sort_array(shingles)).drop(hashed)
            .withColumn(least, firsts)
            .withColumn(name, filled)
            .drop(least))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard likeness of the shingle sets of two fingerprints, 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.get(a, i) == F.get(b, i))) / BINS
    return F.greatest(F.lit(0.0), (same - 1 / 256) / (1 - 1 / 256))


def packed(fingerprint: str) -> Column:
    """The fingerprint as lowercase hex digits, two for each bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.right(F.hex(v.cast("long") + 128 + 256), F.lit(2))), ""))


def beside_next(docs: DataFrame, id_col: str, columns: list[str], prepare=lambda df: df) -> DataFrame:
    """Set each row beside the next one in descending id order; after the last comes the first.

    Adds ``next_<column>`` for each of ``columns``. Ids are cut into blocks of ``BLOCK`` neighbours, and each block
    gets a copy of the row that follows it, so no task sees more. Null ids come last; rows with equal ids are ordered by a hash of
    their values. ``prepare`` is applied once to the rows of the blocks.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    rows = docs.select("*", key.alias("_key"), F.xxhash64(*docs.columns).alias("_tie"))
    block = F.floor(F.col("_key") / BLOCK).alias("_block")
    tops = rows.groupBy(block).agg(F.max(F.struct("_key", "_tie")).alias("top"))
    # One row for each block of ids.
    order = Window.orderBy("_block")
    last = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = tops.select("_block", F.coalesce(F.lag("top").over(order), F.last("top").over(last)).alias("top"))
    follows = stored(follows.select(F.col("_block").alias("_to"), F.col("top._key").alias("_k"), F.col("top._tie").alias("_t")), "next-ids")
    copies = rows.join(broadcast_if_small(follows), (F.col("_key") == F.col("_k")) & (F.col("_tie") == F.col("_t"))).select(*rows.columns, F.col("_to").alias("_block"), F.lit(True).alias("_copy"))
    everything = prepare(rows.select("*", block, F.lit(False).alias("_copy")).unionByName(copies))
    after = Window.partitionBy("_block").orderBy("_copy", F.desc("_key"), F.desc("_tie"))
    return (everything.select("*", *[F.lead(c).over(after).alias(f"next_{c}") for c in columns])
            .where("not _copy").drop("_key", "_tie", "_block", "_copy"))
