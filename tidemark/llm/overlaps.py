"""Overlaps between benchmark items and documents that tolerate substituted words.

Fixed masks pick some of the words in a short window and ignore the others (spaced seeds), so a window still
matches if only ignored words were replaced. Hashes of the picked words are joined between items and
documents. A hit fixes how an item lines up with a document; the words of both are then compared
along the whole item, and an overlap counts where ``window`` neighbouring words agree in ``similarity`` of their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ASCII_LOWER, ASCII_UPPER, words
from tidemark.operators.sizing import broadcast_if_small

#: Places in a window that a mask looks at.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 6), (0, 2, 5, 6))
#: Items of 5 or 6 words are too short for those if an inner word was replaced. These are added where such items exist.
SHORT_ITEM_MASKS = ((0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def plain_words(text: Column) -> Column:
    """Hashes of a text's words, in lower case and without ASCII punctuation."""
    plain = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER + PUNCTUATION, ASCII_LOWER)
    return F.transform(words(plain), lambda w: F.xxhash64(w))


def _with_seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...], *keys: str) -> DataFrame:
    """A row for each place in ``words`` and each mask: ``at`` and ``seed``, the hash of the words under the mask.

    Where a mask reaches past the end, the words that are there are hashed.
    """
    last = F.greatest(F.size("words") - len(masks[0]) + 1, F.lit(0))
    each = F.transform(F.slice("words", F.lit(1), last), lambda first, i: F.struct(*[
        F.xxhash64(F.lit(n), first, *[F.get("words", i + at) for at in mask[1:]]).alias(f"s{n}") for n, mask in enumerate(masks)]))
    places = rows.select(*keys, F.posexplode(each).alias("at", "seeds"))
    return places.select(*keys, "at", F.explode(F.array(*[f"seeds.s{n}" for n in range(len(masks))])).alias("seed"))


def _once(value: Column) -> Column:
    """A column that is computed once a row, however often and wherever it is used."""
    return F.explode(F.array(value))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 13, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that a document holds, in whole or in part.

    Returns one row for each document, item and way they line up: the document's id, ``item_id``, ``first_word`` (place
    in the document where the item would start; negative if its start is missing), ``same_words`` and ``item_words``.
    Items of fewer words than ``window`` must agree over their whole length. Null and empty texts match
    nothing, and neither do items under four words. Equal rows give equal matches once; rows with equal ids and other texts are matched on their own.
    Columns other than ids and texts are not looked at.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), plain_words(F.col(item_text_col)).alias("words"))
             .where(F.size("words") >= len(MASKS[0])).distinct())
    masks = MASKS if items.where(F.size("words").between(5, 6)).isEmpty() else MASKS + SHORT_ITEM_MASKS
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("tag"), plain_words(F.col(text_col)).alias("words"))
    seeds = (_with_seeds(items.withColumn("item_tag", F.xxhash64("words")), masks, "item", "item_tag")
             .select("item", "item_tag", F.col("at").alias("item_at"), F.col("seed").alias("item_seed")))
    found = (_with_seeds(texts, masks, "id", "tag")
             .join(broadcast_if_small(seeds), F.col("seed") == F.col("item_seed"))
             .select("id", "tag", "item", "item_tag", (F.col("at") - F.col("item_at")).alias("first_word")).distinct())
    items = items.select(F.col("item").alias("item_id"), F.xxhash64("words").alias("of"), F.col("words").alias("item_words"))
    lined = found.join(items, found["item"].eqNullSafe(items["item_id"]) & (found["item_tag"] == items["of"]))
    # Words are hashed once a document, before this join; a candidate takes only those beside the item.
    missing = F.greatest(-F.col("first_word"), F.lit(0))  # words of the item before the document's start
    both = (lined.join(texts.withColumnsRenamed({"id": "doc", "tag": "doc_tag"}), F.col("id").eqNullSafe(F.col("doc")) & (F.col("tag") == F.col("doc_tag")))
            .select("id", "item_id", "first_word", "item_words",
                    F.slice("words", F.col("first_word") + missing + 1, F.size("item_words") - missing).alias("beside")))
    same = F.transform("item_words", lambda w, i: F.when(
        (i >= missing) & (F.get("beside", F.greatest(i - missing, F.lit(0))) == w), 1).otherwise(0))
    size = F.size("item_words")
    width = F.least(size, F.lit(window))
    close = F.exists(F.sequence(F.lit(1), size - width + 1), lambda at: F.aggregate(
        F.slice("same", at, width), F.lit(0), lambda n, x: n + x) >= F.lit(similarity) * width)
    return (both.select("id", "item_id", "first_word", "item_words", _once(same).alias("same")).where(close)
            .select(F.col("id").alias(id_col), "item_id", "first_word", F.aggregate("same", F.lit(0), lambda n, x: n + x).alias("same_words"), size.alias("item_words"))
            .distinct())
