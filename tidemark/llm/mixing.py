"""Mixing the sources of a corpus to target weights.

Each source has a target number of words. Entropy balancing finds the document rates closest to one
copy each that meet the targets: with rates held between 0 and ``limit``, they are logistic in the size,
limit / (1 + exp(-tilt * size)), with one dual value (the tilt) for each source. Newton's method solves the
convex dual. Each step is one aggregation over the sizes of all documents, by source.

Rates are then rounded into whole copies. What rounding one document adds or leaves out is carried
to the next smaller one, so the words taken stay within half a small document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

STEPS = 40
CLOSE = 1e-4  # of the source's size
GROUP = 1000  # documents rounded together


def text_size(text: Column) -> Column:
    """The number of words of a text: of runs of characters that aren't ASCII white space."""
    count = F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"))
    return count.cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row a source.

    Sources by code point, null last, take ``weights`` in turn and share ``share`` of all words by
    them. No target exceeds ``limit`` times its source's size; the excess goes to the others by weight.
    """
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sources
            .withColumn("weight", F.get(turn, (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * limit)
            .withColumn("wanted", F.sum("source_size").over(everything) * share))
    # Sources fill up in the order of most / weight. A row's level is what a unit of weight gets if all
    # before it are full; the first that isn't full at its level sets the level of all that follow.
    order = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("wanted") - full) / left)
    open_level = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), "most")).alias("target"))


def _rate(size: Column, limit: float) -> Column:
    """Copies of a document of ``size`` words; a source that is wanted ``limit`` times has all of them so often."""
    return F.when(F.col("target") >= limit * F.col("source_size"), F.lit(limit)).otherwise(
        limit / (1 + F.exp(-F.col("tilt") * size / F.col("scale"))))


def balance(sizes: DataFrame, targets: DataFrame, limit: float = 2.0) -> DataFrame:
    """Solve for the tilt of each source.

    ``sizes`` has ``source``, ``size`` and ``n``, the number of documents of that size. Returns ``targets`` with
    ``scale`` (the size that holds the average word) and ``tilt``. Newton steps that leave the interval known to hold the
    solution are replaced by its middle. Tilts are rounded, so that reruns agree whatever the order of sums.
    """
    words = F.col("size") * F.col("n")
    scales = sizes.groupBy("source").agg(F.greatest(F.sum(words * F.col("size")) / F.greatest(F.sum(words), F.lit(1)), F.lit(1.0)).alias("scale"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    state = targets.join(scales, same(targets, scales)).select(
        targets["source"], "source_size", "target", F.round("scale", 3).alias("scale"), F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"))
    state = stored(state, "mix-tilts")
    for _ in range(STEPS):
        of = sizes.join(state, same(sizes, state)).drop(sizes["source"])
        rate = _rate(F.col("size"), limit)
        sums = of.groupBy("source").agg(
            F.any_value("source_size").alias("source_size"), F.any_value("target").alias("target"), F.any_value("scale").alias("scale"),
            F.any_value("tilt").alias("tilt"), F.any_value("low").alias("low"), F.any_value("high").alias("high"),
            (F.sum(rate * words) - F.any_value("target")).alias("over"),
            F.sum(rate * (1 - rate / limit) * words * F.col("size") / F.col("scale")).alias("slope"))
        low, high = (F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")), F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")))
        step = F.col("tilt") - F.try_divide("over", "slope")
        done = F.abs("over") <= CLOSE * F.col("source_size")
        state = stored(sums.select(
            "source", "source_size", "target", "scale", low.alias("low"), high.alias("high"), done.alias("done"),
            F.round(F.when(done, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2), 9).alias("tilt")), "mix-tilts")
        if not state.where("not done").take(1):
            break
    return state.select("source", "source_size", "target", "scale", "tilt")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``id``, ``source``, ``size`` (words), ``rows`` (input rows that are equal in these three), ``source_size``, ``target`` and
    ``copies`` (of each of these rows, 0 to ``limit``). Null texts have size 0; documents without words keep the copies that
    their rate rounds to and add nothing. Null is a source of its own. Ties in size are
    broken by a hash of the id. Other columns are not looked at.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"), text_size(F.col(text_col)).alias("size"))
    units = stored(rows.groupBy("id", "source", "size").agg(F.count("*").alias("rows")), "mix-sizes")
    sizes = stored(units.groupBy("source", "size").agg(F.sum("rows").alias("n")), "mix-histogram")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs"))
    tilts = balance(sizes, source_targets(totals.select("source", "source_size"), weights, share, limit), limit)
    counts = totals.select(F.col("source").alias("of"), F.ceil(F.col("docs") / GROUP).alias("groups"))
    tilts = tilts.join(counts, tilts["source"].eqNullSafe(counts["of"])).drop("of")
    rated = units.join(tilts, units["source"].eqNullSafe(tilts["source"])).select(
        units["source"], "source_size", "target", F.pmod(F.xxhash64("id", "size"), "groups").alias("group"),
        F.struct((-F.col("size")).alias("order"), F.hash("id").alias("tie"), "id", "size", "rows", _rate(F.col("size"), limit).alias("rate")).alias("doc"))

    def take(done, doc):
        words = F.greatest(doc["size"] * doc["rows"], F.lit(1))
        due = doc["rate"] + F.when(doc["size"] > 0, done["carry"] / words).otherwise(0.0)
        copies = F.greatest(F.lit(0), F.least(F.lit(limit), F.floor(due + 0.5).cast("int")))
        carry = done["carry"] + (doc["rate"] - copies) * doc["size"] * doc["rows"]
        return F.struct(carry.alias("carry"), F.concat(done["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<int>").alias("copies"))
    grouped = rated.groupBy("source", "source_size", "target", "group").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    taken = grouped.select("source", "source_size", "target", "docs", F.aggregate("docs", start, take)["copies"].alias("copies"))
    return (taken.select("source", "source_size", "target", F.explode(F.arrays_zip("docs", "copies")).alias("each"))
            .select("each.docs.id", "source", "each.docs.size", "each.docs.rows", "source_size", "target", "each.copies"))
