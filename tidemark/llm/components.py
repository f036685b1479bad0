"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _tie(links: DataFrame, keep: str) -> DataFrame:
    """Tie each node's neighbours that satisfy ``keep`` to its least neighbour (or itself)."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return (links.join(least, links["a"] == least["node"]).where(keep)
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches.

    ``links`` has two long columns ``a`` and ``b`` without nulls. Returns ``node`` and ``root``, a
    row for every node that has a link to another. Stars halve long chains, so the number of
    passes grows with the logarithm of the longest chain; each pass is stored in the shared
    folder. A node with very many neighbours is combined within tasks before the shuffle.
    """
    links = stored(links.where("a != b").distinct(), "links")
    seen = None
    while True:
        large = _tie(_both_ways(links), "b > a").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
        small = _tie(down, "b != least").unionAll(down.groupBy("a").agg(F.min("b").alias("b")))
        links = stored(small.where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
