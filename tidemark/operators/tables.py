"""Whole-table operators: profile, preview, dedup, keyed-store view, chart points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import sequence_numbers
from tidemark.operators.sizing import dealt


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table, column, position, type, rows, non_null.

    One aggregation scans the table once for the row count and every column's
    non-null count; the column list comes from the schema.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    meta = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("type"),
                              F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)])
    return counts.select(F.lit(table).alias("table"), F.col("_rows").alias("rows"), F.inline(meta)).select(
        "table", "column", F.col("position").cast("int").alias("position"), "type",
        F.col("rows").cast("bigint").alias("rows"), F.col("non_null").cast("bigint").alias("non_null"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, in the given order."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, nulls first), ranked 1..n.

    A top-k: each task keeps its best ``n`` rows, so only ``n`` per task move.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*cols).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*cols)).cast("int").alias("rank"), *df.columns)


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (nulls equal nulls)."""
    return dealt(df.withColumn("_place", F.xxhash64(*df.columns)), "_place").dropDuplicates().drop("_place")


def keyed_view(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What a store keyed on ``keys`` holds: one whole input row per key; null keys dropped.

    Which row survives is not defined by the input, as in a store written
    without ordering; ``any_value`` of the row struct keeps fields together.
    """
    rest = [c for c in df.columns if c not in keys]
    keep = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    one = df.where(keep).groupBy(*keys).agg(F.any_value(F.struct(*rest)).alias("_row"))
    return one.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest])


def price_series(ticks: DataFrame) -> DataFrame:
    """Each symbol's priced ticks numbered in time order (then price, then volume, nulls last).

    Rows are numbered within hours, and each hour starts from the number of
    rows in earlier hours, so a hot symbol is spread over many tasks.
    """
    hour = F.coalesce(F.floor(F.col("timestamp") / 3_600_000), F.lit(2**62))
    valid = (ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
             .select("symbol", "timestamp", "price", "volume", hour.alias("_hour")))
    order = [F.col("timestamp").asc_nulls_last(), F.col("price").asc_nulls_last(),
             F.col("volume").asc_nulls_last()]
    numbered = sequence_numbers(valid, ["symbol"], "_hour", order, "seq")
    return numbered.select("symbol", "seq", "timestamp", "price", "volume")


def price_volume_points(ticks: DataFrame) -> DataFrame:
    """The (symbol, volume, price) scatter points: rows with all three present."""
    return (ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull())
            .select("symbol", "volume", "price"))


# Copies of one row handled by one task when re-expanding identical rows.
COPY_CHUNK = 1 << 16


def sample_rows(df: DataFrame, fraction: float, seed: int, copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``, independently.

    The draw for a row is a hash of the seed, the row's values and the row's
    copy number among identical rows, so the sample does not depend on
    partitioning or order, and identical rows are drawn independently.
    Identical rows are counted with one partial aggregation and re-expanded;
    a row with more than ``copy_chunk`` copies is cut into chunks that are
    spread over tasks, so a group of copies holding a large share of the table
    is not expanded by one task.
    """
    cols = df.columns
    placed = dealt(df.withColumn("_place", F.xxhash64(*cols)), "_place")
    counted = placed.groupBy(*cols, "_place").agg(F.count(F.lit(1)).alias("_copies")).drop("_place")
    few = counted.where(F.col("_copies") <= copy_chunk).select(
        *cols, F.lit(0).cast("bigint").alias("_chunk"), "_copies")
    many = (counted.where(F.col("_copies") > copy_chunk)
            .select(*cols, "_copies",
                    F.explode(F.sequence(F.lit(0).cast("bigint"),
                                         F.floor((F.col("_copies") - 1) / copy_chunk).cast("bigint"))).alias("_chunk"))
            .repartition(*[F.col(c) for c in cols], F.col("_chunk"))
            .select(*cols, "_chunk", "_copies"))
    first = F.col("_chunk") * copy_chunk + 1
    last = F.least((F.col("_chunk") + 1) * copy_chunk, F.col("_copies"))
    copies = few.unionByName(many).select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))
    # Map the 64-bit hash to [0, 1) using its low 53 bits.
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / F.lit(float(1 << 53))
    return copies.where(u < F.lit(fraction)).select(*cols)


def compare_by_day(source: DataFrame, target: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per UTC day of ``time_col`` (epoch ms): rows of both tables, and those without an equal row on the other side.

    Nulls equal nulls, and repeated rows must be there as often. ``day`` counts from 1970-01-01.
    """
    sides = (source.withColumn("_source", F.lit(1)).withColumn("_target", F.lit(0))
             .unionByName(target.withColumn("_source", F.lit(0)).withColumn("_target", F.lit(1))))
    placed = dealt(sides.withColumn("_place", F.xxhash64(*source.columns)), "_place")
    rows = placed.groupBy(*source.columns, "_place").agg(F.sum("_source").alias("_source"), F.sum("_target").alias("_target"))
    ms = F.lit(86_400_000)
    day = F.call_function("div", F.col(time_col) - F.pmod(time_col, ms), ms)
    return rows.groupBy(day.alias("day")).agg(
        F.sum("_source").alias("source_rows"), F.sum("_target").alias("target_rows"),
        F.sum(F.greatest(F.col("_source") - F.col("_target"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("_target") - F.col("_source"), F.lit(0))).alias("extra_rows"))
