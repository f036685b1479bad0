"""Order-dependent per-key operators that stay parallel under key skew.

A window partitioned by symbol alone puts each symbol on one task, so a symbol
holding a third of all rows would run on one core.

``previous_value`` and ``sequence_numbers`` cut each key into ordered buckets
(a block of message ids, an hour, a hash bucket), run the window within
(key, bucket), and stitch buckets together with a small per-(key, bucket)
table: the last value of earlier buckets, or the rows before the bucket.
For ``previous_value`` the summary reads the same shuffle as the window
(AQE reuses the exchange), so expensive inputs such as parsed JSON are
computed once. Buckets follow from the data alone, so results don't depend on
partitioning or on what the optimizer reuses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for nullable keys: (coalesced value, is-null flag).

    A null key is a group of its own; plain equality on the stand-ins lets the
    stitching join reuse the window's hash partitioning.
    """
    cols: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        fill = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
        df = (df.withColumn(f"_k{i}", F.coalesce(F.col(k), fill))
                .withColumn(f"_n{i}", F.col(k).isNull()))
        cols += [f"_k{i}", f"_n{i}"]
    return df, cols


def previous_value(df: DataFrame, keys: Sequence[str], bucket: str,
                   order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the latest earlier non-null ``value`` of the same key.

    "Earlier" is by ``order``; ``bucket`` must be non-decreasing in ``order``
    (for example ``msg_id`` div a block size). Nulls in ``value`` are skipped.
    """
    base, kcols = _non_null_keys(df, keys)
    part = kcols + [bucket]
    # One shuffle of the rows by (key, bucket) feeds both the window and the
    # per-bucket summary, so the input is read and parsed once.
    staged = base.repartition(*[F.col(c) for c in part])
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = staged.withColumn("_in", F.last(F.col(value), ignorenulls=True).over(before))
    # The summary reads every column of the shuffled rows (ties in ``order``
    # broken by the rest), so both branches share one exchange.
    rest = [c for c in staged.columns if c not in order and c not in part]
    order_key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    last_per_bucket = (staged.groupBy(*part)
                       .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_key)).alias("_last")))
    earlier = Window.partitionBy(*kcols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_bucket.select(*part, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = within.join(carry, part, "left")
    return (joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop("_in", "_carry", *kcols))


def sequence_numbers(df: DataFrame, keys: Sequence[str], bucket: str,
                     order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... per key in ``order`` (ties numbered arbitrarily).

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of a
    timestamp that leads the order).
    """
    base, kcols = _non_null_keys(df, keys)
    part = kcols + [bucket]
    numbered = base.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    # Bucket sizes: a partial aggregation whose shuffle is one row per (key, bucket).
    sizes = base.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*kcols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    joined = numbered.join(offsets, part, "left")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_rn", "_offset", *kcols))
