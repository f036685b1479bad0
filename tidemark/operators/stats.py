"""Trade statistics: per symbol and millisecond, per symbol, per hour.

All groupings use partial (map-side) aggregation, so a hot symbol is combined
within each task before the shuffle and never lands on one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.measures import exact, rounded_mean, rounded_total

HOUR_MS = 3_600_000


def trade_stats(ticks: DataFrame, keys: Sequence[str] = ("symbol", "timestamp")) -> DataFrame:
    """avg_price (exact mean, 2 places), total_volume (exact sum, 5 places) and
    trade_count (rows with a non-null symbol) per group; null keys group together.

    Works on streams too (update output mode gives the changed groups).
    """
    return ticks.groupBy(*keys).agg(
        rounded_mean("price", 2).alias("avg_price"),
        rounded_total("volume", 5).alias("total_volume"),
        F.count("symbol").alias("trade_count"),
    )


#: Partial statistics: exact sums and counts, which can be added up in any order.
PARTIAL_STATS = "price_sum decimal(38,18), prices bigint, volume_sum decimal(38,18), volumes bigint, trade_count bigint"


def partial_stats(ticks: DataFrame, keys: Sequence[str] = ("symbol", "timestamp")) -> DataFrame:
    """The sums and counts behind ``trade_stats``, of some of the trades."""
    return ticks.groupBy(*keys).agg(
        F.sum(exact("price")).cast("decimal(38,18)").alias("price_sum"), F.count(exact("price")).alias("prices"),
        F.sum(exact("volume")).cast("decimal(38,18)").alias("volume_sum"), F.count(exact("volume")).alias("volumes"),
        F.count("symbol").alias("trade_count"))


def added_stats(partial: DataFrame, keys: Sequence[str] = ("symbol", "timestamp")) -> DataFrame:
    """Partial statistics of one group added up to one row."""
    names = [field.split()[0] for field in PARTIAL_STATS.split(", ")]
    return partial.groupBy(*keys).agg(*[F.sum(c).cast(partial.schema[c].dataType).alias(c) for c in names])


def finished_stats(partial: DataFrame, keys: Sequence[str] = ("symbol", "timestamp")) -> DataFrame:
    """``trade_stats`` from partial statistics."""
    mean = F.when(F.col("prices") > 0, F.round(F.col("price_sum") / F.col("prices"), 2).cast("double"))
    total = F.when(F.col("volumes") > 0, F.round("volume_sum", 5).cast("double"))
    return added_stats(partial, keys).select(*keys, mean.alias("avg_price"), total.alias("total_volume"), "trade_count")


def symbol_summary(ticks: DataFrame) -> DataFrame:
    """The trade statistics per symbol over the whole tick table."""
    return trade_stats(ticks, ["symbol"])


def average_price(ticks: DataFrame) -> DataFrame:
    """Unrounded mean price per (non-null) symbol."""
    return (ticks.where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.avg("price").alias("avg_price")))


def distinct_symbols(ticks: DataFrame) -> DataFrame:
    """The symbols present, null included if any row lacks one."""
    return ticks.select("symbol").distinct()


def with_hour_bucket(ticks: DataFrame, bucket_ms: int = HOUR_MS,
                     time_col: str = "timestamp", out: str = "bucket_start") -> DataFrame:
    """Add the start of the UTC time bucket (epoch ms) holding each tick."""
    return ticks.withColumn(out, (F.floor(F.col(time_col) / bucket_ms) * bucket_ms).cast("bigint"))


def hourly_trade_stats(ticks: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Trade statistics per symbol and hour; trade_count counts the ticks.

    Ticks without symbol or time are dropped. Works on streams (update mode).
    """
    kept = with_hour_bucket(ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()),
                            bucket_ms)
    return kept.groupBy("symbol", "bucket_start").agg(
        rounded_mean("price", 2).alias("avg_price"),
        rounded_total("volume", 5).alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def volume_trend(ticks: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Hourly statistics plus the change of total volume from the symbol's
    previous non-empty hour, and its direction (up, down, flat).

    The lag runs on the aggregated table (one row per symbol and hour), whose
    size is bounded by the time span, not by the number of trades.
    """
    hourly = hourly_trade_stats(ticks, bucket_ms)
    prev = Window.partitionBy("symbol").orderBy("bucket_start")
    change = F.round(exact("total_volume") - exact("prev_total_volume"), 5).cast("double")
    return (hourly
            .withColumn("prev_total_volume", F.lag("total_volume").over(prev))
            .withColumn("volume_change", change)
            .withColumn("direction",
                        F.when(F.col("volume_change") > 0, "up")
                        .when(F.col("volume_change") < 0, "down")
                        .when(F.col("volume_change") == 0, "flat"))
            .select("symbol", "bucket_start", "avg_price", "total_volume", "trade_count",
                    "prev_total_volume", "volume_change", "direction"))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` (as a keyed store holds
    an update log). Null keys form their own group.

    Rows of a key that share an ``order`` must be equal: each column is picked
    on its own, so that numbers are aggregated by hash, without a sort.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) if c == order else F.max_by(c, order).alias(c) for c in rest])


def late_trade_share(trades: DataFrame, delay_ms: int = 60_000, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per symbol and hour of trade time: trades, trades that arrived more than
    ``delay_ms`` after their trade time, and that share, for choosing a watermark.

    ``trades`` carries symbol, timestamp (trade time, epoch ms) and received_at.
    Trades without symbol, trade time or arrival time are left out.
    """
    timed = with_hour_bucket(trades.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
                                          & F.col("received_at").isNotNull()), bucket_ms)
    late = (F.unix_millis("received_at") - F.col("timestamp")) > F.lit(delay_ms)
    return (timed.groupBy("symbol", "bucket_start")
            .agg(F.count(F.lit(1)).alias("trades"), F.count_if(late).alias("late_trades"))
            .withColumn("late_share", F.col("late_trades") / F.col("trades")))


def candles(trades: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Open, high, low and close price, volume and number of trades per symbol and minute of trade time.

    Open and close are the prices of the first and last trade by (timestamp, msg_id, position). Trades
    without symbol, time or price are left out. Works on streams.
    """
    kept = trades.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    order = F.struct("timestamp", "msg_id", "position")
    start = (F.floor(F.col("timestamp") / bucket_ms) * bucket_ms).cast("bigint")
    return kept.groupBy("symbol", start.alias("bucket_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), rounded_total("volume", 5).alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"))
