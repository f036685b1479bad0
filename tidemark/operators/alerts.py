"""Price and volume alerts.

Price moves compare each trade with the previous priced trade of its symbol
in arrival order (message id, then position in the message). A trade with no
price is skipped and leaves the baseline alone; every priced trade moves the
baseline, alert or not. The change is ``abs((price - previous) / previous) * 100``
in that order, so 100 -> 105 is exactly 5.0 and does not pass a 5% threshold;
a zero baseline gives no change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.formats import alert_message
from tidemark.operators.sequence import previous_value
from tidemark.operators.sizing import broadcast_if_small
from tidemark.schemas import ALERT_COLUMNS

DEFAULT_THRESHOLD_PCT = 5.0
# Columns that give the order of arrival: of landed messages, and of topic records, which have no landing id.
MESSAGE_ORDER = ("msg_id",)
TOPIC_ORDER = ("received_at", "topic_partition", "msg_offset")
# Messages per ordering bucket: bounds the rows one window task sorts for a hot symbol.
ARRIVAL_BLOCK = 1 << 22


def change_percent(price, previous):
    return F.when(previous != 0, F.abs((price - previous) / previous) * F.lit(100.0))


def price_changes(trades: DataFrame, block: int = ARRIVAL_BLOCK, arrival: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """Every trade with its symbol's previous price and the absolute change in percent.

    ``trades`` carries the ``arrival`` columns, position, symbol, timestamp and
    price. A null symbol is one group. Arrival blocks of ``block`` message ids,
    or of an hour for topic records, split a hot symbol across tasks; the last
    price of earlier blocks carries over.
    """
    first = F.col(arrival[0])
    staged = (trades.select(*arrival, "position", "symbol", "timestamp", "price")
              .withColumn("_block", F.floor(first / block) if arrival[0] == "msg_id" else F.date_trunc("hour", first)))
    with_prev = previous_value(staged, ["symbol"], "_block", [*arrival, "position"], "price", "previous_price")
    return with_prev.select(
        *arrival, "position", "symbol", "timestamp", "price", "previous_price",
        change_percent(F.col("price"), F.col("previous_price")).alias("price_change_percent"))


def price_move_alerts(changes: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT,
                      direction: str | None = None, arrival: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """Trades whose change is strictly above the threshold.

    ``direction="down"`` keeps falls only, ``"up"`` rises only.
    """
    hit = F.col("price_change_percent") > F.lit(threshold_pct)
    if direction == "down":
        hit = hit & (F.col("price") < F.col("previous_price"))
    elif direction == "up":
        hit = hit & (F.col("price") > F.col("previous_price"))
    return changes.where(hit).select(
        "symbol", "previous_price", F.col("price").alias("current_price"),
        "price_change_percent", "timestamp", *arrival, "position")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One readable line per alert."""
    return alerts.select("msg_id", "position", alert_message(
        F.col("symbol"), F.col("price_change_percent"), F.col("previous_price"),
        F.col("current_price"), F.col("timestamp")).alias("message"))


def alert_counts_by_symbol(changes: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Per symbol: priced trades, alerts among them, and the largest move."""
    return changes.groupBy("symbol").agg(
        F.count("price").alias("priced_ticks"),
        F.count_if(F.col("price_change_percent") > F.lit(threshold_pct)).alias("alerts"),
        F.max("price_change_percent").alias("max_change_percent"))


def alert_latency(alerts: DataFrame) -> DataFrame:
    """Per symbol: alerts, and the mean and largest delay (ms) from trade time to
    ``received_at``, the arrival of the message that carried the trade.
    Alerts without a trade time are counted but not timed."""
    delay = F.unix_millis("received_at") - F.col("timestamp")
    return alerts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.avg(delay).alias("mean_delay_ms"),
        F.max(delay).alias("max_delay_ms"))


def _instrument_rows(instruments: DataFrame, condition, columns) -> DataFrame:
    return broadcast_if_small(instruments.where(condition).select(*columns))


def watchlist_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Ticks of watched instruments; symbols match exactly."""
    watched = _instrument_rows(instruments, F.col("watched") == F.lit(True), ["symbol"]).distinct()
    return ticks.join(watched, "symbol", "left_semi").select("symbol", "timestamp", "price", "volume")


def price_floor_alerts(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades priced strictly below their symbol's floor."""
    floors = _instrument_rows(instruments, F.col("price_floor").isNotNull(), ["symbol", "price_floor"])
    return (ticks.join(floors, "symbol")
            .where(F.col("price") < F.col("price_floor"))
            .select("symbol", "timestamp", "price", "volume", "price_floor"))


def volume_alerts(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades with volume strictly above their symbol's limit."""
    limits = _instrument_rows(instruments, F.col("volume_limit").isNotNull(), ["symbol", "volume_limit"])
    return (ticks.join(limits, "symbol")
            .where(F.col("volume") > F.col("volume_limit"))
            .select("symbol", "timestamp", "price", "volume", "volume_limit"))


def price_below(ticks: DataFrame, floor: float) -> DataFrame:
    """Trades priced strictly below one global floor."""
    return ticks.where(F.col("price") < F.lit(floor))


def volume_above(ticks: DataFrame, limit: float) -> DataFrame:
    """Trades with volume strictly above one global limit."""
    return ticks.where(F.col("volume") > F.lit(limit))


def filter_symbols(ticks: DataFrame, symbols: list[str]) -> DataFrame:
    """Keep a fixed watchlist given as a list of symbols."""
    return ticks.where(F.col("symbol").isin(symbols))


__all__ = ["ALERT_COLUMNS", "price_changes", "price_move_alerts", "alert_messages",
           "alert_counts_by_symbol", "watchlist_ticks", "price_floor_alerts", "volume_alerts",
           "filter_symbols", "price_below", "volume_above"]
