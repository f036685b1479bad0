"""Batch jobs over trade messages, the stored tick table and the statistics log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alerts, stats, ticks
from tidemark.operators.sizing import dealt
from tidemark.sources.batchlog import NO_BATCH, BatchLog
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.workspace import run_dir


def _trades(spark: SparkSession, base_dir: str) -> DataFrame:
    messages = read_table(spark, base_dir, "trade_messages").select("msg_id", "value")
    return ticks.parse_trades(messages)


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tick_history")


def message_trade_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol, per-millisecond statistics straight from landed trade messages
    (backfills and checks of the streaming statistics)."""
    return stats.trade_stats(_trades(spark, base_dir))


def tick_trade_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol, per-millisecond statistics over the stored tick table."""
    return stats.trade_stats(dealt(_ticks(spark, base_dir), "symbol", "timestamp"))


def symbol_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol statistics over the stored tick table."""
    return stats.symbol_summary(_ticks(spark, base_dir))


def average_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean price per symbol (the average-price chart)."""
    return stats.average_price(_ticks(spark, base_dir))


def distinct_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols present in the stored tick table."""
    return stats.distinct_symbols(_ticks(spark, base_dir))


def volume_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly statistics per symbol with the volume change from the previous hour."""
    return stats.volume_trend(_ticks(spark, base_dir))


def latest_trade_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statistics per symbol and millisecond from the update-mode log."""
    log = read_table(spark, base_dir, "stats_updates")
    latest = stats.latest_by_key(log, ["symbol", "timestamp"], "batch_id")
    return latest.select("symbol", "timestamp", "batch_id", "avg_price", "total_volume", "trade_count")


def trade_message_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message and trade counts by parse outcome, with incomplete trades."""
    return ticks.audit_trade_messages(read_table(spark, base_dir, "trade_messages").select("value"))


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade with its symbol's previous price and percentage change."""
    return alerts.price_changes(_trades(spark, base_dir))


def price_move_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades more than 5% away from their symbol's previous price."""
    return alerts.price_move_alerts(price_changes(spark, base_dir))


def price_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades more than 5% below their symbol's previous price."""
    return alerts.price_move_alerts(price_changes(spark, base_dir), direction="down")


def alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """A readable line per price-move alert."""
    return alerts.alert_messages(price_move_alerts(spark, base_dir))


def alert_counts_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced trades, alerts and the largest move per symbol."""
    return alerts.alert_counts_by_symbol(price_changes(spark, base_dir))


def watchlist_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ticks of watched instruments."""
    return alerts.watchlist_ticks(_ticks(spark, base_dir), read_table(spark, base_dir, "instruments"))


def price_floor_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ticks priced below their instrument's floor."""
    return alerts.price_floor_alerts(_ticks(spark, base_dir), read_table(spark, base_dir, "instruments"))


def volume_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ticks with volume above their instrument's limit."""
    return alerts.volume_alerts(_ticks(spark, base_dir), read_table(spark, base_dir, "instruments"))


def alert_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, how late price-move alerts arrive after their trades (for sizing watermarks)."""
    arrival = ("msg_id", "received_at")
    messages = read_table(spark, base_dir, "trade_messages").select(*arrival, "value")
    changes = alerts.price_changes(ticks.parse_trades(messages, arrival), arrival=arrival)
    return alerts.alert_latency(alerts.price_move_alerts(changes, arrival=arrival))


def late_trade_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and trade hour, the share of trades arriving over a minute late."""
    messages = read_table(spark, base_dir, "trade_messages").select("msg_id", "received_at", "value")
    return stats.late_trade_share(ticks.parse_trades(messages, order_cols=("msg_id", "received_at")))


def stats_log_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the statistics log as its current rows, one per group, and return the log as read back.

    The stored table becomes the start of a log to which streams can add batches at any time. Their numbers go on from the
    table's, so that their rows replace older ones.
    """
    keys = ["symbol", "timestamp"]
    stored = read_table(spark, base_dir, "stats_updates")
    log = BatchLog(spark, f"{run_dir(spark, 'stats-log')}/log", "symbol string, timestamp bigint, avg_price double, total_volume double, trade_count bigint")
    log.adopt(table_path(base_dir, "stats_updates"), up_to=stored.agg(F.coalesce(F.max("batch_id"), F.lit(NO_BATCH))).first()[0])
    log.rewrite(lambda rows: stats.latest_by_key(rows, keys, "batch_id"))
    return log.read().select(*stored.columns)
