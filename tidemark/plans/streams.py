"""Streaming jobs over landed message tables.

Each job streams a landed table (new files are picked up as they land),
keeps its progress in a checkpoint under a fresh run folder of the session's
shared checkpoint folder, runs until everything landed so far is processed,
and returns the table it wrote. Run again with the same folders, a job
resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.alerts import MESSAGE_ORDER, TOPIC_ORDER
from tidemark.operators.sentiment import FOREST_SEED
from tidemark.operators.stats import PARTIAL_STATS, finished_stats, partial_stats, with_hour_bucket
from tidemark.operators.ticks import parse_trades
from tidemark.plans.news import trained_model
from tidemark.sources.messages import MAX_FILES_PER_TRIGGER, read_landed_stream
from tidemark.sources.tables import Store, configured_store, read_table
from tidemark.sources.workspace import run_dir
from tidemark.streaming import news as news_streams
from tidemark.streaming import runner
from tidemark.streaming import trades as trade_streams
from tidemark.streaming.bars import bar_summary, bar_summary_sink
from tidemark.streaming.models import ModelVersions, versioned_score_sink, versioned_scores

ARRIVAL_TYPES = {"msg_id": "bigint", "received_at": "timestamp", "topic_partition": "int", "msg_offset": "bigint"}
TICK_TABLE_SCHEMA = "position int, price double, symbol string, timestamp bigint, volume double, trade_date date"
STATS_SCHEMA = "symbol string, timestamp bigint, avg_price double, total_volume double, trade_count bigint"
CANDLE_SCHEMA = ("symbol string, bucket_start bigint, open double, high double, low double, close double, "
                 "total_volume double, trade_count bigint")
ARTICLE_TABLE_SCHEMA = ("msg_id bigint, category string, datetime bigint, headline string, id bigint, "
                        "image string, related string, source string, summary string, url string")


def _trade_messages(spark: SparkSession, base_dir: str, in_order: bool = False) -> DataFrame:
    """``in_order``: take all that has landed as one batch, so that no file's time decides what comes first."""
    return read_landed_stream(spark, base_dir, "trade_messages", schemas.TRADE_MESSAGE, None if in_order else MAX_FILES_PER_TRIGGER)


def _news_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed_stream(spark, base_dir, "news_messages", schemas.TEXT_MESSAGE, MAX_FILES_PER_TRIGGER)


def ingest_trades(spark: SparkSession, messages: DataFrame, folder: str, available_now: bool = True,
                  arrival: Sequence[str] = MESSAGE_ORDER):
    """Append the ticks of a message stream to ``folder``/ticks (exactly once),
    partitioned by the UTC trade date so time-bounded reads prune files."""
    return runner.start(trade_streams.stored_ticks(messages, arrival), f"{folder}/checkpoints/ticks",
                        runner.parquet_sink(f"{folder}/ticks", ["trade_date"]), available_now=available_now)


def stored_tick_stream(spark: SparkSession, folder: str, arrival: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """The stored tick table of ``folder`` read as a stream (through the sink's log)."""
    order = "".join(f"{c} {ARRIVAL_TYPES[c]}, " for c in arrival)
    return spark.readStream.schema(order + TICK_TABLE_SCHEMA).parquet(f"{folder}/ticks")


def feed_alerts_and_stats(spark: SparkSession, folder: str, available_now: bool = True,
                          arrival: Sequence[str] = MESSAGE_ORDER, partitions: int | None = None):
    """Start the alert and statistics queries on the stored tick stream."""
    stored = stored_tick_stream(spark, folder, arrival)
    alerts = runner.start(stored, f"{folder}/checkpoints/alerts", trade_streams.price_alert_sink(folder, arrival=arrival, partitions=partitions),
                          available_now=available_now)
    stats = runner.start(stored, f"{folder}/checkpoints/stats", trade_streams.stats_sink(f"{folder}/stats_log"), available_now=available_now)
    return alerts, stats


def run_trade_pipeline(spark: SparkSession, messages: DataFrame, folder: str, arrival: Sequence[str] = MESSAGE_ORDER,
                       partitions: int | None = None) -> None:
    """Ticks, alerts and statistics from one parsed stream: the ingest writes the
    tick table once; alerts and statistics stream from it, so each message is
    parsed once. Processes everything landed, then returns. Records of a topic
    need ``arrival=TOPIC_ORDER``, as they have no landing id, and the number of the topic's ``partitions``."""
    runner.finish(ingest_trades(spark, messages, folder, arrival=arrival))
    runner.finish(*feed_alerts_and_stats(spark, folder, arrival=arrival, partitions=partitions))


def start_trade_jobs(spark: SparkSession, messages: DataFrame, folder: str,
                     processing_time: str = "10 seconds", arrival: Sequence[str] = MESSAGE_ORDER, partitions: int | None = None) -> list:
    """Start ingest, alerts and statistics as long-running queries and return them.

    The alert and statistics queries follow the stored tick table as it
    grows; wait with ``spark.streams.awaitAnyTermination()`` so the failure of
    any query stops the job. Records of a topic need ``arrival=TOPIC_ORDER`` and the number of its ``partitions``.
    """
    ingest = runner.start(trade_streams.stored_ticks(messages, arrival), f"{folder}/checkpoints/ticks",
                          runner.parquet_sink(f"{folder}/ticks", ["trade_date"]), available_now=False,
                          processing_time=processing_time, query_name="tick_ingest")
    stored = stored_tick_stream(spark, folder, arrival)
    alerts = runner.start(stored, f"{folder}/checkpoints/alerts", trade_streams.price_alert_sink(folder, arrival=arrival, partitions=partitions),
                          available_now=False, processing_time=processing_time, query_name="price_alerts")
    stats = runner.start(stored, f"{folder}/checkpoints/stats", trade_streams.stats_sink(f"{folder}/stats_log"),
                         available_now=False, processing_time=processing_time, query_name="trade_stats")
    return [ingest, alerts, stats]


def trade_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landed trade messages into the stored tick table, feeding alerts and statistics."""
    folder = run_dir(spark, "trade-pipeline")
    run_trade_pipeline(spark, _trade_messages(spark, base_dir), folder)
    return spark.read.parquet(f"{folder}/ticks").select(
        "msg_id", "position", "price", "symbol", "timestamp", "volume")


def trade_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-symbol, per-millisecond statistics; returns the current value per group."""
    folder = run_dir(spark, "trade-stats")
    trades = trade_streams.trade_ticks(_trade_messages(spark, base_dir))
    runner.finish(runner.start(trades, f"{folder}/checkpoint", trade_streams.stats_sink(f"{folder}/log")))
    return trade_streams.current_stats(spark, f"{folder}/log")


def trade_stats_stream_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol, per-millisecond statistics with a 10-minute event-time watermark."""
    folder = run_dir(spark, "trade-stats-watermarked")
    trades = trade_streams.trade_ticks(_trade_messages(spark, base_dir))
    runner.finish(runner.start(trade_streams.watermarked_trade_stats(trades), f"{folder}/checkpoint",
                               runner.batch_log_sink(f"{folder}/log"), output_mode="update"))
    log = runner.read_parquet_or_empty(spark, f"{folder}/log", STATS_SCHEMA + ", batch_id int")
    return runner.latest_rows(log, ["symbol", "timestamp"]).select(
        "symbol", "timestamp", "avg_price", "total_volume", "trade_count")


def price_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-move alerts with the last price per symbol kept as checkpointed state."""
    folder = run_dir(spark, "price-alerts")
    trades = trade_streams.trade_ticks(_trade_messages(spark, base_dir, in_order=True))
    runner.finish(runner.start(trades, f"{folder}/checkpoint", trade_streams.price_alert_sink(folder)))
    return trade_streams.price_alerts(spark, folder).select(*schemas.ALERT_COLUMNS)


def volume_trend_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly per-symbol statistics kept current from the trade stream, late trades included."""
    folder = run_dir(spark, "hourly-stats")
    trades = trade_streams.trade_ticks(_trade_messages(spark, base_dir))
    hourly = with_hour_bucket(trades.where("symbol IS NOT NULL AND timestamp IS NOT NULL"))
    runner.finish(runner.start(hourly, f"{folder}/checkpoint", trade_streams.stats_sink(f"{folder}/log", ["symbol", "bucket_start"])))
    return trade_streams.current_stats(spark, f"{folder}/log", "symbol string, bucket_start bigint")


def news_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landed news values into an article table."""
    folder = run_dir(spark, "news-ingest")
    runner.finish(runner.start(news_streams.article_stream(_news_messages(spark, base_dir)),
                               f"{folder}/checkpoint", runner.parquet_sink(f"{folder}/articles")))
    return runner.read_parquet_or_empty(spark, f"{folder}/articles", ARTICLE_TABLE_SCHEMA)


def news_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass each article id on once, at its first arrival."""
    folder = run_dir(spark, "news-dedup")
    runner.finish(runner.start(_news_messages(spark, base_dir), f"{folder}/checkpoint", news_streams.first_arrival_sink(f"{folder}/articles")))
    return news_streams.first_arrivals(spark, f"{folder}/articles")


def news_sentiment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the news stream with the saved model: summary and sentiment per value."""
    folder = run_dir(spark, "news-sentiment")
    model = trained_model(spark, base_dir)
    scored = news_streams.scored_article_stream(_news_messages(spark, base_dir), model)
    runner.finish(runner.start(scored, f"{folder}/checkpoint", runner.parquet_sink(f"{folder}/scored")))
    return runner.read_parquet_or_empty(spark, f"{folder}/scored", "summary string, sentiment string")


def news_model_rollover(spark: SparkSession, base_dir: str, retrained_at_ms: int = 1_772_928_000_000) -> DataFrame:
    """Score the news stream while a retrained model takes over: each message with its label and the model version that gave it.

    The first version is in force from the start, and one with another forest from ``retrained_at_ms`` on (2026-03-08 by default).
    """
    folder = run_dir(spark, "model-rollover")
    versions = ModelVersions(spark, f"{folder}/models")
    versions.publish(trained_model(spark, base_dir), 0)
    versions.publish(trained_model(spark, base_dir, seed=FOREST_SEED + 1), retrained_at_ms)
    runner.finish(runner.start(_news_messages(spark, base_dir), f"{folder}/checkpoint", versioned_score_sink(versions.path, f"{folder}/scored")))
    return versioned_scores(spark, f"{folder}/scored")


def stored_tick_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-move alerts of the ingest job, computed from the stored tick table as a stream."""
    folder = run_dir(spark, "trade-pipeline")
    run_trade_pipeline(spark, _trade_messages(spark, base_dir), folder)
    return trade_streams.price_alerts(spark, folder).select(*schemas.ALERT_COLUMNS)


def stored_tick_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current per-symbol, per-millisecond statistics of the ingest job, from the stored tick stream."""
    folder = run_dir(spark, "trade-pipeline")
    run_trade_pipeline(spark, _trade_messages(spark, base_dir), folder)
    return trade_streams.current_stats(spark, f"{folder}/stats_log")


def symbol_trade_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-symbol statistics over the trade message stream."""
    folder = run_dir(spark, "symbol-stats")
    trades = trade_streams.trade_ticks(_trade_messages(spark, base_dir))
    runner.finish(runner.start(trades, f"{folder}/checkpoint", trade_streams.stats_sink(f"{folder}/log", ["symbol"])))
    return trade_streams.current_stats(spark, f"{folder}/log", "symbol string")


def price_candle_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute prices per symbol kept current from the trade stream, for the live price dashboard."""
    folder = run_dir(spark, "candles")
    trades = trade_streams.trade_ticks(_trade_messages(spark, base_dir))
    runner.finish(runner.start(trade_streams.running_candles(trades), f"{folder}/checkpoint",
                               runner.batch_log_sink(f"{folder}/log"), output_mode="update"))
    log = runner.read_parquet_or_empty(spark, f"{folder}/log", CANDLE_SCHEMA + ", batch_id int")
    return runner.latest_rows(log, ["symbol", "bucket_start"]).drop("batch_id")


def topic_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-move alerts from topic records, ordered by arrival time, partition and offset.

    The ticks are stored with these columns first; alerts follow from the stored ticks. Partitions may be read out of step.
    """
    folder = run_dir(spark, "topic-alerts")
    records = _trade_messages(spark, base_dir).select(*TOPIC_ORDER, "value")
    partitions = read_table(spark, base_dir, "trade_messages").select("topic_partition").distinct().count()
    trades = parse_trades(records, TOPIC_ORDER)
    runner.finish(runner.start(trades, f"{folder}/checkpoints/ticks", runner.parquet_sink(f"{folder}/ticks")))
    stored = spark.readStream.schema(trades.schema).parquet(f"{folder}/ticks")
    runner.finish(runner.start(stored, f"{folder}/checkpoints/alerts", trade_streams.price_alert_sink(folder, arrival=TOPIC_ORDER, partitions=partitions)))
    return trade_streams.price_alerts(spark, folder, arrival=TOPIC_ORDER).select(
        "symbol", "previous_price", "current_price", "price_change_percent", "timestamp", "topic_partition", "msg_offset", "position")


def bar_summary_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean close, total volume and number of daily bars per symbol, kept current from the stream of bar records."""
    folder = run_dir(spark, "bar-summary")
    records = read_landed_stream(spark, base_dir, "bar_messages", schemas.TEXT_MESSAGE)
    runner.finish(runner.start(records, f"{folder}/checkpoint", bar_summary_sink(folder)))
    return bar_summary(spark, folder)


def outside_store_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver ticks and statistics to the store named in the session's settings, and read back what it holds of each group.

    ``spark.tidemark.delivery.target.format`` with ``.option.<name>`` chooses the store; without it, tables go to ORC files in a
    new run folder. Each batch is delivered twice, as after a crash between writing and noting it, so the counts that are read back
    prove that a replay adds nothing.
    """
    folder = run_dir(spark, "delivery")
    target = configured_store(spark, "spark.tidemark.delivery.target", Store("orc", {"path": f"{folder}/{{table}}"}))
    keys = ["symbol", "timestamp"]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        trades = batch.persist()
        try:
            for _ in range(2):
                target.deliver(trades, "ticks", batch_id, ["msg_id", "position"])
                target.deliver(partial_stats(trades), "trade_stats", batch_id, keys)
        finally:
            trades.unpersist()

    trades = trade_streams.trade_ticks(_trade_messages(spark, base_dir))
    runner.finish(runner.start(trades, f"{folder}/checkpoint", lambda writer: writer.foreachBatch(deliver)))
    ticks = target.read_or_empty(spark, "ticks", trades.schema.toDDL()).groupBy(*keys).agg(F.count("*").alias("stored_ticks"))
    found = finished_stats(target.read_or_empty(spark, "trade_stats", f"symbol string, timestamp bigint, {PARTIAL_STATS}"))
    same = ticks["symbol"].eqNullSafe(found["symbol"]) & ticks["timestamp"].eqNullSafe(found["timestamp"])
    return ticks.join(found, same, "full").select(
        *[F.coalesce(ticks[k], found[k]).alias(k) for k in keys], F.coalesce("stored_ticks", F.lit(0)).alias("stored_ticks"), "avg_price", "total_volume", "trade_count")
