"""Streaming jobs over the trade feed: tick ingest, running statistics and
price alerts with their baseline carried across micro-batches and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import stats, ticks
from tidemark.operators.alerts import DEFAULT_THRESHOLD_PCT, MESSAGE_ORDER, TOPIC_ORDER, price_changes, price_move_alerts
from tidemark.sources.batchlog import NO_BATCH, BatchLog


def trade_ticks(messages: DataFrame, arrival: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """Ticks of a message stream: the arrival columns, position, price, symbol, timestamp, volume."""
    return ticks.parse_trades(messages.select(*arrival, "value"), arrival)


def trade_time(timestamp: Column) -> Column:
    """Epoch milliseconds as a time; null outside the years 1 to 9999."""
    return F.when(timestamp.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(timestamp))


def stored_ticks(messages: DataFrame, arrival: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """Ticks of a message stream plus ``trade_date`` (UTC date of the trade
    time), the partition column of the stored tick table."""
    trades = trade_ticks(messages, arrival)
    return trades.withColumn("trade_date", F.to_date(trade_time(F.col("timestamp"))))


def stats_sink(path: str, keys: Sequence[str] = ("symbol", "timestamp")) -> Callable:
    """Log the sums and counts of each micro-batch's trades, by ``keys``, under ``path``; ``current_stats`` adds them up.

    The stream keeps no state, however many groups there are, and a late trade counts however old it is. A replayed batch
    replaces its rows. ``compact_stats`` keeps reads cheap.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _stats_log(batch.sparkSession, path, batch.select(*keys)).write(stats.partial_stats(batch, keys), batch_id)

    return lambda writer: writer.foreachBatch(write_batch)


def _stats_log(spark: SparkSession, path: str, keys: DataFrame) -> BatchLog:
    return BatchLog(spark, path, ", ".join([*(f"`{name}` {kind}" for name, kind in keys.dtypes), stats.PARTIAL_STATS]))


def current_stats(spark: SparkSession, path: str, keys: str = "symbol string, timestamp bigint") -> DataFrame:
    """The statistics so far of the groups in the log under ``path``."""
    groups = spark.createDataFrame([], keys)
    return stats.finished_stats(_stats_log(spark, path, groups).read(), groups.columns)


def compact_stats(spark: SparkSession, path: str, keys: str = "symbol string, timestamp bigint") -> None:
    """Rewrite the log under ``path`` as one row for each group, while its stream goes on."""
    groups = spark.createDataFrame([], keys)
    _stats_log(spark, path, groups).rewrite(lambda rows: stats.added_stats(rows, groups.columns).withColumn("batch_id", F.lit(NO_BATCH).cast("bigint")))


def watermarked_trade_stats(trades: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-symbol, per-millisecond statistics with an event-time watermark.

    The event time is the trade time; groups older than the watermark are
    final and their state is dropped, and later trades for them are ignored.
    """
    timed = (trades.withColumn("event_time", trade_time(F.col("timestamp")))
             .where(F.col("event_time").isNotNull())
             .withWatermark("event_time", delay))
    grouped = stats.trade_stats(timed, ["symbol", "event_time"])
    return grouped.select("symbol", F.unix_millis("event_time").alias("timestamp"),
                          "avg_price", "total_volume", "trade_count")


def running_candles(trades: DataFrame) -> DataFrame:
    """One-minute open, high, low and close prices per symbol; late trades correct their minute (update mode)."""
    return stats.candles(trades)


def price_alert_sink(folder: str, threshold_pct: float = DEFAULT_THRESHOLD_PCT,
                     arrival: Sequence[str] = MESSAGE_ORDER, partitions: int | None = None) -> Callable:
    """Write the price-move alerts of each micro-batch, with each symbol's last price carried over.

    A batch is handled as the batch job handles a table, after one row per symbol with its last price so
    far; a hot symbol is split across tasks there. Alerts go to ``alerts/batch_id=N`` and last prices to
    ``last_prices/batch_id=N`` under ``folder``. A replayed batch starts from what the batch before it left and
    replaces what it wrote. Landed messages must come in the order of their ids from batch to batch.

    The partitions of a topic are not read in step. So its trades wait in ``waiting/batch_id=N`` until all ``partitions`` of the
    topic (if None: all seen so far) have delivered a trade that arrived later; ``price_alerts`` reads the alerts
    so far, those among waiting trades included. Within a partition, records must be in the order of their arrival time.
    """
    topic = tuple(arrival) == TOPIC_ORDER
    place = F.struct(*arrival)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def put(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")

        def left(name: str, schema) -> DataFrame:
            return batch.sparkSession.read.schema(schema).parquet(f"{folder}/{name}/batch_id={batch_id - 1}")

        trades = batch.select(*arrival, "position", "symbol", "timestamp", "price")
        schema = trades.schema
        if topic:
            heads = trades.groupBy("topic_partition").agg(F.max("received_at").alias("received_at"))
            if batch_id:
                trades = trades.unionByName(left("waiting", schema))
                heads = heads.unionByName(left("heads", heads.schema)).groupBy("topic_partition").agg(F.max("received_at").alias("received_at"))
            put(heads, "heads")
            seen, passed = batch.sparkSession.read.parquet(f"{folder}/heads/batch_id={batch_id}").agg(F.count("*"), F.min("received_at")).first()
            ready = F.col("received_at") < F.lit(passed) if passed and seen >= (partitions or 0) else F.lit(False)
        trades = trades.persist()
        try:
            if topic:
                put(trades.where(~ready), "waiting")
            due = trades.where(ready) if topic else trades
            if batch_id:
                carried = left("last_prices", schema)
                newest, oldest = carried.agg(F.max(place)).first()[0], due.agg(F.min(place)).first()[0]
                if newest is not None and oldest is not None and oldest < newest:
                    raise ValueError(f"{oldest} came in a later batch than {newest}, which has set a last price; " + (
                        "state the number of the topic's partitions" if topic else "land messages in the order of their arrival"))
                due = carried.unionByName(due)
            put(_moves(due, threshold_pct, arrival), "alerts")
            last = due.where("price IS NOT NULL").groupBy("symbol").agg(
                F.max(F.struct(*arrival, "position", "timestamp", "price")).alias("last"))
            put(last.select(*[f"last.{c}" for c in (*arrival, "position")], "symbol", "last.timestamp", "last.price"), "last_prices")
        finally:
            trades.unpersist()

    return lambda writer: writer.foreachBatch(write_batch)


def _moves(trades: DataFrame, threshold_pct: float, arrival: Sequence[str]) -> DataFrame:
    return price_move_alerts(price_changes(trades, arrival=arrival), threshold_pct, arrival=arrival)


def price_alerts(spark: SparkSession, folder: str, threshold_pct: float = DEFAULT_THRESHOLD_PCT, arrival: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """The alerts that ``price_alert_sink`` has written under ``folder``, and those among a topic's trades that still wait.

    The latter can change while other partitions deliver older trades; altogether the alerts are always those of all trades so far.
    """
    order = {"msg_id": "bigint", "received_at": "timestamp", "topic_partition": "int", "msg_offset": "bigint"}
    places = ", ".join(f"{c} {order[c]}" for c in arrival)
    log = BatchLog(spark, f"{folder}/alerts", f"symbol string, previous_price double, current_price double, price_change_percent double, timestamp bigint, {places}, position int")
    found, done = log.read().drop("batch_id"), log.batches()
    if tuple(arrival) != TOPIC_ORDER or not done:
        return found
    trades = f"{places}, position int, symbol string, timestamp bigint, price double"
    last, waiting = (spark.read.schema(trades).parquet(f"{folder}/{name}/batch_id={done[-1]}") for name in ("last_prices", "waiting"))
    return found.unionByName(_moves(last.unionByName(waiting), threshold_pct, arrival))
