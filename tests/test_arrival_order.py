"""Streams whose results depend on the order of arrival, on files landed in any order."""

import json
import random
from datetime import datetime

import pytest

from tests.support import data_dir
from tests.test_streaming import land, message_stream, sorted_rows
from tidemark import schemas
from tidemark.operators import alerts, stats, ticks
from tidemark.plans import streams, trades
from tidemark.sources.messages import decode_payload, read_labelled_news_csv
from tidemark.sources.tables import read_table
from tidemark.streaming import runner
from tidemark.streaming import trades as trade_streams


@pytest.fixture()
def shuffled(spark, scratch):
    """The landed tables of a folder as 80 files each, written in random order."""
    for name in ("trade_messages", "news_messages"):
        table = read_table(spark, data_dir("sf0.001"), name)
        top = table.agg({"msg_id": "max"}).first()[0] + 1
        parts = [(top * i // 80, top * (i + 1) // 80) for i in range(80)]
        random.Random(1).shuffle(parts)
        for lo, hi in parts:
            land(spark, table, f"{scratch}/{name}.parquet", lo, hi, f"p{lo}-{hi}")
    return scratch


def test_older_messages_in_a_later_batch_are_an_error(spark, scratch):
    table = read_table(spark, data_dir("sf0.001"), "trade_messages")
    land(spark, table, f"{scratch}/in", 50, 100, "a")
    land(spark, table, f"{scratch}/in", 0, 50, "b")
    stream = trade_streams.trade_ticks(message_stream(spark, f"{scratch}/in", schemas.TRADE_MESSAGE))
    with pytest.raises(Exception, match="order of their arrival"):
        runner.finish(runner.start(stream, f"{scratch}/cp", trade_streams.price_alert_sink(f"{scratch}/out")))


def test_topic_records_raise_alerts_in_their_own_order(spark):
    value = lambda p: json.dumps({"data": [{"p": p, "s": "A", "t": 1, "v": 1.0}]}).encode()
    records = spark.createDataFrame(  # made-up records with the columns of a Kafka source
        [(0, 7, "2026-03-02 10:00:00", value(100.0)), (1, 2, "2026-03-02 10:00:00", value(110.0)), (0, 8, "2026-03-02 12:00:00", value(111.0))],
        "partition int, offset long, timestamp string, value binary").selectExpr("partition", "offset", "CAST(timestamp AS timestamp) AS timestamp", "value")
    parsed = ticks.parse_trades(decode_payload(records), alerts.TOPIC_ORDER)
    found = alerts.price_move_alerts(alerts.price_changes(parsed, arrival=alerts.TOPIC_ORDER), arrival=alerts.TOPIC_ORDER).collect()
    assert [(r.topic_partition, r.msg_offset, r.previous_price, r.current_price) for r in found] == [(1, 2, 100.0, 110.0)]


@pytest.mark.parametrize("borders", [[5], [1, 2, 5], [3, 4, 5], [2, 5]])
def test_alerts_of_a_topic_do_not_depend_on_batch_borders(spark, scratch, borders):
    """The partitions are read out of step, and the jobs stop and start again between the batches."""
    value = lambda p: json.dumps({"data": [{"p": p, "s": "A", "t": 1, "v": 1.0}]}).encode()
    kafka = "partition int, offset long, timestamp timestamp, value binary"
    at = lambda second: datetime(2026, 3, 2, 10, 0, second)
    records = [  # made-up records with the columns of a Kafka source; partition 1 lags behind
        (0, 7, at(1), value(100.0)), (0, 8, at(3), value(120.0)), (1, 2, at(2), value(110.0)), (0, 9, at(5), value(150.0)), (1, 3, at(4), value(121.0))]
    start = 0
    for end in borders:
        spark.createDataFrame(records[start:end], kafka).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = decode_payload(spark.readStream.schema(kafka).parquet(f"{scratch}/topic"))
        streams.run_trade_pipeline(spark, stream, f"{scratch}/out", arrival=alerts.TOPIC_ORDER, partitions=2)
        start = end
    found = trade_streams.price_alerts(spark, f"{scratch}/out", arrival=alerts.TOPIC_ORDER).collect()
    assert sorted((r.previous_price, r.current_price, r.topic_partition, r.msg_offset) for r in found) == [
        (100.0, 110.0, 1, 2), (110.0, 120.0, 0, 8), (121.0, 150.0, 0, 9)]


def test_topic_stream_equals_batch(spark):
    base = data_dir("sf0.001")
    parsed = ticks.parse_trades(read_table(spark, base, "trade_messages"), alerts.TOPIC_ORDER)
    want = alerts.price_move_alerts(alerts.price_changes(parsed, arrival=alerts.TOPIC_ORDER), arrival=alerts.TOPIC_ORDER)
    got = streams.topic_alert_stream(spark, base)
    assert sorted_rows(got, got.columns) == sorted_rows(want, got.columns)


def test_candles(spark):
    rows = [(1, 1, "A", 60_000, 5.0, 1.0), (2, 1, "A", 60_000, 7.0, None), (3, 1, "A", 119_999, 4.0, 2.0), (4, 1, "A", 60_500, 9.0, 0.5), (5, 1, "A", 120_000, 1.0, 1.0), (6, 1, None, 1, 1.0, 1.0)]
    got = stats.candles(spark.createDataFrame(rows, "msg_id long, position int, symbol string, timestamp long, price double, volume double"))
    assert sorted(map(tuple, got.collect())) == [("A", 60_000, 5.0, 9.0, 4.0, 4.0, 3.5, 4), ("A", 120_000, 1.0, 1.0, 1.0, 1.0, 1.0, 1)]
    base = data_dir("sf0.001")
    streamed = streams.price_candle_stream(spark, base)
    batch = stats.candles(ticks.parse_trades(read_table(spark, base, "trade_messages")))
    assert sorted_rows(streamed, batch.columns) == sorted_rows(batch, batch.columns)


def test_compacted_log_gives_the_same_current_rows(spark):
    base = data_dir("sf0.001")
    compacted = trades.stats_log_compaction(spark, base)
    cols = compacted.columns
    assert sorted_rows(stats.latest_by_key(compacted, ["symbol", "timestamp"], "batch_id"), cols) == sorted_rows(compacted, cols)
    assert sorted_rows(compacted, ["symbol", "timestamp", "trade_count"]) == sorted_rows(trades.latest_trade_stats(spark, base), ["symbol", "timestamp", "trade_count"])


def test_csv_rows_have_stable_ids(spark, scratch):
    with open(f"{scratch}/news.csv", "w", encoding="utf-8") as f:
        f.write('Other,Sentiment,Description\n1,positive,"Up, ""very""\nmuch"\n2,negative,NA\n3,negative,NA\n4,neutral,\n')
    first, again = (read_labelled_news_csv(spark, f"{scratch}/news.csv").collect() for _ in range(2))
    assert sorted(first) == sorted(again) and len({r.row_id for r in first}) == 4
    assert {(r.description, r.sentiment) for r in first} == {('Up, "very"\nmuch', "positive"), ("NA", "negative"), (None, "neutral")}
