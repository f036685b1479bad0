"""Streams equal their batch counterparts across micro-batches and restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest

from tests.support import data_dir
from tidemark import schemas
from tidemark.operators import alerts, stats, ticks
from tidemark.plans import streams
from tidemark.sources.tables import read_table
from tidemark.streaming import runner
from tidemark.streaming import trades as trade_streams


def land(spark, table, folder, lo, hi, name):
    """Write the rows lo <= msg_id < hi of a landed table as one new file."""
    os.makedirs(folder, exist_ok=True)
    part = table.where(f"msg_id >= {lo} AND msg_id < {hi}").orderBy("msg_id").toArrow()
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(part, tmp)
    os.rename(tmp, os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)


def message_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def sorted_rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_trade_pipeline_survives_restart(spark, scratch):
    table = read_table(spark, data_dir("odd"), "trade_messages")
    n = table.agg({"msg_id": "max"}).collect()[0][0] + 1
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, table, landing, 0, n // 3, "a")
    land(spark, table, landing, n // 3, n // 2, "b")
    streams.run_trade_pipeline(spark, message_stream(spark, landing, schemas.TRADE_MESSAGE), out)
    land(spark, table, landing, n // 2, n, "c")
    streams.run_trade_pipeline(spark, message_stream(spark, landing, schemas.TRADE_MESSAGE), out)

    batch_trades = ticks.parse_trades(table.select("msg_id", "value"))
    cols = ["msg_id", "position", "price", "symbol", "timestamp", "volume"]
    assert sorted_rows(spark.read.parquet(f"{out}/ticks"), cols) == sorted_rows(batch_trades, cols)

    alert_cols = ["msg_id", "position", "symbol", "previous_price", "current_price", "price_change_percent"]
    batch_alerts = alerts.price_move_alerts(alerts.price_changes(batch_trades))
    assert sorted_rows(spark.read.parquet(f"{out}/alerts"), alert_cols) == sorted_rows(batch_alerts, alert_cols)

    assert spark.read.parquet(f"{out}/stats_log").select("batch_id").distinct().count() >= 2
    stat_cols = ["symbol", "timestamp", "avg_price", "total_volume", "trade_count"]
    want = sorted_rows(stats.trade_stats(batch_trades), stat_cols)
    assert sorted_rows(trade_streams.current_stats(spark, f"{out}/stats_log"), stat_cols) == want
    trade_streams.compact_stats(spark, f"{out}/stats_log")
    assert sorted_rows(trade_streams.current_stats(spark, f"{out}/stats_log"), stat_cols) == want


@pytest.mark.parametrize("delay", ["0 seconds", "10 minutes"])
def test_watermarked_stats_of_one_batch_are_complete(spark, scratch, delay):
    table = read_table(spark, data_dir("sf0.001"), "trade_messages")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, table, landing, 0, 10**9, "a")
    trades = trade_streams.trade_ticks(message_stream(spark, landing, schemas.TRADE_MESSAGE))
    runner.finish(runner.start(trade_streams.watermarked_trade_stats(trades, delay), f"{out}/cp",
                               runner.batch_log_sink(f"{out}/log"), output_mode="update"))
    got = runner.latest_rows(spark.read.parquet(f"{out}/log"), ["symbol", "timestamp"])
    full = stats.trade_stats(ticks.parse_trades(table.select("msg_id", "value")).where("timestamp IS NOT NULL"))
    cols = ["symbol", "timestamp", "avg_price", "total_volume", "trade_count"]
    # One micro-batch: nothing is late yet, so every group is emitted once.
    assert sorted_rows(got, cols) == sorted_rows(full, cols)


def test_watermark_drops_late_trades(spark, scratch):
    # Made-up trades, one file per batch: the third is 20 minutes behind the first, the second only 5.
    minute = 60_000
    for i, (at, price) in enumerate([(30 * minute, 1.0), (25 * minute, 2.0), (10 * minute, 3.0), (30 * minute, 5.0)]):
        text = '{"data":[{"s":"A","t":%d,"p":%s,"v":1}]}' % (at, price)
        land(spark, spark.createDataFrame([(i, 0, i, None, text)], schemas.TRADE_MESSAGE), f"{scratch}/landing", 0, 10, str(i))
    trades = trade_streams.trade_ticks(message_stream(spark, f"{scratch}/landing", schemas.TRADE_MESSAGE))
    runner.finish(runner.start(trade_streams.watermarked_trade_stats(trades, "10 minutes"), f"{scratch}/cp",
                               runner.batch_log_sink(f"{scratch}/log"), output_mode="update"))
    got = runner.latest_rows(spark.read.parquet(f"{scratch}/log"), ["symbol", "timestamp"])
    assert sorted_rows(got, ["timestamp", "avg_price", "trade_count"]) == [(25 * minute, 2.0, 1), (30 * minute, 3.0, 2)]


def test_long_running_trade_jobs_start_and_stop(spark, scratch):
    table = read_table(spark, data_dir("sf0.001"), "trade_messages")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, table, landing, 0, 10**9, "a")
    queries = streams.start_trade_jobs(spark, message_stream(spark, landing, schemas.TRADE_MESSAGE), out,
                                       processing_time="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline:
            queries[0].processAllAvailable()
            if os.path.isdir(f"{out}/ticks") and spark.read.parquet(f"{out}/ticks").count() > 0:
                break
        for q in queries[1:]:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    expected = ticks.parse_trades(table.select("msg_id", "value")).count()
    assert spark.read.parquet(f"{out}/ticks").count() == expected
    assert all(q.exception() is None for q in queries)
