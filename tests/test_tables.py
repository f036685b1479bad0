"""Table profile, preview, dedup, keyed view and price series laws."""

from pyspark.sql import functions as F

from tests.support import data_dir
from tidemark import schemas
from tidemark.operators import tables
from tidemark.operators.replay import replayed_messages
from tidemark.operators.ticks import parse_trades
from tidemark.sources.tables import read_table

SCHEMA = "symbol string, timestamp bigint, price double, volume double"


def test_profile(spark):
    df = spark.createDataFrame([("A", 1, None, 1.0), (None, 2, 3.0, None)], SCHEMA)
    got = [tuple(r) for r in tables.profile_table(df, "t").orderBy("position").collect()]
    assert got == [("t", "symbol", 1, "string", 2, 1), ("t", "timestamp", 2, "bigint", 2, 2),
                   ("t", "price", 3, "double", 2, 1), ("t", "volume", 4, "double", 2, 1)]


def test_preview_orders_nulls_first(spark):
    df = spark.createDataFrame([("B", 2, 1.0, 1.0), ("A", 2, 1.0, 1.0), (None, 2, 1.0, 1.0),
                                ("A", 1, None, 1.0), ("A", 1, 2.0, 1.0), ("A", 3, 1.0, 1.0)], SCHEMA)
    got = [(r["rank"], r.symbol, r.timestamp, r.price) for r in
           tables.preview(df, ["timestamp", "symbol", "price", "volume"], 5).orderBy("rank").collect()]
    assert got == [(1, "A", 1, None), (2, "A", 1, 2.0), (3, None, 2, 1.0), (4, "A", 2, 1.0), (5, "B", 2, 1.0)]


def test_dedup_and_keyed_view_laws(spark):
    ticks = read_table(spark, data_dir("odd"), "tick_history")
    dedup = tables.drop_repeated_rows(ticks)
    assert dedup.count() == dedup.distinct().count() == ticks.distinct().count()
    view = tables.keyed_view(ticks, ["symbol", "timestamp"])
    pairs = ticks.where("symbol IS NOT NULL").select("symbol", "timestamp").distinct().count()
    assert view.count() == pairs
    assert view.exceptAll(ticks.where("symbol IS NOT NULL")).count() == 0


def test_price_series_numbering(spark):
    ticks = read_table(spark, data_dir("odd"), "tick_history")
    series = tables.price_series(ticks)
    valid = ticks.where("symbol IS NOT NULL AND price IS NOT NULL")
    assert series.count() == valid.count()
    rows = series.orderBy("symbol", "seq").collect()
    last = {}
    for r in rows:
        prev = last.get(r.symbol)
        if prev is None:
            assert r.seq == 1
        else:
            assert r.seq == prev.seq + 1
            key = lambda x: (x.timestamp, x.price, float("inf") if x.volume is None else x.volume)
            assert key(prev) <= key(r)
        last[r.symbol] = r


def test_price_series_numbers_hold_after_filters(spark):
    rows = [("H", 5, 1.0, 1.0)] * 50 + [("H", t * 1_000_000, 2.0, 1.0) for t in range(90)] + [("C", 1, 1.0, None)] * 3
    series = tables.price_series(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert series.where("seq = 1").count() == 2
    assert {(r.symbol, r.first, r.last) for r in series.groupBy("symbol").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")).collect()} == {("H", 1, 140), ("C", 1, 3)}


def test_replayed_messages_give_the_ticks_back(spark):
    ticks = spark.createDataFrame([("B", 700_000, 0.1 + 0.2, 1e-05), ("A", 700_000, 65000.0, 0.0), (None, 5, None, 1.0), ("B", 700_000, 0.1 + 0.2, 1e-05),
                                   ("Q \"x\":\n", -3, 1e300, float("nan")), ("\u00e9", 5, float("inf"), 123456789012.5)], schemas.TICK)
    messages = replayed_messages(ticks)
    rows = messages.orderBy("seq").collect()
    assert [(r.seq, r.timestamp) for r in rows] == [(1, -3), (2, 5), (3, 5), (4, 700_000), (5, 700_000), (6, 700_000)]
    got = parse_trades(messages.withColumnRenamed("seq", "msg_id")).orderBy("msg_id").select("symbol", "timestamp", "price", "volume").collect()
    assert list(map(tuple, got)) == [("Q \"x\":\n", -3, 1e300, None), (None, 5, None, 1.0), ("\u00e9", 5, None, 123456789012.5),
                                     ("A", 700_000, 65000.0, 0.0), *[("B", 700_000, 0.1 + 0.2, 1e-05)] * 2]
