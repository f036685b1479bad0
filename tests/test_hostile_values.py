"""Values that are valid JSON or numbers but not what a feed should send, made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import distributions, stats, ticks
from tidemark.sources.sinks import export_documents
from tidemark.streaming import trades as trade_streams


def messages(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")


def trade(**fields):
    return json.dumps({"data": [{"p": 1.5, "s": "A", "t": 1000, "v": 2.0} | fields], "type": "trade"})


def test_trades_of_wrong_types_are_null(spark):
    values = [trade(), trade(s=5), trade(s={"a": 1}), trade(p="NaN"), trade(p="7"), trade() + " x", trade() + trade(), " " + trade() + " "]
    got = {r.msg_id: (r.symbol, r.price) for r in ticks.parse_trades(messages(spark, *values)).collect()}
    assert got == {0: ("A", 1.5), 1: (None, 1.5), 2: (None, 1.5), 3: ("A", None), 4: ("A", None), 7: ("A", 1.5)}
    audit = {r.outcome: (r.messages, r.incomplete_trades) for r in ticks.audit_trade_messages(messages(spark, *values)).collect()}
    assert audit["unparsable"] == (2, 0) and audit["trades"] == (6, 4)


def test_huge_values_leave_other_rows_alone(spark):
    rows = ticks.parse_trades(messages(spark, trade(), trade(t=9_000_000_000_000_000_000), trade(p=1e25)))
    got = {r.timestamp: (r.avg_price, r.trade_count) for r in stats.trade_stats(rows).collect()}
    assert got == {1000: (1.5, 2), 9_000_000_000_000_000_000: (1.5, 1)}
    dates = rows.select(F.to_date(trade_streams.trade_time(F.col("timestamp")))).collect()
    assert [r[0] is None for r in dates] == [False, True, False]


def test_equal_prices_have_no_density(spark):
    assert distributions.price_density(spark.createDataFrame([(2.0,)] * 5, "price double")).count() == 0


def test_documents_keep_null_fields(spark, scratch):
    df = spark.createDataFrame([("A", 1, None)], "symbol string, timestamp long, price double")
    assert export_documents(df, f"{scratch}/out") == 1
    assert json.loads(spark.read.text(f"{scratch}/out").first()[0]) == {"symbol": "A", "timestamp": 1, "price": None}
