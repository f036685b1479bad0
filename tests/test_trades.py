"""Trade parsing, statistics and alerts on small hand-made inputs."""

import pytest

from tidemark.operators import alerts, stats, ticks


def messages(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")


def test_envelope_parsing(spark):
    # Made-up trade messages for the test, junk and truncated ones included.
    df = messages(spark, [
        None, "{oops", '{"type":"ping"}', '{"data":[]}',
        '{"data":[{"c":[1,2],"p":3,"s":"A","t":1,"v":1}],"type":"x"}',
        '{"data":[{"s":"A","t":1}]}',
        '{"data":[{"p":"bad","s":"A","t":1,"v":1},{"p":2,"s":"B","t":1,"v":1}]}',
        '{"data":[{"p":"1.5","s":"A","t":1,"v":1}]}',
        '{"data":[null]}',
        '{"data":[{"p":101.5,"s":"',
        '{"data":[{"p":1,"s":"EX:COIN","t":2,"v":1e-05}]}',
    ])
    rows = [tuple(r) for r in ticks.parse_trades(df).orderBy("msg_id", "position").collect()]
    assert rows == [
        (4, 1, 3.0, "A", 1, 1.0),
        (5, 1, None, "A", 1, None),
        (6, 1, None, "A", 1, 1.0),
        (6, 2, 2.0, "B", 1, 1.0),
        (7, 1, None, "A", 1, 1.0),
        (8, 1, None, None, None, None),
        (10, 1, 1.0, "EX:COIN", 2, 1e-05),
    ]


def test_trade_stats_rounding_and_null_symbol(spark):
    df = spark.createDataFrame([
        ("AAA", 1000, 10.0, 1.0), ("AAA", 1000, 10.25, 2.0), ("FX 1:X", 1000, 1.23456, 0.0),
        ("EX:COIN", 2000, 50000.0, 0.000014), (None, 3000, 7.0, 1.0), ("AAA", 4000, None, 4.0),
        ("R", 5000, 1.005, 0.000005), ("R", 5000, 1.005, 0.0),
    ], "symbol string, timestamp bigint, price double, volume double")
    got = {(r.symbol, r.timestamp): (r.avg_price, r.total_volume, r.trade_count)
           for r in stats.trade_stats(df).collect()}
    assert got[("AAA", 1000)] == (10.13, 3.0, 2)
    assert got[("FX 1:X", 1000)] == (1.23, 0.0, 1)
    assert got[("EX:COIN", 2000)] == (50000.0, 0.00001, 1)
    assert got[(None, 3000)] == (7.0, 1.0, 0)
    assert got[("AAA", 4000)] == (None, 4.0, 1)
    # 1.005 is below 1.005 as a double, but its shortest decimal form rounds half up.
    assert got[("R", 5000)] == (1.01, 0.00001, 2)


ALERT_CASE = [  # (msg_id, symbol, price)
    (1, "A", 100.0), (2, "B", 50.0), (3, "A", 105.0), (4, "A", 126.0), (5, "B", 40.0),
    (6, "A", 63.0), (7, "B", None), (8, "B", 0.0), (9, "B", 10.0),
]


def alert_trades(spark):
    return spark.createDataFrame([(m, 1, s, m * 10, p) for m, s, p in ALERT_CASE],
                                 "msg_id bigint, position int, symbol string, timestamp bigint, price double")


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 22])
def test_price_move_alerts_boundaries(spark, block):
    changes = alerts.price_changes(alert_trades(spark), block=block)
    got = sorted((r.msg_id, r.previous_price, r.current_price, r.price_change_percent)
                 for r in alerts.price_move_alerts(changes).collect())
    assert got == [(4, 105.0, 126.0, 20.0), (5, 50.0, 40.0, 20.0), (6, 126.0, 63.0, 50.0),
                   (8, 40.0, 0.0, 100.0)]
    prev = {r.msg_id: (r.previous_price, r.price_change_percent) for r in changes.collect()}
    assert prev[3] == (100.0, 5.0)
    assert prev[7] == (40.0, None)
    assert prev[9] == (0.0, None)


def test_price_drop_alerts_keep_falls(spark):
    changes = alerts.price_changes(alert_trades(spark), block=2)
    got = sorted(r.msg_id for r in alerts.price_move_alerts(changes, direction="down").collect())
    assert got == [5, 6, 8]


def test_alert_message_text(spark):
    df = spark.createDataFrame([(1, 1, "A", 100.0, 105.5, 5.5, 123), (2, 1, None, 0.00008, 0.052341, 65300.0, 7),
                                (3, 1, "B", 95.0, 100.0, 5.125, 9)],
                               "msg_id bigint, position int, symbol string, previous_price double, "
                               "current_price double, price_change_percent double, timestamp bigint")
    got = {r.msg_id: r.message for r in alerts.alert_messages(df).collect()}
    assert got[1] == "ALERT: Stock A price changed by 5.50% from 100.0 to 105.5 at timestamp 123."
    assert got[2] == "ALERT: Stock None price changed by 65300.00% from 0.00008 to 0.052341 at timestamp 7."
    assert got[3] == "ALERT: Stock B price changed by 5.13% from 95.0 to 100.0 at timestamp 9."


def test_previous_price_is_independent_of_blocks(spark):
    """Random-ish prices: every block size gives the same previous prices as one block."""
    rows = [(m, p, ["X", "Y", None][(m * 7 + p) % 3], m * 3 + p,
             None if (m + p) % 5 == 0 else float((m * 37 + p * 11) % 50 + 1))
            for m in range(60) for p in range(1, 4)]
    df = spark.createDataFrame(rows, "msg_id bigint, position int, symbol string, timestamp bigint, price double")
    whole = {(r.msg_id, r.position): r.previous_price for r in alerts.price_changes(df, block=10**9).collect()}
    for block in (1, 4, 7):
        split = {(r.msg_id, r.position): r.previous_price for r in alerts.price_changes(df, block=block).collect()}
        assert split == whole


def test_volume_trend_direction(spark):
    df = spark.createDataFrame([("A", 0, 1.0, 2.0), ("A", 3_600_000, 1.0, 2.0), ("A", 7_300_000, 1.0, 1.5),
                                ("A", 9_000_000, 2.0, 4.0), (None, 0, 1.0, 1.0)],
                               "symbol string, timestamp bigint, price double, volume double")
    got = [(r.bucket_start, r.prev_total_volume, r.volume_change, r.direction)
           for r in stats.volume_trend(df).orderBy("bucket_start").collect()]
    assert got == [(0, None, None, None), (3_600_000, 2.0, 0.0, "flat"), (7_200_000, 2.0, 3.5, "up")]


def test_audit_counts_types(spark):
    df = messages(spark, [None, "junk", '{"type":"ping"}', '{"data":[]}',
                          '{"data":[null,{"p":"1","s":"A","t":1,"v":1},{"p":1,"s":"A","t":1.5,"v":1},'
                          '{"p":1,"s":"A","t":1,"v":0}]}'])
    got = {r.outcome: (r.messages, r.trades, r.incomplete_trades)
           for r in ticks.audit_trade_messages(df).collect()}
    assert got == {"null": (1, 0, 0), "unparsable": (1, 0, 0), "no_trades": (2, 0, 0), "trades": (1, 4, 3)}
    assert sum(v[0] for v in got.values()) == df.count()


def test_latest_by_key_takes_largest_batch(spark):
    df = spark.createDataFrame([(1, "A", 5, 1.0), (2, "A", 5, 2.0), (1, None, 5, 3.0), (3, None, 5, 4.0)],
                               "batch_id bigint, symbol string, timestamp bigint, avg_price double")
    got = {r.symbol: (r.batch_id, r.avg_price)
           for r in stats.latest_by_key(df, ["symbol", "timestamp"], "batch_id").collect()}
    assert got == {"A": (2, 2.0), None: (3, 4.0)}


def test_instrument_filters(spark):
    ticks_df = spark.createDataFrame([("A", 1, 1.0, 10.0), ("a", 2, 1.0, 10.0), (None, 3, 1.0, 10.0),
                                      ("B", 4, None, 99.0), ("B", 5, 0.5, None)],
                                     "symbol string, timestamp bigint, price double, volume double")
    inst = spark.createDataFrame([("A", True, 2.0, 5.0), ("B", False, 1.0, 50.0)],
                                 "symbol string, watched boolean, price_floor double, volume_limit double")
    assert [r.timestamp for r in alerts.watchlist_ticks(ticks_df, inst).collect()] == [1]
    assert sorted(r.timestamp for r in alerts.price_floor_alerts(ticks_df, inst).collect()) == [1, 5]
    assert sorted(r.timestamp for r in alerts.volume_alerts(ticks_df, inst).collect()) == [1, 4]


def test_global_thresholds_and_label_names(spark):
    from tidemark.functions.text import label_name
    df = spark.createDataFrame([("A", 1, 1.0, 10.0), ("B", 2, 5.0, 1.0), ("C", 3, None, None)],
                               "symbol string, timestamp bigint, price double, volume double")
    assert [r.symbol for r in alerts.price_below(df, 2.0).collect()] == ["A"]
    assert [r.symbol for r in alerts.volume_above(df, 5.0).collect()] == ["A"]
    idx = spark.createDataFrame([(0.0,), (2.0,), (3.0,), (None,)], "prediction double")
    got = [r.n for r in idx.select(label_name("prediction", ["negative", "neutral", "positive"]).alias("n")).collect()]
    assert got == ["negative", "positive", "unknown", "unknown"]


def test_broadcast_only_below_the_row_limit(spark):
    from tidemark.operators.sizing import broadcast_if_small
    small = spark.range(5)
    assert "broadcast" in str(broadcast_if_small(small, max_rows=10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(small, max_rows=3)._jdf.queryExecution().logical()).lower()
