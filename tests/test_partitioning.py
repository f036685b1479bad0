"""Results do not depend on how the input is partitioned or ordered."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tidemark.operators import alerts, distributions, sizing, stats, tables, ticks
from tidemark.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def inputs(spark):
    base = data_dir("odd")
    return {
        "ticks": read_table(spark, base, "tick_history"),
        "messages": read_table(spark, base, "trade_messages").select("msg_id", "value"),
        "labelled": read_table(spark, base, "labelled_news"),
    }


@pytest.mark.parametrize("name,build", [
    ("trade_stats", lambda i: stats.trade_stats(i["ticks"])),
    ("symbol_summary", lambda i: stats.symbol_summary(i["ticks"])),
    ("volume_trend", lambda i: stats.volume_trend(i["ticks"])),
    ("histogram", lambda i: distributions.price_histogram(i["ticks"])),
    ("box_stats", lambda i: distributions.price_box_stats(i["ticks"])),
    ("price_changes", lambda i: alerts.price_changes(ticks.parse_trades(i["messages"]), block=64)),
    ("dedup", lambda i: tables.drop_repeated_rows(i["ticks"])),
])
def test_same_result_after_repartitioning(inputs, name, build):
    shuffled = {k: v.repartition(11) for k, v in inputs.items()}
    assert rows(build(inputs)) == rows(build(shuffled)), name


def test_grouping_tasks_get_a_bounded_number_of_rows(spark, monkeypatch):
    """The rows are in one partition; tasks that group them get about 100 each, and equal rows still meet."""
    rows = [("a", i, float(i % 7), 1.0) for i in range(1000)] * 2 + [("b", 1, 0.0, float("nan")), ("b", 1, -0.0, float("nan")), (None, 2, None, None)] * 2
    ticks = spark.createDataFrame(rows, "symbol string, timestamp long, price double, volume double").coalesce(1)
    monkeypatch.setattr(tables, "dealt", partial(sizing.dealt, task_rows=100))
    kept = tables.drop_repeated_rows(ticks)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1002 and len(sizes) > 10 and max(sizes) < 200
    assert str(kept._jdf.queryExecution().sparkPlan()).count("Exchange") <= 1
    report = tables.compare_by_day(ticks, ticks.where("timestamp <> 5"))
    assert [tuple(r) for r in report.collect()] == [(0, 2006, 2004, 2, 0)]


def test_prices_stay_where_they_are_for_their_fences(spark):
    """Brackets and fences have a row per symbol and are sent to the prices, so a hot symbol's prices never gather in a task."""
    ticks = spark.createDataFrame([("a", i, float(i), 1.0) for i in range(20)] + [("a", 99, 900.0, 1.0)], "symbol string, timestamp long, price double, volume double")
    outliers = distributions.price_outliers(ticks)
    assert str(outliers._jdf.queryExecution().optimizedPlan()).count("strategy=broadcast") == 4  # the plan holds the quartiles twice
    assert [r.price for r in outliers.collect()] == [900.0]
