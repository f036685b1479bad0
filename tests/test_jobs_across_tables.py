"""Transfers between stores, corpus import from CSV, bar summaries by stream, and price impact of news."""

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tests.test_streaming import land, message_stream, sorted_rows
from tidemark import schemas
from tidemark.operators import bars, stats, tables
from tidemark.plans import exploration, streams
from tidemark.plans import news as news_jobs
from tidemark.plans import trades as trade_jobs
from tidemark.sources.tables import Store, configured_store, read_table
from tidemark.streaming import runner
from tidemark.streaming.bars import bar_summary, bar_summary_sink, compact_bars


def test_tables_are_compared_row_by_row(spark):
    day = 86_400_000
    source = spark.createDataFrame([("A", 1, 1.0, None), ("A", 1, 1.0, None), ("A", -1, 2.0, 1.0), (None, day, 3.0, 1.0)], schemas.TICK)
    target = spark.createDataFrame([("A", 1, 1.0, None), ("A", 1, 1.5, None), ("A", -1, 2.0, 1.0), (None, day, 3.0, 1.0), (None, day, 3.0, 1.0)], schemas.TICK)
    got = sorted(tuple(r) for r in tables.compare_by_day(source, target).collect())
    assert got == [(-1, 1, 1, 0, 0), (0, 2, 2, 1, 1), (1, 1, 2, 0, 1)]


def test_transfer_between_configured_stores(spark, scratch):
    settings = {"spark.tidemark.test.format": "json", "spark.tidemark.test.option.path": f"{scratch}/{{table}}"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    store = configured_store(spark, "spark.tidemark.test", Store())
    assert store == Store("json", {"path": f"{scratch}/{{table}}"})
    assert configured_store(spark, "spark.tidemark.unset", Store("orc")) == Store("orc")
    source = Store("parquet", {"path": f"{data_dir('odd')}/{{table}}.parquet"})
    report = exploration.transfer_tables(spark, source, store).collect()
    assert sum(r.source_rows for r in report) == sum(source.read(spark, t).count() for t in exploration.STORED_TABLES)
    assert all(r.source_rows == r.target_rows and not r.missing_rows and not r.extra_rows for r in report)


def test_a_stream_appends_to_a_store(spark, scratch):
    table = read_table(spark, data_dir("odd"), "trade_messages")
    land(spark, table, f"{scratch}/landing", 0, 10**9, "a")
    store = Store("orc", {"path": f"{scratch}/{{table}}"})
    runner.finish(runner.start(message_stream(spark, f"{scratch}/landing", schemas.TRADE_MESSAGE), f"{scratch}/checkpoint", store.batch_sink("raw", ["msg_id"])))
    assert store.read(spark, "raw").count() == table.count()


def test_model_trains_from_a_csv_file(spark, scratch):
    # Made-up labelled lines: texts with quotes, line ends and spaces, repeated rows, and a record without label.
    odd = ['  "Up", he said\\ ', "a\r\nb\nc\rd", "NA", "", "\u00e9\u4e2d, x"]
    rows = [(text, label) for text in odd for label in ("good", "bad", "good", None)] + [("Shares surge", "good"), ("Shares fall", "bad")] * 20
    quoted = ['"{}"'.format(text.replace('"', '""')) for text, _ in rows]
    with open(f"{scratch}/news.csv", "w", encoding="utf-8", newline="") as f:
        f.write("Sentiment,Page,Description\n" + "".join(f"{label or ''},1,{text}\n" for text, (_, label) in zip(quoted, rows)))
    corpus = news_jobs.import_labelled_csv(spark, f"{scratch}/news.csv", f"{scratch}/tables", line_sep="\n").collect()
    assert sorted((r.text, r.label) for r in corpus) == sorted(r for r in rows if r[1])
    assert len({r.row_id for r in corpus}) == len(corpus)
    report = news_jobs.train_sentiment_model(spark, f"{scratch}/tables", f"{scratch}/model", trees=3, max_depth=5)
    assert {r["class"] for r in report.collect()} == {"good", "bad", "macro avg", "weighted avg", "accuracy"}


def test_bar_summaries_follow_corrections_in_any_order(spark, scratch):
    table = read_table(spark, data_dir("odd"), "bar_messages")
    n = table.agg({"msg_id": "max"}).collect()[0][0] + 1
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def run():
        runner.finish(runner.start(message_stream(spark, landing, schemas.TEXT_MESSAGE), f"{out}/checkpoint", bar_summary_sink(out)))
    land(spark, table, landing, n // 3, n, "late")
    run()
    land(spark, table, landing, 0, n // 5, "first")
    land(spark, table, landing, n // 5, n // 3, "second")
    run()
    want = stats.trade_stats(bars.valid_bars(bars.classify_bar_records(table)).withColumnRenamed("close", "price"), ["symbol"])
    assert sorted_rows(bar_summary(spark, out), want.columns) == sorted_rows(want, want.columns)
    compact_bars(spark, out)
    assert sorted_rows(bar_summary(spark, out), want.columns) == sorted_rows(want, want.columns)


@pytest.mark.parametrize("form", ["json", "orc"])
def test_replayed_batches_add_nothing_to_an_outside_store(spark, scratch, form):
    store = Store(form, {"path": f"{scratch}/{{table}}"})
    batch = spark.createDataFrame([(1, "a", 1.5), (2, None, None), (None, "c", 2.5)], "id long, name string, price double")
    store.append(batch.where("id = 2").withColumn("batch_id", F.lit(0).cast("long")), "rows")  # as if the delivery had stopped halfway
    for number in (0, 0, 1, 0, 1):
        store.deliver(batch, "rows", number, ["id", "name"])
    got = store.read_or_empty(spark, "rows", f"{batch.schema.toDDL()}, batch_id bigint")
    assert sorted_rows(got, got.columns) == sorted_rows(batch.withColumn("batch_id", F.explode(F.array(F.lit(0), F.lit(1)))), got.columns)


def test_delivered_trades_match_the_statistics(spark):
    got = streams.outside_store_delivery(spark, data_dir("odd"))
    want = trade_jobs.message_trade_stats(spark, data_dir("odd"))
    assert sorted_rows(got, want.columns) == sorted_rows(want, want.columns)
    assert got.where("symbol IS NOT NULL AND stored_ticks <> trade_count").isEmpty()
